"""Report queries that each apply one operator to all documents, using its default settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grovecast.llm.corpus import read_documents
from grovecast.llm.exact_dedup import find_exact_duplicates
from grovecast.llm.language_id import LanguageModel, identify_languages
from grovecast.llm.license_scan import scan_licenses
from grovecast.llm.mixing import plan_mix
from grovecast.llm.near_dedup import find_near_duplicates
from grovecast.llm.packing import pack_documents
from grovecast.llm.quality_classifier import classify_quality
from grovecast.llm.quality_rules import classify_by_rules
from grovecast.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from grovecast.llm.token_counts import count_tokens

# Hard limits on word count and repeated-word percentage, enforced regardless of the rule votes.
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep."""
    return find_near_duplicates(read_documents(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to an exact-duplicate group and flag the one to keep."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def packed_sequences(
    spark: SparkSession, data_dir: str, with_ids: bool = False
) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens and return one row per piece."""
    return pack_documents(read_documents(spark, data_dir), with_ids=with_ids)


def token_counts(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those with more than 2048 tokens."""
    return count_tokens(read_documents(spark, data_dir), vocabulary_path)


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's secrets by known pattern, and list the spans of all its secrets.

    Spans are formatted as comma-separated ``kind:start:end`` values. ``base_sha256`` hashes that
    list for the known patterns only, so it is unaffected by changes to the entropy settings.
    """
    kinds = [pattern.kind for pattern in SECRET_PATTERNS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ],
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence family and a comma-separated list of all families mentioned."""
    scanned_df = scan_licenses(read_documents(spark, data_dir))
    return scanned_df.withColumn("families", F.array_join("families", ","))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a classifier trained on weak labels from the same corpus."""
    return classify_quality(read_documents(spark, data_dir))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify documents by weighted rule votes, rejecting any that are too short or repetitive."""
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    base_failed = (n_words < MIN_WORDS) | is_repetitive
    return classify_by_rules(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & F.col("kept")).alias("kept"),
        F.round("quality", 6).alias("quality"),
        F.array_join("objections", ",").alias("objections"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_documents(spark, data_dir)
    predictions_df = identify_languages(
        docs, LanguageModel.fit(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a mix whose source weights cycle through 5, 2, 1."""
    return plan_mix(read_documents(spark, data_dir))
