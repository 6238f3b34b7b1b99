"""Detect license notices with a paragraph classifier and confirm them by template matching.

The classifier is a multinomial logistic regression on sparse word unigrams and bigrams, with a
catch-all unknown class. MLlib fits it on a bounded training set. Its weights are then exported to
a small table, so inference is a broadcast join and a sum, with no Python UDFs.
"""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grovecast.llm import license_texts
from grovecast.llm.corpus import ROW_KEY, build_row_key, text_or_empty
from grovecast.llm.expressions import let
from grovecast.llm.license_texts import UNKNOWN
from grovecast.operators.skew import lookup_join
from grovecast.operators.splitting import DEFAULT_SEED
from grovecast.storage import store

# A blank line, or a newline after sentence-ending punctuation. Other newlines are line wraps.
_PARAGRAPH_BREAK = r"\n(?:[ \t\r]*+\n|(?<=[.!?]\n)|(?<=[.!?]\r\n))"
# Words that carry no signal on their own. Every n-gram contains at least one non-stop word.
_STOP_WORDS = frozenset(
    "a all an and any are as be by can for in into is it may no not of on or that the this to "
    "with you".split()
)
# Corpus paragraphs are used as negative examples unless they match this pattern.
_LEGAL_KEYWORD_PATTERN = (
    r"(?i)licen[cs]|copyright|rights|permission|redistribut|domain|proprietary|under\b"
)

_VARIANTS_PER_TEMPLATE = 8
_WORD_DROPOUT_MODULUS = 16
_HOLDOUT_MODULUS = 5
_REG_PARAM = 1e-4
_MAX_ITERATIONS = 40
_TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0, 2.8)
_UNKNOWN_LOGIT_SHIFTS = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)


def _create_literal_df(
    spark: SparkSession, records: list[dict], fields: str
) -> DataFrame:
    rows = F.from_json(F.lit(json.dumps(records)), f"array<struct<{fields}>>")
    return spark.range(1, numPartitions=1).select(F.inline(rows))


def _create_templates_df(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    records = [{"family": family, "text": text} for family, text in templates]
    return _create_literal_df(spark, records, "family: string, text: string")


def _split_paragraphs(docs: DataFrame) -> DataFrame:
    paragraphs = F.posexplode(F.split(text_or_empty(), _PARAGRAPH_BREAK))
    # Use two selects to avoid rehashing the full text for each paragraph.
    return docs.select(build_row_key(), "text").select(
        ROW_KEY, paragraphs.alias("paragraph", "text")
    )


def _tokenize(text: Column | str) -> Column:
    """Split text into lowercase words, dropping numbers so license versions tokenize the same."""
    normalized = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    return F.regexp_extract_all(normalized, F.lit(r"\p{L}[\p{L}0-9]*+"), 0)


def _extract_keyword_ngrams(words: Column, keywords: Sequence[str]) -> Column:
    """Return the distinct unigrams and bigrams that contain a template keyword."""

    def extract_ngrams(tokens: Column) -> Column:
        def get_ngrams_at(word: Column, index: Column) -> Column:
            left_bigram = F.concat(F.get(tokens, index - 1), F.lit(" "), word)
            right_bigram = F.concat(word, F.lit(" "), F.get(tokens, index + 1))
            return F.when(
                word.isin(*keywords), F.array(left_bigram, word, right_bigram)
            )

        return F.array_compact(
            F.flatten(F.array_compact(F.transform(tokens, get_ngrams_at)))
        )

    return F.array_distinct(let(words, extract_ngrams))


def _build_training_examples(
    docs: DataFrame, templates_df: DataFrame, n_background: int, seed: int
) -> DataFrame:
    """Augment templates with preambles and word dropout, and add negatives from the corpus."""
    variant = F.col("variant")
    preambles = F.lit(list(license_texts.PREAMBLES))
    preamble = F.when(F.col("family") != UNKNOWN, F.get(preambles, variant - 1))

    def should_keep_word(_: Column, index: Column) -> Column:
        dropout_hash = F.xxhash64(F.lit(seed), "text", variant, index)
        return (variant == 0) | (F.pmod(dropout_hash, F.lit(_WORD_DROPOUT_MODULUS)) > 0)

    augmented = templates_df.withColumn(
        "variant", F.explode(F.lit(list(range(_VARIANTS_PER_TEMPLATE))))
    ).withColumn(
        "words",
        F.filter(_tokenize(F.concat_ws(" ", preamble, "text")), should_keep_word),
    )
    sample_bucket = F.pmod(
        F.xxhash64(F.lit(seed), build_row_key()), F.lit(max(docs.count(), 1))
    )
    background = (
        _split_paragraphs(docs.filter(sample_bucket < n_background))
        .filter(
            (F.col("paragraph") == 1) & ~F.col("text").rlike(_LEGAL_KEYWORD_PATTERN)
        )
        .select(F.lit(UNKNOWN).alias("family"), "text", F.lit(1).alias("variant"))
        .withColumn("words", _tokenize("text"))
    )
    holdout_bucket = F.pmod(
        F.xxhash64(F.lit(seed), variant, "text"), F.lit(_HOLDOUT_MODULUS)
    )
    is_held_out = (variant > 0) & (holdout_bucket == 0)
    return augmented.unionByName(background).select(
        "family", "words", is_held_out.alias("held_out")
    )


def _softmax(
    logits: Column, temperature: Column | float, unknown_shift: Column | float
) -> Column:
    """Convert logits to probabilities. The unknown class must be at index 0."""

    def exponentiate(logit: Column, index: Column) -> Column:
        shift = F.when(index == 0, unknown_shift).otherwise(0.0)
        return F.exp((logit - F.array_max(logits)) / temperature + shift)

    def normalize(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
        return let(
            total, lambda divisor: F.transform(values, lambda value: value / divisor)
        )

    return let(F.transform(logits, exponentiate), normalize)


@dataclass(frozen=True)
class LicenseModel:
    """A calibrated paragraph classifier and the templates used to confirm its predictions.

    ``weights`` has one row per template n-gram, and ``templates`` one row per license family.
    Neither grows with the corpus, so both are broadcast.
    """

    classes: tuple[str, ...]
    keywords: tuple[str, ...]
    intercepts: tuple[float, ...]
    weights: DataFrame
    templates: DataFrame
    temperature: float = 1.0
    unknown_shift: float = 0.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        templates: Sequence[tuple[str, str]] | None = None,
        *,
        n_background: int = 2_000,
        seed: int = DEFAULT_SEED,
    ) -> "LicenseModel":
        """Train on ``templates``, given as (family, text) pairs, plus an unknown class.

        Background negatives come from the second paragraph of about ``n_background`` documents,
        sampled by hash. A fifth of the augmented examples is held out for calibration.
        """
        spark = docs.sparkSession
        templates = templates or license_texts.templates()
        classes = (UNKNOWN, *sorted({family for family, _ in templates}))
        vocabulary = re.findall(
            r"[^\W\d_][^\W_]+", " ".join(text for _, text in templates).lower()
        )
        keywords = tuple(sorted(set(vocabulary) - _STOP_WORDS))

        templates_df = _create_templates_df(
            spark, [*templates, *license_texts.build_negative_examples()]
        )
        ngrams = _extract_keyword_ngrams(_tokenize("text"), keywords)
        templates_df = store(templates_df.withColumn("ngrams", ngrams), "wordings")
        label = F.array_position(F.lit(list(classes)), F.col("family")).cast("int") - 1
        examples = _build_training_examples(
            docs, templates_df.drop("ngrams"), n_background, seed
        ).select(
            label.alias("label"),
            _extract_keyword_ngrams(F.col("words"), keywords).alias("ngrams"),
            "held_out",
        )
        examples = store(examples, "license-examples").coalesce(1)

        vectorizer = CountVectorizer(inputCol="ngrams", outputCol="features").fit(
            templates_df
        )
        lr_model = LogisticRegression(
            family="multinomial",
            regParam=_REG_PARAM,
            standardization=False,
            maxIter=_MAX_ITERATIONS,
        ).fit(vectorizer.transform(examples.filter(~F.col("held_out"))))
        coefficients = lr_model.coefficientMatrix.toArray().T.round(5).tolist()
        records = [
            {"ngram": n, "weights": w}
            for n, w in zip(vectorizer.vocabulary, coefficients)
        ]
        weights = _create_literal_df(
            spark, records, "ngram: string, weights: array<double>"
        )
        by_family = (
            templates_df.coalesce(1)
            .filter(F.col("family") != UNKNOWN)
            .groupBy("family")
        )
        model = cls(
            classes,
            keywords,
            tuple(lr_model.interceptVector.toArray().round(5).tolist()),
            store(weights, "license-weights"),
            by_family.agg(F.collect_list("ngrams").alias("templates")),
        )
        return model._calibrated(examples.filter("held_out"))

    def _calibrated(self, holdout_df: DataFrame) -> "LicenseModel":
        """Grid-search the temperature and unknown-class logit shift to minimize log loss."""
        grid = F.lit(
            [list(point) for point in product(_TEMPERATURES, _UNKNOWN_LOGIT_SHIFTS)]
        )
        point = F.col("point")
        true_class_prob = _softmax(F.col("logits"), point[0], point[1])[F.col("label")]
        losses = (
            self._with_logits(holdout_df.groupBy("label", "ngrams").count())
            .withColumn("point", F.explode(grid))
            .groupBy("point")
            .agg(
                F.sum(
                    -F.log(F.greatest(true_class_prob, F.lit(1e-12))) * F.col("count")
                )
            )
            .collect()
        )
        (temperature, shift), _ = min(
            losses, key=lambda row: row[::-1], default=((1.0, 0.0), None)
        )
        return replace(self, temperature=temperature, unknown_shift=shift)

    def _with_logits(self, df: DataFrame) -> DataFrame:
        """Compute ``logits`` from ``ngrams`` for distinct rows. Drop rows with no known n-gram."""
        logits = [
            F.sum(F.col("weights")[i]) + intercept
            for i, intercept in enumerate(self.intercepts)
        ]
        return (
            df.withColumn("ngram", F.explode_outer("ngrams"))
            .join(F.broadcast(self.weights), "ngram")
            .groupBy(*df.columns)
            .agg(F.array(*logits).alias("logits"))
        )

    def notices(
        self,
        docs: DataFrame,
        *,
        min_probability: float = 0.5,
        min_similarity: float = 0.7,
    ) -> DataFrame:
        """Return each ``paragraph`` (zero-indexed) that is classified into a license ``family``.

        ``similarity`` is the highest fraction of a template's n-grams found in the paragraph,
        across that family's templates, and determines ``confirmed``. A paragraph has at most one
        family. The ``identity`` row key distinguishes texts that share a ``doc_id``.
        """
        # A generator keeps Spark from computing the n-grams a second time for the filter.
        ngrams = F.explode(
            F.array(_extract_keyword_ngrams(_tokenize("text"), self.keywords))
        ).alias("ngrams")
        paragraphs = _split_paragraphs(docs).select(ROW_KEY, "paragraph", ngrams)
        scored = self._with_logits(paragraphs.filter(F.size("ngrams") > 0).distinct())

        def build_prediction(probability: Column, family: Column) -> Column:
            return F.struct(probability.alias("probability"), family.alias("family"))

        def compute_containment(template: Column) -> Column:
            return F.try_divide(
                F.size(F.array_intersect(template, "ngrams")), F.size(template)
            )

        probabilities = _softmax(F.col("logits"), self.temperature, self.unknown_shift)
        top_prediction = F.array_max(
            F.zip_with(probabilities, F.lit(list(self.classes)), build_prediction)
        )
        similarity = F.array_max(F.transform("templates", compute_containment))
        return (
            scored.select("*", F.inline(F.array(top_prediction)))
            .filter(F.col("probability") >= min_probability)
            .join(F.broadcast(self.templates), "family")
            .withColumns({"doc_id": F.col(ROW_KEY)["doc_id"], "similarity": similarity})
            .select(
                "doc_id", ROW_KEY, "paragraph", "family", "probability", "similarity"
            )
            .withColumn("confirmed", F.col("similarity") >= min_similarity)
        )


def scan_licenses(docs: DataFrame, model: LicenseModel | None = None) -> DataFrame:
    """Set each document's ``license`` from its most probable confirmed notice, or to ``unknown``.

    Also returns that notice's ``probability`` and ``similarity`` (null if there is none), the
    sorted confirmed ``families``, and ``n_notices``. Ties go to the family that sorts last. If
    ``model`` is omitted, one is fitted on ``docs``. Every paragraph is scanned; null or empty text
    yields no notices. Returns one row per input row, including duplicates and rows with a null id,
    and each row reflects only the notices in its own text.
    """
    notices = (model or LicenseModel.fit(docs)).notices(docs).filter("confirmed")
    doc_licenses = notices.groupBy(ROW_KEY).agg(
        F.max(F.struct("probability", "similarity", "family")).alias("best"),
        F.sort_array(F.collect_set("family")).alias("families"),
        F.count("*").alias("n_notices"),
    )
    return lookup_join(
        docs.select(build_row_key()), store(doc_licenses, "licensed"), [ROW_KEY]
    ).select(
        F.col(ROW_KEY)["doc_id"].alias("doc_id"),
        F.coalesce("best.family", F.lit(UNKNOWN)).alias("license"),
        F.round("best.probability", 4).alias("probability"),
        F.round("best.similarity", 4).alias("similarity"),
        F.coalesce("families", F.array()).alias("families"),
        F.zeroifnull("n_notices").alias("n_notices"),
    )
