"""A linear quality classifier on hashed features, trained with weak supervision.

Overlapping heuristics vote on every document, and expectation-maximisation turns their votes into
a probability of good quality. A logistic regression then learns those soft labels from words,
word shapes and repetition features. Scoring does not use the rules, so the model also generalises
to texts on which the rules abstain or that they narrowly miss.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from grovecast.llm.batches import rebalance_batches, apply_text_udf
from grovecast.llm.corpus import build_row_key, text_or_empty
from grovecast.llm.label_model import LabelModel
from grovecast.llm.quality_rules import (
    RULES,
    Rule,
    quality_posterior,
    evaluate_rule_votes,
    with_signals,
)
from grovecast.llm.words import Words, hash_strings, mix64, find_run_starts
from grovecast.operators.splitting import DEFAULT_SEED
from grovecast.sources.tables import create_small_dataframe
from grovecast.storage import read_json, store, write_json

HASH_BITS = 15
N_HASH_BUCKETS = 2**HASH_BITS

# A word shape collapses each run of capitals, other letters or digits into a single character.
_WORD_SHAPE_REPLACEMENTS = (
    (r"[\p{Ll}\p{Lo}\p{Lm}\pM]+", "a"),
    (r"[\p{Lu}\p{Lt}]+", "A"),
    (r"\pN+", "0"),
)
_EXAMPLES_SCHEMA = StructType().add("quality", "double").add("features", VectorUDT())
_EXAMPLES_PER_TASK = 2_500
_REG_PARAM = 1e-4
_MAX_ITERATIONS = 30
# Smoothing term added to the word count, so that very short texts give only weak evidence.
_WORD_PSEUDOCOUNT = 20
# Ratio of blank examples to real ones. They anchor the score of an empty vector to the class prior.
_BLANK_EXAMPLE_RATIO = 0.05


def _extract_repetition_features(words: Words) -> np.ndarray:
    """Encode each word's distance to its last occurrence and whether it extends a repeated span."""
    positions = np.sort(
        words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
    )
    codes = positions >> 32
    positions = positions & (2**32 - 1)
    text_indices = words.owners[positions]
    is_repeat = (codes[1:] == codes[:-1]) & (text_indices[1:] == text_indices[:-1])
    distances = np.zeros(len(positions), np.int64)
    distances[positions[1:][is_repeat]] = np.diff(positions)[is_repeat]
    extends_span = (distances > 0) & (distances == np.roll(distances, 1))
    return (np.frexp(distances)[1] * 2 + extends_span + 1).astype(np.uint64)


def extract_hashed_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash bucket and value of every feature, sorted by text and bucket.

    Features are lowercase words, word shapes, shape bigrams and repetitions. Each value is the
    square root of the feature's count per word, so the vector norm does not grow with text length.
    """
    words = Words.of(texts)
    shapes = words.vocabulary
    for pattern, replacement in _WORD_SHAPE_REPLACEMENTS:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    shape_hashes = mix64(hash_strings(shapes))
    bigram_starts, bigram_hashes = words.windows(shape_hashes, 2)
    feature_groups = (
        (words.owners, hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]),
        (words.owners, shape_hashes[words.codes]),
        (words.owners[bigram_starts], bigram_hashes),
        (words.owners, mix64(_extract_repetition_features(words))),
    )
    keys = np.concatenate(
        [
            text_indices << HASH_BITS | hashes.view(np.int64) & (N_HASH_BUCKETS - 1)
            for text_indices, hashes in feature_groups
        ]
    )
    keys.sort()
    run_starts = find_run_starts(keys)
    text_indices = keys[run_starts] >> HASH_BITS
    buckets = keys[run_starts] & (N_HASH_BUCKETS - 1)
    counts = np.diff(run_starts, append=len(keys))
    return (
        text_indices,
        buckets,
        np.sqrt(counts / (words.counts[text_indices] + _WORD_PSEUDOCOUNT)),
    )


def _vectorize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text with its sparse feature vector."""
    schema = to_arrow_schema(_EXAMPLES_SCHEMA)
    for batch in rebalance_batches(batches):
        text_indices, buckets, values = extract_hashed_features(batch["text"])
        offsets = np.searchsorted(text_indices, np.arange(len(batch) + 1)).astype(
            np.int32
        )
        fields = [
            pa.array(np.zeros(len(batch), np.int8)),
            pa.array(np.full(len(batch), N_HASH_BUCKETS, np.int32)),
            pa.ListArray.from_arrays(offsets, buckets.astype(np.int32)),
            pa.ListArray.from_arrays(offsets, values),
        ]
        vectors = pa.StructArray.from_arrays(fields, VectorUDT.sqlType().names)
        yield pa.record_batch({"quality": batch["quality"], "features": vectors}).cast(
            schema
        )


@dataclass(frozen=True)
class QualityScorer:
    """A logistic regression model with ``N_HASH_BUCKETS`` feature weights and an intercept."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        rules: Sequence[Rule] = RULES,
        *,
        sample_size: int = 10_000,
        seed: int = DEFAULT_SEED,
    ) -> "QualityScorer":
        """Fit the label model on all documents, then train on the soft labels of a sample.

        Hash-based sampling selects ``sample_size`` documents on average, or all of them if the
        corpus is no larger. Each is used as both a positive and a negative example, weighted by its
        posterior probability.
        """
        label_model = LabelModel.fit(
            with_signals(docs), evaluate_rule_votes(rules), len(rules)
        )
        sample_bucket = F.pmod(
            F.xxhash64(F.lit(seed), build_row_key()), F.lit(max(label_model.n_rows, 1))
        )
        sample_df = docs.where(sample_bucket < sample_size).select(
            text_or_empty().alias("text")
        )
        labelled_df = (
            with_signals(sample_df, "text")
            .select("text", quality_posterior(label_model, rules).alias("quality"))
            .where(F.col("text").rlike(r"\S"))
        )
        n_blanks = math.ceil(
            _BLANK_EXAMPLE_RATIO * min(label_model.n_rows, sample_size)
        )
        blank_row = ("", label_model.good_share)
        blanks_df = create_small_dataframe(
            docs.sparkSession, [blank_row] * n_blanks, labelled_df.schema
        )
        # Materialise first: two Python UDFs in one task would double each executor's Python workers.
        labelled_df = store(
            labelled_df.unionByName(blanks_df.coalesce(1)), "quality-sample"
        )
        examples_df = store(
            labelled_df.mapInArrow(_vectorize_batches, _EXAMPLES_SCHEMA),
            "quality-examples",
        )
        if not (n_examples := examples_df.count()):
            return cls(np.zeros(N_HASH_BUCKETS), 0.0)

        weighted_labels = F.posexplode(F.array(1 - F.col("quality"), "quality")).alias(
            "label", "weight"
        )
        train_df = examples_df.coalesce(math.ceil(n_examples / _EXAMPLES_PER_TASK))
        model = LogisticRegression(
            weightCol="weight",
            regParam=_REG_PARAM,
            standardization=False,
            maxIter=_MAX_ITERATIONS,
        ).fit(train_df.select("features", weighted_labels))
        return cls(model.coefficients.toArray(), model.intercept)

    def _scores(self, texts: pa.Array) -> np.ndarray:
        text_indices, buckets, values = extract_hashed_features(texts)
        margins = self.intercept + np.bincount(
            text_indices, self.weights[buckets] * values, len(texts)
        )
        has_words = np.bincount(text_indices, minlength=len(texts)) > 0
        return np.where(has_words, (1 + np.tanh(margins / 2)) / 2, 0.0).round(6)

    def score(self) -> Column:
        """Return the probability that the full ``text`` is good quality, or 0 if it has no words."""
        return apply_text_udf(self._scores, "double")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the scorer to a new JSON file."""
        write_json(
            spark, path, {"weights": self.weights.tolist(), "intercept": self.intercept}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityScorer":
        """Read a saved scorer."""
        params = read_json(spark, path)
        return cls(np.array(params["weights"]), params["intercept"])


def classify_quality(
    docs: DataFrame, scorer: QualityScorer | None = None, *, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, its quality ``score``, and a ``kept`` flag for scores >= ``threshold``.

    If no ``scorer`` is given, one is fitted on the documents. Every input row produces one output
    row, including duplicates and null ids. Null, empty or blank texts score 0, and long texts are
    not truncated.
    """
    scored_df = docs.select(
        "doc_id", (scorer or QualityScorer.fit(docs)).score().alias("score")
    )
    return scored_df.withColumn("kept", F.col("score") >= threshold)


def drop_low_quality(
    docs: DataFrame, scorer: QualityScorer | None = None, *, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``classify_quality`` keeps, with all their columns and no shuffle."""
    return docs.where((scorer or QualityScorer.fit(docs)).score() >= threshold)
