"""Language identification using kernel ridge regression with a string kernel.

The blended-spectrum presence kernel counts the distinct character n-grams, up to a maximum length,
that two texts share, normalized so that self-similarity is 1. The Nystroem approximation evaluates
the kernel against a small set of landmarks instead of all training texts, so both fitting and
scoring reduce to matrix products over batches of texts.
"""

from base64 import b64decode, b64encode
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grovecast.llm.batches import rebalance_batches, apply_text_udf
from grovecast.llm.corpus import build_row_key, text_or_empty
from grovecast.operators.splitting import DEFAULT_SEED
from grovecast.storage import read_json, store, write_json

UNDETERMINED = "und"
# Hashing n-grams into a fixed number of buckets bounds landmark size regardless of text length.
N_HASH_BUCKETS = 2**16

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BATCH_BYTES = 2**18
_TRAINING_TASKS = 8


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def extract_ngram_features(texts: pa.Array, max_length: int) -> np.ndarray:
    """Return binary hashed n-gram features for each text, lowercased and padded with spaces."""
    features = np.zeros((len(texts), N_HASH_BUCKETS), bool)
    for row, text in zip(features, pc.utf8_lower(texts).to_pylist()):
        code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
        hashes = np.ones(len(code_points) + 1, np.uint32)
        for offset in range(min(max_length, len(code_points))):
            hashes = (hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
            row[(hashes >> 16).astype(np.intp)] = True
    return features


def _pack_ngram_features(max_length: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        map(bytes, np.packbits(extract_ngram_features(texts, max_length), axis=1)),
        pa.binary(),
    )


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with bit-packed landmark features and per-language coefficients."""

    languages: tuple[str, ...]
    max_length: int
    landmarks: np.ndarray
    coefficients: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        max_length: int = 4,
        n_landmarks: int = 256,
        per_language: int = 4_000,
        ridge: float = 1e-2,
        seed: int = DEFAULT_SEED,
    ) -> "LanguageModel":
        """Fit a one-vs-rest regression per ``lang`` on labelled rows whose text contains a letter.

        Rows are sampled by hash, averaging ``per_language`` rows per language (or all rows for
        rarer languages), and then deduplicated. Landmarks are divided equally among languages, so
        the number of languages must not exceed ``n_landmarks``.
        """
        sample, languages = _sample_per_language(docs, per_language, n_landmarks, seed)
        if not languages:
            return cls(
                (),
                max_length,
                np.zeros((0, N_HASH_BUCKETS // 8), np.uint8),
                np.zeros((0, 0)),
            )
        landmarks = _select_landmarks(
            sample, n_landmarks // len(languages), max_length, seed
        )
        model = cls(
            languages, max_length, landmarks, np.zeros((len(landmarks), len(languages)))
        )

        partials = sample.repartition(_TRAINING_TASKS).mapInArrow(
            model._moments, "moments binary"
        )
        moments = sum(np.frombuffer(row.moments) for row in partials.collect())
        gram, targets = np.hsplit(moments.reshape(len(landmarks), -1), [len(landmarks)])
        landmark_kernel = model.kernel(np.unpackbits(landmarks, axis=1).view(bool))
        solution = np.linalg.lstsq(
            gram + ridge * landmark_kernel, targets, rcond=1e-12
        )[0]
        return replace(model, coefficients=solution)

    @cached_property
    def _basis(self) -> tuple[np.ndarray, np.ndarray]:
        """The hash buckets used by any landmark, and L2-normalized landmark columns over them."""
        features = np.unpackbits(self.landmarks, axis=1)
        buckets = np.flatnonzero(features.any(axis=0))
        basis = features[:, buckets].T.astype(np.float32)
        return buckets, basis / np.sqrt(basis.sum(axis=0))

    def kernel(self, features: np.ndarray) -> np.ndarray:
        """Return the kernel matrix between the given feature vectors and the landmarks."""
        buckets, basis = self._basis
        n_grams = np.array([np.count_nonzero(row) for row in features])
        return (
            features.take(buckets, axis=1).astype(np.float32)
            @ basis
            / np.sqrt(n_grams)[:, None]
        )

    def _moments(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Accumulate a partition's contribution to the normal equations in a fixed-size matrix."""
        moments = np.zeros(
            (len(self.landmarks), len(self.landmarks) + len(self.languages))
        )
        for batch in rebalance_batches(batches, _BATCH_BYTES):
            classes = pc.index_in(batch["lang"], pa.array(self.languages)).to_numpy()
            kernel = self.kernel(extract_ngram_features(batch["text"], self.max_length))
            moments += kernel.T @ np.hstack(
                [kernel, np.eye(len(self.languages))[classes]]
            )
        yield pa.record_batch({"moments": [moments.tobytes()]})

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        scores = (
            self.kernel(extract_ngram_features(texts, self.max_length))
            @ self.coefficients
        )
        lang_pred = pa.array(self.languages).take(scores.argmax(axis=1))
        score = pa.array(scores.max(axis=1).clip(0, 1).round(4))
        return pa.StructArray.from_arrays([lang_pred, score], ["lang_pred", "score"])

    def predict(self) -> Column:
        """Return a struct of ``lang_pred`` and ``score``, computed only from the full ``text``."""
        unknown = F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
        if not self.languages:
            return unknown
        predicted = apply_text_udf(
            self._predict, "lang_pred string, score double", _BATCH_BYTES
        )
        return F.when(_has_letter(), predicted).otherwise(unknown)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new JSON file for reuse on unlabelled corpora."""
        payload = {
            "languages": self.languages,
            "max_length": self.max_length,
            "landmarks": b64encode(self.landmarks.tobytes()).decode(),
            "coefficients": self.coefficients.tolist(),
        }
        write_json(spark, path, payload)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model from a JSON file."""
        payload = read_json(spark, path)
        return cls(
            tuple(payload["languages"]),
            payload["max_length"],
            np.frombuffer(b64decode(payload["landmarks"]), np.uint8).reshape(
                -1, N_HASH_BUCKETS // 8
            ),
            np.array(payload["coefficients"]),
        )


def _sample_per_language(
    docs: DataFrame, per_language: int, max_languages: int, seed: int
) -> tuple[DataFrame, tuple[str, ...]]:
    labelled = docs.filter(F.col("lang").isNotNull())
    counts = dict(labelled.groupBy("lang").count().take(max_languages + 1))
    if len(counts) > max_languages:
        raise ValueError(f"There are over {max_languages} languages; raise n_landmarks")
    if not counts:
        return labelled, ()
    n_rows = F.map_from_arrays(F.lit(list(counts)), F.lit(list(counts.values())))[
        F.col("lang")
    ]
    is_sampled = F.pmod(F.xxhash64(F.lit(seed), build_row_key()), n_rows) < per_language
    sampled_docs = labelled.filter(is_sampled & _has_letter()).select("lang", "text")
    sample = store(sampled_docs.distinct(), "language-sample")
    return sample, tuple(sorted(sample.agg(F.collect_set("lang")).first()[0]))


def _select_landmarks(
    sample: DataFrame, per_language: int, max_length: int, seed: int
) -> np.ndarray:
    window = Window.partitionBy("lang").orderBy(F.xxhash64(F.lit(seed), "text"))
    ranked = sample.withColumn("place", F.row_number().over(window))
    packed = apply_text_udf(
        partial(_pack_ngram_features, max_length), "binary", _BATCH_BYTES
    )
    selected = (
        ranked.filter(F.col("place") <= per_language)
        .coalesce(_TRAINING_TASKS)
        .select(packed)
    )
    return np.stack(
        [np.frombuffer(row, np.uint8) for (row,) in sorted(selected.collect())]
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the predicted language ``lang_pred``, and its ``score`` from 0 to 1.

    Produces one row per input row, including duplicates and null ids, without a shuffle. Texts are
    never truncated, and ties go to the language that sorts first. Texts that are null or contain
    no letters get ``und`` with score 0, as do all texts if the model had no training data.
    """
    return docs.select("doc_id", model.predict().alias("best")).select(
        "doc_id", "best.*"
    )
