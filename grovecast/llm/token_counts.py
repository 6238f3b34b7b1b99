"""Counts tokens in Arrow batches of similar byte size. Only the counts are returned to the JVM."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grovecast.llm.batches import BATCH_BYTES, apply_text_udf
from grovecast.llm.corpus import text_or_empty
from grovecast.llm.tokenizer import get_default_vocabulary_path, load_tokenizer


def _compute_token_counts(vocabulary_path: str, texts: pa.Array) -> np.ndarray:
    tokenizer = load_tokenizer(vocabulary_path)
    words = tokenizer.split(texts)
    return words.total(pc.list_value_length(tokenizer.ids_by_word(words)))


def token_count(
    vocabulary_path: str | None = None, batch_bytes: int = BATCH_BYTES
) -> Column:
    """Count all tokens in ``text`` as the tokenizer library does, without adding special tokens."""
    count_fn = partial(
        _compute_token_counts, vocabulary_path or get_default_vocabulary_path()
    )
    return apply_text_udf(count_fn, "bigint", batch_bytes)


def count_tokens(
    docs: DataFrame, vocabulary_path: str | None = None, *, limit: int = 2048
) -> DataFrame:
    """Return ``doc_id``, UTF-8 ``n_bytes``, ``n_tokens`` and ``over_limit`` (``n_tokens > limit``).

    Returns one row per input row, including rows with duplicate or null ids, without a shuffle.
    Null or empty text has zero bytes and tokens. Long text is split at safe boundaries and counted
    in full.
    """
    counts_df = docs.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        token_count(vocabulary_path).alias("n_tokens"),
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)
