"""Exact deduplication by tree-merging sorted runs of text digests, without Python UDFs.

Each partition starts with a sorted run. In each round, groups of partitions shuffle and merge their
runs, keeping one entry per text. A single tree would bottleneck on one final task, so each digest
range has its own binomial tree, rooted at a different partition. This balances the load and avoids
skew: even a text with a billion duplicates has at most one entry in any run.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grovecast.llm.corpus import (
    ROW_KEY,
    WHITE_SPACE,
    build_row_key,
    select_kept_documents,
    text_or_empty,
)
from grovecast.operators.skew import lookup_join
from grovecast.storage import store

# The length and an independent checksum must also match, to guard against digest collisions.
_DEDUP_KEY = ["digest", "n_bytes", "checksum"]


def _normalize_text() -> Column:
    return F.regexp_replace(text_or_empty(), f"[{WHITE_SPACE}]+", "").alias(
        "normalized"
    )


def _key_of(normalized_col: str) -> list[Column]:
    return [
        F.unhex(F.sha2(normalized_col, 256)).alias("digest"),
        F.octet_length(normalized_col).alias("n_bytes"),
        F.xxhash64(normalized_col).alias("checksum"),
    ]


def _merge_sorted_entries(runs: DataFrame) -> DataFrame:
    """Merge each run's entries by dedup key, taking the minimum ``keeper`` and total group size."""
    return runs.groupBy("holder", *_DEDUP_KEY).agg(
        F.min("keeper").alias("keeper"), F.sum("group_size").alias("group_size")
    )


def merge_runs(entries: DataFrame, n_runs: int, bits_per_round: int) -> DataFrame:
    """Reduce to one entry per distinct text, merging ``2 ** bits_per_round`` runs at a time.

    ``n_runs`` is rounded up to a power of two. A digest's prefix determines its root partition.
    Each round moves an entry to the partition whose id (``holder``) also matches that root in the
    next group of bits.
    """
    n_bits = max(n_runs - 1, 1).bit_length()
    root = F.conv(F.hex(F.substring("digest", 1, 3)), 16, 10).cast("int")
    leaf = F.pmod(F.hash("keeper"), F.lit(2**n_bits))
    runs = _merge_sorted_entries(entries.withColumn("holder", leaf))
    for low_bit in range(0, n_bits, bits_per_round):
        mask = 2 ** min(low_bit + bits_per_round, n_bits) - 2**low_bit
        parent = F.col("holder").bitwiseAND(~mask).bitwiseOR(root.bitwiseAND(mask))
        shuffled = runs.withColumn("holder", parent).repartitionById(
            2**n_bits, "holder"
        )
        runs = _merge_sorted_entries(
            shuffled.sortWithinPartitions("holder", *_DEDUP_KEY)
        )
    return runs.drop("holder")


def _verify_duplicate_texts(docs: DataFrame, decisions: DataFrame) -> None:
    """Raise if the normalized texts in any duplicate group are not byte-identical."""
    duplicate_keys = store(
        decisions.filter(F.col("group_size") > 1).select(ROW_KEY), "copies"
    )
    collisions = (
        lookup_join(
            docs.select(build_row_key(), "text"), duplicate_keys, [ROW_KEY], "left_semi"
        )
        .select(_normalize_text())
        .groupBy(*_key_of("normalized"))
        .agg((F.min("normalized") != F.max("normalized")).alias("differ"))
        .filter("differ")
    )
    if collision := collisions.first():
        raise RuntimeError(f"Different texts share the digest {collision.digest.hex()}")


def _mark_duplicates(
    docs: DataFrame, bits_per_round: int, compare_texts: bool
) -> DataFrame:
    sort_key = (-F.length(text_or_empty())).alias("preference")
    normalized = docs.select(build_row_key(), sort_key, _normalize_text())
    digests = store(
        normalized.select(ROW_KEY, "preference", *_key_of("normalized")), "digests"
    )

    entries = digests.select(
        *_DEDUP_KEY,
        F.struct("preference", ROW_KEY).alias("keeper"),
        F.lit(1).alias("group_size"),
    )
    n_runs = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    merged = merge_runs(entries, n_runs, bits_per_round)
    duplicate_groups = store(merged.filter(F.col("group_size") > 1), "copy-groups")

    canonical_key = F.coalesce(F.col("keeper")[ROW_KEY], ROW_KEY)
    decisions = lookup_join(digests, duplicate_groups, _DEDUP_KEY).select(
        ROW_KEY,
        F.col(ROW_KEY)["doc_id"].alias("doc_id"),
        canonical_key["doc_id"].alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (canonical_key == F.col(ROW_KEY)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
    if compare_texts:
        _verify_duplicate_texts(docs, decisions)
    return decisions


def find_exact_duplicates(
    docs: DataFrame, *, bits_per_round: int = 3, compare_texts: bool = True
) -> DataFrame:
    """Group documents whose texts are identical after removing all ASCII whitespace.

    Each group keeps the row with the most code points, breaking ties by lowest id (nulls last).
    The result has one row per input row, with its ``doc_id``, its group's ``keep_id`` and
    ``group_size``, a ``kept`` flag, and the ``text_sha256`` of the normalized text. Null, empty and
    whitespace-only texts form one group. Rows with the same id and text all count towards the
    group size and share the same ``kept`` flag.

    If ``compare_texts`` is true, the documents are read again and a hash collision raises an error.
    Otherwise only the hashes and lengths are compared, and text is never shuffled.
    """
    return _mark_duplicates(docs, bits_per_round, compare_texts).drop(ROW_KEY)


def drop_exact_duplicates(
    docs: DataFrame, *, bits_per_round: int = 3, compare_texts: bool = True
) -> DataFrame:
    """Keep exactly one row per ``find_exact_duplicates`` group, preserving all columns."""
    return select_kept_documents(
        docs, _mark_duplicates(docs, bits_per_round, compare_texts)
    )
