"""Cluster near-duplicates: ProbMinHash, LSH banding, exact verification, connected components.

A *node* represents all documents with the same weighted shingles. Nodes whose signatures match in
a band share a bucket. Buckets with the same minimum node (the *pivot*) form a *candidate group*,
so a text is shuffled once per group rather than once per band. Groups are verified in *cells* of
bounded size, each returning only a spanning forest of its edges. Pairs are never materialized.

A group that spans several cells usually still resolves to one component. A group left with several
mostly contains pages with shared boilerplate. An exact similarity bound prunes pages with too much
unique text, and the rest are compared with the page that has the least, both in linear time. Nodes
still outside the largest component are compared with all others block by block, so no edge is lost.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from grovecast.llm.batches import rebalance_batches, apply_text_udf
from grovecast.llm.components import connected_components
from grovecast.llm.corpus import (
    ROW_KEY,
    build_row_key,
    select_kept_documents,
    text_or_empty,
)
from grovecast.llm.prob_minhash import ROUNDING_TOLERANCE, Shingles
from grovecast.llm.words import mix64
from grovecast.operators.skew import lookup_join, salted_join
from grovecast.storage import store

_SKETCH_BATCH_BYTES = 2**19


@dataclass(frozen=True)
class NearDedupSettings:
    """Similarity criteria, LSH parameters and per-task size limits for near-deduplication.

    Two texts with similarity s share no band with probability ``(1 - s ** band_rows) ** n_bands``:
    by default 6 in 100,000 at 0.8, and 3 in 10 million at 0.85. A block targets ``block_nodes``
    texts or ``block_bytes``, whichever is reached first, and a cell contains one or two blocks.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 32
    band_rows: int = 6
    block_nodes: int = 512
    block_bytes: int = 2 * 2**20

    def n_blocks(self, n_nodes: Column, n_bytes: Column) -> Column:
        """Return the number of blocks needed for the given node and byte counts."""
        return F.ceil(
            F.greatest(n_nodes / self.block_nodes, n_bytes / self.block_bytes)
        )


def _compute_sketches(settings: NearDedupSettings, texts: pa.Array) -> pa.StructArray:
    """Return each text's node id (a 128-bit hash of its weighted shingles) and LSH buckets."""
    shingles = Shingles.of(texts, settings.shingle_words)
    weighted = np.column_stack([shingles.hashes, shingles.weights.view(np.uint64)])
    nodes = [
        xxh3_128_digest(weighted[start:end])
        for start, end in pairwise(shingles.offsets)
    ]

    signatures = shingles.signatures(settings.n_bands * settings.band_rows)
    buckets = np.tile(np.arange(settings.n_bands, dtype=np.uint64), (len(texts), 1))
    for row in range(settings.band_rows):
        buckets = mix64(buckets + signatures[:, row :: settings.band_rows])
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * settings.n_bands
    bucket_lists = pa.ListArray.from_arrays(offsets, buckets.view(np.int64).ravel())
    return pa.StructArray.from_arrays(
        [pa.array(nodes, pa.binary()), bucket_lists], ["node", "buckets"]
    )


def _explode_weighted_shingles(
    settings: NearDedupSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Explode each text into one row per ``shingle``, with its normalized weight as ``share``."""
    for batch in rebalance_batches(batches, _SKETCH_BATCH_BYTES):
        shingles = Shingles.of(batch["text"], settings.shingle_words)
        exploded = batch.drop_columns("text").take(shingles.owners)
        exploded = exploded.append_column(
            "shingle", pa.array(shingles.hashes.view(np.int64))
        )
        yield exploded.append_column("share", pa.array(shingles.shares))


def _find_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return one row per ``node`` and ``pivot``, the minimum node of a bucket it shares."""
    banded = sketches.select(
        ROW_KEY, "node", "n_bytes", F.explode("buckets").alias("bucket")
    )
    shared_buckets = (
        banded.groupBy("bucket")
        .agg(F.min("node").alias("pivot"), F.max("node").alias("last"))
        .filter(F.col("pivot") != F.col("last"))
        .drop("last")
    )
    return (
        lookup_join(banded, store(shared_buckets, "buckets"), ["bucket"], "inner")
        .groupBy("pivot", "node")
        .agg(F.min(ROW_KEY).alias(ROW_KEY), F.max("n_bytes").alias("n_bytes"))
    )


def _fetch_candidate_texts(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Fetch one text for each candidate node."""
    keyed_texts = docs.select(build_row_key(), text_or_empty().alias("text"))
    candidate_keys = store(candidates.select(ROW_KEY, "node").distinct(), "candidates")
    return (
        lookup_join(keyed_texts, candidate_keys, [ROW_KEY], "inner")
        .select("node", "text")
        .dropDuplicates(["node"])
    )


def _block_id(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("pivot", "node"), n_blocks)


def _assign_blocks(candidates: DataFrame, large_groups: DataFrame) -> DataFrame:
    """Hash-partition each candidate group into blocks, replicating the pivot to every block."""
    n_blocks = F.coalesce("n_blocks", F.lit(1))
    pivot_blocks = F.when(
        F.col("node") == F.col("pivot"), F.sequence(F.lit(0), n_blocks - 1)
    )
    cells = F.explode(pivot_blocks.otherwise(F.array(_block_id(n_blocks))))
    return lookup_join(candidates, large_groups, ["pivot"]).select(
        "pivot", "node", cells.alias("cell")
    )


def _two_block_cells(classed: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Pair each block of nodes outside a group's largest component with every block in the group.

    These *residual* blocks are numbered first. Blocks of the largest component are already
    connected, so they are not paired with each other.
    """
    n_nodes = F.col("n_nodes")
    n_bytes = F.col("n_bytes")
    largest = F.max(F.struct(n_nodes, n_bytes, "root"))
    n_residual_expr = settings.n_blocks(
        F.sum(n_nodes) - largest.n_nodes, F.sum(n_bytes) - largest.n_bytes
    )
    layouts = (
        classed.groupBy("pivot", "root")
        .agg(F.count("*").alias("n_nodes"), F.sum(n_bytes).alias("n_bytes"))
        .groupBy("pivot")
        .agg(
            largest.root.alias("largest"),
            n_residual_expr.alias("n_loose"),
            settings.n_blocks(largest.n_nodes, largest.n_bytes).alias("n_settled"),
        )
        .filter(F.col("n_loose") > 0)
    )
    n_residual = F.col("n_loose")
    n_connected = F.col("n_settled")
    is_residual = F.col("root") != F.col("largest")
    block_id = F.when(is_residual, _block_id(n_residual)).otherwise(
        n_residual + _block_id(n_connected)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(is_residual, n_residual + n_connected).otherwise(n_residual) - 1,
    )
    cell_id = F.least("own", "partner") * (n_residual + n_connected) + F.greatest(
        "own", "partner"
    )
    return (
        lookup_join(classed, store(layouts, "cell-layouts"), ["pivot"], "inner")
        .select("*", block_id.alias("own"), F.explode(paired_blocks).alias("partner"))
        .select("pivot", "node", cell_id.alias("cell"))
    )


def _verify_candidate_edges(
    cells: DataFrame, texts: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    def find_spanning_edges(cell: pa.Table) -> pa.Table:
        shingles = Shingles.of(cell["text"].combine_chunks(), settings.shingle_words)
        src, dst = shingles.spanning_links(settings.threshold).T
        return pa.table(
            {"node": cell["node"].take(src), "root": cell["node"].take(dst)}
        )

    # A pivot appears in every cell of its group, so salt the join to spread it across tasks.
    salt = F.xxhash64("pivot", "cell")
    cell_texts = salted_join(
        cells, texts, ["node"], "inner", salt, settings.block_nodes
    )
    return cell_texts.groupBy("pivot", "cell").applyInArrow(
        find_spanning_edges, "node binary, root binary"
    )


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return lookup_join(df, roots, ["node"]).withColumn(
        "root", F.coalesce("root", "node")
    )


def _filter_multi_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` occurs with more than one ``root``. Expects a materialized ``df``."""
    root_hash = F.xxhash64("root")
    key_flags = df.groupBy(key).agg(
        (F.min(root_hash) != F.max(root_hash)).alias("is_across")
    )
    return lookup_join(
        df,
        store(key_flags.filter("is_across").select(key), f"{key}s"),
        [key],
        "left_semi",
    )


def _link_within_blocks(
    candidates: DataFrame,
    texts: DataFrame,
    settings: NearDedupSettings,
    known_edges: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Verify edges within each block, including its pivot, and merge them with ``known_edges``.

    Returns the connected components, and the candidates (with their ``root``) of unresolved groups
    that still span multiple components, or None if there are no such groups.
    """
    n_blocks = settings.n_blocks(F.count("*"), F.sum("n_bytes")).alias("n_blocks")
    large_groups = store(
        candidates.groupBy("pivot").agg(n_blocks).filter("n_blocks > 1"), "crowded"
    )
    edges = _verify_candidate_edges(
        _assign_blocks(candidates, large_groups), texts, settings
    )
    roots = connected_components(
        edges if known_edges is None else known_edges.unionByName(edges)
    )
    if large_groups.isEmpty():
        return roots, None
    large_group_nodes = lookup_join(
        candidates.select("pivot", "node", "n_bytes"),
        large_groups,
        ["pivot"],
        "left_semi",
    )
    labeled_nodes = store(_with_root(large_group_nodes, roots), "classed-members")
    unresolved = store(_filter_multi_component_keys(labeled_nodes, "pivot"), "divided")
    return roots, None if unresolved.isEmpty() else unresolved


def _prune_and_repivot(
    unresolved: DataFrame, texts: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Prune candidates that cannot match another component, and make each group's hub its pivot.

    If fractions s and t of two texts' weight fall on shingles shared with other components, their
    cross-component similarity is at most ``1 / (1 / s + 1 / t - 1)``. The hub is the candidate
    with the highest fraction, so a candidate whose bound against the hub is below the threshold
    is also below it against every other candidate.
    """
    nodes = store(unresolved.select("node", "root").distinct(), "divided-nodes")
    shingles = lookup_join(texts, nodes, ["node"], "inner").mapInArrow(
        partial(_explode_weighted_shingles, settings),
        "node binary, root binary, shingle bigint, share double",
    )
    shared_shingles = _filter_multi_component_keys(
        store(shingles, "shingle-shares"), "shingle"
    )
    shared_weights = shared_shingles.groupBy("node").agg(
        F.round(F.sum("share"), 9).alias("share")
    )

    scored = lookup_join(
        unresolved, store(shared_weights, "common-shares"), ["node"], "inner"
    )
    # Break ties by the shortest text, which is closest to pure boilerplate.
    rank_key = F.struct("share", (-F.col("n_bytes")).alias("brevity"), "node")
    hubs = scored.groupBy("pivot").agg(F.max(rank_key).alias("hub"))
    upper_bound = 1 / (1 / F.col("share") + 1 / F.col("hub.share") - 1)
    return (
        lookup_join(scored, store(hubs, "hubs"), ["pivot"], "inner")
        .filter(upper_bound >= settings.threshold - ROUNDING_TOLERANCE)
        .select(F.col("hub.node").alias("pivot"), "node", "n_bytes")
        .distinct()
    )


def _find_components(
    docs: DataFrame, sketches: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return the connected components of the graph of verified edges."""
    candidates = store(_find_candidate_groups(sketches), "neighbourhoods")
    texts = store(_fetch_candidate_texts(docs, candidates), "candidate-texts")
    roots, unresolved = _link_within_blocks(candidates, texts, settings)
    if unresolved is None:
        return roots

    candidates = store(
        _prune_and_repivot(unresolved, texts, settings), "neighbourhoods"
    )
    roots, unresolved = _link_within_blocks(candidates, texts, settings, roots)
    if unresolved is None:
        return roots

    edges = _verify_candidate_edges(
        _two_block_cells(unresolved, settings), texts, settings
    )
    return connected_components(roots.unionByName(edges))


def _mark_duplicates(docs: DataFrame, settings: NearDedupSettings) -> DataFrame:
    sketch = apply_text_udf(
        partial(_compute_sketches, settings),
        "node binary, buckets array<bigint>",
        _SKETCH_BATCH_BYTES,
    )
    n_bytes = F.octet_length(text_or_empty()).alias("n_bytes")
    sketched = docs.select(build_row_key(), n_bytes, sketch.alias("sketch"))
    sketches = store(sketched.select(ROW_KEY, "n_bytes", "sketch.*"), "sketches")

    labeled_docs = _with_root(
        sketches.select(ROW_KEY, "node"), _find_components(docs, sketches, settings)
    )
    clusters = (
        labeled_docs.groupBy("root")
        .agg(F.min(ROW_KEY).alias("keeper"), F.count("*").alias("cluster_size"))
        .filter(F.col("cluster_size") > 1)
    )
    canonical_key = F.coalesce("keeper", ROW_KEY)
    return lookup_join(labeled_docs, store(clusters, "clusters"), ["root"]).select(
        ROW_KEY,
        F.col(ROW_KEY)["doc_id"].alias("doc_id"),
        canonical_key["doc_id"].alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        (canonical_key == F.col(ROW_KEY)).alias("kept"),
    )


def find_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Cluster documents that are transitively connected by near-duplicate matches.

    Two texts are near-duplicates if the probability Jaccard similarity of their lowercased,
    count-weighted word shingles is at least the threshold. For every input row, returns its
    ``doc_id``, the smallest id in its cluster as ``cluster_id``, the ``cluster_size``, and a
    ``kept`` flag marking the canonical document. Null ids sort last.

    A text shorter than a shingle counts as one shingle, so null, empty and blank texts form one
    cluster. Long texts are not truncated. Rows with the same id and text all count toward the
    cluster size and get the same result.
    """
    return _mark_duplicates(docs, settings).drop(ROW_KEY)


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return exactly one row per ``find_near_duplicates`` cluster, preserving all columns."""
    return select_kept_documents(docs, _mark_duplicates(docs, settings))
