"""Pack documents, in order, into training sequences, minimising padding and split penalties.

The corpus is range-partitioned by id into shards of equal byte size, and each shard into blocks
that fit in memory. Each block is tokenized into a single stream, and dynamic programming finds its
optimal split points.
"""

import math
import zlib
from collections import Counter, deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, count, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grovecast.llm.corpus import text_or_empty
from grovecast.llm.tokenizer import (
    Tokenizer,
    get_default_vocabulary_path,
    load_tokenizer,
)
from grovecast.llm.words import (
    SENTENCE_END_PATTERN,
    lengths_to_offsets,
    find_run_starts,
)
from grovecast.operators.ordering import (
    RANGE_ID,
    assign_ranges_by_bounds,
    prefix_sum,
    with_row_index,
    with_prefix_sum,
)
from grovecast.sources.tables import create_small_dataframe
from grovecast.storage import store

# Caps the number of shard boundaries. Beyond it shards grow, and are packed as several blocks each.
MAX_SHARDS = 100_000

# A doc_id is a hot key if its rows fill more than this many shards.
_HOT_KEY_SHARDS = 3
_NULL_ID_SORT_KEY = 2.0**64
_SEQUENCES_PER_SHARD = 2**32
_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, copy bigint"
)


@dataclass(frozen=True)
class PackingSettings:
    """Sequence length and document split penalties, measured in padding tokens.

    Splitting between documents has no penalty. A sentence longer than ``stride`` tokens may also be
    split every ``stride`` tokens, so that any text fits. A task processes ``block_bytes`` of text
    at a time.
    """

    capacity: int = 4096
    end_id: int = 2
    sentence_penalty: int = 32
    inner_penalty: int = 128
    stride: int = 128
    block_bytes: int = 4 * 2**20


def choose_split_points(
    positions: Sequence[int], penalties: Sequence[int], capacity: int
) -> list[int]:
    """Choose the split points among ascending ``positions`` that minimise padding plus penalties.

    The last position is the end of the stream, and consecutive positions must be at most
    ``capacity`` apart. Padding is total capacity minus total tokens, so the minimum cost of a
    position is its penalty, plus ``capacity``, plus the minimum cost of any position at most
    ``capacity`` before it. A monotonic queue tracks that sliding-window minimum, so the search runs
    in linear time. Ties go to the later split point.
    """
    queue = deque([(0, 0)])
    predecessors = {}
    for position, penalty in zip(positions, penalties):
        while position - queue[0][1] > capacity:
            queue.popleft()
        cost, predecessors[position] = queue[0]
        cost += capacity + penalty
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position))

    split_points = [positions[-1]]
    while split_points[-1]:
        split_points.append(predecessors[split_points[-1]])
    return split_points[::-1]


@dataclass(frozen=True)
class _Stream:
    """Concatenated token ids of a block of documents, with document and sentence boundaries."""

    ids: np.ndarray
    document_offsets: np.ndarray
    sentence_ends: np.ndarray

    @classmethod
    def encode(cls, texts: pa.Array, tokenizer: Tokenizer, end_id: int) -> "_Stream":
        words = tokenizer.split(texts)
        word_tokens = tokenizer.ids_by_word(words).take(words.codes)
        word_offsets = word_tokens.offsets.to_numpy()
        text_offsets = word_offsets[lengths_to_offsets(words.counts)]
        is_sentence_end = np.asarray(
            pc.match_substring_regex(words.vocabulary, SENTENCE_END_PATTERN)
        )[words.codes]
        # Shift each position by one for the end token of every preceding document.
        return cls(
            np.insert(
                word_tokens.flatten().to_numpy(), text_offsets[1:], end_id
            ).astype("<u4"),
            text_offsets + np.arange(len(text_offsets)),
            word_offsets[1:][is_sentence_end] + words.owners[is_sentence_end],
        )

    def cuts(self, settings: PackingSettings) -> np.ndarray:
        boundaries = np.sort(
            np.concatenate([self.document_offsets, self.sentence_ends])
        )
        stride = min(settings.stride, settings.capacity)
        inner_positions = [
            np.arange(boundaries[gap_idx] + stride, boundaries[gap_idx + 1], stride)
            for gap_idx in np.flatnonzero(np.diff(boundaries) > stride)
        ]
        positions = np.sort(
            np.concatenate([boundaries[find_run_starts(boundaries)], *inner_positions])
        )
        penalties = np.full(len(positions), settings.inner_penalty)
        penalties[np.searchsorted(positions, self.sentence_ends)] = (
            settings.sentence_penalty
        )
        penalties[np.searchsorted(positions, self.document_offsets)] = 0
        split_points = choose_split_points(
            positions[1:].tolist(), penalties[1:].tolist(), settings.capacity
        )
        return np.array(split_points)


def _build_pieces(
    block: pa.Table,
    stream: _Stream,
    split_points: np.ndarray,
    first_sequence_id: int,
    with_ids: bool,
) -> pa.Table:
    """Build one row for each span between consecutive split points or document boundaries."""
    boundaries = np.union1d(split_points, stream.document_offsets)
    starts = boundaries[:-1]
    doc_indices = np.searchsorted(stream.document_offsets, starts, "right") - 1
    sequence_indices = np.searchsorted(split_points, starts, "right") - 1
    columns = {
        "doc_id": block["doc_id"].take(doc_indices),
        "start": starts - stream.document_offsets[doc_indices],
        "length": np.diff(boundaries),
        "ids_crc32": [
            zlib.crc32(stream.ids[start:end]) for start, end in pairwise(boundaries)
        ],
        "doc_tokens": np.diff(stream.document_offsets)[doc_indices],
        "sequence_id": first_sequence_id + sequence_indices,
        "offset": starts - split_points[sequence_indices],
        "copy": block["copy"].take(doc_indices),
    }
    if with_ids:
        columns["ids"] = pa.ListArray.from_arrays(
            boundaries.astype("i4"), stream.ids.astype("i4")
        )
    return pa.table(columns)


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """Regroup sorted batches into complete blocks, yielding each with its shard id."""

    def iter_slices() -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        for batch in batches:
            shard_ids = batch["shard"].to_numpy()
            block_ids = batch["block"].to_numpy()
            for start, end in pairwise(
                [*find_run_starts(shard_ids, block_ids), len(batch)]
            ):
                yield (int(shard_ids[start]), int(block_ids[start])), batch[start:end]

    for (shard_id, _), group in groupby(iter_slices(), key=itemgetter(0)):
        yield shard_id, pa.Table.from_batches([batch_slice for _, batch_slice in group])


def _pack_shards(
    vocabulary_path: str,
    settings: PackingSettings,
    with_ids: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shard_id, blocks in groupby(_iter_blocks(batches), key=itemgetter(0)):
        next_sequence_id = shard_id * _SEQUENCES_PER_SHARD
        for _, block in blocks:
            texts = block["text"].combine_chunks()
            stream = _Stream.encode(
                texts, load_tokenizer(vocabulary_path), settings.end_id
            )
            split_points = stream.cuts(settings)
            yield from _build_pieces(
                block, stream, split_points, next_sequence_id, with_ids
            ).to_batches()
            next_sequence_id += len(split_points) - 1
            pa.default_memory_pool().release_unused()


def _doc_sort_key() -> Column:
    return F.coalesce(F.col("doc_id").cast("double"), F.lit(_NULL_ID_SORT_KEY))


def _compute_shard_boundaries(docs: DataFrame, block_bytes: int) -> Counter[float]:
    """Count the equal-sized byte ranges that start at each sort key, in ascending key order."""
    sizes_df = store(
        docs.select(_doc_sort_key().alias("place"), "n_bytes"), "text-sizes"
    )
    total_bytes = sizes_df.agg(F.sum("n_bytes")).first()[0] or 0
    shard_bytes = block_bytes * max(
        math.ceil(total_bytes / block_bytes / MAX_SHARDS), 1
    )
    boundary_rows = (
        with_prefix_sum(sizes_df, "before", F.col("n_bytes"), [], ["place"])
        .groupBy(F.floor(F.col("before") / shard_bytes))
        .agg(F.min("place"))
        .collect()
    )
    return Counter(sorted(start_key for _, start_key in boundary_rows))


def _with_shard(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Assign shards as id ranges of equal byte size, independent of the input partitioning.

    A hot key always starts a range. Its rows get their ``copy`` index here, without being shuffled
    to a single task, and are distributed round-robin over extra shards just before that range.
    ``copy`` is null for all other rows.
    """
    boundaries = _compute_shard_boundaries(docs, block_bytes)
    sharded_df = assign_ranges_by_bounds(
        docs, _doc_sort_key(), list(boundaries)[1:]
    ).select(
        *docs.columns,
        F.col(RANGE_ID).alias("shard"),
        F.lit(None).cast("bigint").alias("copy"),
    )
    extra_shard_counts = [
        n_shards if n_shards > _HOT_KEY_SHARDS else 0
        for n_shards in boundaries.values()
    ]
    if not any(extra_shard_counts):
        return sharded_df

    layout_df = create_small_dataframe(
        docs.sparkSession,
        zip(count(), boundaries, extra_shard_counts, accumulate(extra_shard_counts)),
        "shard int, start double, n_extra int, shift int",
    )
    shard, n_extra = F.col("shard"), F.col("n_extra")
    shifted_df = sharded_df.join(F.broadcast(layout_df), "shard").withColumn(
        "shard", shard + F.col("shift")
    )
    is_hot_key = (n_extra > 0) & (_doc_sort_key() == F.col("start"))
    # Wrap the id in a struct so that null is treated like any other key.
    hot_key_df = (
        shifted_df.filter(is_hot_key).drop("copy").withColumn("key", F.struct("doc_id"))
    )
    indexed_df = with_row_index(hot_key_df, "copy", ["key"], [F.xxhash64("text")])
    salted_df = indexed_df.withColumn(
        "shard", shard - n_extra + F.col("copy") % n_extra
    )
    return (
        shifted_df.filter(~is_hot_key)
        .unionByName(salted_df.drop("key"))
        .select(*sharded_df.columns)
    )


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    settings: PackingSettings = PackingSettings(),
    *,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and split them into pieces of sequences.

    A piece covers ``length`` of the ``doc_tokens`` tokens of document ``doc_id`` from ``start``,
    and is placed at ``offset`` in sequence ``sequence_id``. It includes the CRC-32 of its token ids
    as little-endian 32-bit integers and, if ``with_ids`` is set, the ``ids`` themselves. Sequence
    ids are deterministic and increase with ``doc_id``, with gaps between shards. Texts are shuffled
    once.

    A null or empty text produces only the end token, and a long one spans many sequences. Rows with
    duplicate or null ids are all packed and distinguished by the zero-based ``copy`` index; null
    ids sort last. Each shard is packed in ``copy`` order, which keeps duplicates apart. A hot key
    is spread over many shards, at the cost of an extra shuffle of its texts.
    """
    sized_df = docs.select(
        F.col("doc_id").cast("bigint"),
        text_or_empty().alias("text"),
        (F.octet_length(text_or_empty()) + 1).alias("n_bytes"),
    )
    copy_window = Window.partitionBy("shard", "doc_id").orderBy("text")
    sort_cols = ["copy", F.asc_nulls_last("doc_id")]
    block_id = F.floor(
        prefix_sum("n_bytes", ["shard"], sort_cols) / settings.block_bytes
    )
    return (
        _with_shard(sized_df, settings.block_bytes)
        .repartition("shard")
        .withColumn("copy", F.coalesce("copy", F.row_number().over(copy_window) - 1))
        .withColumn("block", block_id)
        .sortWithinPartitions("shard", *sort_cols)
        .mapInArrow(
            partial(
                _pack_shards,
                vocabulary_path or get_default_vocabulary_path(),
                settings,
                with_ids,
            ),
            f"{_PIECES_SCHEMA}, ids array<int>" if with_ids else _PIECES_SCHEMA,
        )
    )


def assemble_sequences(
    pieces_df: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate each sequence's pieces into ``input_ids``, with ``n_tokens`` and piece ``lengths``.

    A sequence is padded to ``capacity``, unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    n_pad_tokens = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        capacity - F.col("n_tokens")
    )
    input_ids = F.concat(
        F.flatten("pieces.ids"), F.array_repeat(F.lit(pad_id), n_pad_tokens.cast("int"))
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.length").alias("lengths"),
        input_ids.alias("input_ids"),
    )
