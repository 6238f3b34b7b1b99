"""Test token counting and sequence packing against the reference tokenizer libraries."""

import os
import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from grovecast.llm import queries, tokenizer
from grovecast.llm.batches import ROW_BYTES, balanced_slices
from grovecast.llm.packing import (
    PackingSettings,
    assemble_sequences,
    choose_split_points,
    pack_documents,
)
from grovecast.llm.token_counts import count_tokens
from tests.llm.made_up import EDGE_CASE_ROWS, make_documents, generate_prose
from tests.support import plan_of, read_table_rows

FRAGMENTS = [
    *" \n\t\r.'!1aÉΣ東😀́ \x1c",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
    "<s>",
    "▁",
]
SMALL_PACKING_SETTINGS = PackingSettings(capacity=100, block_bytes=1_000)


def _library(name: str = tokenizer.DEFAULT_VOCABULARY):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        return path, sentencepiece.SentencePieceProcessor(model_file=path).encode
    hf_tokenizer = tokenizers.Tokenizer.from_file(path)
    return path, lambda text: hf_tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode():
    return _library()[1]


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_splitting_and_caching_preserve_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokenizer, "CACHE_BYTES", 2_000)
    path, reference_encode = _library(name)
    caching_tokenizer = tokenizer.Tokenizer(path)
    assert caching_tokenizer.split(pa.array(["three short words"])).counts == [3]

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
    def assert_matches_reference(text):
        words = caching_tokenizer.split(pa.array([text]))
        assert caching_tokenizer.ids_by_word(words).take(
            words.codes
        ).flatten().to_pylist() == reference_encode(text)

    assert_matches_reference()


def test_batches_are_balanced_and_cover_all_texts():
    texts = pa.array(["x" * size for size in [744] * 10 + [0] * 39])
    batch_bytes = [
        sum(len(text) + ROW_BYTES for text in texts[batch_slice].to_pylist())
        for batch_slice in balanced_slices(texts, 5_000)
    ]
    assert len(batch_bytes) == 4 and max(batch_bytes) - min(batch_bytes) <= ROW_BYTES
    assert sum(batch_bytes) == 7_440 + len(texts) * ROW_BYTES
    assert list(balanced_slices(texts[:0])) == []


def test_count_tokens_handles_edge_case_rows(odd_docs, no_docs, encode):
    sizes = [
        (row[0], len((row[1] or "").encode()), len(encode(row[1] or "")))
        for row in EDGE_CASE_ROWS
    ]
    counts_df = count_tokens(odd_docs, limit=1)
    assert Counter(map(tuple, counts_df.collect())) == Counter(
        (*row, row[2] > 1) for row in sizes
    )
    assert (
        "Exchange" not in plan_of(counts_df)
        and plan_of(counts_df).count("EvalPython") == 1
    )
    assert count_tokens(no_docs).collect() == []


def test_token_count_and_packing_reports_on_sample_table(spark, small_dir, encode):
    ids_by_doc = {
        doc_id: encode(text)
        for doc_id, text, *_ in read_table_rows(small_dir, "documents")
    }
    counts = queries.token_counts(spark, small_dir).collect()
    expected = {
        doc_id: (len(ids), len(ids) > 2048) for doc_id, ids in ids_by_doc.items()
    }
    assert {row.doc_id: row[2:] for row in counts} == expected

    chunks = queries.packed_sequences(spark, small_dir).collect()
    for chunk in chunks:
        token_ids = [*ids_by_doc[chunk.doc_id], 2][
            chunk.start : chunk.start + chunk.length
        ]
        assert chunk.ids_crc32 == zlib.crc32(
            struct.pack(f"<{chunk.length}I", *token_ids)
        )
    n_tokens = sum(len(ids) + 1 for ids in ids_by_doc.values())
    assert sum(chunk.length for chunk in chunks) == n_tokens
    assert n_tokens > 0.96 * 4096 * len({chunk.sequence_id for chunk in chunks})
    assert sorted(
        chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)
    ) == sorted(chunks)


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=9)
)
def test_split_points_minimize_cost(steps):
    penalty_at = dict(
        zip(accumulate(gap for gap, _ in steps), (penalty for _, penalty in steps))
    )
    *interior, end = penalty_at

    def cost(split_points) -> float:
        if any(b - a > 10 for a, b in pairwise(split_points)):
            return float("inf")
        return sum(10 - (b - a) + penalty_at[b] for a, b in pairwise(split_points))

    candidates = [
        [0, *subset, end]
        for n in range(len(steps))
        for subset in combinations(interior, n)
    ]
    actual = choose_split_points(list(penalty_at), list(penalty_at.values()), 10)
    assert actual in candidates and cost(actual) == min(map(cost, candidates))


def _assert_round_trip(chunks, rows, encode) -> None:
    ids_by_doc = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        token_ids = ids_by_doc[chunk.doc_id, chunk["copy"], chunk.doc_tokens]
        assert (chunk.start, chunk.offset) == (
            len(token_ids),
            sequence_lengths[chunk.sequence_id],
        )
        token_ids += chunk.ids
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= SMALL_PACKING_SETTINGS.capacity
    assert all(key[2] == len(ids) for key, ids in ids_by_doc.items())
    expected = Counter((doc_id, *encode(text or ""), 2) for doc_id, text, *_ in rows)
    assert Counter((key[0], *ids) for key, ids in ids_by_doc.items()) == expected


def test_packing_round_trips_edge_case_rows_regardless_of_partitioning(
    odd_docs, no_docs, encode
):
    chunks = pack_documents(odd_docs, settings=SMALL_PACKING_SETTINGS).collect()
    _assert_round_trip(chunks, EDGE_CASE_ROWS, encode)

    repartitioned = pack_documents(
        odd_docs.repartition(5), settings=SMALL_PACKING_SETTINGS, with_ids=False
    ).collect()
    assert Counter(map(tuple, repartitioned)) == Counter(chunk[:-1] for chunk in chunks)
    assert pack_documents(no_docs).collect() == []


def test_skewed_doc_ids_are_distributed_across_shards(spark, encode):
    rows = [(n, generate_prose(n, 12)) for n in range(200)]
    rows += [(70, generate_prose(70, 12))] * 200 + [
        (None, generate_prose(n, 12)) for n in range(200)
    ]
    docs = make_documents(spark, rows)
    chunks = sorted(
        pack_documents(docs, settings=SMALL_PACKING_SETTINGS).collect(),
        key=lambda c: (c.sequence_id, c.offset),
    )
    _assert_round_trip(chunks, rows, encode)

    first_chunks = [chunk for chunk in chunks if chunk.start == 0]
    assert [chunk.doc_id for chunk in first_chunks] == sorted(
        [*range(200), *[70] * 200]
    ) + [None] * 200
    assert sorted(
        chunk["copy"] for chunk in first_chunks if chunk.doc_id is None
    ) == list(range(200))
    assert max(Counter(chunk.sequence_id >> 32 for chunk in first_chunks).values()) < 25

    repartitioned = pack_documents(
        docs.repartition(5), settings=SMALL_PACKING_SETTINGS, with_ids=False
    ).collect()
    assert Counter(map(tuple, repartitioned)) == Counter(chunk[:-1] for chunk in chunks)


def test_null_doc_id_is_packed_last(spark):
    chunks = pack_documents(
        make_documents(spark, [(None, "c"), (2, "b"), (-1, "a")])
    ).collect()
    assert [chunk.doc_id for chunk in sorted(chunks, key=lambda c: c.offset)] == [
        -1,
        2,
        None,
    ]


def test_documents_are_split_at_sentence_boundaries_and_sequences_are_padded(
    spark, encode
):
    docs = make_documents(
        spark, [(n, "The cat sat on the mat. " * (n + 1)) for n in range(12)]
    )
    sequences = assemble_sequences(
        pack_documents(docs, settings=PackingSettings(capacity=40)), 40
    ).collect()
    for row in sequences:
        assert row.input_ids[row.n_tokens - 1] in (*encode("."), 2)
        assert len(row.input_ids) == (
            row.n_tokens if row.n_tokens.bit_count() == 1 else 40
        )
        assert sum(row.lengths) == row.n_tokens and not any(
            row.input_ids[row.n_tokens :]
        )
    assert sum(row.n_tokens for row in sequences) == 7 * 78 + 12
