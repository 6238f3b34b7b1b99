"""Test exact and near-duplicate detection against brute-force pairwise comparison."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random
from unittest.mock import Mock

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from grovecast.llm import exact_dedup, near_dedup, queries, sql
from grovecast.llm.components import connected_components
from grovecast.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from grovecast.llm.near_dedup import (
    NearDedupSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from grovecast.llm.prob_minhash import Shingles
from grovecast.sources.tables import create_small_dataframe
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    generate_prose,
    split_words,
)
from tests.support import assert_same_rows, plan_of, read_table_rows

TIES = [(20, "a b"), (21, "a  b"), (22, "a\t\nb"), (23, "ab"), (24, "a b"), (25, "A b")]


def _id_sort_key(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id or 0


def _shingles(text: str | None) -> Counter:
    words = [word.lower() for word in split_words(text)]
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def _similarity(x: Counter, y: Counter) -> float:
    count_pairs = Counter((x[shingle], y[shingle]) for shingle in x.keys() | y.keys())
    return sum(
        n_shared
        / sum(n * max(a / count_x, b / count_y) for (a, b), n in count_pairs.items())
        for (count_x, count_y), n_shared in count_pairs.items()
        if count_x and count_y
    )


def _expected_clusters(rows) -> list[tuple]:
    """Return each row's ID, cluster ID and cluster size using all-pairs similarity."""
    shingles = [_shingles(row[1]) for row in rows]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if labels[i] != labels[j] and not shingles[i].keys().isdisjoint(
            shingles[j].keys()
        ):
            if _similarity(shingles[i], shingles[j]) >= 0.8 - 1e-12:
                labels = [
                    labels[i] if label == labels[j] else label for label in labels
                ]
    members = defaultdict(list)
    for row, label in zip(rows, labels):
        members[label].append(row[0])
    return [
        (i, min(ids, key=_id_sort_key), len(ids))
        for ids in members.values()
        for i in ids
    ]


def _apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = Random(seed), split_words(text)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def test_exact_duplicates_match_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql.EXACT_DUPLICATES).fetchall()
    assert_same_rows(queries.exact_duplicates(spark, medium_dir).collect(), expected)


def test_exact_dedup_keeps_longest_text_then_lowest_id(spark):
    rows = [*EDGE_CASE_ROWS, *TIES, (26, LONG_TEXT + " "), (27, LONG_TEXT + "!")]
    rows += [(100 + n, "the same again") for n in range(300)]
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups["".join(split_words(text))].append((doc_id, text))
    expected, canonical_rows = [], []
    for group in groups.values():
        canonical_rows.append(
            min(group, key=lambda row: (-len(row[1] or ""), _id_sort_key(row[0])))
        )
        expected += [
            (row[0], canonical_rows[-1][0], len(group), row == canonical_rows[-1])
            for row in group
        ]

    docs = make_documents(spark, rows)
    actual = find_exact_duplicates(docs, bits_per_round=1).drop("text_sha256")
    assert_same_rows(actual.collect(), expected)
    deduplicated = drop_exact_duplicates(docs, compare_texts=False)
    assert deduplicated.dtypes == docs.dtypes
    assert_same_rows(deduplicated.select("doc_id", "text").collect(), canonical_rows)


@pytest.mark.parametrize(
    ("n_runs", "bits", "n_rounds"), [(1, 3, 1), (12, 1, 4), (64, 3, 2)]
)
def test_each_merge_round_adds_one_shuffle(spark, n_runs, bits, n_rounds):
    entries = spark.range(500).selectExpr(
        "unhex(sha2(string(id % 50), 256)) AS digest",
        "0 AS n_bytes",
        "0 AS checksum",
        "struct(id) AS keeper",
        "1 AS group_size",
    )
    merged = exact_dedup.merge_runs(entries, n_runs, bits).select(
        "keeper.id", "group_size"
    )
    assert plan_of(merged).count("Exchange") == 1 + n_rounds
    assert sorted(merged.collect()) == [(doc_id, 10) for doc_id in range(50)]


def test_digest_collision_raises_error(spark, monkeypatch):
    def make_colliding_key(_):
        return [F.lit(b"abc").alias(name) for name in ("digest", "n_bytes", "checksum")]

    monkeypatch.setattr(exact_dedup, "_key_of", make_colliding_key)
    with pytest.raises(RuntimeError, match="Different texts share the digest"):
        find_exact_duplicates(make_documents(spark, TIES))


@pytest.mark.parametrize("find", [find_exact_duplicates, find_near_duplicates])
def test_empty_input_returns_no_rows(no_docs, find):
    assert find(no_docs).collect() == []


def test_similarity_upper_bound_and_minhash_estimate():
    base = generate_prose(3)
    phrase = " one two three four five"
    texts = [
        base,
        _apply_random_edits(base, 2, 1),
        _apply_random_edits(base, 9, 2),
        base + phrase * 30,
    ]
    texts += [
        base + phrase * 8,
        phrase * 3,
        "",
        "Two words",
        "two  WORDS",
        generate_prose(4),
    ]
    shingles = Shingles.of(pa.array(texts), 5)
    bounds = shingles.upper_bounds()
    signatures = shingles.signatures(4096)
    for i, j in combinations(range(len(texts)), 2):
        expected = _similarity(_shingles(texts[i]), _shingles(texts[j]))
        assert shingles.similarity(i, j) == pytest.approx(expected)
        assert bounds[i, j] >= expected - 1e-5
        assert np.mean(signatures[i] == signatures[j]) == pytest.approx(
            expected, abs=0.03
        )
    assert (
        Shingles.of(pa.array(texts[3:4]), 5).signatures(4096) == signatures[3]
    ).all()


@pytest.mark.parametrize("block_nodes", [512, 4])
def test_clusters_match_all_pairs_reference(spark, block_nodes):
    hub = generate_prose(30)
    boilerplate = generate_prose(31)
    chain = [generate_prose(32)]
    for step in range(12):
        chain.append(_apply_random_edits(chain[-1], 2, step))
    # The hub's variants are near duplicates of the hub, but not of each other.
    texts = [*chain, *[_apply_random_edits(hub, 2, 100 + n) for n in range(30)], hub]
    texts += [f"{boilerplate} {generate_prose(200 + n, 8 + n)}" for n in range(25)]
    # Sharing eight of ten shingles puts a pair exactly at the similarity threshold.
    texts += ["a b c d e f g h i j k l m", "a b c d e f g h i j k l n", "WORD"]
    texts += [
        _apply_random_edits(LONG_TEXT, 300, 5),
        f"{LONG_TEXT[:200_000]} {generate_prose(2, 30_000)}",
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, start=100)]

    actual = find_near_duplicates(
        make_documents(spark, rows), NearDedupSettings(block_nodes=block_nodes)
    )
    assert_same_rows(actual.drop("kept").collect(), _expected_clusters(rows))


@pytest.fixture
def block_pairing(monkeypatch) -> Mock:
    spy = Mock(wraps=near_dedup._two_block_cells)
    monkeypatch.setattr(near_dedup, "_two_block_cells", spy)
    return spy


@pytest.mark.parametrize("fewest_own_words", [0, 20])
def test_boilerplate_only_overlap_skips_block_pairing(
    spark, block_pairing, fewest_own_words
):
    # A page with up to 29 extra words is a near duplicate of the boilerplate-only page, if present.
    rows = [
        (
            n,
            f"{generate_prose(31)} {generate_prose(200 + n, fewest_own_words + n // 2)}",
        )
        for n in range(120)
    ]
    actual = find_near_duplicates(
        make_documents(spark, rows), NearDedupSettings(block_nodes=4)
    )
    assert_same_rows(actual.drop("kept").collect(), _expected_clusters(rows))
    assert not block_pairing.called


def test_finds_isolated_near_duplicate_pairs_across_blocks(spark, block_pairing):
    # With a single one-row LSH band, nearly all pages hash to the same bucket.
    pages = [
        f"{generate_prose(31, 300)} {generate_prose(400 + n, 60)}" for n in range(30)
    ]
    rows = list(enumerate([*pages, *[f"{page} Appended." for page in pages]]))
    settings = NearDedupSettings(n_bands=1, band_rows=1, block_nodes=4)
    actual = find_near_duplicates(make_documents(spark, rows), settings)
    assert_same_rows(actual.drop("kept").collect(), [(n, n % 30, 2) for n in range(60)])
    assert block_pairing.called


def test_near_duplicates_match_reference_on_sample_data(spark, small_dir):
    expected = [
        (*row, row[0] == row[1])
        for row in _expected_clusters(read_table_rows(small_dir, "documents"))
    ]
    assert_same_rows(queries.near_duplicates(spark, small_dir).collect(), expected)


def test_keeps_one_full_row_per_cluster_when_hot_keys_are_salted(spark, as_if_huge):
    docs = make_documents(
        spark, [*EDGE_CASE_ROWS, *[(100 + n, generate_prose(8)) for n in range(40)]]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = [EDGE_CASE_ROWS[index] for index in (0, 3, 4, 5, 6, 8, 9, 10, 12, 13)]
    assert_same_rows([row[:4] for row in deduplicated.collect()], expected)


@pytest.mark.parametrize("links_per_task", [1_000, 20])
def test_connected_components_on_path_and_star_graphs(spark, links_per_task):
    path = Random(0).sample(range(16), 16)
    edges = [
        *zip(path, path[1:]),
        *[(199, leaf) for leaf in range(100, 160)],
        (7, 7),
        (300, 300),
    ]
    roots = connected_components(
        create_small_dataframe(spark, edges, "a int, b int"), links_per_task
    )
    expected = [(node, 0) for node in range(1, 16)] + [
        (n, 100) for n in [*range(101, 160), 199]
    ]
    assert sorted(roots.collect()) == expected
