"""Test source mixing against independently computed per-source targets."""

import math
import re
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from grovecast.llm import queries
from grovecast.llm.mixing import MixSettings, mix_sources, plan_mix
from tests.llm.made_up import EDGE_CASE_ROWS, make_documents, split_words
from tests.support import assert_same_rows, plan_of, read_table_rows


def _expected_targets(sizes: dict, weights: dict, budget: float) -> dict:
    capped = {}
    while True:
        uncapped_weights = {name: weights[name] for name in sizes if name not in capped}
        remaining = budget - sum(capped.values())
        targets = {
            name: remaining * weight / sum(uncapped_weights.values())
            for name, weight in uncapped_weights.items()
        }
        newly_capped = {
            name: 3 * sizes[name] for name in targets if targets[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def _assert_meets_targets(
    plan, rows, weights: dict | None = None, share: float = 1.0
) -> None:
    expected = [
        (doc_id, len(split_words(text)), source) for doc_id, text, _, source, *_ in rows
    ]
    assert_same_rows([(row.doc_id, row.size, row.source) for row in plan], expected)
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {name: sum(row.size for row in group) for name, group in by_source.items()}
    sorted_sources = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = weights or dict(zip(sorted_sources, cycle((5, 2, 1))))

    for name, target in _expected_targets(
        sizes, weights, share * sum(sizes.values())
    ).items():
        group, rate = by_source[name], round(target / (sizes[name] or 1), 9)
        assert abs(sum(row.taken for row in group) - target) <= max(
            row.size for row in group
        )
        for row in group:
            assert (row.source_size, row.target) == (sizes[name], pytest.approx(target))
            assert row.copies in (math.floor(rate), math.ceil(rate)) and row.copies <= 3
            assert row.taken == row.copies * row.size


def test_sample_mix_meets_targets_without_python_udfs(spark, medium_dir):
    plan = queries.source_mix(spark, medium_dir)
    _assert_meets_targets(plan.collect(), read_table_rows(medium_dir, "documents"))
    assert not re.search("Python|Pandas|Arrow", plan_of(plan))


def test_edge_case_mix_matches_plan_after_repartition(spark):
    hot_key_rows = [(100 + n, "one of many copies", None, "hot") for n in range(500)]
    rows = [*EDGE_CASE_ROWS, *hot_key_rows, (50, None, None, "wordless")]
    docs = make_documents(spark, rows)
    plan = plan_mix(docs).collect()
    _assert_meets_targets(plan, rows)

    mixed = mix_sources(docs.repartition(7))
    assert mixed.dtypes == docs.dtypes
    output_counts = Counter(
        (r.doc_id, r.source, len(split_words(r.text))) for r in mixed.collect()
    )
    assert output_counts == Counter(
        (r.doc_id, r.source, r.size) for r in plan for _ in range(r.copies)
    )


def test_custom_weights_and_downsampling_with_salted_sources(spark, as_if_huge):
    rows = [(n, "word " * (1 + n % 40), None, "abc"[n % 3]) for n in range(600)]
    plan = plan_mix(
        make_documents(spark, rows), MixSettings({"a": 3, "b": 1}, share=0.5)
    ).collect()
    _assert_meets_targets(plan, rows, {"a": 3, "b": 1, "c": 0}, share=0.5)


def test_empty_input_returns_no_rows(no_docs):
    assert plan_mix(no_docs).collect() == []
