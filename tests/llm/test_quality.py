"""Test quality signals against reference counts and predictions against ground-truth labels."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grovecast.llm import queries
from grovecast.llm.label_model import LabelModel
from grovecast.llm.quality_classifier import (
    QualityScorer,
    classify_quality,
    drop_low_quality,
    extract_hashed_features,
)
from grovecast.llm.quality_rules import (
    RULES,
    classify_by_rules,
    estimate_rule_accuracies,
)
from grovecast.llm.quality_signals import measure
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_low_quality_text,
    generate_prose,
    split_words,
)
from tests.support import assert_same_rows, plan_of, read_table_rows

TEXTS = st.lists(
    st.sampled_from([*"ab#|é😀 \r\x0b", " ", " ", "\n", "a b a b "]), max_size=40
)
CORPUS = [
    (100 + n, generate_low_quality_text(n) if n % 5 == 0 else generate_prose(n, 40 + n))
    for n in range(200)
]


def _base_signals(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def _accuracy(predictions: dict[int, bool], data_dir: str, true_label: int) -> float:
    labels = [
        row for row in read_table_rows(data_dir, "labels") if row[0] in predictions
    ]
    return np.mean(
        [predictions[row[0]] == true_label for row in labels if row[1] == true_label]
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXTS.map("".join), min_size=1, max_size=5))
def test_signals_and_features_are_independent_of_batching(texts):
    batch_signals = measure(pa.array(texts)).to_pylist()
    doc_indices, feature_indices, values = extract_hashed_features(pa.array(texts))
    for index, (text, signals) in enumerate(zip(texts, batch_signals)):
        assert tuple(signals.values())[:5] == _base_signals(text)
        assert [signals] == measure(pa.array([text])).to_pylist()
        single_doc_features = extract_hashed_features(pa.array([text]))[1:]
        assert np.array_equal(
            single_doc_features,
            (feature_indices[doc_indices == index], values[doc_indices == index]),
        )


def test_label_model_recovers_known_accuracies():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.99, 0.95, 0.8, 0.9, 0.6])
    accuracy_on_bad = np.array([0.5, 0.7, 0.9, 0.8, 0.6])
    is_good = rng.random((100_000, 1)) < 0.7
    is_correct = rng.random((100_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_good == is_correct, 1, -1) * (rng.random((100_000, 5)) < 0.8)
    model = LabelModel.from_patterns(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)


def test_single_failed_rule_does_not_reject_document(spark):
    truncated_doc = (99, generate_prose(99).replace("\n", " ") + " and")
    docs = make_documents(spark, [truncated_doc, *CORPUS])
    first, *others = sorted(
        classify_by_rules(docs).select("doc_id", "kept", "objections").collect()
    )
    assert first == (99, True, ["line_ends"])
    assert [row.kept for row in others] == [doc_id % 5 > 0 for doc_id, _ in CORPUS]
    accuracies = estimate_rule_accuracies(docs).collect()
    assert len(accuracies) == len(RULES) and all(
        row.accuracy_on_good > 0.9 for row in accuracies
    )


def test_rule_report_handles_edge_cases(spark, odd_docs, no_docs, tmp_path):
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.rule_verdicts(spark, str(tmp_path)).collect()
    assert_same_rows(
        [row[:6] for row in rows],
        [(r[0], *_base_signals(r[1])) for r in EDGE_CASE_ROWS],
    )
    for row in rows:
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.base_failed) and (
            row.n_words > 0 or row.quality == 0
        )
    assert classify_by_rules(no_docs).collect() == []


def test_predictions_match_unseen_labels(spark, medium_dir):
    rule_report = queries.rule_verdicts(spark, medium_dir).filter("NOT base_failed")
    for report in (rule_report, queries.quality_scores(spark, medium_dir)):
        predictions = dict(report.select("doc_id", "kept").collect())
        assert _accuracy(predictions, medium_dir, 1) > 0.99
        assert _accuracy(predictions, medium_dir, 0) > 0.95


def test_saved_scorer_classifies_unseen_and_edge_case_rows(spark, tmp_path):
    QualityScorer.fit(make_documents(spark, CORPUS), sample_size=150).save(
        spark, f"{tmp_path}/model"
    )
    scorer = QualityScorer.load(spark, f"{tmp_path}/model")
    docs = make_documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            *[(1000 + n, generate_low_quality_text(1000 + n)) for n in range(8)],
        ],
    )

    rows = classify_quality(docs, scorer).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 8
    assert all(row.score == 0 for row in rows if row.doc_id in (1, 2, 3))
    assert [
        row for row in rows if row.doc_id in (4, 5, 7, 8, None) and not row.kept
    ] == []
    assert not any(row.kept for row in rows if row.doc_id in range(1000, 1008))

    filtered = drop_low_quality(docs, scorer)
    assert filtered.dtypes == docs.dtypes and "Exchange" not in plan_of(filtered)
    assert_same_rows(
        filtered.select("doc_id").collect(), [row[:1] for row in rows if row.kept]
    )


@pytest.mark.parametrize("n_docs", [0, 30])
def test_keeps_all_documents_in_clean_corpus(spark, n_docs):
    docs = make_documents(spark, [(n, generate_prose(n)) for n in range(n_docs)])
    assert [row.kept for row in classify_quality(docs).collect()] == [True] * n_docs
