"""Test the string kernel against exact n-gram sets and the classifier on held-out texts."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from grovecast.llm import queries
from grovecast.llm.corpus import read_documents
from grovecast.llm.language_id import (
    LanguageModel,
    identify_languages,
    extract_ngram_features,
)
from tests.llm.made_up import EDGE_CASE_ROWS, SYLLABLES, make_documents, generate_prose
from tests.support import read_table_rows


def test_kernel_counts_shared_ngrams():
    texts = [
        generate_prose(1, 20),
        generate_prose(2, 30),
        generate_prose(3, 20, "east"),
        "Aa",
        "",
    ]
    padded = [f" {text.lower()} " for text in texts]
    ngrams = [
        {t[i : i + n] for n in range(1, 5) for i in range(len(t) - n + 1)}
        for t in padded
    ]
    expected = [
        [len(a & b) / math.sqrt(len(a) * len(b)) for b in ngrams] for a in ngrams
    ]

    features = extract_ngram_features(pa.array(texts), 4)
    model = LanguageModel(
        (), 4, np.packbits(features, axis=1), np.zeros((len(texts), 0))
    )
    assert model.kernel(features) == pytest.approx(np.array(expected), abs=0.02)


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    true_labels = {row[0]: row[2] for row in read_table_rows(medium_dir, "documents")}
    rows = sorted(queries.languages(spark, medium_dir).collect())
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == len(true_labels) and 0.2 < len(held_out) / len(rows) < 0.3
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) > 0.98
    )

    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    corrupted_lang = F.when(is_held_out, "spoilt").otherwise(F.col("lang"))
    docs = (
        read_documents(spark, medium_dir)
        .withColumn("lang", corrupted_lang)
        .drop("source")
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rerun_rows = sorted(queries.languages(spark, str(tmp_path)).collect())
    assert [row[:3] for row in rerun_rows] == [row[:3] for row in rows]


def test_language_identification_handles_edge_cases(spark, odd_docs, no_docs):
    labelled = [
        (100 + n, generate_prose(100 + n, 60, lang), lang)
        for n in range(30)
        for lang in SYLLABLES
    ]
    training_docs = make_documents(spark, [*labelled, *EDGE_CASE_ROWS])
    model = LanguageModel.fit(training_docs, n_landmarks=12, per_language=20)
    assert model.languages == tuple(sorted(SYLLABLES)) and len(model.landmarks) == 12

    rows = identify_languages(odd_docs, model).collect()
    actual = Counter(row[:2] for row in rows if row.doc_id not in (4, 6, -9))
    assert actual == Counter(
        [(1, "und"), (2, "und"), (3, "und"), (2**62, "und"), (5, "north"), (8, "north")]
        + [(8, "east"), (7, "south"), (7, "south"), (None, "north"), (None, "north")]
    )
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    assert identify_languages(no_docs, model).collect() == []
    with pytest.raises(ValueError, match="over 2 languages"):
        LanguageModel.fit(training_docs, n_landmarks=2)


def test_empty_training_set_predicts_undetermined(odd_docs, no_docs):
    rows = identify_languages(odd_docs, LanguageModel.fit(no_docs)).collect()
    assert {row[1:] for row in rows} == {("und", 0.0)}


@pytest.mark.parametrize("training", ["odd_docs", "no_docs"])
def test_save_and_load_preserves_predictions(
    spark, request, odd_docs, tmp_path, training
):
    model = LanguageModel.fit(request.getfixturevalue(training))
    path = f"{tmp_path}/model.json"
    model.save(spark, path)
    unlabelled = odd_docs.drop("lang")
    predictions = identify_languages(unlabelled, LanguageModel.load(spark, path))
    assert predictions.collect() == identify_languages(unlabelled, model).collect()
