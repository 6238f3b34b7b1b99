"""End-to-end tests that the packed sequences reflect every pipeline stage."""

from collections import Counter

import corpus_pipeline
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_low_quality_text,
    generate_prose,
)


def test_filters_deduplicates_mixes_and_packs_documents(spark, tmp_path):
    clean = [(100 + n, generate_prose(100 + n), "north", "a") for n in range(60)]
    low_quality = [
        (200 + n, generate_low_quality_text(200 + n), "north", "a") for n in range(16)
    ]
    exact_duplicates = [(300 + n, clean[n][1], "north", "a") for n in range(5)]
    near_duplicates = [
        (400 + n, f"{clean[n][1]} Appended.", "north", "a") for n in range(5, 10)
    ]
    rows = [*clean, *low_quality, *exact_duplicates, *near_duplicates, *EDGE_CASE_ROWS]
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    chunks = corpus_pipeline.run(spark, str(tmp_path)).collect()
    copy_counts = Counter(chunk.doc_id for chunk in chunks if chunk.start == 0)
    # The long document makes the mix so large that the small sources are upsampled 3x.
    assert all(copy_counts[row[0]] == 3 for row in clean)
    assert (copy_counts[7], copy_counts[8], copy_counts[None]) == (3, 6, 3)
    assert not any(
        copy_counts[row[0]]
        for row in [
            *low_quality,
            *exact_duplicates,
            *near_duplicates,
            *EDGE_CASE_ROWS[:3],
        ]
    )
    n_tokens = sum(chunk.doc_tokens for chunk in chunks if chunk.start == 0)
    assert sum(len(chunk.ids) for chunk in chunks) == n_tokens


def test_empty_input_returns_no_rows(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
