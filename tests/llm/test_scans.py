"""Tests for secret and licence scanning. All credentials and notices here are synthetic."""

import hashlib
import math
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from grovecast.llm import queries
from grovecast.llm.corpus import read_documents
from grovecast.llm.license_scan import LicenseModel, scan_licenses
from grovecast.llm.secret_scan import (
    CHARACTER_CLASSES,
    max_window_entropy,
    scan_secrets,
)
from tests.llm.made_up import LONG_TEXT, EDGE_CASE_ROWS, make_documents, generate_prose
from tests.support import assert_same_rows, plan_of, read_table_rows

SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
FRAGMENTS = [*"=: \"'\n😀é-", "token", "API_KEY=", "Passwd: ", "AKIA"]
FRAGMENTS += ["Q7ZP2M4X", "0a1b2c3d4e5f", "abc"]


def _expected_spans(text: str) -> list[tuple[str, int, int]]:
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def _assert_native_plan(df) -> None:
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan_of(df))


def test_secret_patterns_match_python_regex_search(spark, tmp_path):
    rng = Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=60)) for _ in range(400)]
    texts += [
        f"{LONG_TEXT} secret=abcdef",
        "token=token: abcdefg",
        "😀 token=abcdef " * 5_000,
    ]
    texts += ["AKIA" + "Q7ZP2M4X" * 2, "AKIA" + "Q" * 15]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, start=100)]
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    expected = []
    for doc_id, text, *_ in rows:
        spans = _expected_spans(text or "")
        span_strings = [":".join(map(str, span)) for span in spans]
        counts = [
            sum(span[0] == kind for span in spans) for kind, *_ in SECRET_PATTERNS
        ]
        digest = hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        expected.append((doc_id, *counts, digest, span_strings))
    report_df = queries.secrets(spark, str(tmp_path))
    actual = [
        (*row[:-1], re.findall(r"\b(?:assign|access|hex):[\d:]+", row.spans))
        for row in report_df.collect()
    ]
    assert_same_rows(actual, expected)
    _assert_native_plan(report_df)
    assert "Exchange" not in plan_of(report_df)


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda char_class: char_class.kind
)
def test_incremental_entropy_matches_brute_force(spark, characters):
    def entropy(window: str) -> float:
        return -sum(n / 20 * math.log2(n / 20) for n in Counter(window).values())

    rng = Random(2)
    texts = [
        "".join(rng.choices(characters.alphabet[: rng.randint(1, 66)], k=20 + n % 30))
        for n in range(100)
    ]
    docs = make_documents(spark, list(enumerate(texts)))
    peak_cols = [
        max_window_entropy(F.col("text"), characters, threshold)
        for threshold in (math.inf, 2.9)
    ]
    for text, peak, early_stop_peak in docs.select("text", *peak_cols).collect():
        entropies = [
            entropy(text[start : start + 20]) for start in range(len(text) - 19)
        ]
        assert peak == pytest.approx(max(entropies), abs=1e-9)
        assert early_stop_peak == pytest.approx(
            next((e for e in entropies if e >= 2.9), peak), abs=1e-9
        )


def test_detects_high_entropy_strings_unless_allowlisted(spark, no_docs):
    key = "q7Zp+2mXv9LbT4kWc8Rd1yHs"
    cases = {
        key: "entropy_base64",
        "z" * 500 + key + "z" * 500: "entropy_base64",
        "9F3A07C5E1B8D246A0F7": "entropy_hex",
        "Q7ZP2MXV9LBT4KWC8RD1": "entropy_base36",
        "3f2b8c1e-9d4a-4e7b-a6c0-5b1d9e8f7a23": None,
        "src/main/quickBrownFoxJumps_v2": None,
        "thequickbrownfoxjumpsover": None,
        "90817263540918273645": None,
        f"{key}EXAMPLE": None,
        "aB3aB3aB3aB3aB3aB3aB3aB3": None,
    }
    docs = make_documents(spark, [(n, f"😀 {value} ") for n, value in enumerate(cases)])
    spans_by_doc = dict(scan_secrets(docs).collect())
    for doc_id, (value, kind) in enumerate(cases.items()):
        assert spans_by_doc[doc_id] == (
            [(kind, 2, 2 + len(value))] if kind else []
        ), value
    assert dict(scan_secrets(docs, allow_list=()).collect())[8]
    assert scan_secrets(no_docs).collect() == []


@pytest.fixture(scope="module")
def license_model(spark, small_dir):
    return LicenseModel.fit(read_documents(spark, small_dir))


def test_classifies_notices_not_seen_in_training(spark, license_model):
    cases = {
        "The code of this project is released under the MIT licence, see the file.": "MIT",
        "Copyright 2031 Ada Quill. Licensed under the Apache License,\nVersion 2.0.": "Apache",
        "Our manual is published under the GNU General Public License, version 2.": "GPL",
        "The library is licensed under the GNU Lesser General Public License v3.": "LGPL",
        "Photographs are licensed under CC BY-SA 3.0 by their owners.": "CC-BY-SA",
        "Text licensed under CC BY-NC 2.5.": "CC-BY-NC",
        "Figures are released under CC BY 2.0.": "CC-BY",
        "// SPDX-License-Identifier: BSD-3-Clause\nint main() {}": "BSD",
        "(c) 2031 Quill Press. All rights reserved.": "proprietary",
        "Licensed under the Marmot Community License.": "unknown",
        "They studied at MIT and then lost their fishing license.": "unknown",
        "The Apache lived far from the general public.": "unknown",
    }
    rows = [
        (n, f"{generate_prose(n)}\n{notice}\n\n{generate_prose(n + 50)}")
        for n, notice in enumerate(cases)
    ]
    licenses_df = scan_licenses(make_documents(spark, rows), license_model)
    assert (
        dict(zip(cases, (row.license for row in sorted(licenses_df.collect()))))
        == cases
    )
    _assert_native_plan(licenses_df)
    _assert_native_plan(license_model.notices(make_documents(spark, rows)))


def test_license_scan_handles_edge_case_rows(spark, license_model):
    dual_licensed = (
        99,
        f"Released under the MIT License.\n{LONG_TEXT}\nLicensed under CC BY-NC 4.0.",
    )
    rows = scan_licenses(
        make_documents(spark, [*EDGE_CASE_ROWS, dual_licensed, dual_licensed]),
        license_model,
    ).collect()
    expected = [(row[0], [], 0) for row in EDGE_CASE_ROWS] + [
        (99, ["CC-BY-NC", "MIT"], 2)
    ] * 2
    assert_same_rows(
        [(row.doc_id, row.families, row.n_notices) for row in rows], expected
    )


def test_documents_with_duplicate_ids_are_classified_separately(
    spark, license_model, as_if_huge
):
    cases = {
        "Released under the MIT License.": "MIT",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
        generate_prose(3): "unknown",
    }
    rows = [(doc_id, text) for doc_id in (5, None) for text in cases] * 20
    licenses_df = scan_licenses(make_documents(spark, rows), license_model).select(
        "doc_id", "license"
    )
    assert_same_rows(
        licenses_df.collect(), [(doc_id, cases[text]) for doc_id, text in rows]
    )


def test_license_scan_on_sample_table_and_empty_input(spark, medium_dir, no_docs):
    family_by_phrase = {
        "MIT License": "MIT",
        "Apache License": "Apache",
        "GNU General": "GPL",
    }
    family_by_phrase |= {"CC BY-NC": "CC-BY-NC", "All rights reserved": "proprietary"}
    expected = [
        (
            doc_id,
            ",".join(
                sorted(
                    family
                    for phrase, family in family_by_phrase.items()
                    if phrase in text
                )
            ),
        )
        for doc_id, text, *_ in read_table_rows(medium_dir, "documents")
    ]
    licenses_df = queries.licenses(spark, medium_dir).select("doc_id", "families")
    assert_same_rows(licenses_df.collect(), expected)
    assert scan_licenses(no_docs).collect() == []
