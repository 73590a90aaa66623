"""Tests for PII detection. All names, numbers, addresses and keys are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from orderlake.llm import queries
from orderlake.llm.pii import detect_pii, fit_span_model
from orderlake.llm.weak_supervision import estimate_reliabilities
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_nulls_last,
    write_tables,
)
from tests.support import read_rows, collect_sorted_tuples


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_validated_spans(text: str) -> list[str]:
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [span for *_, span in sorted(matches)]


def assert_validated_spans_detected(spark, folder, rows):
    def summarize_spans(spans: list[str]) -> tuple:
        counts = [
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_RULES
        ]
        return *counts, hashlib.sha256(",".join(spans).encode()).hexdigest(), spans

    expected = sort_nulls_last(
        (doc_id, *summarize_spans(find_validated_spans(text or "")))
        for doc_id, text in rows
    )
    actual = collect_sorted_tuples(queries.personal_data(spark, folder))
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert all(
        set(expected_row[-1]) <= set(actual_row[-1].split(","))
        for actual_row, expected_row in zip(actual, expected)
    )
    return actual


def test_validated_spans_match_reference_rules_on_edge_case_and_adversarial_texts(
    spark, tmp_path
):
    rng = random.Random(0)
    numbers = [
        "1.2",
        "0",
        "256",
        "0255.",
        "1.2.3.4",
        "+12 345",
        "678",
        "4111 1111 1111 1111",
    ]
    fragments = [*"@.+- ()_\n", "👍", "a", "b.c", "a@b.c", *numbers]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(400)]
    texts += [
        "1 " * 50_000,
        "a@" + "b." * 50_000,
        "a@b.c 1.2.3.4, " * 3000,
        f"{LONG_TEXT} 1.2.3.4@a.b",
    ]
    rows = EDGE_CASE_ROWS + list(enumerate(texts, 100))
    assert_validated_spans_detected(
        spark, write_tables(tmp_path, documents=create_documents_df(spark, rows)), rows
    )


def test_detects_validated_spans_in_sample_and_none_in_plain_prose(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    for doc_id, *_, spans in assert_validated_spans_detected(
        spark, sample_dir, texts.items()
    ):
        assert not spans or re.search("[0-9]", texts[doc_id])
        assert "secret" in spans or not re.search(
            'token = "[0-9a-f]{40}"', texts[doc_id]
        )


def test_classifier_detects_pii_that_patterns_alone_cannot_validate(spark):
    cases = {
        "Dear Jane Doe, welcome.": [("name", "Jane Doe")],
        "A letter from Dr. Zed Quill came.": [("name", "Zed Quill")],
        "It is under the General Public License.": [],
        "We sailed past Green Island today.": [],
        "Lives at 12 Elm Street, born 1980-02-03.": [
            ("address", "12 Elm Street"),
            ("birth_date", "1980-02-03"),
        ],
        "Published 2020-02-03.": [],
        "SSN 123-45-6789, call (212) 555-0100": [
            ("national_id", "123-45-6789"),
            ("local_phone", "(212) 555-0100"),
        ],
        "GB82 WEST 1234 5698 7654 32, not GB83 WEST 1234 5698 7654 32": [
            ("iban", "GB82 WEST 1234 5698 7654 32")
        ],
        "api_key = '0a1b2c3d4e5f6a7b8c9d0e1f'": [
            ("secret", "0a1b2c3d4e5f6a7b8c9d0e1f")
        ],
        "see commit 9f8e7d6c5b4a3f2e1d0c9b8a and order 4111111111111112": [],
    }
    documents_df = create_documents_df(spark, enumerate(cases))
    actual = sorted(detect_pii(documents_df, fit_span_model(documents_df)).collect())
    assert [[(span.kind, span.value) for span in row.spans] for row in actual] == list(
        cases.values()
    )


def test_estimates_reliabilities_from_votes_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.55])
    true_labels = np.where(rng.random((20_000, 1)) < 0.25, 1, -1)
    votes = np.where(
        rng.random((20_000, 4)) < accuracies, true_labels, -true_labels
    ) * (rng.random((20_000, 4)) < 0.7)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_reliabilities(
        patterns, counts, np.full(4, 0.8), 0.25
    ) == pytest.approx(accuracies, abs=0.02)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        collect_sorted_tuples(
            queries.personal_data(
                spark, write_tables(tmp_path, documents=create_documents_df(spark, []))
            )
        )
        == []
    )
