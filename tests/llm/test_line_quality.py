import random
from collections import Counter

from orderlake.llm import queries, statements
from orderlake.llm.line_quality import clean_lines
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_nulls_last,
    generate_text,
)
from tests.support import (
    assert_same_rows,
    collect_dicts,
    read_rows,
    collect_sorted_tuples,
)

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(text: str) -> tuple:
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    counts = len(words), len(b"".join(words).decode()), sum(map(text.count, "#*$%&|<>"))
    return (
        *counts,
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    )


def test_metrics_match_brute_force_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "a ", "a\n", "#\r\n", "\n"], k=length))
        for length in range(80)
    ]
    texts += [
        f"{generate_text(1, 9)} {generate_text(2, filler_length)} {generate_text(1, 9)}"
        for filler_length in (41, 42)
    ] + [f"{LONG_TEXT}\n{LONG_TEXT}"]
    rows = EDGE_CASE_ROWS + list(enumerate(texts, 100))
    expected = sort_nulls_last(
        (doc_id, *compute_expected_metrics(text or "")) for doc_id, text in rows
    )
    assert (
        collect_sorted_tuples(
            clean_lines(create_documents_df(spark, rows)), *METRIC_COLUMNS
        )
        == expected
    )


def test_removes_invalid_lines_and_rejects_documents_above_max_lost_share(spark):
    valid_lines = [
        generate_text(1, 100),
        '"Is that so?" ',
        generate_text(2, 45).removesuffix("."),
    ]
    invalid_lines = [
        "Home | News | Shop",
        "Read more...",
        "© 2024 A Firm.",
        "no full stop",
        "BUY!!! NOW!!!",
    ]
    rows = [
        (
            1,
            "\n".join(
                [invalid_lines[0], *valid_lines, "", valid_lines[1], *invalid_lines[1:]]
            ),
        ),
        (2, "\n".join([generate_text(3, 20), *invalid_lines])),
    ]
    columns = (
        "kept",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "clean_text",
        "base_failed",
    )
    assert collect_sorted_tuples(
        clean_lines(create_documents_df(spark, rows), max_lost_share=0.3), *columns
    ) == [
        (False, 2, 1, 2, generate_text(3, 20), False),
        (True, 2, 1, 2, "\n".join(valid_lines), False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_tuples(clean_lines(create_documents_df(spark, []))) == []


def test_sample_matches_reference_sql_and_quality_labels(spark, sample_dir, sample_sql):
    rows = collect_dicts(queries.line_quality(spark, sample_dir))
    assert_same_rows(
        [{name: row[name] for name in METRIC_COLUMNS} for row in rows],
        sample_sql(statements.WORD_STATS_SQL),
    )
    quality_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")
    }
    confusion_matrix = Counter(
        (quality_labels.get(row["doc_id"]), row["kept"])
        for row in rows
        if not row["base_failed"]
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )
