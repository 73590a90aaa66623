import random
import re
from itertools import combinations

import pytest

from orderlake.llm import decontamination, queries
from orderlake.llm.decontamination import SEED_MASKS, find_overlaps, flag_contaminated
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_nulls_last,
    generate_text,
    add_conflicting_columns,
)
from tests.support import create_df, read_rows, collect_sorted_tuples


def create_benchmark_df(spark, rows):
    return add_conflicting_columns(create_df(spark, rows, "item_id long, text string"))


def has_overlap(doc_text: str, item_text: str) -> bool:
    doc_words, item_words = (
        re.findall(r"[^\W_]+", text.lower()) for text in (doc_text, item_text)
    )
    for offset in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= offset + i < len(doc_words) and doc_words[offset + i] == word
            for i, word in enumerate(item_words)
        ]
        if any(sum(matches[start : start + 17]) >= 13 for start in range(len(matches))):
            return True
    return False


def test_seed_masks_cover_any_four_substitutions_in_seventeen_words():
    for replaced_positions in combinations(range(17), 4):
        match_bits = "".join("0" if i in replaced_positions else "1" for i in range(17))
        assert any(re.search(mask.replace("0", "."), match_bits) for mask in SEED_MASKS)


@pytest.mark.parametrize(
    "broadcast_limit",
    [decontamination.MAX_BROADCAST_SEEDS, 0],
    ids=["broadcast", "shuffle"],
)
def test_overlaps_match_brute_force(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_SEEDS", broadcast_limit)
    rng = random.Random(0)
    items = [
        (item_id, generate_text(item_id, 17 + 4 * item_id)) for item_id in range(4)
    ]
    rows = []
    for doc_id in range(100, 220):
        words = items[doc_id % 4][1].upper().split()[rng.randrange(4) :]
        passage = ", ".join("other" if rng.random() < 0.25 else word for word in words)
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, doc_id % 3 * 9)} {passage} {generate_text(doc_id + 500, doc_id % 2 * 9)}",
            )
        )
    expected = [
        (doc_id, item_id)
        for doc_id, text in rows
        for item_id, item_text in items
        if has_overlap(text, item_text)
    ]
    assert 20 < len(expected) < 100
    overlaps_df = find_overlaps(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    )
    assert collect_sorted_tuples(overlaps_df, "row_key.doc_id", "item_id") == expected


def test_handles_edge_case_documents_and_benchmark_items(spark):
    suffix = LONG_TEXT[-200:]
    items = [
        (1, None),
        (2, ""),
        (3, "one"),
        (4, suffix),
        (4, suffix),
        (None, generate_text(103)),
        (6, generate_text(101, 6)),
    ]
    expected_by_text = {
        LONG_TEXT: (True, 1, 4),
        generate_text(103): (True, 1, None),
        generate_text(101): (True, 1, 6),
    }
    flags_df = flag_contaminated(
        create_documents_df(spark, EDGE_CASE_ROWS), create_benchmark_df(spark, items)
    ).drop("row_key")
    assert collect_sorted_tuples(flags_df) == sort_nulls_last(
        (doc_id, *expected_by_text.get(text, (False, 0, None)))
        for doc_id, text in EDGE_CASE_ROWS
    )


def test_handles_empty_documents_or_benchmark(spark):
    rows = [(1, generate_text(1))]
    assert collect_sorted_tuples(
        flag_contaminated(
            create_documents_df(spark, rows), create_benchmark_df(spark, [])
        ),
        "contaminated",
    ) == [(False,)]
    assert (
        collect_sorted_tuples(
            flag_contaminated(
                create_documents_df(spark, []), create_benchmark_df(spark, rows)
            )
        )
        == []
    )


def test_flags_all_verbatim_matches_in_sample_and_few_other_documents(
    spark, sample_dir
):
    items = [
        " ".join(row["text"].split()) for row in read_rows(sample_dir, "benchmark")
    ]
    texts = {
        row["doc_id"]: " ".join(row["text"].split())
        for row in read_rows(sample_dir, "documents")
    }
    verbatim_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = {
        doc_id
        for (doc_id,) in collect_sorted_tuples(
            queries.benchmark_leaks(spark, sample_dir).filter("contaminated"), "doc_id"
        )
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.5 * len(verbatim_ids)
    )
