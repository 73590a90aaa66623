import random
from fractions import Fraction
from itertools import combinations

import pytest

from orderlake.llm import queries
from orderlake.llm.jaccard import jaccard_components
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_nulls_last,
    generate_text,
)
from tests.support import read_rows, collect_sorted_tuples

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def extract_shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def compute_components_brute_force(
    rows: list[tuple], width: int, threshold: float
) -> list[tuple]:
    doc_ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [extract_shingles(text, width) for _, text in rows]
    components, link_counts, exact_threshold = (
        list(range(len(rows))),
        [0] * len(rows),
        Fraction(str(threshold)),
    )
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            intersection_size := len(left & right)
        ) and intersection_size >= exact_threshold * (
            len(left) + len(right) - intersection_size
        ):
            link_counts[i] += 1
            link_counts[j] += 1
            components = [
                components[i] if component == components[j] else component
                for component in components
            ]
    min_id_by_component = dict(reversed(sort_nulls_last(zip(components, doc_ids))))
    return sort_nulls_last(
        zip(
            doc_ids,
            map(len, shingle_sets),
            map(min_id_by_component.get, components),
            link_counts,
        )
    )


@pytest.mark.parametrize(
    ("width", "threshold", "fragments"), [(3, 0.9, 4), (5, 0.8, 7)]
)
def test_components_and_links_match_brute_force(spark, width, threshold, fragments):
    rng = random.Random(width)
    base_words = generate_text(1, 120).split()
    chain_words = generate_text(2, 200).split()
    near_duplicates = [
        [rng.choice("xyz") if rng.random() < 0.015 else word for word in base_words]
        for _ in range(90)
    ]
    sliding_windows = [chain_words[start : start + 100] for start in range(0, 100, 4)]
    at_threshold = [
        generate_text(3, 200).split()[: size + width - 1]
        for size in (100, round(100 * threshold))
    ]
    below_threshold = [
        generate_text(4, 200).split()[: size + width - 1]
        for size in (100, round(100 * threshold) - 1)
    ]
    shared_prefix_texts = [
        [*base_words[:70], *generate_text(seed, seed - 9).split()]
        for seed in range(10, 40)
    ]
    short_texts = [["a"], ["A"], ["a", "a"], ["a"] * 5, ["a"] * 9, ["É"], ["é"]]
    texts = [
        *near_duplicates,
        *sliding_windows,
        *at_threshold,
        *below_threshold,
        *shared_prefix_texts,
        *short_texts,
    ]
    rng.shuffle(texts)
    rows = [
        *EDGE_CASE_ROWS,
        (2, LONG_TEXT[5000:]),
        (99, generate_text(101)),
        *enumerate(map(" ".join, texts), 100),
    ]
    components_df = jaccard_components(
        create_documents_df(spark, rows), width, threshold, fragments, block_sets=16
    )
    assert collect_sorted_tuples(
        components_df, *COLUMNS
    ) == compute_components_brute_force(rows, width, threshold)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_tuples(jaccard_components(create_documents_df(spark, []))) == []
    )


def test_sample_components_match_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    assert collect_sorted_tuples(
        queries.jaccard_groups(spark, sample_dir)
    ) == compute_components_brute_force(rows, 3, 0.9)
