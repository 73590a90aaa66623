import pytest

import corpus_pipeline
from orderlake.llm import queries
from orderlake.llm.corpus import Corpus
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_nulls_last,
    generate_text,
)
from tests.support import read_rows, collect_sorted_tuples

STAGES = dict(corpus_pipeline.STAGES)


def test_each_filter_removes_only_targeted_rows_and_preserves_columns(
    spark, sample_dir
):
    benchmark_text = read_rows(sample_dir, "benchmark")[0]["text"]
    dropped_rows_by_stage = {
        "toxicity": [
            (7, f"{generate_text(1)} stupid worthless idiot, pathetic loser trash")
        ],
        "near_duplicates": [
            (20, generate_text(103) + " more"),
            (7, generate_text(102)),
        ],
        "decontamination": [
            (None, f"{generate_text(2)} {benchmark_text} {generate_text(3)}")
        ],
    }
    rows = EDGE_CASE_ROWS + [
        dropped_rows[0] for dropped_rows in dropped_rows_by_stage.values()
    ]
    for name, dropped_rows in dropped_rows_by_stage.items():
        documents_df = create_documents_df(spark, rows)
        filtered_df = STAGES[name](spark, documents_df, sample_dir)
        for row in dropped_rows:
            rows.remove(row)
        assert filtered_df.dtypes == documents_df.dtypes
        assert collect_sorted_tuples(
            filtered_df, "doc_id", "text", "row_key"
        ) == sort_nulls_last((*row, "clash") for row in rows)


@pytest.mark.filterwarnings("ignore:The mixture misses")
def test_mixing_and_tokenization_handle_edge_case_rows(spark, sample_dir):
    documents_df = create_documents_df(spark, EDGE_CASE_ROWS)
    mixed_df = STAGES["mixing"](spark, documents_df, sample_dir)
    assert mixed_df.dtypes == documents_df.dtypes and set(
        collect_sorted_tuples(mixed_df, "doc_id", "text")
    ) <= set(EDGE_CASE_ROWS)
    assert collect_sorted_tuples(
        STAGES["token_ids"](spark, documents_df, sample_dir), "doc_id"
    ) == sort_nulls_last(row[:1] for row in EDGE_CASE_ROWS)


@pytest.mark.parametrize("name", STAGES)
def test_empty_input_returns_no_rows(spark, data_root, name):
    assert (
        STAGES[name](
            spark, create_documents_df(spark, []), data_root / "sf0.001"
        ).collect()
        == []
    )


def test_pipeline_stores_deduplicated_decontaminated_documents_contiguously(
    spark, sample_dir
):
    stored_rows = collect_sorted_tuples(corpus_pipeline.run(spark, sample_dir))
    assert [row[1] for row in stored_rows] == [
        0,
        *[start + length for _, start, length, _ in stored_rows[:-1]],
    ]
    texts = dict(
        collect_sorted_tuples(
            Corpus(spark, sample_dir).table("documents"), "doc_id", "text"
        )
    )
    retained_texts = [texts[row[0]] for row in stored_rows]
    assert (
        0.3 * len(texts)
        < len(retained_texts)
        == len(set(retained_texts))
        < 0.8 * len(texts)
    )
    assert not any(
        item["text"] in text
        for item in read_rows(sample_dir, "benchmark")
        for text in retained_texts
    )


@pytest.mark.parametrize(
    "name", ["line_quality", "benchmark_leaks", "url_verdicts", "personal_data"]
)
def test_query_plan_has_no_python_udfs_or_cartesian_joins(spark, data_root, name):
    plan = (
        getattr(queries, name)(spark, data_root / "sf0.001")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(
        node in plan
        for node in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    )
