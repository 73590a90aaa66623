"""Large inputs use different query plans. These tests force those plans on a small table and expect the same rows."""

import re
from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from orderlake.jobs.merge import merge_updates
from orderlake.jobs.silver import SILVER, load_silver
from orderlake.models import attribution, orders
from orderlake.operators import joins, parallel
from orderlake.queries import audits, predictions, silver
from orderlake.queries.inputs import (
    ORDERS,
    UPDATES,
    read_order_lines,
    raw_table_path,
    read_raw,
)
from orderlake.schemas import LINEAGE_COLUMNS
from tests.support import (
    assert_same_rows,
    write_raw_file,
    collect_dicts,
    make_order_line,
    run_duckdb_statement,
    settings,
    make_sheet_rows,
    collect_sorted_tuples,
)

NUM_ORDER_LINES = 3000


def generate_order_line(line_index: int) -> dict:
    """Generate one line of a three-line order. Dates skew to January, all ship by road, and some IDs and dates are null."""
    order_index = line_index // 3
    month = (1, 1, 1, 3, 8)[order_index % 5]
    return make_order_line(
        order_id=f"PO{order_index}" if order_index % 50 else None,
        order_date=f"2024-0{month}-05" if order_index % 97 else None,
        expected_delivery=f"2024-0{month}-10",
        actual_delivery=f"2024-0{month}-{6 + order_index % 11:02d}",
        supplier_id=f"S{line_index % 1200}" if line_index % 7 else None,
        product_id=f"P{line_index % 2}",
        warehouse_id=f"W{order_index % 4}",
        quantity_ordered=line_index,
    )


@pytest.fixture
def data_dir(tmp_path):
    rows = [generate_order_line(line_index) for line_index in range(NUM_ORDER_LINES)]
    write_raw_file(
        tmp_path / "raw data",
        ORDERS,
        rows + [{**row, "category": " HARDWARE"} for row in rows[::10]],
    )
    return tmp_path / "raw data"


@pytest.fixture
def as_if_large(spark, data_dir):
    """Return a patch that lowers ``TASK_BYTES`` so the orders need more tasks than cores, and at least 12."""
    input_bytes = sum(file.stat().st_size for file in data_dir.glob("*/*.parquet"))
    num_tasks = max(12, spark.sparkContext.defaultParallelism + 1)
    return mock.patch.object(
        parallel, "TASK_BYTES", input_bytes // num_tasks, create=True
    )


def get_max_partition_fraction(df) -> float:
    counts = [
        count
        for _, count in df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(counts) / sum(counts)


@contextmanager
def settled_by(module):
    original_settle, captured_dfs = module.settle, []
    with mock.patch.object(
        module,
        "settle",
        lambda df: captured_dfs.append(original_settle(df)) or captured_dfs[-1],
    ):
        yield captured_dfs


@pytest.mark.parametrize(
    "model", [predictions.late_delivery_risk, predictions.lead_time_prediction]
)
def test_model_distributes_orders_evenly_across_partitions(
    spark, data_dir, as_if_large, model
):
    with as_if_large, settled_by(orders) as captured_dfs:
        scored_rows = collect_dicts(model(spark, data_dir))
    assert (
        max(
            get_max_partition_fraction(df)
            for df in captured_dfs
            if "order_id" in df.columns
        )
        < 0.15
    )
    assert_same_rows(scored_rows, model(spark, data_dir), tolerance=1e-9)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_model_derives_shuffle_partition_count_from_input_size(
    spark, data_dir, as_if_large
):
    with as_if_large, mock.patch.object(
        orders, "settle", wraps=orders.settle
    ) as settle_spy:
        expected_partitions = parallel.estimate_task_count(read_raw(spark, data_dir))
        with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            predictions.lead_time_prediction(spark, data_dir)
    plans = "".join(
        get_executed_plan(call.args[0]) for call in settle_spy.call_args_list
    )
    assert set(
        re.findall(r"Exchange hashpartitioning\(order_id#\d+, (\d+)\)", plans)
    ) == {str(expected_partitions)}


def test_load_shuffles_by_key_once_and_merge_prefilters_existing_rows(
    spark, lake, data_dir, as_if_large
):
    update_rows = make_sheet_rows(
        1,
        "2025-01-01",
        *[
            make_order_line(order_id=f"PO{order_index}")
            for order_index in (1, 3, 4, 97, NUM_ORDER_LINES)
        ],
    )
    updates_path = write_raw_file(data_dir, UPDATES, update_rows)
    write_patch = mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    )
    with as_if_large:
        with write_patch as write_spy:
            load_silver(spark, raw_table_path(data_dir, ORDERS), lake.root)
        written_df = write_spy.call_args.args[0]._df
        assert (
            len(re.findall("Exchange (?!RoundRobin)", get_executed_plan(written_df)))
            == 1
        )
        assert get_max_partition_fraction(written_df) < 0.15
        with mock.patch.object(joins, "join_on", wraps=joins.join_on) as join_spy:
            merge_updates(spark, updates_path, lake.root)
    assert any("remarks" in call.args[0].columns for call in join_spy.call_args_list)
    assert_same_rows(
        lake.read(SILVER).drop(*LINEAGE_COLUMNS),
        run_duckdb_statement(data_dir, "merged_silver_rows"),
    )


@pytest.mark.parametrize(("words", "joined"), [(1, 5000), (joins.SIEVE_WORDS, 1000)])
def test_bloom_anti_join_prunes_join_input_and_is_exact_when_saturated(
    spark, monkeypatch, words, joined
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    df = spark.range(5000).selectExpr("nullif(id, 0) AS key")
    excluded_keys_df = spark.range(1000).selectExpr("int(nullif(id, 0)) AS key")
    with mock.patch.object(joins, "join_on", wraps=joins.join_on) as join_spy:
        assert collect_sorted_tuples(
            joins.bloom_anti_join(df, excluded_keys_df, ["key"])
        ) == [(key,) for key in range(1000, 5000)]
    assert join_spy.call_args.args[0].count() == joined


def test_duplicate_order_ids_are_counted_in_balanced_partitions(
    spark, data_dir, as_if_large
):
    with as_if_large:
        fact_df = read_order_lines(spark, data_dir, "order_id")
        duplicates_df = audits.repeated_order_ids(spark, data_dir)
    assert (
        max(
            get_max_partition_fraction(fact_df),
            get_max_partition_fraction(duplicates_df),
        )
        < 0.15
    )
    assert_same_rows(
        duplicates_df, run_duckdb_statement(data_dir, "repeated_order_ids")
    )


@pytest.mark.parametrize("query", [silver.clean_orders, silver.silver_orders_literal])
def test_deduplication_runs_in_small_partitions_after_shuffle(
    spark, data_dir, as_if_large, query
):
    with as_if_large:
        deduplicated_df = query(spark, data_dir).drop(*LINEAGE_COLUMNS)
    assert (
        "Aggregate" not in get_executed_plan(deduplicated_df).partition("Exchange")[2]
    )
    assert get_max_partition_fraction(deduplicated_df) < 0.15
    assert deduplicated_df.count() == NUM_ORDER_LINES
    assert_same_rows(deduplicated_df, query(spark, data_dir).drop(*LINEAGE_COLUMNS))


def test_high_cardinality_supplier_effects_are_not_broadcast(
    spark, data_dir, monkeypatch
):
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        effects = collect_dicts(predictions.delay_attribution(spark, data_dir))
    assert max(plan.count("BroadcastExchange") for plan in plans) == 2
    monkeypatch.setattr(attribution, "BROADCAST_LEVELS", NUM_ORDER_LINES)
    assert_same_rows(
        effects, predictions.delay_attribution(spark, data_dir), tolerance=1e-9
    )
