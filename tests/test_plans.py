"""Verify the physical plan properties that the jobs need to scale on a large cluster."""

import re
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from orderlake.operators.joins import join_on
from orderlake.plans import dashboard, delivery, quality, spend
from orderlake.plans.kpis import MONTHLY_PROCUREMENT, kpi_table
from orderlake.plans.narrow import narrow_silver
from orderlake.plans.silver import build_silver
from orderlake.plans.star import FACT, procurement_fact
from orderlake.queries.inputs import read_raw
from orderlake.sources.layout import layout_by_key
from tests.support import settings, collect_sorted_tuples


@pytest.fixture
def bronze(spark, data_root):
    return read_raw(spark, data_root / "sf0.001")


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_silver_and_fact_use_single_shuffle_with_map_side_deduplication(
    bronze, plan_of
):
    plan = plan_of(procurement_fact(build_silver(bronze)))
    nodes = re.findall(r"\+- (\w+)", plan)
    assert [node for node in nodes if node != "Project"] == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
        "FileScan",
    ]


def test_cleaning_codegen_stays_below_jit_method_size_limit(spark, bronze, plan_of):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for df in (
            build_silver(bronze),
            narrow_silver(bronze, ["order_id"]).filter(F.isnotnull("order_date")),
        ):
            assert "+- Project" not in plan_of(df)
            assert (
                max(
                    map(
                        int,
                        re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen")),
                    )
                )
                < 8000
            )


def test_reports_on_stored_tables_prune_columns_and_push_down_filters(
    bronze, lake, plan_of
):
    fact_df = lake.write(FACT, procurement_fact(build_silver(bronze)))
    trend_plan = plan_of(dashboard.procurement_trend(lake.read(FACT)), "formatted")
    assert (
        "ReadSchema: struct<order_date:timestamp_ntz,procurement_cost:decimal(38,4)>"
        in trend_plan
    )
    assert "PushedFilters: [IsNotNull(order_date)]" in plan_of(
        kpi_table(fact_df, MONTHLY_PROCUREMENT), "formatted"
    )


def test_upserted_table_reads_as_plain_scan_and_key_lookup_avoids_shuffle(
    spark, lake, plan_of
):
    draft = lake.draft()
    for amount in (1, 2):
        draft.upsert(
            "log",
            spark.range(100).withColumn("amount", F.lit(amount)),
            layout_by_key("id"),
        )
    assert not re.search("Join|Exchange", plan_of(draft.read("log")))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        filtered_df = draft.read("log", only=spark.range(2))
        nodes = re.findall(r"[+:]- (\w+)", plan_of(filtered_df))
    assert "Exchange" not in nodes
    assert [parent for parent, node in pairwise(nodes) if node == "FileScan"] == [
        "BroadcastHashJoin"
    ]
    assert collect_sorted_tuples(filtered_df) == [(0, 2), (1, 2)]


@pytest.mark.parametrize(
    "report",
    [
        spend.supplier_spend_concentration,
        quality.supplier_rolling_quality,
        delivery.lead_time_percentiles,
    ],
)
def test_window_functions_avoid_single_partition_shuffle(bronze, plan_of, report):
    plan = plan_of(report(narrow_silver(bronze, ["supplier_id", "transport_mode"])))
    assert "Window" in plan and "SinglePartition" not in plan


def test_aqe_splits_skewed_partition_in_self_join_with_aggregate(spark, plan_of):
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    skewed_df = spark.range(90_000, numPartitions=8).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id"))
    )
    with settings(spark, skew_join_conf):
        joined_df = join_on(
            skewed_df, skewed_df.groupBy("key").count(), ["key"], "left"
        )
        assert len(joined_df.collect()) == 90_000
    assert "skew=true" in plan_of(joined_df)
