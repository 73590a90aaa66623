from decimal import Decimal

import pytest

from orderlake.cli import build_parser, main
from orderlake.jobs import gold, reports
from orderlake.jobs.silver import SILVER, SilverLoadResult, load_silver
from orderlake.operators.gates import QualityGateError
from orderlake.operators.lineage import Run
from orderlake.operators.parallel import run_concurrently
from orderlake.plans.narrow import narrow_silver
from orderlake.plans.silver import build_silver
from orderlake.plans.star import FACT
from orderlake.queries import dashboard as dashboard_queries
from orderlake.queries import gold as gold_queries
from orderlake.queries.catalog import QUERIES
from orderlake.queries.inputs import ALIASES, ORDERS, UPDATES
from orderlake.queries.silver import stamp_lineage
from orderlake.rules import LEGACY_RULES, STANDARD_RULES, Rulebook
from orderlake.schemas import LINEAGE_COLUMNS, RULE_COLUMNS
from tests.messy import generate_messy_tables
from tests.support import (
    assert_same_rows,
    write_raw_file,
    collect_dicts,
    create_df,
    make_order_line,
    read_rows,
    make_sheet_rows,
    stop_before_publishing,
    collect_sorted_tuples,
)

_EXAMPLE_COLUMNS = (
    "order_id supplier_id warehouse_id transport_mode order_date expected_delivery actual_delivery "
    "quantity_ordered quantity_received unit_cost shipping_cost defect_count inspection_status"
).split()

# Six synthetic order lines with hand-calculated results. The second duplicates the first after standardization.
WORKED_EXAMPLE = [
    make_order_line(**dict(zip(_EXAMPLE_COLUMNS, values)))
    for values in [
        (
            "PO1",
            "S1",
            "W1",
            "truck",
            "2024-01-05",
            "2024-01-10",
            "2024-01-09",
            100,
            100,
            10,
            50,
            0,
            "passed",
        ),
        (
            "PO1",
            "S1",
            "W1",
            "BY ROAD",
            "2024-01-05",
            "2024-01-10",
            "2024-01-09",
            100,
            100,
            10,
            50,
            0,
            "PASSED",
        ),
        (
            "PO2",
            "S1",
            "W1",
            "air",
            "2024-01-20",
            "2024-01-25",
            "2024-01-28",
            50,
            60,
            20,
            None,
            3,
            "passed",
        ),
        (
            "PO3",
            "S2",
            "W2",
            "sea",
            "not a date",
            "2024-02-10",
            None,
            40,
            0,
            0,
            -5,
            2,
            "REJECTED",
        ),
        (
            "PO3",
            "S2",
            "W2",
            None,
            "2024-02-01",
            "2024-02-10",
            None,
            10,
            None,
            5,
            20,
            0,
            "rejected",
        ),
        (
            "PO4",
            "S1",
            "W1",
            "rail",
            "2024-02-15",
            "2024-02-20",
            "2024-02-14",
            10,
            10,
            7.5,
            5,
            1,
            None,
        ),
    ]
]


@pytest.fixture
def bronze(tmp_path):
    return write_raw_file(tmp_path / "good", ORDERS, WORKED_EXAMPLE)


def test_silver_matches_worked_example(spark, bronze, lake):
    assert load_silver(spark, bronze, lake.root, run=Run("run-1")) == SilverLoadResult(
        "run-1", 6, 1, 5
    )
    measures = (
        "delivery_delay_days",
        "lead_time_days",
        "procurement_cost",
        "total_cost",
        "has_quality_issue",
    )
    assert {
        row["transport_mode"]: (
            *[row[name] for name in measures],
            {rule for rule in RULE_COLUMNS if row[rule]},
        )
        for row in collect_dicts(lake.read(SILVER))
    } == {
        "Road": (-1, 4, 1000, 1050, False, set()),
        "Air": (3, 8, 1200, 1200, True, {"quantity_issue", "is_delayed"}),
        "Sea": (
            None,
            None,
            0,
            -5,
            True,
            {"invalid_unit_cost", "invalid_shipping_cost", "inspection_failed"},
        ),
        None: (None, None, None, None, True, {"inspection_failed", "defect_mismatch"}),
        "Rail": (-6, -1, 75, 80, True, {"date_issue"}),
    }


def test_gold_matches_worked_example(spark, bronze, lake):
    gold.refresh_lake(spark, bronze, lake.root).raise_if_blocked()
    assert collect_sorted_tuples(lake.read("agg_supplier_performance")) == [
        (
            "S1",
            3,
            160,
            170,
            2275,
            55,
            2330,
            4,
            pytest.approx(0.05),
            -4 / 3,
            11 / 3,
            2,
            1.0625,
            2 / 3,
        ),
        ("S2", 1, 50, 0, 0, 15, -5, 2, 0, 0, 0, 2, 0, 2),
    ]
    assert collect_sorted_tuples(
        lake.read("agg_warehouse_performance"),
        "warehouse_id",
        "avg_delivery_delay_days",
    )[1] == ("W2", None)
    monthly_totals = collect_sorted_tuples(
        lake.read("agg_monthly_procurement"),
        "order_month",
        "total_orders",
        "total_cost",
    )
    assert monthly_totals == [("2024-01", 2, 2250), ("2024-02", 2, 80)]
    assert collect_sorted_tuples(
        lake.read("agg_transport_performance"), "transport_mode", "total_cost"
    )[4:] == [(None, 0)]
    assert lake.read("dim_date").count() == 47


def test_all_rows_in_a_run_share_lineage_metadata(spark, bronze, tmp_path):
    lineage_rows = collect_sorted_tuples(
        stamp_lineage(spark, tmp_path / "good"), *LINEAGE_COLUMNS
    )
    assert lineage_rows == lineage_rows[:1] * 5 and None not in lineage_rows[0]


def test_extra_columns_are_preserved_and_used_in_deduplication(spark):
    df = create_df(spark, [make_order_line(), make_order_line()]).selectExpr(
        "*", "cast(monotonically_increasing_id() AS string) AS `p.o.`"
    )
    assert build_silver(df).select("`p.o.`").count() == 2


@pytest.mark.parametrize(
    "rules",
    [
        LEGACY_RULES,
        Rulebook(
            spellings={"transport_mode": {"Truck": "SEA", "Lorry": "Sea"}},
            defaults={"carrier": "UNKNOWN", "buyer_name": "Иван Петров"},
        ),
    ],
    ids=["legacy", "own"],
)
def test_narrow_silver_matches_full_silver_across_rulebooks(spark, rules):
    modes = ("truck", "lorry", "sea")
    rows = [
        make_order_line(transport_mode=mode, carrier=carrier)
        for mode in modes
        for carrier in (None, "unknown")
    ]
    rows += [
        make_order_line(buyer_name=name) for name in (None, "ИВАН ПЕТРОВ", "nan")
    ] + generate_messy_tables(seed=2)[ORDERS]
    narrow_df = narrow_silver(create_df(spark, rows), ["order_id"], rules).drop(
        "copies"
    )
    assert_same_rows(
        narrow_df, build_silver(create_df(spark, rows), rules).select(narrow_df.columns)
    )


def test_missing_bronze_columns_fail_load_and_preserve_existing_silver(
    spark, bronze, lake, tmp_path
):
    load_silver(spark, bronze, lake.root)
    spark.read.parquet(bronze).drop("carrier", "remarks").write.parquet(
        str(tmp_path / "short")
    )
    with pytest.raises(QualityGateError, match="carrier, remarks"):
        load_silver(spark, str(tmp_path / "short"), lake.root)
    assert lake.read(SILVER).count() == 5


def test_load_silver_normalizes_bronze_column_names(spark, bronze, lake, tmp_path):
    spark.read.parquet(bronze).withColumnRenamed("order_id", " Order ID").write.parquet(
        str(tmp_path / "typed")
    )
    assert load_silver(spark, str(tmp_path / "typed"), lake.root).rows_written == 5
    assert lake.read(SILVER).filter("order_id IS NOT NULL").count() > 0


def test_gold_jobs_report_all_missing_columns(spark, lake):
    silver_df = lake.write(
        SILVER,
        build_silver(create_df(spark, WORKED_EXAMPLE)).drop("unit_cost", "priority"),
    )
    with pytest.raises(QualityGateError, match="unit_cost, priority"):
        gold.publish_fact(spark, lake.root)
    lake.write(FACT, silver_df)
    with pytest.raises(
        QualityGateError, match="date_id, unit_cost, defect_rate, priority"
    ):
        gold.publish_aggregations(spark, lake.root)


def test_failed_quality_gates_preserve_existing_gold(spark, bronze, lake, tmp_path):
    gold.refresh_lake(spark, bronze, lake.root)
    invalid_rows = [
        make_order_line(),
        make_order_line(supplier_country="INDIA", product_id=None, warehouse_id=None),
    ]
    load_silver(
        spark, write_raw_file(tmp_path / "bad", ORDERS, invalid_rows), lake.root
    )
    catalog_before = lake.catalog()

    jobs = (gold.publish_dimensions, gold.publish_fact, gold.refresh_gold)
    dimensions_result, fact_result, refresh_result = (
        job(spark, lake.root) for job in jobs
    )
    assert dimensions_result.failures == ("dim_supplier has 1 repeated key(s)",)
    assert (
        fact_result.failures == ("product_id is null on 1 row(s)",)
        and fact_result.tables[FACT].count() == 2
    )
    with pytest.raises(
        QualityGateError, match="product_id is null.*supplier_id is not unique"
    ):
        refresh_result.raise_if_blocked()
    assert lake.catalog() == catalog_before and lake.read(FACT).count() == 5


def test_interrupted_refresh_preserves_gold_and_completes_on_retry(
    spark, bronze, lake, tmp_path
):
    gold.refresh_lake(spark, bronze, lake.root)
    new_bronze_path = write_raw_file(tmp_path / "newer", ORDERS, [make_order_line()])
    with stop_before_publishing(skip=1):
        gold.refresh_lake(spark, new_bronze_path, lake.root)
    assert (lake.read(SILVER).count(), lake.read(FACT).count()) == (1, 5)
    assert (FACT, 1, Decimal(25), True) in collect_sorted_tuples(
        gold.refresh_lake(spark, new_bronze_path, lake.root).report
    )
    assert (lake.read(SILVER).count(), lake.read(FACT).count()) == (1, 1)


def test_supplier_dimension_and_procurement_trend_are_sorted(spark, tmp_path):
    order_dates = {"b": "2024-10-01", None: "2023-12-01", "B": "2024-02-01"}
    write_raw_file(
        tmp_path,
        ORDERS,
        [
            make_order_line(supplier_id=supplier, order_date=order_date)
            for supplier, order_date in order_dates.items()
        ],
    )
    assert [
        row.supplier_id for row in gold_queries.dim_supplier(spark, tmp_path).collect()
    ] == ["B", "b", None]
    assert [
        row.month
        for row in dashboard_queries.procurement_trend(spark, tmp_path).collect()
    ] == [12, 2, 10]


def test_reports_on_stored_tables_match_queries_on_raw_data(
    spark, data_root, lake, tmp_path
):
    # Make every row unique: some queries count raw rows, while reports can only count deduplicated Silver rows.
    rows = [
        {**row, "remarks": str(index)}
        for index, row in enumerate(read_rows(data_root / "sf0.001", ORDERS))
    ]
    bronze_path = write_raw_file(tmp_path, ORDERS, rows)
    write_raw_file(tmp_path, UPDATES, [])
    for command in (["refresh", bronze_path], ["sketches"]):
        assert main([*command, lake.root]) == 0
    report_dfs = reports.publish_reports(spark, lake.root, reports.REPORTS)
    query_results = run_concurrently(
        spark,
        [
            lambda name=name: collect_dicts(QUERIES[name](spark, tmp_path))
            for name in reports.REPORTS
        ],
    )
    for name, expected in zip(reports.REPORTS, query_results):
        assert_same_rows(
            report_dfs[f"report_{name}"],
            expected,
            tolerance=0.01 if name == "delay_attribution" else 1e-14,
        )
    assert main(["predict", lake.root, "category_spend_forecast", "2024-07-01"]) == 0


def test_cli_exits_nonzero_on_quality_gate_failure(spark, lake, tmp_path, capsys):
    updates_path = write_raw_file(
        tmp_path,
        UPDATES,
        make_sheet_rows(1, "2025-01-01", make_order_line(supplier_id=None)),
    )
    assert main(["stream-append", updates_path, lake.root, "--max-files", "1"]) == 0
    assert main(["dimensions", lake.root]) == 0
    assert main(["fact", lake.root]) == 1
    assert "supplier_id is null" in capsys.readouterr().err
    assert main(["tables", lake.root]) == 0
    table_listing = capsys.readouterr().out
    assert "gold/dimensions/dim_date" in table_listing and FACT not in table_listing


def test_cli_loads_silver_with_alias_table(spark, bronze, lake, tmp_path):
    aliases_path = write_raw_file(
        tmp_path, ALIASES, [("transport_mode", "sea", "Ocean", None)]
    )
    assert main(["silver", bronze, lake.root, "--aliases", aliases_path]) == 0
    modes = {
        mode for (mode,) in collect_sorted_tuples(lake.read(SILVER), "transport_mode")
    }
    assert modes == {"Truck", "By Road", "Air", "Ocean", "Rail", None}


def test_cli_runs_query_and_writes_result(spark, bronze, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "query",
                "duplicate_report",
                str(tmp_path / "good"),
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert collect_sorted_tuples(spark.read.parquet(output_path)) == [(6, 5, 1, 0, 1)]


def test_cli_selects_rulebook():
    assert build_parser().parse_args(["silver", "in", "out"]).rules is STANDARD_RULES
    assert (
        build_parser().parse_args(["silver", "in", "out", "--legacy-rules"]).rules
        is LEGACY_RULES
    )
