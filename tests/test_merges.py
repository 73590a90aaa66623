from datetime import datetime
from pathlib import Path
from unittest import mock

import pytest

from orderlake.jobs.dimensions import (
    CONFLICTS_TABLE,
    HISTORY_TABLE,
    merge_dimensions,
    merge_history,
    seed_dimensions,
    seed_history,
)
from orderlake.jobs.gold import (
    FACT_AUDIT,
    ORDER_SKETCHES,
    publish_sketches,
    refresh_lake,
)
from orderlake.jobs.incremental import REJECTED_SHEETS
from orderlake.jobs.merge import merge_updates, refresh_incrementally, seed_fact
from orderlake.jobs.orders import UPDATES_WITHOUT_ORDER_TABLE
from orderlake.jobs.silver import SILVER, load_silver
from orderlake.operators.lineage import Run
from orderlake.plans.audits import fact_audit, orphan_keys
from orderlake.plans.kpis import MONTHLY_PROCUREMENT, all_kpi_tables
from orderlake.plans.star import (
    DIM_DATE,
    FACT,
    DIMENSION_KEY_BY_TABLE,
    date_dimension,
    procurement_fact,
)
from orderlake.queries.inputs import ORDERS, UPDATES
from orderlake.schemas import LINEAGE_COLUMNS
from tests.messy import generate_messy_tables
from tests.support import (
    assert_same_rows,
    write_raw_file,
    make_order_line,
    run_duckdb_statement,
    make_sheet_rows,
    stop_before_publishing,
    collect_sorted_tuples,
)


@pytest.fixture
def sheets(tmp_path_factory):
    return lambda rows: write_raw_file(tmp_path_factory.mktemp("sheets"), UPDATES, rows)


def test_upsert_keeps_latest_version_and_preserves_lineage_of_unchanged_rows(
    spark, lake, tmp_path, sheets
):
    history = [
        make_order_line(order_id="A"),
        make_order_line(order_id="A", product_id="P2"),
        make_order_line(order_id="B"),
        make_order_line(order_id=None),
    ]
    load_silver(
        spark, write_raw_file(tmp_path, ORDERS, history), lake.root, run=Run("first")
    )
    newer_path = sheets(
        make_sheet_rows(
            1,
            "2025-02-01",
            make_order_line(order_id="A", quantity_received=7),
            make_order_line(order_id=None, defect_count=9),
        )
    )
    older_path = sheets(
        make_sheet_rows(
            2,
            "2025-01-01",
            make_order_line(order_id="A", quantity_received=3),
            make_order_line(order_id="C"),
        )
    )

    with stop_before_publishing():
        merge_updates(spark, newer_path, lake.root)
    assert lake.read(SILVER).count() == 4
    for path in (newer_path, older_path, newer_path):
        merge_updates(spark, path, lake.root)

    merged_df = lake.read(SILVER).selectExpr(
        "order_id", "quantity_received", "upload_id", "etl_batch_id = 'first'"
    )
    assert collect_sorted_tuples(merged_df) == [
        ("A", 7, 1, False),
        ("B", 10, None, True),
        ("C", 10, 2, False),
        (None, 10, None, True),
    ]
    assert collect_sorted_tuples(
        lake.read(UPDATES_WITHOUT_ORDER_TABLE), "upload_id", "defect_count"
    ) == [(1, 9)]


def test_silver_reload_resets_previously_merged_versions(spark, lake, tmp_path, sheets):
    history_path = write_raw_file(tmp_path, ORDERS, [make_order_line()])
    for upload_id, upload_date in ((2, "2025-02-01"), (1, "2025-01-01")):
        load_silver(spark, history_path, lake.root)
        merge_updates(
            spark,
            sheets(make_sheet_rows(upload_id, upload_date, make_order_line())),
            lake.root,
        )
    assert collect_sorted_tuples(lake.read(SILVER), "upload_id") == [(1,)]


def test_reseeding_fact_discards_previous_totals(spark, lake, tmp_path, sheets):
    seed_fact(
        spark,
        write_raw_file(tmp_path / "old", ORDERS, [make_order_line(unit_cost=99)]),
        lake.root,
        [MONTHLY_PROCUREMENT],
    )
    seed_fact(
        spark,
        write_raw_file(tmp_path / "new", ORDERS, [make_order_line()]),
        lake.root,
        kpis=(),
    )
    merge_updates(
        spark,
        sheets(make_sheet_rows(1, "2025-01-01", make_order_line(order_id="PO2"))),
        lake.root,
    )
    assert collect_sorted_tuples(
        lake.read(MONTHLY_PROCUREMENT.name), "total_orders", "total_cost"
    ) == [(2, 50)]


def test_merge_raises_without_target_table(spark, lake, sheets):
    with pytest.raises(LookupError):
        merge_updates(spark, sheets([]), lake.root)


def test_merge_rewrites_only_affected_month_partitions(spark, lake, tmp_path, sheets):
    history = [
        make_order_line(order_id=f"PO{month}", order_date=f"2024-0{month}-01")
        for month in (1, 2, 3)
    ]
    seed_fact(
        spark,
        write_raw_file(tmp_path, ORDERS, history),
        lake.root,
        [MONTHLY_PROCUREMENT],
    )
    path = sheets(
        make_sheet_rows(
            1,
            "2025-01-01",
            make_order_line(order_id="PO1", order_date="2024-04-01"),
            history[1],
        )
    )

    january, february, march = lake.draft().folders()[FACT]
    affected_months_df = merge_updates(spark, path, lake.root)[MONTHLY_PROCUREMENT.name]
    assert collect_sorted_tuples(affected_months_df) == [
        ("2024-01",),
        ("2024-02",),
        ("2024-04",),
    ]
    assert {january, february, march} & set(lake.draft().folders()[FACT]) == {march}
    first_merge_df = lake.read(MONTHLY_PROCUREMENT.name)
    assert collect_sorted_tuples(first_merge_df, "order_month", "total_orders") == [
        ("2024-02", 1),
        ("2024-03", 1),
        ("2024-04", 1),
    ]

    merge_updates(spark, path, lake.root)
    assert_same_rows(lake.read(MONTHLY_PROCUREMENT.name), first_merge_df)


def test_merge_reads_only_affected_partitions(spark, lake, tmp_path, sheets):
    history = [
        make_order_line(order_id=f"PO{month}", order_date=f"2024-0{month}-01")
        for month in (1, 2, 3)
    ]
    refresh_lake(spark, write_raw_file(tmp_path, ORDERS, history), lake.root)
    merge_updates(spark, sheets([]), lake.root)
    march_files = [
        file
        for table in (SILVER, FACT)
        for file in Path(lake.draft().folders()[table][-1]).glob("*.parquet")
    ]
    original_contents = {file: file.read_bytes() for file in march_files}
    for file in march_files:
        file.write_bytes(b"spoiled for this test, so that any read of it fails")
    merge_updates(
        spark,
        sheets(
            make_sheet_rows(
                1,
                "2025-01-01",
                make_order_line(order_id="PO1", order_date="2024-02-09"),
            )
        ),
        lake.root,
    )
    for file, content in original_contents.items():
        file.write_bytes(content)
    for table in (SILVER, FACT):
        order_months_df = lake.read(table).selectExpr("order_id", "month(order_date)")
        assert collect_sorted_tuples(order_months_df) == [
            ("PO1", 2),
            ("PO2", 2),
            ("PO3", 3),
        ]
        assert (
            "Join"
            not in lake.read(table)._jdf.queryExecution().executedPlan().toString()
        )


def assert_gold_consistent_with_silver(lake, *extra_tables: str) -> None:
    silver_df = lake.read(SILVER)
    fact_df = procurement_fact(silver_df)
    optional_tables = {
        FACT_AUDIT: fact_audit(fact_df),
        DIM_DATE: date_dimension(silver_df),
    }
    for table, expected_df in {
        FACT: fact_df,
        **all_kpi_tables(fact_df),
        **{name: optional_tables[name] for name in extra_tables},
    }.items():
        assert_same_rows(lake.read(table), expected_df)


def test_merge_without_quality_gates_matches_full_rebuild_after_reload(
    spark, lake, tmp_path, sheets
):
    updates = generate_messy_tables(seed=5)[UPDATES]
    history = [
        make_order_line(order_id=row["order_id"], quantity_received=row["sheet_row"])
        for row in updates[:40]
    ]
    initial_path = write_raw_file(
        tmp_path / "earlier", ORDERS, [make_order_line(unit_cost=99)]
    )
    reload_path = write_raw_file(tmp_path, ORDERS, history)
    for bronze_path, batches in (
        (initial_path, [[]]),
        (reload_path, [updates[::2], updates[1::2]]),
    ):
        load_silver(spark, bronze_path, lake.root)
        seed_fact(spark, bronze_path, lake.root)
        for batch in batches:
            merge_updates(spark, sheets(batch), lake.root)

    write_raw_file(tmp_path, UPDATES, updates)
    assert_same_rows(
        lake.read(SILVER).drop(*LINEAGE_COLUMNS),
        run_duckdb_statement(tmp_path, "merged_silver_rows"),
    )
    assert_gold_consistent_with_silver(lake)


def test_merge_with_quality_gates_preserves_star_schema_integrity(
    spark, lake, tmp_path, sheets
):
    refresh_lake(
        spark,
        write_raw_file(
            tmp_path,
            ORDERS,
            [make_order_line(), make_order_line(order_id="B", order_date="2020-01-01")],
        ),
        lake.root,
    )
    publish_sketches(spark, lake.root)
    updates = make_sheet_rows(
        2, "2025-02-01", make_order_line(order_id="B", supplier_name="renamed")
    )
    updates += make_sheet_rows(
        3,
        "2025-02-01",
        make_order_line(
            order_id="C", order_date="2025-01-20", product_id="P9", supplier_id="S2"
        ),
    )
    updates += make_sheet_rows(
        4,
        "2025-03-01",
        make_order_line(order_id="D"),
        make_order_line(warehouse_id=None),
    )
    late_updates = make_sheet_rows(
        1,
        "2025-01-01",
        make_order_line(order_id="B", supplier_name="stale", unit_cost=99),
    )
    with stop_before_publishing():
        merge_updates(spark, sheets(updates), lake.root)
    assert lake.read(FACT).count() == 2
    for rows in (updates, late_updates + updates):
        merge_updates(spark, sheets(rows), lake.root)

    assert collect_sorted_tuples(lake.read(SILVER), "order_id", "upload_id") == [
        ("B", 2),
        ("C", 3),
        ("PO1", None),
    ]
    assert (
        collect_sorted_tuples(lake.read(REJECTED_SHEETS), "upload_id", "failed_gate")
        == [(4, "null_warehouse_id")] * 2
    )
    assert [row[:2] for row in lake.read("dim_supplier").collect()] == [
        ("S1", "Renamed"),
        ("S2", "Acme Tools"),
    ]
    assert orphan_keys(
        lake.read(FACT), {name: lake.read(name) for name in DIMENSION_KEY_BY_TABLE}
    ).isEmpty()
    assert not lake.draft().has(ORDER_SKETCHES)
    assert_gold_consistent_with_silver(lake, FACT_AUDIT, DIM_DATE)


def test_first_merge_reuses_totals_from_full_refresh(spark, lake, tmp_path, sheets):
    refresh_lake(
        spark,
        write_raw_file(
            tmp_path, ORDERS, [make_order_line(), make_order_line(order_id="B")]
        ),
        lake.root,
    )
    with mock.patch(
        "orderlake.jobs.orders.all_group_totals",
        side_effect=AssertionError("the fact was summed again"),
    ):
        merge_updates(
            spark,
            sheets(
                make_sheet_rows(
                    1, "2025-01-01", make_order_line(order_id="B", unit_cost=9)
                )
            ),
            lake.root,
        )
    assert_gold_consistent_with_silver(lake)


def test_gold_is_not_published_until_update_resolves_dimension_conflict(
    spark, lake, tmp_path, sheets
):
    refresh_lake(
        spark,
        write_raw_file(tmp_path / "good", ORDERS, [make_order_line(order_id="good")]),
        lake.root,
    )
    refresh_lake(
        spark,
        write_raw_file(
            tmp_path,
            ORDERS,
            [make_order_line(), make_order_line(supplier_country="Peru")],
        ),
        lake.root,
    )
    unrelated_path = sheets(
        make_sheet_rows(
            1, "2025-01-01", make_order_line(order_id="B", supplier_id="S2")
        )
    )
    assert refresh_incrementally(spark, unrelated_path, lake.root).failures == (
        "dim_supplier lacks the key of 2 fact row(s)",
    )
    assert (
        lake.read(SILVER).count(),
        collect_sorted_tuples(lake.read(FACT), "order_id"),
    ) == (3, [("good",)])

    assert refresh_incrementally(
        spark,
        sheets(make_sheet_rows(2, "2025-01-02", make_order_line(order_id="C"))),
        lake.root,
    ).published
    assert collect_sorted_tuples(
        lake.read("dim_supplier"), "supplier_id", "supplier_country"
    ) == [("S1", "India"), ("S2", "India")]
    assert_gold_consistent_with_silver(lake, FACT_AUDIT, DIM_DATE)


def test_late_arriving_sheet_is_inserted_into_scd2_history_in_order(
    spark, lake, tmp_path, sheets
):
    seed_history(
        spark, write_raw_file(tmp_path, ORDERS, [make_order_line()]), lake.root
    )
    late_path = sheets(
        make_sheet_rows(1, "2025-01-01", make_order_line(supplier_name="interim"))
    )
    conflicting_rows = make_sheet_rows(
        3,
        "2025-03-01",
        make_order_line(supplier_name="one"),
        make_order_line(supplier_name="other"),
    )
    for path in (
        sheets(make_sheet_rows(2, "2025-02-01", make_order_line()) + conflicting_rows),
        late_path,
        late_path,
    ):
        merge_history(spark, path, lake.root)
    january = datetime(2025, 1, 1)
    february = datetime(2025, 2, 1)
    assert collect_sorted_tuples(
        lake.read(HISTORY_TABLE).filter("key_value = 'S1'"),
        "version",
        "member_name",
        "valid_from",
        "valid_to",
    ) == [
        (1, "Acme Tools", None, january),
        (2, "Interim", january, february),
        (3, "Acme Tools", february, None),
    ]
    assert collect_sorted_tuples(lake.read(CONFLICTS_TABLE), "member_name") == [
        ("One",),
        ("Other",),
    ]


def test_dimension_merge_uses_latest_sheet_without_conflicts(
    spark, lake, tmp_path, sheets
):
    history = [
        make_order_line(),
        make_order_line(supplier_id="S2"),
        make_order_line(supplier_id="S2", supplier_country=None),
    ]
    seed_dimensions(spark, write_raw_file(tmp_path, ORDERS, history), lake.root)
    conflicting_rows = make_sheet_rows(
        3,
        "2025-03-01",
        make_order_line(supplier_name="one"),
        make_order_line(supplier_name="other"),
    )
    newer_path = sheets(
        conflicting_rows
        + make_sheet_rows(
            2,
            "2025-02-01",
            make_order_line(supplier_name=None),
            make_order_line(supplier_id=None),
        )
    )
    older_path = sheets(
        make_sheet_rows(
            1,
            "2025-01-01",
            make_order_line(supplier_name="stale"),
            make_order_line(supplier_id="S2"),
        )
    )

    def merge_and_get_supplier_changes(path):
        changes_df = merge_dimensions(spark, path, lake.root).filter(
            "dimension = 'dim_supplier'"
        )
        return collect_sorted_tuples(changes_df, "key_value", "change_type")

    assert merge_and_get_supplier_changes(newer_path) == [("S1", "updated")]
    assert merge_and_get_supplier_changes(older_path) == [
        ("S1", "unchanged"),
        ("S2", "inserted"),
    ]
    assert merge_and_get_supplier_changes(newer_path) == [
        ("S1", "unchanged"),
        ("S2", "unchanged"),
    ]
    stored_rows = collect_sorted_tuples(
        lake.read("dim_supplier"), "supplier_id", "supplier_name", "upload_id"
    )
    assert stored_rows == [("S1", None, 2), ("S2", "Acme Tools", 1)]
    assert (
        collect_sorted_tuples(lake.read(CONFLICTS_TABLE), "key_value", "upload_id")
        == [("S1", 3)] * 2 + [("S2", None)] * 2
    )
