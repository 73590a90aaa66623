"""Streaming jobs must produce the same tables regardless of input order, micro-batch boundaries and restarts."""

import json
import os
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlake.jobs.gold import refresh_gold
from orderlake.jobs.merge import seed_fact
from orderlake.jobs.silver import SILVER, load_silver
from orderlake.plans.kpis import SUPPLIER_PERFORMANCE
from orderlake.plans.star import FACT
from orderlake.queries import streams
from orderlake.queries.inputs import EVENTS, NOTICES, ORDERS, UPDATES, WORKBOOKS
from orderlake.queries.workbooks import silver_from_workbooks
from orderlake.schemas import DATE_COLUMNS, DIMENSIONS, LINEAGE_COLUMNS, UPLOAD_NOTICES
from orderlake.session import RECOMMENDED_SETTINGS
from orderlake.sources.lake import Lake
from orderlake.sources.notices import parse_notice_records
from orderlake.streaming import updates, uploads, workbooks
from orderlake.streaming.runner import TriggerConfig
from tests.support import (
    assert_same_rows,
    backdate_file,
    write_raw_file,
    collect_dicts,
    create_df,
    make_order_line,
    read_rows,
    settings,
    make_sheet_rows,
    stop_before_publishing,
    collect_sorted_tuples,
)
from tests.workbook_builder import (
    decode_workbook_reference,
    make_upload_row,
    build_workbook,
)

ONE_FILE_PER_TRIGGER = TriggerConfig(max_files=1)

# Maps the SQL statement defining each stream's expected result to its job, input tables and output table.
STREAMS = {
    "stream_upload_dispatch": (
        uploads.dispatch_uploads,
        [NOTICES, WORKBOOKS],
        uploads.LOAD_REQUESTS,
    ),
    "stream_gold_triggers": (
        uploads.request_gold_refreshes,
        [EVENTS],
        uploads.REFRESH_REQUESTS,
    ),
    "stream_upload_outcomes": (
        uploads.track_upload_outcomes,
        [NOTICES, EVENTS],
        uploads.UPLOAD_OUTCOMES,
    ),
    "update_silver_rows": (updates.append_to_silver, [UPDATES], SILVER),
    "stream_supplier_performance": (
        updates.merge_arriving_updates,
        [UPDATES],
        SUPPLIER_PERFORMANCE.name,
    ),
    "stream_daily_quality": (
        updates.monitor_daily_quality,
        [UPDATES],
        updates.DAILY_QUALITY,
    ),
    "stream_reference_checks": (
        updates.check_arriving_rows,
        [UPDATES],
        updates.FAILED_CHECKS,
    ),
}


def test_running_stream_publishes_after_each_batch_with_recommended_settings(
    spark, lake, tmp_path
):
    path = write_raw_file(
        tmp_path, UPDATES, make_sheet_rows(1, "2025-01-02", make_order_line())
    )
    with settings(spark, RECOMMENDED_SETTINGS):
        query = updates.monitor_daily_quality(
            spark, path, lake.root, TriggerConfig("100 milliseconds")
        )
    try:
        query.processAllAvailable()
        assert collect_sorted_tuples(
            lake.read(updates.DAILY_QUALITY), "row_count", "uploads"
        ) == [(1, 1)]
        write_raw_file(
            tmp_path,
            UPDATES,
            make_sheet_rows(1, "2025-01-02", make_order_line(), make_order_line())
            + make_sheet_rows(2, "2025-01-02", make_order_line()),
        )
        query.processAllAvailable()
        assert collect_sorted_tuples(
            lake.read(updates.DAILY_QUALITY), "row_count", "uploads"
        ) == [(3, 2)]
    finally:
        query.stop()


def test_append_to_silver_deduplicates_against_existing_rows(spark, lake, tmp_path):
    load_silver(spark, write_raw_file(tmp_path, ORDERS, [make_order_line()]), lake.root)
    path = write_raw_file(
        tmp_path,
        UPDATES,
        make_sheet_rows(
            1,
            "2025-01-01",
            make_order_line(carrier="SWIFT HAUL"),
            make_order_line(order_id="PO2"),
        ),
    )
    updates.append_to_silver(spark, path, lake.root).awaitTermination()
    assert collect_sorted_tuples(lake.read(SILVER), "order_id") == [("PO1",), ("PO2",)]


def make_s3_event_record(time="2025-01-02T03:04:05.000Z", bucket="b", key="k"):
    return {
        "eventTime": time,
        "s3": {"bucket": {"name": bucket}, "object": {"key": key}},
    }


def test_invalid_payloads_are_retained_with_error_reason(spark):
    # These payloads are intentionally malformed.
    valid_payload = json.dumps({"Records": [make_s3_event_record()]})
    not_json = [
        "",
        valid_payload[:-1],
        valid_payload[:-2],
        valid_payload + " x",
        f"{valid_payload},{valid_payload}",
        valid_payload.replace('"', "'"),
    ]
    no_records = [
        '{"Event": "Test"}',
        '{"Records": []}',
        '{"Records": 5}',
        "null",
        f"[{valid_payload}]",
    ]
    no_records.append(json.dumps({"Records": make_s3_event_record()}))
    error_by_payload = dict.fromkeys(not_json, "not_json") | dict.fromkeys(
        no_records, "no_records"
    )
    notices_df = create_df(
        spark,
        [(1, datetime(2025, 1, 1), payload) for payload in error_by_payload],
        UPLOAD_NOTICES,
    )
    assert collect_sorted_tuples(
        parse_notice_records(notices_df), "evidence", "problem"
    ) == sorted(error_by_payload.items())


def test_invalid_record_does_not_affect_other_records_in_payload(spark):
    event_time = datetime(2025, 1, 2, 3, 4, 5)
    valid_cases = [
        (make_s3_event_record(key="a+b%2B%C3%A9%EF%BF%BD"), "a b+é�", event_time),
        (make_s3_event_record(time="2025-01-02T08:34:05+05:30"), "k", event_time),
        (make_s3_event_record(time="2025-01-01T22:04:05-0500"), "k", event_time),
        (make_s3_event_record(time="20250102T030405Z"), "k", event_time),
        (
            make_s3_event_record(time="2025-01-02T03:04:05,5Z"),
            "k",
            event_time.replace(microsecond=500_000),
        ),
        (
            make_s3_event_record(time="2025-03-09T02:30"),
            "k",
            datetime(2025, 3, 9, 2, 30),
        ),
    ]
    invalid_cases = [
        (record, "bad_bucket")
        for record in (
            None,
            5,
            [],
            {"s3": "x"},
            make_s3_event_record(bucket=""),
            make_s3_event_record(bucket=7),
        )
    ]
    invalid_cases += [
        (make_s3_event_record(key=key), "bad_key")
        for key in (None, "", {}, "50%", "%zz", "%+1", "%C3")
    ]
    invalid_cases += [
        (make_s3_event_record(time=time), "bad_time")
        for time in (None, 1735787045, "2025", "2025-02-30T00:00:00Z", "now")
    ]
    payload = json.dumps({"Records": [case[0] for case in invalid_cases + valid_cases]})
    rows = collect_dicts(
        parse_notice_records(
            create_df(spark, [(1, event_time, payload)], UPLOAD_NOTICES)
        )
    )
    assert [row["problem"] for row in rows] == [error for _, error in invalid_cases] + [
        None
    ] * len(valid_cases)
    assert [
        (row["object_key"], row["event_time"]) for row in rows[len(invalid_cases) :]
    ] == [case[1:] for case in valid_cases]


def test_duplicate_json_key_does_not_invalidate_payload(spark):
    payload = json.dumps({"Records": [make_s3_event_record()]}).replace(
        "{", '{"note": 1, "note": 2, '
    )
    notices_df = create_df(spark, [(1, datetime(2025, 1, 1), payload)], UPLOAD_NOTICES)
    assert collect_sorted_tuples(
        parse_notice_records(notices_df), "bucket_name", "object_key", "problem"
    ) == [("b", "k", None)]


@pytest.mark.parametrize("as_table", [True, False], ids=["table", "folder"])
def test_load_request_references_workbook_arriving_after_its_notice(
    spark, lake, tmp_path, as_table
):
    uploaded_at = datetime(2025, 1, 1)
    payload = json.dumps(
        {
            "Records": [
                make_s3_event_record(uploaded_at.isoformat(), "east", "orders-7.xlsx")
            ]
        }
    )
    notices_path = write_raw_file(tmp_path, NOTICES, [(1, uploaded_at, payload)])
    workbook_path = tmp_path / "landing" / "east" / "orders-7.xlsx"
    workbook_path.parent.mkdir(parents=True)
    source = (
        write_raw_file(tmp_path, WORKBOOKS, [])
        if as_table
        else str(tmp_path / "landing")
    )

    def run_dispatch() -> list[tuple]:
        uploads.dispatch_uploads(
            spark, notices_path, source, lake.root
        ).awaitTermination()
        return collect_sorted_tuples(
            lake.read(uploads.LOAD_REQUESTS).selectExpr(
                "deliveries", "workbook_id IS NOT NULL"
            )
        )

    assert run_dispatch() == [(1, False)]
    write_raw_file(tmp_path, WORKBOOKS, [make_upload_row(7, b"")])
    workbook_path.touch()
    os.utime(workbook_path, (uploaded_at.replace(tzinfo=timezone.utc).timestamp(),) * 2)
    assert run_dispatch() == [(1, True)]


def test_gold_tracks_silver_and_handles_invalid_late_and_interrupted_loads(
    spark, lake, tmp_path
):
    def run_ingest(*upload_rows, days_old=0):
        landing_path = write_raw_file(tmp_path, WORKBOOKS, upload_rows, days_old)
        workbooks.ingest_workbooks(
            spark, landing_path, lake.root, gold=True, pace=ONE_FILE_PER_TRIGGER
        ).awaitTermination()

    def get_fact_status():
        status_df = workbooks.bucket_gold_status(spark, lake.root)
        return collect_sorted_tuples(
            status_df.filter(F.col("table_name") == FACT).drop("table_name")
        )

    run_ingest(
        make_upload_row(1, build_workbook(make_order_line()), day=2),
        make_upload_row(2, build_workbook(make_order_line()), "west"),
        make_upload_row(3, b"", "north"),
    )
    assert get_fact_status() == [
        ("east", 1, 1, 1, Decimal(25)),
        ("west", 2, 2, 1, Decimal(25)),
    ]

    passing_workbook = build_workbook(
        make_order_line(order_id="A"),
        make_order_line(order_id="B", supplier_id="S2", order_date="2023-12-30"),
    )
    failing_workbook = build_workbook(make_order_line(order_id="C", warehouse_id=None))
    with stop_before_publishing(skip=1):
        run_ingest(
            make_upload_row(4, passing_workbook, day=3),
            make_upload_row(5, failing_workbook, day=3),
            make_upload_row(6, b"", day=9),
            make_upload_row(7, build_workbook(), "west"),
        )
    assert get_fact_status() == [
        ("east", 5, 1, 1, Decimal(25)),
        ("west", 7, 2, 1, Decimal(25)),
    ]

    run_ingest(
        make_upload_row(8, build_workbook(make_order_line(order_id="late")), day=1),
        make_upload_row(9, b"", day=1),
        days_old=365,
    )
    assert get_fact_status() == [
        ("east", 5, 4, 2, Decimal(50)),
        ("west", 7, 7, 0, Decimal(0)),
    ]
    assert collect_sorted_tuples(
        lake.read(workbooks.BUCKET_SILVER), "bucket_name", "order_id"
    ) == [("east", "C")]
    failed_loads = collect_sorted_tuples(
        lake.read(workbooks.FAILED_LOADS), "workbook_id", "problem"
    )
    assert failed_loads == [(workbook_id, "unreadable") for workbook_id in (3, 6, 9)]
    assert collect_sorted_tuples(
        lake.read(workbooks.FAILED_GATES), "workbook_id", "failed_gate"
    ) == [(5, "null_warehouse_id")]

    batch_lake = Lake(spark, str(tmp_path / "alone"))
    batch_lake.write(
        SILVER, silver_from_workbooks(spark, tmp_path).filter("workbook_id = 4")
    )
    expected = refresh_gold(spark, batch_lake.root).tables
    for table, bucket_table in workbooks.BUCKET_GOLD.items():
        assert_same_rows(lake.read(bucket_table).drop("bucket_name"), expected[table])


def test_every_bucket_has_a_status_even_without_silver(spark, tmp_path):
    east_uploads = [
        make_upload_row(
            1, build_workbook(make_order_line(), make_order_line(order_id="B")), day=2
        ),
        make_upload_row(2, build_workbook(make_order_line())),
        make_upload_row(3, b"", day=3),
    ]
    write_raw_file(
        tmp_path,
        WORKBOOKS,
        [
            *east_uploads,
            make_upload_row(4, build_workbook(), "west"),
            make_upload_row(5, b"", "north"),
        ],
    )
    assert collect_sorted_tuples(streams.stream_ingest(spark, tmp_path)) == [
        ("east", datetime(2025, 1, 2), 1, 2, 1),
        ("north", None, None, 0, 1),
        ("west", datetime(2025, 1, 1), 4, 0, 0),
    ]


def test_workbooks_in_landing_directory_are_loaded_once(spark, lake, tmp_path):
    bucket_dir = tmp_path / "landing" / "east"
    bucket_dir.mkdir(parents=True)

    def write_and_ingest(name: str, content: bytes) -> list[tuple]:
        (bucket_dir / name).write_bytes(content)
        workbooks.ingest_workbooks(
            spark, str(bucket_dir.parent), lake.root
        ).awaitTermination()
        return collect_sorted_tuples(
            lake.read(workbooks.BUCKET_SILVER),
            "bucket_name",
            "order_id",
            "etl_batch_id",
        )

    initial_rows = write_and_ingest(
        "a.xlsx", build_workbook(make_order_line(order_id="A"))
    )
    assert [row[:2] for row in initial_rows] == [("east", "A")]
    assert (
        write_and_ingest("b.xlsx", b"made up for the test: not a workbook")
        == initial_rows
    )
    assert [
        row[:2]
        for row in write_and_ingest(
            "c.xlsx", build_workbook(make_order_line(order_id="C"))
        )
    ] == [("east", "C")]


def test_overwritten_and_empty_files_are_treated_as_new_uploads(spark, lake, tmp_path):
    workbook_path = tmp_path / "landing" / "east" / "a.xlsx"

    def run_ingest() -> list[list[tuple]]:
        workbooks.ingest_workbooks(
            spark, str(tmp_path / "landing"), lake.root, gold=True
        ).awaitTermination()
        tables = (workbooks.BUCKET_SILVER, workbooks.BUCKET_GOLD[FACT])
        return [collect_sorted_tuples(lake.read(table), "order_id") for table in tables]

    with pytest.raises(FileNotFoundError):
        run_ingest()
    assert not lake.catalog().tables
    workbook_path.parent.mkdir(parents=True)
    workbook_path.write_bytes(build_workbook(make_order_line(order_id="A")))
    assert run_ingest() == [[("A",)]] * 2

    workbook_path.write_bytes(build_workbook(make_order_line(order_id="B")))
    backdate_file(workbook_path, 365)
    workbook_path.with_name("empty.xlsx").touch()
    with stop_before_publishing(skip=2):
        run_ingest()
    assert run_ingest() == [[("B",)]] * 2
    assert collect_sorted_tuples(
        lake.read(workbooks.FAILED_LOADS), "object_key", "problem"
    ) == [("empty.xlsx", "unreadable")]
    catalog_before = lake.catalog()
    assert run_ingest() and lake.catalog() == catalog_before


def test_late_arriving_version_updates_corrections_log(spark, lake, tmp_path):
    def run_ingest(*versions):
        rows = [
            (day, "east", "a.xlsx", datetime(2025, 1, day), content)
            for day, content in versions
        ]
        landing_path = write_raw_file(tmp_path, WORKBOOKS, rows)
        workbooks.ingest_workbooks(
            spark, landing_path, lake.root, corrections=True
        ).awaitTermination()
        return collect_sorted_tuples(
            workbooks.workbook_corrections(spark, lake.root).drop(
                "bucket_name", "object_key", "in_gold"
            )
        )

    line_a, line_b, line_c = (make_order_line(order_id=order_id) for order_id in "ABC")
    first_version = (1, build_workbook(line_a, line_b))
    assert run_ingest(
        first_version,
        (3, b""),
        (4, build_workbook(line_b, line_c)),
        (5, build_workbook(line_c, line_b, line_b)),
    ) == [
        (1, 1, "loadable", None, 2, 2, 0, 50, False),
        (3, 2, "unreadable", 1, None, None, None, None, False),
        (4, 3, "loadable", 1, 2, 1, 1, 0, False),
        (5, 4, "loadable", 4, 2, 0, 0, 0, True),
    ]
    assert run_ingest((2, build_workbook()), first_version) == [
        (1, 1, "loadable", None, 2, 2, 0, 50, False),
        (2, 2, "loadable", 1, 0, 0, 2, -50, False),
        (3, 3, "unreadable", 2, None, None, None, None, False),
        (4, 4, "loadable", 2, 2, 2, 0, 50, False),
        (5, 5, "loadable", 4, 2, 0, 0, 0, True),
    ]


def compute_expected_gold_totals(silver_rows: list[dict]) -> dict[str, tuple]:
    """Return the row count and total cost of each of the nine Gold tables for Silver rows that pass the quality gates."""

    def count_distinct(column: str) -> int:
        return len({row[column] for row in silver_rows})

    dated_rows = [row for row in silver_rows if row["order_date"]]
    date_ordinals = [
        row[column].toordinal()
        for row in silver_rows
        for column in DATE_COLUMNS
        if row[column]
    ]
    total_cost, dated_cost = (
        sum(row["total_cost"] or 0 for row in rows)
        for rows in (silver_rows, dated_rows)
    )
    return {
        **{
            dimension.table: (count_distinct(dimension.key), None)
            for dimension in DIMENSIONS
        },
        "dim_date": (
            max(date_ordinals) - min(date_ordinals) + 1 if date_ordinals else 0,
            None,
        ),
        FACT: (len(silver_rows), total_cost),
        "agg_supplier_performance": (count_distinct("supplier_id"), total_cost),
        "agg_warehouse_performance": (count_distinct("warehouse_id"), total_cost),
        "agg_transport_performance": (count_distinct("transport_mode"), total_cost),
        "agg_monthly_procurement": (
            len({f"{row['order_date']:%Y-%m}" for row in dated_rows}),
            dated_cost,
        ),
    }


def test_sample_buckets_converge_to_latest_valid_workbook(spark, data_root):
    data_dir = data_root / "sf0.1"
    silver_rows = collect_dicts(
        silver_from_workbooks(spark, data_dir).drop(*LINEAGE_COLUMNS)
    )
    latest_loadable = {}
    latest_passing = {}
    rows_by_workbook = {}
    for upload in sorted(
        read_rows(data_dir, WORKBOOKS),
        key=lambda upload: (upload["uploaded_at"], upload["workbook_id"]),
    ):
        if decode_workbook_reference(upload["file_bytes"])[0] == "loadable":
            workbook_id = latest_loadable[upload["bucket_name"]] = upload["workbook_id"]
            rows = rows_by_workbook[workbook_id] = [
                row for row in silver_rows if row["workbook_id"] == workbook_id
            ]
            dimension_members = [
                {tuple(row[column] for column in dimension.columns) for row in rows}
                for dimension in DIMENSIONS
            ]
            if all(
                len({member[0] for member in members} - {None}) == len(members)
                for members in dimension_members
            ):
                latest_passing[upload["bucket_name"]] = workbook_id

    expected = [
        {"bucket_name": bucket, **row}
        for bucket, workbook_id in latest_loadable.items()
        for row in rows_by_workbook[workbook_id]
    ]
    assert_same_rows(
        streams.stream_silver_ingest(spark, data_dir).drop(*LINEAGE_COLUMNS), expected
    )
    layer_flags = collect_sorted_tuples(
        streams.stream_workbook_corrections(spark, data_dir),
        "workbook_id",
        "in_silver",
        "in_gold",
    )
    assert layer_flags == sorted(
        (
            workbook_id := upload["workbook_id"],
            workbook_id in latest_loadable.values(),
            workbook_id in latest_passing.values(),
        )
        for upload in read_rows(data_dir, WORKBOOKS)
    )
    assert collect_sorted_tuples(
        streams.stream_gold_refresh(spark, data_dir)
    ) == sorted(
        (bucket, table, latest_loadable[bucket], workbook_id, *totals)
        for bucket, workbook_id in latest_passing.items()
        for table, totals in compute_expected_gold_totals(
            rows_by_workbook[workbook_id]
        ).items()
    )
