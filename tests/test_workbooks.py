import uuid
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from orderlake.jobs.gold import BACKFILL_LOG, backfill
from orderlake.jobs.silver import SILVER, WORKBOOK_LOG, WORKBOOK_SILVER, load_workbooks
from orderlake.operators.gates import QualityGateError
from orderlake.plans.profiling import infer_date_formats
from orderlake.plans.star import FACT
from orderlake.queries import workbooks as queries
from orderlake.queries.inputs import UPDATES, WORKBOOKS, raw_table_path
from orderlake.schemas import LINEAGE_COLUMNS, ORDER_COLUMNS, WORKBOOK_FILES
from orderlake.sources.workbooks import (
    bronze_rows,
    decode_workbooks,
    intake_report,
    sheet_cells,
    read_workbook_files,
)
from tests.support import (
    assert_same_rows,
    write_raw_file,
    collect_dicts,
    create_df,
    make_order_line,
    read_rows,
    run_duckdb_statement,
    collect_sorted_tuples,
)
from tests.workbook_builder import (
    BUILT_IN_DATE,
    CUSTOM_DATE,
    DAYS_LABEL,
    SPREADSHEET_NS,
    Cell,
    number,
    build_xlsx_package,
    decode_workbook_reference,
    build_sheet_xml,
    make_upload_row,
    build_workbook,
)


def decode_workbook_contents(spark, *contents):
    return decode_workbooks(
        create_df(
            spark,
            [
                make_upload_row(*id_and_content)
                for id_and_content in enumerate(contents)
            ],
            WORKBOOK_FILES,
        )
    )


def test_every_file_gets_a_status_and_corrupt_files_do_not_fail_the_scan(spark):
    valid_file = build_workbook(make_order_line())
    # These files are intentionally corrupt.
    corrupt_files = [
        b"",
        b"order_id;order_date\n",
        valid_file[:-40],
        valid_file.replace(b"not an order", b"NOT AN ORDER"),
    ]
    corrupt_files += [
        build_xlsx_package(build_sheet_xml([ORDER_COLUMNS, ["PO1"]])[:-5]),
        build_workbook(make_order_line(remarks=Cell('t="s"', "<v>7</v>"))),
    ]
    corrupt_files.append(
        build_xlsx_package(
            build_sheet_xml([ORDER_COLUMNS, ["PO1"]]).replace(
                'row r="2"', f'row r="{2**70}"'
            )
        )
    )
    files = [
        build_workbook(
            make_order_line(),
            make_order_line(),
            headers=[
                " Order ID\xa0",
                *ORDER_COLUMNS[:0:-1],
                "Zone  B",
                " ",
                "",
                "Ähm.",
            ],
        ),
        build_workbook(),
        build_workbook(
            make_order_line(), headers=[*ORDER_COLUMNS[2:], "Note", "note "]
        ),
        build_workbook(make_order_line(), headers=ORDER_COLUMNS[:-1]),
        build_xlsx_package(build_sheet_xml([[], ORDER_COLUMNS])),
        *corrupt_files,
    ]
    assert collect_sorted_tuples(
        intake_report(decode_workbook_contents(spark, *files))
    ) == [
        (0, "loadable", [], ["zone__b", "ähm."], 2),
        (1, "loadable", [], [], 0),
        (2, "duplicate_header", ["order_date", "order_id"], ["note"], None),
        (3, "missing_columns", ["remarks"], [], None),
        (4, "missing_columns", sorted(ORDER_COLUMNS), [], None),
        *[
            (workbook_id, "unreadable", None, None, None)
            for workbook_id in range(5, 12)
        ],
    ]
    assert collect_sorted_tuples(
        bronze_rows(decode_workbook_contents(spark, *files)), "workbook_id", "sheet_row"
    ) == [(0, 2), (0, 3)]


def test_decodes_all_cell_types(spark):
    cases = {
        "order_id": (number("1001"), "1001"),
        "order_date": (number("45296", BUILT_IN_DATE), "2024-01-05 00:00:00"),
        "expected_delivery": (
            number("45296.999999", CUSTOM_DATE),
            "2024-01-06 00:00:00",
        ),
        "actual_delivery": (number("45296"), "45296"),
        "supplier_name": (Cell('t="s"', "<v>0</v>"), "Acme & Co "),
        "product_name": (
            Cell('t="inlineStr"', "<is><r><t>Hex</t></r><r><t> bolt</t></r></is>"),
            "Hex bolt",
        ),
        "category": (Cell('t="str"', '<f>TRIM("Tools")</f><v>Tools</v>'), "Tools"),
        "carrier": (Cell('t="e"', "<v>#REF!</v>"), None),
        "priority": (Cell('s="1"'), None),
        "remarks": ("N/A", None),
        "buyer_name": (" NA", " NA"),
        "quantity_ordered": (Cell("", "<f>199+1</f><v>200</v>"), 200),
        "quantity_received": ("12.5", None),
        "defect_count": (number("3", DAYS_LABEL), 3),
        "unit_cost": ("7.12345", Decimal("7.1235")),
        "shipping_cost": (number("1.5E-2"), Decimal("0.015")),
    }
    values = {**make_order_line(), **{name: cell for name, (cell, _) in cases.items()}}
    values |= {"zone": "b", "a": 5, "gap": "null", "": "x"}
    shared_strings = [
        '<r><t>Acme</t></r><r><t xml:space="preserve"> &amp; Co </t></r><rPh><t>akume</t></rPh>'
    ]
    content = build_workbook(
        values, headers=["Zone", *ORDER_COLUMNS, "", "Gap", "A"], shared=shared_strings
    )
    expected = {
        **make_order_line(),
        **{name: value for name, (_, value) in cases.items()},
    }
    assert collect_dicts(bronze_rows(decode_workbook_contents(spark, content))) == [
        {"workbook_id": 0, "sheet_row": 2, **expected, "extra_cells": ["a=5", "zone=b"]}
    ]


def test_supports_1900_and_1904_date_systems(spark):
    lines = [
        make_order_line(order_date=number(serial, BUILT_IN_DATE))
        for serial in ("1", "61", "1E9")
    ]
    bronze_df = bronze_rows(
        decode_workbook_contents(
            spark, build_workbook(*lines), build_workbook(*lines, from_1904=True)
        )
    )
    assert [
        text
        for *_, text in collect_sorted_tuples(
            bronze_df, "workbook_id", "sheet_row", "order_date"
        )
    ] == [
        *["1900-01-01 00:00:00", "1900-03-01 00:00:00", "1E9"],
        *["1904-01-02 00:00:00", "1904-03-02 00:00:00", "1E9"],
    ]


def test_skips_empty_rows_and_preserves_row_numbers(spark):
    headerless_cell_row = [None] * len(ORDER_COLUMNS) + ["no header"]
    content = build_xlsx_package(
        build_sheet_xml(
            [ORDER_COLUMNS, ["A"], [], ["NULL", ""], headerless_cell_row, ["A"]]
        )
    )
    assert collect_sorted_tuples(
        bronze_rows(decode_workbook_contents(spark, content)), "sheet_row", "order_id"
    ) == [(2, "A"), (6, "A")]


def test_decodes_cells_and_rows_without_addresses(spark):
    def build_row_xml(values):
        return (
            "<row>"
            + "".join(
                f'<c t="inlineStr"><is><t>{value}</t></is></c>' for value in values
            )
            + "</row>"
        )

    sheet_xml = f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{build_row_xml(ORDER_COLUMNS)}{build_row_xml(["A", "TBD"])}</sheetData></worksheet>'
    bronze_df = bronze_rows(
        decode_workbook_contents(spark, build_xlsx_package(sheet_xml))
    )
    assert collect_sorted_tuples(bronze_df, "sheet_row", "order_id", "order_date") == [
        (2, "A", "TBD")
    ]


def test_decodes_large_sheet_without_truncation(spark):
    lines = [
        make_order_line(
            order_id=f"PO{index}", remarks="<long> " * 4000 if index == 1500 else None
        )
        for index in range(2500)
    ]
    decoded_df = decode_workbook_contents(spark, build_workbook(*lines))
    assert_same_rows(bronze_rows(decoded_df).select(*ORDER_COLUMNS), lines)
    assert collect_sorted_tuples(intake_report(decoded_df), "data_rows") == [(2500,)]


def test_infers_date_format_from_first_non_null_value_in_column(spark):
    content = build_workbook(
        make_order_line(
            order_date=None, expected_delivery="TBD", actual_delivery="1/2/2024"
        ),
        make_order_line(
            order_date="25/12/2024",
            expected_delivery="25.12.2024",
            actual_delivery="2024-01-03",
        ),
        make_order_line(
            order_date="3/4/2024",
            expected_delivery="3/4/2024",
            actual_delivery=number("45296", BUILT_IN_DATE),
        ),
    )
    dates_df = infer_date_formats(sheet_cells(decode_workbook_contents(spark, content)))
    assert collect_sorted_tuples(
        dates_df, "field_name", "sheet_row", "inferred_layout", "parsed_date", "differs"
    ) == [
        ("actual_delivery", 2, "M/d/yyyy", datetime(2024, 1, 2), False),
        ("actual_delivery", 3, "M/d/yyyy", None, True),
        ("actual_delivery", 4, "M/d/yyyy", datetime(2024, 1, 5), False),
        ("expected_delivery", 2, None, None, False),
        ("expected_delivery", 3, None, datetime(2024, 12, 25), True),
        ("expected_delivery", 4, None, datetime(2024, 3, 4), False),
        ("order_date", 3, "d/M/yyyy", datetime(2024, 12, 25), True),
        ("order_date", 4, "d/M/yyyy", datetime(2024, 4, 3), True),
    ]


def test_header_queries(spark, tmp_path):
    files = [
        build_workbook(headers=ORDER_COLUMNS[1:]),
        build_workbook(headers=[" Order ID", "", *ORDER_COLUMNS[1:]]),
        b"",
    ]
    write_raw_file(
        tmp_path,
        WORKBOOKS,
        [make_upload_row(*id_and_content) for id_and_content in enumerate(files)],
    )
    assert collect_sorted_tuples(queries.required_columns(spark, tmp_path)) == [
        (0, "east", "orders-0.xlsx", "order_id")
    ]
    expected_headers = [
        (" Order ID", "order_id", 1),
        *[(name, name, 2) for name in sorted(ORDER_COLUMNS[1:])],
    ]
    assert (
        collect_sorted_tuples(queries.normalize_headers(spark, tmp_path))
        == expected_headers
    )


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing zone"
    (landing_dir / "east" / "2025").mkdir(parents=True)
    lines = [
        {**make_order_line(), "zone": "a"},
        {**make_order_line(carrier=" SWIFT HAUL"), "zone": "a"},
        {**make_order_line(), "zone": "b"},
    ]
    (landing_dir / "east" / "2025" / "first one.xlsx").write_bytes(
        build_workbook(*lines, headers=[*ORDER_COLUMNS, "Zone"])
    )
    (landing_dir / "second.XLSX").write_bytes(
        build_workbook(make_order_line(order_id="PO2"))
    )
    (landing_dir / "empty.xlsx").write_bytes(b"")
    (landing_dir / "text.xlsx").write_bytes(b"made up for the test: not a workbook")
    (landing_dir / "readme.txt").write_text("ignored")
    return landing_dir


def test_reads_workbooks_in_directory_as_uploads(spark, landing):
    assert collect_sorted_tuples(
        read_workbook_files(spark, str(landing)), "bucket_name", "object_key"
    ) == [
        ("default", "empty.xlsx"),
        ("default", "second.XLSX"),
        ("default", "text.xlsx"),
        ("east", "2025/first one.xlsx"),
    ]


def test_reloading_workbook_replaces_its_rows(spark, landing, lake):
    load_workbooks(spark, str(landing), lake.root)
    first_workbook_rows = [("PO1", ["zone=a"]), ("PO1", ["zone=b"])]
    assert collect_sorted_tuples(
        lake.read(WORKBOOK_SILVER), "order_id", "extra_cells"
    ) == [*first_workbook_rows, ("PO2", [])]
    assert ("text.xlsx", "unreadable") in collect_sorted_tuples(
        lake.read(WORKBOOK_LOG), "object_key", "problem"
    )

    load_workbooks(spark, str(landing), lake.root)
    assert collect_sorted_tuples(
        lake.read(WORKBOOK_SILVER), "order_id", "extra_cells"
    ) == [*first_workbook_rows, ("PO2", [])]

    (landing / "second.XLSX").write_bytes(build_workbook())
    load_workbooks(spark, str(landing / "second.XLSX"), lake.root)
    assert (
        collect_sorted_tuples(lake.read(WORKBOOK_SILVER), "order_id", "extra_cells")
        == first_workbook_rows
    )


def test_backfill_from_invalid_source_fails_and_leaves_lake_unchanged(
    spark, tmp_path, lake
):
    table_path = Path(
        write_raw_file(
            tmp_path, WORKBOOKS, [make_upload_row(1, build_workbook(make_order_line()))]
        )
    ).rename(tmp_path / "uploads")
    assert backfill(spark, str(table_path), lake.root).tables[FACT].count() == 1
    catalog_before = lake.catalog()
    invalid_dir = tmp_path / "other"
    (invalid_dir / "below").mkdir(parents=True)
    (invalid_dir / "notes.txt").touch()
    for source in (invalid_dir, tmp_path / "absent"):
        with pytest.raises(FileNotFoundError):
            backfill(spark, str(source), lake.root)
    (invalid_dir / "empty.xlsx").touch()
    with pytest.raises(QualityGateError, match="no acceptable workbook"):
        backfill(spark, str(invalid_dir), lake.root)
    assert lake.catalog() == catalog_before


def test_iso_date_cells_and_escape_sequences_are_decoded_in_silver(spark, tmp_path):
    iso_dates = {"order_date": "2024-01-05T07:30:00", "actual_delivery": "2024-01-09"}
    date_cells = {
        column: Cell('t="d"', f"<v>{value}</v>") for column, value in iso_dates.items()
    }
    escaped_strings = {
        "carrier": "Swift Haul_x000D_",
        "order_id": "_x005F_x000D__xD83D__xDC4D_",
    }
    write_raw_file(
        tmp_path,
        WORKBOOKS,
        [
            make_upload_row(
                1, build_workbook(make_order_line(**date_cells, **escaped_strings))
            )
        ],
    )
    assert collect_sorted_tuples(
        queries.silver_from_workbooks(spark, tmp_path), *date_cells, *escaped_strings
    ) == [(datetime(2024, 1, 5, 7, 30), datetime(2024, 1, 9), "Swift Haul", "_x000D_👍")]


def test_sheet_over_column_limit_is_unreadable_and_large_sheet_is_not_buffered(
    spark, monkeypatch
):
    monkeypatch.setattr("orderlake.sources.workbooks.HELD_BYTES", 0)
    sheet_xml = build_sheet_xml(
        [[*ORDER_COLUMNS, "far"], *[["PO1", *[None] * 24, "x"]] * 300]
    )
    upload_rows = [
        make_upload_row(
            workbook_id, build_xlsx_package(sheet_xml.replace('r="Z', f'r="{column}'))
        )
        for workbook_id, column in enumerate(["XFD", "XFE"])
    ]
    report_df = intake_report(
        decode_workbooks(create_df(spark, upload_rows, WORKBOOK_FILES))
    )
    expected = [("loadable", ["far"], 300), ("unreadable", None, None)]
    assert (
        collect_sorted_tuples(report_df, "status", "extra_columns", "data_rows")
        == expected
    )


def test_backfill_rejects_invalid_files_and_deduplicates_across_workbooks(
    spark, tmp_path, lake
):
    files = [
        build_workbook(make_order_line(), make_order_line(order_id="PO2")),
        build_workbook(
            make_order_line(carrier="SWIFT HAUL"), make_order_line(quantity_received=5)
        ),
        build_workbook(),
        build_workbook(
            make_order_line(order_id="PO8", product_id=None, warehouse_id=None)
        ),
        build_workbook(
            make_order_line(order_id="PO9"),
            make_order_line(order_id="PO9", supplier_country="INDIA"),
        ),
        b"",
    ]
    source = write_raw_file(
        tmp_path,
        WORKBOOKS,
        [make_upload_row(*id_and_content) for id_and_content in enumerate(files)],
    )
    for _ in range(2):
        report = collect_sorted_tuples(backfill(spark, source, lake.root).report)
        assert (FACT, 3, Decimal(65), True, 3, 3) in report and len(report) == 10
        assert lake.read(FACT).count() == 3
    assert collect_sorted_tuples(
        lake.read(BACKFILL_LOG), "workbook_id", "problem", "failed_gate"
    )[3:] == [
        (3, None, "null_product_id"),
        (4, None, "conflicting_supplier_id"),
        (5, "unreadable", None),
    ]

    write_raw_file(
        tmp_path,
        WORKBOOKS,
        [make_upload_row(6, build_workbook(make_order_line(product_name="Nut")))],
    )
    assert not backfill(spark, source, lake.root).published
    assert (lake.read(SILVER).count(), lake.read(FACT).count()) == (4, 3)


@pytest.fixture(scope="module")
def sample(data_root):
    """Decode the sample workbooks with the reference reader into ``{workbook_id: (status, rows)}``."""
    return {
        row["workbook_id"]: decode_workbook_reference(row["file_bytes"])
        for row in read_rows(data_root / "sf0.1", WORKBOOKS)
    }


def test_decoded_sample_workbooks_match_reference_reader(spark, data_root, sample):
    report_df = queries.workbook_intake_report(spark, data_root / "sf0.1")
    assert collect_sorted_tuples(report_df, "workbook_id", "status", "data_rows") == [
        (workbook_id, status, len(rows) if status == "loadable" else None)
        for workbook_id, (status, rows) in sorted(sample.items())
    ]
    expected = [
        {"workbook_id": workbook_id, **row}
        for workbook_id, (_, rows) in sample.items()
        for row in rows
    ]
    assert_same_rows(queries.read_workbooks(spark, data_root / "sf0.1"), expected)


def test_silver_from_sample_workbooks_matches_sql_over_reference_rows(
    spark, data_root, sample, tmp_path
):
    reference_rows = {
        (upload_id, row["sheet_row"]): {"upload_id": upload_id, **row}
        for upload_id, (_, rows) in sample.items()
        for row in rows
    }
    write_raw_file(tmp_path, UPDATES, reference_rows.values())
    expected = {}
    for row in run_duckdb_statement(tmp_path, "enriched_rows"):
        workbook_id, sheet_row, _ = (
            row.pop("upload_id"),
            row.pop("sheet_row"),
            row.pop("uploaded_at"),
        )
        row = {
            "workbook_id": workbook_id,
            **row,
            "extra_cells": reference_rows[workbook_id, sheet_row]["extra_cells"],
        }
        expected[repr(row)] = row

    silver_df = queries.silver_from_workbooks(spark, data_root / "sf0.1")
    assert_same_rows(silver_df.drop(*LINEAGE_COLUMNS), list(expected.values()))
    lineage_rows = collect_sorted_tuples(
        silver_df.select("workbook_id", *LINEAGE_COLUMNS).distinct()
    )
    assert (
        len(lineage_rows)
        == len({upload_id for upload_id, *_ in lineage_rows})
        == len({uuid.UUID(batch_id) for _, batch_id, _ in lineage_rows})
    )


def test_sample_backfill_matches_rows_of_workbooks_passing_sql_quality_gates(
    spark, data_root, sample, tmp_path
):
    reference_rows = {
        (upload_id, row["sheet_row"]): {"upload_id": upload_id, **row}
        for upload_id, (_, rows) in sample.items()
        for row in rows
    }
    write_raw_file(tmp_path, UPDATES, reference_rows.values())
    rejected_ids = {
        upload_id for upload_id, (status, _) in sample.items() if status != "loadable"
    }
    rejected_ids |= {
        row["upload_id"]
        for row in run_duckdb_statement(tmp_path, "upload_gate_report")
        if not row["passed"]
    }
    expected = {}
    for row in run_duckdb_statement(tmp_path, "enriched_rows"):
        workbook_id, sheet_row, _ = (
            row.pop("upload_id"),
            row.pop("sheet_row"),
            row.pop("uploaded_at"),
        )
        row["extra_cells"] = reference_rows[workbook_id, sheet_row]["extra_cells"]
        if workbook_id not in rejected_ids:
            expected[repr(row)] = row

    result = backfill(
        spark, raw_table_path(data_root / "sf0.1", WORKBOOKS), str(tmp_path / "lake")
    )
    assert_same_rows(
        result.tables[SILVER].drop(*LINEAGE_COLUMNS), list(expected.values())
    )
    counts = set(
        collect_sorted_tuples(result.report, "accepted_workbooks", "rejected_workbooks")
    )
    assert counts == {(len(sample) - len(rejected_ids), len(rejected_ids))}
