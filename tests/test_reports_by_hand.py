"""Boundary tests for each report, using small inputs and manually calculated expected results."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from orderlake.queries.catalog import QUERIES
from orderlake.queries.inputs import EVENTS, NOTICES, ORDERS, UPDATES
from orderlake.sources.notices import JOB_DETAIL_TYPE, JOB_SOURCE, SILVER_JOB
from tests.support import (
    write_raw_file,
    make_order_line,
    make_sheet_rows,
    collect_sorted_tuples,
)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a query on order lines built from overrides. Order IDs are unique by default."""

    def run_query(name: str, line_overrides: list[dict], *columns: str) -> list[tuple]:
        write_raw_file(
            tmp_path,
            ORDERS,
            [
                make_order_line(**{"order_id": f"PO{index}", **overrides})
                for index, overrides in enumerate(line_overrides)
            ],
        )
        return collect_sorted_tuples(QUERIES[name](spark, tmp_path), *columns)

    return run_query


def test_spend_growth_requires_positive_baseline_and_ytd_resets_each_year(report):
    prices = {"2023-01-31": 1, "2023-12-01": 2, "2024-01-01": 3}
    rows = [{"order_date": day, "unit_cost": price} for day, price in prices.items()]
    months = report(
        "spend_growth",
        rows,
        "order_month",
        "spend",
        "spend_ytd",
        "month_growth",
        "year_growth",
    )
    assert months[:3] == [
        ("2023-01", 10, 10, None, None),
        ("2023-02", 0, 10, -1, None),
        ("2023-03", 0, 10, None, None),
    ]
    assert months[11:] == [("2023-12", 20, 30, None, None), ("2024-01", 30, 30, 0.5, 2)]


def test_top_suppliers_excludes_tied_sixth_supplier_but_counts_its_spend(report):
    rows = [
        {"supplier_id": name, "unit_cost": 5 if name == "z" else 1} for name in "abcdEz"
    ]
    top_suppliers = report(
        "top_suppliers_by_category", rows, "ranking", "supplier_id", "spend_share"
    )
    assert top_suppliers == [
        (1, "z", 0.5),
        (2, "E", 0.1),
        (3, "a", 0.1),
        (4, "b", 0.1),
        (5, "c", 0.1),
    ]


def test_spend_classes_change_at_exactly_80_and_95_percent(report):
    rows = [
        {"supplier_id": name, "unit_cost": price}
        for name, price in zip("abcde", (60, 20, 15, 5, 0))
    ]
    classes = report(
        "supplier_spend_concentration",
        rows,
        "supplier_id",
        "cumulative_share",
        "spend_class",
    )
    assert classes == [
        ("a", 0.6, "A"),
        ("b", 0.8, "A"),
        ("c", 0.95, "B"),
        ("d", 1, "C"),
    ]


def test_unit_cost_changes_compare_daily_max_prices(report):
    prices = [
        ("2021-01-01", 4),
        ("2021-01-02", 1),
        ("2021-01-02 23:59:59", 4),
        ("2022-01-01", 0),
        ("2024-01-01", 5),
    ]
    rows = [{"order_date": day, "unit_cost": price} for day, price in prices]
    assert report("unit_cost_changes", rows) == [
        ("S1", "P1", date(2024, 1, 1), 5, date(2021, 1, 2), 4, 0.25)
    ]


def test_outliers_require_over_5x_deviation_and_at_least_five_prices(report):
    rows = [{"unit_cost": price} for price in ("1.9999", 2, 10, 11, 50, "50.0001")]
    rows += [{"product_id": "rare", "unit_cost": price} for price in (1, 1, 1, 99, 0)]
    outliers = report(
        "unit_cost_outliers", rows, "unit_cost", "usual_unit_cost", "direction"
    )
    assert outliers == [
        (Decimal("1.9999"), 10, "low"),
        (Decimal("50.0001"), 10, "high"),
    ]


def test_single_line_marks_entire_order_late_short_or_open(report):
    second_lines = {
        "just in time": {"actual_delivery": "2024-01-10"},
        "late": {"actual_delivery": "2024-01-10 00:00:01"},
        "short": {"quantity_received": 9},
        "open": {"actual_delivery": None},
    }
    rows = [
        {"order_id": order_id, **overrides}
        for order_id, second_line in second_lines.items()
        for overrides in ({}, second_line)
    ]
    assert report("supplier_on_time_in_full", rows) == [("S1", 4, 3, 2, 2, 1, 1 / 3)]


def test_line_is_open_until_delivered_and_overdue_after_expected_date(report):
    late_line = {
        "expected_delivery": "2024-01-06 08:00:00",
        "actual_delivery": "2024-01-08",
    }
    rows = [
        late_line,
        {**late_line, "order_status": "cancelled"},
        {**late_line, "actual_delivery": "2024-01-05 23:00:00"},
    ]
    daily_backlog = [
        (day.day, *metrics) for _, day, *metrics in report("open_order_backlog", rows)
    ]
    assert daily_backlog == [(5, 1, 0, 10), (6, 1, 0, 10), (7, 1, 1, 10), (8, 0, 0, 0)]


def test_lane_median_excludes_negative_lead_times_and_averages_middle_values(report):
    rows = [
        {"actual_delivery": day}
        for day in ("2024-01-04", "2024-01-05", "2024-01-12", None)
    ]
    assert report("lane_performance", rows) == [
        ("India", "Pune", "Road", "Swift Haul", 4, 3, 1 / 3, 3.5, 0.5)
    ]


def test_lead_time_percentiles_are_not_interpolated(report):
    rows = [
        {"actual_delivery": str(date(2024, 1, 5) + timedelta(days))}
        for days in (-1, *range(1, 101))
    ]
    assert [row[3:] for row in report("lead_time_percentiles", rows)] == [
        (100, 50, 90, 99)
    ] * 2


def test_rolling_window_includes_89_preceding_days(report):
    rows = [{"order_date": "2024-01-01 23:00:00", "actual_delivery": "2024-01-12"}]
    rows += [
        {"order_date": day, "actual_delivery": None}
        for day in ("2024-03-30", "2024-03-31")
    ]
    window_metrics = [row[2:] for row in report("supplier_rolling_quality", rows)]
    assert window_metrics == [(1, 1, 1, 2), (2, 1, 0.5, 2), (2, 0, 0, None)]


def test_issue_patterns_require_30_rows_and_25_percent_lift(report):
    # 80 of the 100 rows have a quality issue.
    carriers = (
        [("Thirty", 0)] * 30
        + [("Too Few", 0)] * 29
        + [("Mixed", 0)] * 21
        + [("Mixed", 2)] * 20
    )
    rows = [{"carrier": name, "unit_cost": price} for name, price in carriers]
    patterns = report("quality_issue_drivers", rows, "carrier", "row_count", "lift")
    assert patterns == [("Thirty", 30, 1.25)] * (1 + 5 + 10)


def test_row_violating_multiple_rules_counts_for_each_but_not_as_sole_violation(report):
    rules = report(
        "quality_rule_summary",
        [{}, {"quantity_received": 11}, {"quantity_received": 11, "unit_cost": 0}],
    )
    assert len(rules) == 10
    violated_rules = [row[1:] for row in rules if row[3]]
    assert violated_rules == [
        ("invalid_unit_cost", 3, 1, 0, 1 / 3, 5),
        ("quantity_issue", 3, 2, 1, 2 / 3, 32),
    ]


def test_date_correction_restates_both_months_as_of_upload_date(report, tmp_path):
    corrected_rows = make_sheet_rows(
        2,
        "2025-01-02",
        make_order_line(
            order_id="PO0", order_date="2024-02-01", actual_delivery=None, unit_cost=3
        ),
    )
    write_raw_file(
        tmp_path,
        UPDATES,
        make_sheet_rows(1, "2025-01-01 23:59:59", make_order_line(order_id=None))
        + corrected_rows,
    )
    assert [
        (day.day, *metrics) for day, *metrics in report("monthly_restatements", [{}])
    ] == [
        (1, "2024-01", 1, 1, 0, 20, 0),
        (2, "2024-01", 0, 0, 0, 0, -20),
        (2, "2024-02", 1, 1, 0, 30, 30),
    ]


def test_upload_outcome_uses_events_in_inclusive_one_hour_window(spark, tmp_path):
    uploaded_at = datetime(2025, 1, 1, 23, 30)
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)
    runs = [
        ("a", hour, "SUCCEEDED"),
        ("a", 0 * hour, "FAILED"),
        ("b", hour + microsecond, "SUCCEEDED"),
    ]
    runs += [
        ("b", microsecond, "TIMEOUT"),
        ("c", 0 * hour, "RUNNING"),
        ("d", -microsecond, "SUCCEEDED"),
    ]
    events = [
        (
            str(run_id),
            uploaded_at + delay,
            JOB_SOURCE,
            JOB_DETAIL_TYPE,
            (SILVER_JOB, str(run_id), state, "east", key, None),
        )
        for run_id, (key, delay, state) in enumerate(runs)
    ]
    s3_objects = [
        {"bucket": {"name": "east"}, "object": {"key": key}} for key in "abcd"
    ]
    records = [
        {"eventTime": uploaded_at.isoformat(), "s3": s3_object}
        for s3_object in s3_objects
    ]
    write_raw_file(tmp_path, EVENTS, events)
    write_raw_file(
        tmp_path, NOTICES, [(1, uploaded_at, json.dumps({"Records": records}))]
    )
    assert collect_sorted_tuples(
        QUERIES["stream_upload_outcomes"](spark, tmp_path),
        "object_key",
        "runs",
        "outcome",
        "loaded_at",
    ) == [
        ("a", 2, "loaded", uploaded_at + hour),
        ("b", 1, "failed", None),
        ("c", 1, "unfinished", None),
        ("d", 0, "not_started", None),
    ]
