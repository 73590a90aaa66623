"""Validate estimates against exact results and predictions against held-out orders."""

from collections import Counter
from datetime import date
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from orderlake.models import attribution, forecast, segments
from orderlake.queries import analysis, dashboard, predictions
from orderlake.queries.inputs import ORDERS, read_order_lines
from tests.messy import generate_messy_tables
from tests.support import (
    write_raw_file,
    collect_dicts,
    edit_distance,
    create_df,
    make_order_line,
    read_rows,
    run_duckdb_statement,
    collect_sorted_tuples,
)

ORDER_MODELS = {
    "late_probability": predictions.late_delivery_risk,
    "rejection_probability": predictions.inspection_rejection_risk,
    "predicted_days": predictions.lead_time_prediction,
}


@pytest.fixture(scope="module")
def messy_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("messy")
    for table, rows in generate_messy_tables(seed=3).items():
        write_raw_file(directory, table, rows)
    return directory


@pytest.fixture(params=["sample", "messy"])
def data_dir(request, data_root, messy_dir):
    return data_root / "sf0.01" if request.param == "sample" else messy_dir


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_late_delivery_risk_meets_auc_threshold_and_is_calibrated(
    spark, data_root, scale
):
    scored_pdf = (
        predictions.late_delivery_risk(spark, data_root / scale)
        .toPandas()
        .dropna(subset="was_late")
    )
    assert compute_roc_auc(scored_pdf.was_late, scored_pdf.late_probability) >= 0.72
    assert scored_pdf.late_probability.mean() == pytest.approx(
        scored_pdf.was_late.mean(), abs=0.08
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_rejection_risk_meets_auc_threshold(spark, data_root, scale):
    scored_pdf = (
        predictions.inspection_rejection_risk(spark, data_root / scale)
        .toPandas()
        .dropna(subset="was_rejected")
    )
    assert (
        compute_roc_auc(scored_pdf.was_rejected, scored_pdf.rejection_probability)
        >= 0.64
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_predicted_lead_time_has_lower_mae_than_promised_lead_time(
    spark, data_root, scale
):
    scored_pdf = (
        predictions.lead_time_prediction(spark, data_root / scale).toPandas().dropna()
    )
    model_mae = (scored_pdf.predicted_days - scored_pdf.actual_days).abs().mean()
    baseline_mae = (scored_pdf.promised_days - scored_pdf.actual_days).abs().mean()
    assert model_mae <= 0.93 * baseline_mae


def test_forecast_outperforms_seasonal_naive_baseline(spark, data_root):
    forecast_pdf = predictions.category_spend_forecast(
        spark, data_root / "sf0.1"
    ).toPandas()
    actual = forecast_pdf.actual_spend.astype(float)
    assert (forecast_pdf.forecast_spend - actual).abs().sum() < (
        forecast_pdf.last_year_spend.astype(float) - actual
    ).abs().sum()


def test_scored_orders_and_labels_match_silver(spark, messy_dir):
    cutoff = date(2024, 1, 15)
    silver_pdf = pd.DataFrame(run_duckdb_statement(messy_dir, "silver_rows"))
    expected = {name: [] for name in ORDER_MODELS}
    for order_id, lines_pdf in silver_pdf.groupby("order_id"):
        if lines_pdf.order_date.min() >= pd.Timestamp(cutoff):
            statuses = set(lines_pdf.inspection_status)
            actual_days = lines_pdf.lead_time_days.max()
            promised_days = (
                lines_pdf.expected_delivery.max() - lines_pdf.order_date.min()
            ).days
            was_late = (
                lines_pdf.is_delayed.any()
                if lines_pdf.delivery_delay_days.notna().any()
                else None
            )
            was_rejected = (
                "Rejected" in statuses if statuses & {"Rejected", "Passed"} else None
            )
            expected["late_probability"].append((order_id, was_late))
            expected["rejection_probability"].append((order_id, was_rejected))
            lead_times = (
                actual_days if actual_days >= 0 else None,
                None if pd.isna(promised_days) else promised_days,
            )
            expected["predicted_days"].append((order_id, *lead_times))
    for name, model in ORDER_MODELS.items():
        scored_rows = collect_sorted_tuples(model(spark, messy_dir, cutoff))
        assert [row[:-1] for row in scored_rows] == expected[name]
        assert all(
            0 <= row[-1] <= (1 if "probability" in name else 10_000)
            for row in scored_rows
        )


@pytest.mark.parametrize("name", ORDER_MODELS)
def test_predictions_have_no_target_leakage(spark, data_root, tmp_path, name):
    model = ORDER_MODELS[name]
    data_dir = data_root / "sf0.001"
    original_scores = dict(
        collect_sorted_tuples(model(spark, data_dir), "order_id", name)
    )
    outcome_overrides = {
        "actual_delivery": "2025-12-31",
        "quantity_received": 1,
        "defect_count": 99,
        "order_status": "Lost",
    }
    rows = []
    for row in read_rows(data_dir, ORDERS):
        altered_rows = [
            {
                **row,
                **outcome_overrides,
                "inspection_status": "Rejected",
                "remarks": remark,
            }
            for remark in ("one", "two")
        ]
        rows += altered_rows if row["order_id"] in original_scores else [row]
    write_raw_file(tmp_path, ORDERS, rows)
    assert dict(
        collect_sorted_tuples(model(spark, tmp_path), "order_id", name)
    ) == pytest.approx(original_scores, abs=1e-9)


@pytest.mark.parametrize("past_orders", [0, 1, 3])
def test_models_handle_little_or_no_training_data(spark, tmp_path, past_orders):
    sparse_order = {
        **dict.fromkeys(make_order_line()),
        "order_id": "bare",
        "order_date": "2024-07-01",
    }
    write_raw_file(
        tmp_path,
        ORDERS,
        [
            sparse_order,
            *[make_order_line(order_id=f"PO{i}") for i in range(past_orders)],
        ],
    )
    for name, model in ORDER_MODELS.items():
        ((order_id, prediction),) = collect_sorted_tuples(
            model(spark, tmp_path), "order_id", name
        )
        assert order_id == "bare" and 0 <= prediction <= (
            0.5 if "probability" in name else 5
        )


def test_models_return_no_rows_for_empty_input(spark, tmp_path):
    write_raw_file(tmp_path, ORDERS, [])
    other_models = (
        predictions.category_spend_forecast,
        predictions.supplier_segments,
        predictions.delay_attribution,
    )
    for query in (*ORDER_MODELS.values(), *other_models, dashboard.approx_order_counts):
        assert query(spark, tmp_path).collect() == []


def test_late_delivery_risk_distinguishes_high_cardinality_warehouse_ids(
    spark, tmp_path
):
    rows = []
    for warehouse in range(600):
        delivery_date = "2024-01-20" if warehouse % 2 else "2024-01-09"
        rows += [
            make_order_line(
                order_id=f"{warehouse}/{i}",
                warehouse_id=f"W{warehouse}",
                actual_delivery=delivery_date,
            )
            for i in range(6)
        ]
        rows.append(
            make_order_line(
                order_id=str(warehouse),
                warehouse_id=f"W{warehouse}",
                order_date="2024-08-01",
            )
        )
    write_raw_file(tmp_path, ORDERS, rows)
    risks = collect_sorted_tuples(
        predictions.late_delivery_risk(spark, tmp_path), "order_id", "late_probability"
    )
    assert len(risks) == 600 and all(
        abs(risk - int(warehouse) % 2) < 0.2 for warehouse, risk in risks
    )


def test_rejection_risk_uses_all_categories_in_order(spark, tmp_path):
    training_cases = enumerate([("Bolts", "Passed"), ("Glass", "Rejected")] * 60)
    rows = [
        make_order_line(
            order_id=str(order_id), category=category, inspection_status=status
        )
        for order_id, (category, status) in training_cases
    ]
    holdout_lines = [
        ("mixed", "P1", "Bolts"),
        ("mixed", "P2", "Glass"),
        ("plain", "P1", "Bolts"),
        ("plain", "P2", "Bolts"),
    ]
    rows += [
        make_order_line(
            order_id=order_id,
            product_id=product_id,
            category=category,
            order_date="2024-08-01",
        )
        for order_id, product_id, category in holdout_lines
    ]
    write_raw_file(tmp_path, ORDERS, rows)
    risks = dict(
        collect_sorted_tuples(
            predictions.inspection_rejection_risk(spark, tmp_path),
            "order_id",
            "rejection_probability",
        )
    )
    assert risks["mixed"] > risks["plain"] + 0.2


def test_forecast_uses_full_history(spark, tmp_path):
    # High-cost months are the majority of the full 60 months, but not of the last 48.
    rows = [
        make_order_line(
            order_date=get_mid_month_date(month - 18), unit_cost=3 if month < 34 else 2
        )
        for month in range(60)
    ]
    write_raw_file(tmp_path, ORDERS, rows)
    assert [
        row[-1]
        for row in collect_sorted_tuples(
            predictions.category_spend_forecast(spark, tmp_path)
        )
    ] == pytest.approx([30] * 6)


def get_mid_month_date(month_offset: int) -> str:
    return f"{2021 + month_offset // 12}-{month_offset % 12 + 1:02d}-15"


def test_booked_forecast_excludes_spend_undelivered_by_booking_date(spark, tmp_path):
    month_pairs = [
        (month, month + lag) for month in range(42) for lag in (0, 1, 2, 3)
    ] + [(42, 60)]
    write_raw_file(
        tmp_path,
        ORDERS,
        [
            make_order_line(
                order_date=get_mid_month_date(order_month),
                actual_delivery=get_mid_month_date(delivery_month),
            )
            for order_month, delivery_month in month_pairs
        ],
    )
    for booked_on, expected in (
        (None, [80] * 6),
        (date(2024, 12, 31), [80, 80, 80, 60, 40, 20]),
    ):
        forecast_df = forecast.category_spend_forecast(
            read_order_lines(spark, tmp_path, "category"),
            date(2024, 7, 1),
            6,
            booked_on,
        )
        assert [row[-1] for row in collect_sorted_tuples(forecast_df)] == pytest.approx(
            expected
        )


def test_forecast_extrapolates_trend_and_seasonality_ignoring_post_cutoff_data(
    spark, tmp_path
):
    def get_unit_cost(month: int) -> float:
        return round(100 * 1.01**month * (3 if month % 12 == 9 else 1), 4)

    rows = [
        make_order_line(
            order_date=get_mid_month_date(month), unit_cost=get_unit_cost(month)
        )
        for month in range(42)
    ]
    rows[20] = {**rows[20], "quantity_received": 10_000}
    rows += [
        make_order_line(order_date="2024-07-01", unit_cost=10**6),
        make_order_line(order_date="2024-08-01", category="Too New"),
    ]
    rows += [make_order_line(order_date="2019-01-01", category=None)]
    rows += [make_order_line(order_date="2024-06-01", category="Refunds", unit_cost=-5)]
    write_raw_file(
        tmp_path,
        ORDERS,
        [{**row, "actual_delivery": row["order_date"]} for row in rows],
    )
    result = collect_sorted_tuples(predictions.category_spend_forecast(spark, tmp_path))
    assert [row[0] for row in result] == ["Hardware"] * 6 + ["Refunds"] * 6 + [None] * 6
    assert (result[0][1], result[0][2], float(result[0][3])) == (
        "2024-07",
        10**7,
        pytest.approx(10 * get_unit_cost(30)),
    )
    expected = [10 * get_unit_cost(month) for month in range(42, 48)] + [0] * 12
    assert [row[4] for row in result] == pytest.approx(expected, rel=1e-4)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_meet_explained_variance_threshold(spark, data_root, scale):
    suppliers_pdf = predictions.supplier_segments(spark, data_root / scale).toPandas()
    features_pdf = suppliers_pdf[list(segments.FEATURE_COLUMNS)]
    scaled_pdf = (features_pdf - features_pdf.mean()) / features_pdf.std(ddof=0)
    within_cluster_sse = (
        (
            (scaled_pdf - scaled_pdf.groupby(suppliers_pdf.segment).transform("mean"))
            ** 2
        )
        .to_numpy()
        .sum()
    )
    assert set(suppliers_pdf.segment) == {1, 2, 3, 4, 5}
    assert within_cluster_sse <= 0.6 * (scaled_pdf**2).to_numpy().sum()


@pytest.mark.parametrize("points", [1, 2])
def test_suppliers_with_identical_features_share_segment(spark, points):
    rows = [(f"S{i}", 0.1, float(i % points), 0.0, 1.0) for i in range(6)] + [
        (None, 9.0, 9.0, 9.0, 9.0)
    ]
    schema = ", ".join(
        ["supplier_id string", *[f"{name} double" for name in segments.FEATURE_COLUMNS]]
    )
    performance_df = create_df(spark, rows, schema)
    pairs = set(
        collect_sorted_tuples(
            segments.supplier_segments(performance_df),
            "avg_delivery_delay_days",
            "segment",
        )
    )
    assert len(pairs) == len({segment for _, segment in pairs}) == points


def test_delay_attribution_raises_on_non_convergence(spark, messy_dir):
    with pytest.raises(ArithmeticError, match="after 1 steps"):
        attribution.delay_attribution(
            read_order_lines(spark, messy_dir, *attribution.FACTORS), max_steps=1
        )


def test_delay_effects_match_dense_ridge_solution(spark, data_dir):
    fact_rows = [
        row
        for row in run_duckdb_statement(data_dir, "fact_procurement")
        if row["delivery_delay_days"] is not None
    ]
    levels = list(
        {(factor, row[factor]) for row in fact_rows for factor in attribution.FACTORS}
    )
    design_matrix = np.array(
        [[row[factor] == value for factor, value in levels] for row in fact_rows],
        dtype=float,
    )
    delays = np.array([row["delivery_delay_days"] for row in fact_rows])
    effects = np.linalg.solve(
        design_matrix.T @ design_matrix + 10 * np.eye(len(levels)),
        design_matrix.T @ (delays - delays.mean()),
    )

    silver_df = read_order_lines(spark, data_dir, *attribution.FACTORS)
    result_df = attribution.delay_attribution(silver_df)
    assert {row[:2]: row[2:] for row in collect_sorted_tuples(result_df)} == {
        level: (
            indicator.sum(),
            pytest.approx(indicator @ delays / indicator.sum()),
            pytest.approx(delays.mean()),
            pytest.approx(effect, abs=0.005),
        )
        for level, indicator, effect in zip(levels, design_matrix.T, effects)
    }


def test_approx_counts_match_exact_counts_within_tolerance(spark, data_dir):
    def index_by_group(rows):
        return {
            (
                row["grouped_by"],
                row["warehouse_id"],
                row["order_month"],
                row["row_count"],
            ): row
            for row in rows
        }

    estimated = index_by_group(
        collect_dicts(dashboard.approx_order_counts(spark, data_dir))
    )
    exact = index_by_group(run_duckdb_statement(data_dir, "exact_order_counts"))
    assert estimated.keys() == exact.keys()
    count_pairs = [
        (estimated[group][f"approx_{metric}"], exact[group][metric])
        for group in exact
        for metric in ("orders", "products")
    ]
    assert all(
        abs(estimate - exact_count)
        <= (max(0.05 * exact_count, 2) if exact_count else 0)
        for estimate, exact_count in count_pairs
    )


def test_alias_candidates_match_brute_force(spark, data_dir):
    name_counts = Counter(
        row["supplier_name"]
        for row in run_duckdb_statement(data_dir, "cleaned_rows")
        if row["supplier_name"]
    )
    pairs = [
        (a, b, edit_distance(a.lower(), b.lower()), name_counts[a], name_counts[b])
        for a, b in combinations(sorted(name_counts), 2)
    ]
    expected = [pair for pair in pairs if pair[2] <= 2]
    assert (
        expected
        and collect_sorted_tuples(analysis.supplier_alias_candidates(spark, data_dir))
        == expected
    )
