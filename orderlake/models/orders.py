"""Order-time prediction of late delivery, lead time and inspection rejection.

All three are linear models over features known at order time: route, product category, season, supplier and order
size. Categorical features are target-encoded by joining an aggregate, so the models support any number of suppliers
or warehouses and have about ten coefficients at any scale.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import elapsed_days
from orderlake.functions.numbers import total
from orderlake.functions.shapes import unpivot_columns
from orderlake.operators.checkpoints import settle
from orderlake.operators.cleaning import drop_null_rows
from orderlake.operators.joins import MAX_HOT_KEYS
from orderlake.operators.parallel import deal_out
from orderlake.rules import REJECTED
from orderlake.schemas import TIMESTAMP

PASSED = "Passed"

ORDER_ATTRIBUTES = (
    "supplier_id",
    "supplier_country",
    "category",
    "warehouse_id",
    "carrier",
    "transport_mode",
    "priority",
)
KNOWN_AT_ORDER_TIME = (
    "order_id",
    "order_date",
    "expected_delivery",
    "product_id",
    "quantity_ordered",
    *ORDER_ATTRIBUTES,
)
INPUT_COLUMNS = (*KNOWN_AT_ORDER_TIME, "actual_delivery", "inspection_status")

_ROUTE_FACTORS = ("supplier_country", "warehouse_id", "carrier", "transport_mode")
_DELIVERY_FACTORS = ("supplier_id", *_ROUTE_FACTORS, "priority", "month")
_INSPECTION_FACTORS = ("supplier_id", "category")

_LEVEL = ["factor", "value"]
_FOLDS = 10
_REG_PARAM = 0.003


def build_order_outcomes(orders: DataFrame, cutoff: date) -> DataFrame:
    """Aggregate cleaned rows to one row per dated order, with its order-time features and outcomes.

    Lines are deduplicated on order-time columns only, so neither duplicates nor fields filled in later, such as
    remarks, can leak into a prediction through the line count. ``is_past`` marks orders placed before ``cutoff``.
    """
    inspection = F.col("inspection_status")
    lines = (
        deal_out(drop_null_rows(orders, "order_id"), ["order_id"])
        .groupBy(*KNOWN_AT_ORDER_TIME)
        .agg(
            F.max("actual_delivery").alias("arrived_at"),
            F.bool_or(
                F.when(inspection.isin(REJECTED, PASSED), inspection == REJECTED)
            ).alias("rejected"),
        )
    )
    placed_at = F.min("order_date")
    lead_time = F.max(elapsed_days(F.col("arrived_at"), F.col("order_date")))
    book = lines.groupBy("order_id").agg(
        (placed_at < F.lit(cutoff.isoformat()).cast(TIMESTAMP)).alias("is_past"),
        F.count("*").alias("lines"),
        F.sum("quantity_ordered").alias("units"),
        elapsed_days(F.max("expected_delivery"), placed_at).alias("promised_days"),
        F.bool_or(F.col("arrived_at") > F.col("expected_delivery")).alias("was_late"),
        F.bool_or("rejected").alias("was_rejected"),
        F.when(lead_time >= 0, lead_time).alias("actual_days"),
    )
    return drop_null_rows(book, "is_past")


def late_delivery_risk(orders: DataFrame, cutoff: date) -> DataFrame:
    """Predict the late-delivery probability of orders placed on or after ``cutoff``, training on earlier orders."""
    book = build_order_outcomes(orders, cutoff)
    return _predict_risk(
        book, orders, "was_late", "late_probability", _DELIVERY_FACTORS, prior_orders=8
    )


def inspection_rejection_risk(orders: DataFrame, cutoff: date) -> DataFrame:
    """Predict the rejection probability of orders placed on or after ``cutoff``, training on earlier orders."""
    book = build_order_outcomes(orders, cutoff)
    return _predict_risk(
        book,
        orders,
        "was_rejected",
        "rejection_probability",
        _INSPECTION_FACTORS,
        prior_orders=30,
    )


def lead_time_prediction(orders: DataFrame, cutoff: date) -> DataFrame:
    """Predict the lead time in days of orders placed on or after ``cutoff``, training on earlier orders.

    The target is the delay relative to the promised lead time. To predict the typical delay rather than the mean,
    outliers are clipped for training and the median residual is added to the prediction. All medians are over whole
    days or tenths of a day, so they can be computed exactly from a small frequency table.
    """
    book = settle(build_order_outcomes(orders, cutoff))
    actual = F.when(F.col("is_past"), F.col("actual_days"))
    promised = F.when(F.col("promised_days") >= 0, F.col("promised_days"))
    median_days, bounds = book.agg(
        F.median(actual), F.percentile(actual - promised, [0.03, 0.97])
    ).first()
    expected = F.coalesce(promised, F.lit(median_days or 0.0))
    if bounds is not None:
        delay = actual - promised
        label = F.when(
            delay.isNotNull(),
            F.least(F.greatest(delay, F.lit(bounds[0])), F.lit(bounds[1])),
        )
        book = _with_features(
            book.withColumn("label", label), orders, _DELIVERY_FACTORS, prior_orders=5
        )
        model = LinearRegression(solver="normal", regParam=_REG_PARAM).fit(
            drop_null_rows(book, "label")
        )
        book = model.transform(book)
        median_residual = book.agg(
            F.median(F.round(delay - F.col("prediction"), 1))
        ).first()[0]
        expected = F.round(expected + F.col("prediction") + median_residual)
    predicted = F.greatest(expected, F.lit(0.0)).alias("predicted_days")
    return book.filter(~F.col("is_past")).select(
        "order_id", "actual_days", "promised_days", predicted
    )


def _predict_risk(
    book: DataFrame,
    lines: DataFrame,
    outcome: str,
    name: str,
    factors: Sequence[str],
    prior_orders: int,
) -> DataFrame:
    """Score new orders, falling back to the smoothed base rate unless the training data contains both classes."""
    book = settle(book).withColumn(
        "label", F.when(F.col("is_past"), F.col(outcome).cast("double"))
    )
    labelled_count, positive_count = book.agg(
        F.count("label"), F.count_if(F.col("label") == 1)
    ).first()
    probability = F.lit((positive_count + 1) / (labelled_count + 2))
    if 0 < positive_count < labelled_count:
        book = _with_features(book, lines, factors, prior_orders)
        model = LogisticRegression(regParam=_REG_PARAM, maxIter=20).fit(
            drop_null_rows(book, "label")
        )
        book = model.transform(book)
        probability = vector_to_array("probability")[1]
    return book.filter(~F.col("is_past")).select(
        "order_id", outcome, probability.alias(name)
    )


def _with_features(
    book: DataFrame, lines: DataFrame, factors: Sequence[str], prior_orders: int
) -> DataFrame:
    """Add a ``features`` vector to order-level data in which training rows have a non-null ``label``.

    Each factor level is target-encoded as the mean deviation of its labels from the global mean, smoothed with a
    pseudo-count of ``prior_orders``. Unseen levels encode to 0. Each order gets the mean encoding of the levels on its
    lines. Training rows use out-of-fold encodings to avoid target leakage.
    """
    label = F.col("label")
    deviation = (label - book.agg(F.avg(label)).first()[0]).alias("deviation")
    fold = F.when(
        label.isNotNull(), F.pmod(F.xxhash64("order_id"), F.lit(_FOLDS))
    ).alias("fold")
    repartition = partial(deal_out, keys=["order_id"], like=lines)
    attributes = lines.withColumn("month", F.month("order_date")).select(
        "order_id", *factors
    )
    labelled = repartition(attributes).join(
        repartition(book.select("order_id", deviation, fold)), "order_id"
    )
    levels = labelled.select(
        "order_id", unpivot_columns(factors, *_LEVEL), "deviation", "fold"
    )
    levels = settle(drop_null_rows(levels, "value").distinct())

    def encode_out_of_fold(held_out_fold: int) -> Column:
        out_of_fold = F.when(F.col("fold") != held_out_fold, F.col("deviation"))
        return F.zeroifnull(F.sum(out_of_fold)) / (F.count(out_of_fold) + prior_orders)

    fold_encodings = F.array(*map(encode_out_of_fold, range(_FOLDS + 1)))
    encodings = settle(
        levels.groupBy(*_LEVEL).agg(
            fold_encodings.alias("records"), F.count("*").alias("orders")
        )
    )
    encoding = F.col("records")[F.coalesce("fold", F.lit(_FOLDS))].alias("record")
    encoded = _with_target_encodings(levels, encodings, lines).select(
        "order_id", "factor", encoding
    )
    means = [
        F.avg(F.when(F.col("factor") == factor, F.col("record"))).alias(f"of_{factor}")
        for factor in factors
    ]
    order_encodings = repartition(encoded).groupBy("order_id").agg(*means)
    size_features = map(_log1p_clipped, ("lines", "units", "promised_days"))
    feature_exprs = [
        *[F.zeroifnull(f"of_{factor}") for factor in factors],
        *size_features,
    ]
    joined = repartition(book).join(order_encodings, "order_id", "left")
    return settle(
        joined.withColumn("features", array_to_vector(F.array(*feature_exprs)))
    )


def _with_target_encodings(
    levels: DataFrame, encodings: DataFrame, lines: DataFrame
) -> DataFrame:
    """Join each row to its level's target encodings, broadcasting the hot keys to avoid partition skew."""
    hot = F.broadcast(
        encodings.filter(
            F.col("orders") * MAX_HOT_KEYS > encodings.agg(total("orders")).first()[0]
        )
    )
    rare = deal_out(levels.join(hot, _LEVEL, "left_anti"), _LEVEL, like=lines)
    return levels.join(hot, _LEVEL).unionByName(
        rare.join(deal_out(encodings, _LEVEL, like=lines), _LEVEL)
    )


def _log1p_clipped(column: str) -> Column:
    return F.log1p(F.greatest(F.col(column), F.lit(0)))
