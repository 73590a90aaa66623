"""Attribute days of delivery delay to the supplier, the transport mode and the warehouse.

Simple averages confound the three: a supplier that ships by sea looks slow. Instead, each factor level gets an additive
effect, and all effects are fitted jointly by ridge regression. Rows are first aggregated to one cell per combination of
levels, which preserves the sufficient statistics for the fit.
"""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.numbers import ratio
from orderlake.functions.shapes import unpivot_columns
from orderlake.operators.checkpoints import Stage, settle, staging
from orderlake.operators.cleaning import drop_null_rows
from orderlake.operators.joins import join_on

FACTORS = ("supplier_id", "transport_mode", "warehouse_id")
LEVEL = ["factor", "factor_value"]

TOLERANCE_DAYS = 0.005

# Cap the number of levels per broadcast, since broadcasts are collected and resent on every iteration.
BROADCAST_LEVELS = 1_000
_CELLS_PER_TASK = 1_000_000


def delay_attribution(
    fact: DataFrame, penalty: float = 10.0, max_steps: int = 500
) -> DataFrame:
    """Return each factor level's row count, unadjusted mean delay, and ``effect_days`` relative to ``baseline_days``.

    The effects minimize the squared residuals plus ``penalty`` times the squared effects. Raises ``ArithmeticError``
    if they do not converge within ``max_steps`` iterations.
    """
    cells = settle(
        drop_null_rows(fact, "delivery_delay_days")
        .groupBy(*FACTORS)
        .agg(F.count("*").alias("rows"), F.sum("delivery_delay_days").alias("days"))
    )
    baseline = cells.agg(ratio(F.sum("days"), F.sum("rows"))).first()[0] or 0.0
    cells = cells.withColumn("excess", F.col("days") - F.col("rows") * baseline)
    averages = settle(
        cells.select(_explode_levels(*FACTORS), "rows", "days")
        .groupBy(*LEVEL)
        .agg(
            F.sum("rows").alias("row_count"),
            ratio(F.sum("days"), F.sum("rows")).alias("avg_delivery_delay_days"),
        )
    )
    cardinalities = dict.fromkeys(FACTORS, 0) | dict(
        averages.groupBy("factor").count().collect()
    )
    with staging(fact.sparkSession) as stage, _cache_partitioned_by(
        cells, max(cardinalities, key=cardinalities.get)
    ) as cached:
        effects = _with_join_hint(
            settle(
                _solve_conjugate_gradient(
                    cached, cardinalities, penalty, max_steps, stage
                )
            ),
            sum(cardinalities.values()),
        )
    return join_on(
        averages.withColumn("baseline_days", F.lit(baseline)), effects, LEVEL
    )


@contextmanager
def _cache_partitioned_by(cells: DataFrame, factor: str) -> Iterator[DataFrame]:
    """Cache the cells, partitioned and sorted by one factor's join key, to avoid that join's shuffle on each iteration.

    Join keys are wrapped in arrays to make them null-safe. A join would not preserve a single partition, so at least
    two are used.
    """
    num_partitions = max(
        2,
        cells.sparkSession.sparkContext.defaultParallelism,
        cells.count() // _CELLS_PER_TASK,
    )
    keyed = cells.withColumns(
        {f"{name}_key": F.array(F.col(name).cast("string")) for name in FACTORS}
    )
    cached = (
        keyed.repartition(num_partitions, f"{factor}_key")
        .sortWithinPartitions(f"{factor}_key")
        .persist()
    )
    try:
        yield cached
    finally:
        cached.unpersist()


def _with_join_hint(df: DataFrame, num_levels: int) -> DataFrame:
    return df.hint("broadcast" if num_levels <= BROADCAST_LEVELS else "merge")


def _explode_levels(*factors: str) -> Column:
    """Unpivot each cell into one row per factor."""
    return unpivot_columns(factors, *LEVEL)


def _solve_conjugate_gradient(
    cells: DataFrame,
    cardinalities: Mapping[str, int],
    penalty: float,
    max_steps: int,
    stage: Stage,
) -> DataFrame:
    """Run preconditioned conjugate gradient, keeping all vectors in a DataFrame to scale to any number of levels.

    Every eigenvalue of the system is at least ``penalty``, so the residual norm divided by ``penalty`` bounds the
    error of each effect.
    """
    residual = F.col("residual")
    direction = F.col("direction")
    diagonal = F.col("diagonal")
    norms = [F.sqrt(F.sum(residual**2)), F.sum(residual**2 / diagonal)]
    state = stage(
        cells.select(_explode_levels(*FACTORS), "rows", "excess")
        .groupBy(*LEVEL)
        .agg(
            (F.sum("rows") + penalty).alias("diagonal"),
            F.sum("excess").alias("residual"),
        )
        .withColumns({"effect_days": F.lit(0.0), "direction": residual / diagonal})
    )
    norm, rho = state.agg(*norms).first()
    steps = 0
    while norm is not None and not norm / penalty <= TOLERANCE_DAYS:
        if (steps := steps + 1) > max_steps or math.isnan(norm):
            raise ArithmeticError(
                f"The effects may still be off by {norm / penalty:.3g} days after {steps - 1} steps"
            )
        matvec = F.col("through_cells") + penalty * direction
        state = stage(
            join_on(
                state,
                _with_join_hint(
                    _multiply_by_gram_matrix(cells, cardinalities, state),
                    sum(cardinalities.values()),
                ),
                LEVEL,
            )
        )
        step_size = rho / state.agg(F.sum(direction * matvec)).first()[0]
        updates = {
            "effect_days": F.col("effect_days") + step_size * direction,
            "residual": residual - step_size * matvec,
        }
        state = state.withColumns(updates).drop("through_cells")
        norm, next_rho = state.agg(*norms).first()
        state = state.withColumn(
            "direction", residual / diagonal + next_rho / rho * direction
        )
        rho = next_rho
    return state.select(*LEVEL, "effect_days")


def _multiply_by_gram_matrix(
    cells: DataFrame, cardinalities: Mapping[str, int], state: DataFrame
) -> DataFrame:
    """Multiply ``direction`` by the Gram matrix: for each level, sum all three factors' directions over its rows."""
    for factor in sorted(FACTORS, key=cardinalities.get, reverse=True):
        directions = state.filter(F.col("factor") == factor).select(
            F.array("factor_value"), "direction"
        )
        cells = cells.join(
            _with_join_hint(
                directions.toDF(f"{factor}_key", f"of_{factor}"), cardinalities[factor]
            ),
            f"{factor}_key",
        )
    weighted = F.col("rows") * sum(F.col(f"of_{factor}") for factor in FACTORS)
    return (
        cells.select(_explode_levels(*FACTORS), weighted.alias("weighted"))
        .groupBy(*LEVEL)
        .agg(F.sum("weighted").alias("through_cells"))
    )
