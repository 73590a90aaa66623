"""Optimizations for building and evaluating large expressions. None of them affect results."""

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

Built = TypeVar("Built")


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize an expression builder per Spark context. Callers must not mutate the cached result.

    Each operation in an expression takes several JVM calls, and cleaning an order takes thousands of operations.
    """

    @lru_cache(maxsize=512)
    def build_cached(
        _context: SparkContext, *args: Hashable, **options: Hashable
    ) -> Built:
        return build(*args, **options)

    return wraps(build)(
        lambda *args, **options: build_cached(
            SparkContext.getOrCreate(), *args, **options
        )
    )


@built_once
def on_columns(
    function: Callable[..., Column], *names: str, **options: Hashable
) -> Column:
    """Apply ``function`` to the named columns and cache the resulting expression."""
    return function(*map(F.col, names), **options)


def isolate_codegen(expr: Column) -> Column:
    """Make Spark evaluate ``expr`` in a separate generated method, without changing its value.

    Spark generates one method per projection, and the JVM does not JIT-compile methods above 8 KB, so they run at half
    speed. Subexpression elimination moves a repeated expression out of that method and evaluates it only once.
    """
    return F.greatest(expr, expr)
