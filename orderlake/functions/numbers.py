"""Sums and ratios that follow the lake's null-handling conventions, and numeric parsing of cell text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.schemas import COUNT, MONEY, PRICE

_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)\z"
_INTEGER_PATTERN = r"\A[+-]?(?:\d++\.?0*+|\.0++)\z"


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_money(amount: Column | str) -> Column:
    """Return ``total`` as an exact monetary amount that does not depend on partitioning."""
    return total(amount).cast(MONEY)


def ratio(dividend: Column, divisor: Column) -> Column:
    """Return the quotient as a double, or null if the divisor is 0 or either operand is null."""
    return F.try_divide(dividend.cast("double"), divisor.cast("double"))


def safe_ratio(dividend: Column, divisor: Column) -> Column:
    """Return ``ratio``, or 0 where it is undefined. Adding 0 normalizes the negative zero from ``0 / -1``."""
    return F.coalesce(ratio(dividend, divisor) + 0.0, F.lit(0.0))


def parse_price(text: Column, is_number: Column) -> Column:
    """Parse a price from plain decimal text or a numeric cell (exponent allowed), rounding half up to four places."""
    return F.when(is_number | text.rlike(_DECIMAL_PATTERN), text).try_cast(PRICE)


def parse_count(text: Column, is_number: Column) -> Column:
    """Parse a count from plain decimal text or a numeric cell. Fractional and overflowing values return null."""
    has_exponent = is_number & F.upper(text).contains("E")
    is_integer = text.rlike(_INTEGER_PATTERN) | (
        has_exponent & (text.try_cast("double") % 1 == 0)
    )
    return F.when(is_integer, text).try_cast("decimal(38,0)").try_cast(COUNT)
