"""Arithmetic and aggregate expressions shared by features and reports."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    expr,
    floor,
    isnull,
    lit,
    try_divide,
    when,
)

from rampwise.functions.columns import quoted

# Round means and coefficients to this precision before sorting, so that floating-point
# summation order cannot change a ranking.
RANKING_DECIMALS = 9


def clipped_ratio(numerator: str, denominator: str) -> Column:
    """Return the ratio of two columns clipped to [0, 1], or 0 if the denominator isn't positive."""
    numerator_sql = quoted(numerator)
    denominator_sql = quoted(denominator)
    return expr(
        f"IF({denominator_sql} > 0, least(1.0D, greatest(0.0D, {numerator_sql} / {denominator_sql})), 0.0D)"
    )


def minutes_between(start: str, end: str) -> Column:
    """Return the signed, fractional wall-clock minutes between two timezone-naive timestamps.

    Uses subtraction because `timestamp_diff` converts through the session time zone, which
    shifts timestamps that fall in a daylight saving gap.
    """
    return expr(f"bigint(CAST({end} - {start} AS DECIMAL(18, 6)) * 1000000) / 6e7")


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0."""
    return try_divide(part * 100.0, total)


def percent_of_rows(condition: Column) -> Column:
    """Return an aggregate for the percentage of rows that satisfy `condition`."""
    return percent(count_if(condition), count("*"))


def quantile_position(quantile: float, size: Column) -> Column:
    """Return a quantile's zero-based position among `size` sorted values as an exact decimal."""
    return lit(Decimal(str(quantile))) * (size - 1)


def interpolated_quantile(
    quantile: float, value: Column, cumulative_count: Column, size: Column
) -> Column:
    """Return an aggregate for the exact, linearly interpolated quantile of `size` values.

    `cumulative_count` is the running count of values in ascending order, including those
    represented by the current row.
    """
    position = quantile_position(quantile, size)
    lower = F.min(when(cumulative_count > floor(position), value))
    upper = F.min(when(cumulative_count > ceil(position), value))
    return lower + (upper - lower) * F.max((position % 1).cast("double"))


def order_descending(name: str) -> list[Column]:
    """Return ascending sort keys that put the largest value first and nulls last."""
    return [isnull(name), -F.round(name, RANKING_DECIMALS)]


def order_alphabetically(name: str) -> list[Column]:
    """Return ascending sort keys for code point order with nulls last."""
    return [isnull(name), col(name)]
