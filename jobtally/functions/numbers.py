"""Sums, ratios and rounding with explicit null handling and precision rules."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, expr, lit, when

# Tolerance for threshold comparisons, needed because nowcast values are fractional.
EPSILON = 1e-9

# Annual employment is a multiple of 1/12 (monthly counts) or 1/100 (legacy records), so it is
# always an exact multiple of 1/300.
_FIXED_POINT_SCALE = 300


def job_months() -> Column:
    """Sum a report's three monthly employment counts. Null if any month is missing."""
    return expr("bigint(m1emp) + m2emp + m3emp")


def exact_job_sum(column: str) -> Column:
    """Sum annual employment in fixed-point arithmetic, so the result is independent of row order.

    Totals ending in exactly .5 are common, and a floating-point sum could fall on either side of that
    rounding boundary depending on partitioning.
    """
    return expr(
        f"sum(bigint(rint({column} * {_FIXED_POINT_SCALE}))) / {_FIXED_POINT_SCALE}"
    )


def round_half_even(column: str) -> Column:
    """Round to the nearest integer, with ties going to the even one."""
    return expr(f"bigint(rint({column}))")


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its name. Nulls are ignored, and an all-null group sums to null."""
    return [expr(f"sum({name}) AS {name}") for name in columns]


def is_one_of(column: str, values: Iterable[int]) -> Column:
    """Return whether a column's value is one of the given integers, such as years or levels."""
    in_list = ", ".join(f"{value:d}" for value in sorted(values))
    return expr(f"{column} IN ({in_list})" if in_list else "false")


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, treating nulls as 0."""
    return coalesce_zero(F.sum(value))


def sum_if_complete(column: str, where: Column | None = None) -> Column:
    """Sum the rows matching ``where``. Null if no rows match or any matching value is null."""
    condition = lit(True) if where is None else where
    return when(
        ~bool_or(condition & col(column).isNull()), F.sum(when(condition, col(column)))
    )
