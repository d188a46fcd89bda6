"""Pivot tables from long to wide format, and select or rename columns by rule."""

import re
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, map_from_entries, struct

from jobtally.operators.partitioning import sort_prefix_hash


def get_matching_columns(
    df: DataFrame, include: str = "", exclude: str | None = None
) -> list[str]:
    """Return the column names that contain a match for the regex ``include`` but not for ``exclude``."""
    included = [name for name in df.columns if re.search(include, name)]
    return [
        name for name in included if exclude is None or not re.search(exclude, name)
    ]


def rename_columns(
    df: DataFrame, rename_fn: Callable[[str], str], keep: Sequence[str] = ()
) -> DataFrame:
    """Rename every column not in ``keep``, raising ``ValueError`` if the resulting names collide."""
    new_names = [name if name in keep else rename_fn(name) for name in df.columns]
    duplicates = sorted(
        name for name, count in Counter(map(str.lower, new_names)).items() if count > 1
    )
    if duplicates:
        raise ValueError(
            f"renaming gives several columns the name {', '.join(duplicates)}"
        )
    return df.toDF(*new_names)


def pivot_periods(
    df: DataFrame, keys: Sequence[str], period_column: str, value_column: str
) -> DataFrame:
    """Pivot to one row per key and one column per period, such as a year, in ascending order.

    The distinct periods are collected first, so ``df`` should be cheap to read twice. Aggregating each
    series into a map takes one shuffle where ``pivot`` takes two, and fails on a duplicate period instead
    of silently choosing a value.
    """
    periods = sorted(df.select(period_column).distinct().collect())
    by_period = map_from_entries(
        collect_list(struct(col(period_column).cast("string"), value_column))
    )
    series_df = df.groupBy(sort_prefix_hash(*keys), *keys).agg(
        by_period.alias("by_period")
    )
    return series_df.selectExpr(
        *keys, *[f"by_period['{period}'] AS `{period}`" for (period,) in periods]
    )
