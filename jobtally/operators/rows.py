"""Skew-tolerant helpers for ranking, deduplicating, joining and unioning rows."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    lag,
    lit,
    pmod,
    when,
    xxhash64,
)

from jobtally.operators.partitioning import group_window

_SALT_BUCKETS_PER_GROUP = 4096


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_column``.

    Spark applies a limit on ``row_number`` within each task before the shuffle, so even a skewed key
    shuffles only ``n`` rows per task.
    """
    row_number = F.row_number().over(group_window(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= n)


def deduplicate_by_max(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key when sorted by the ``order_by`` columns descending, nulls last."""
    return top_n_per_key(
        df, keys, [desc_nulls_last(name) for name in order_by], 1, "_position"
    ).drop("_position")


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *figures: Column
) -> DataFrame:
    """Return the keys that occur more than once, with ``row_count`` and any additional aggregates."""
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("row_count"), *figures)
        .filter("row_count > 1")
    )


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join that treats null keys as equal."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def previous_year_value(column: str, series_keys: Sequence[str]) -> Column:
    """Return a yearly series' value for the immediately preceding year, or null if that year has no row."""
    window = group_window(*series_keys).orderBy("year")
    return when(lag("year").over(window) == col("year") - 1, lag(column).over(window))


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_source: str,
    **figures: tuple[Callable[[str], Column], str],
) -> DataFrame:
    """Add group-level aggregates to every row, salting to handle large groups. Rows with null keys are dropped.

    Each entry in ``figures`` pairs a function that can merge its own partial results (``sum``, ``min`` or
    ``max``) with its input column. A plain window would send a whole group to one task, so groups are salted
    by a hash of the ``salt_source`` column and only the partial aggregates are merged. ``df`` is read twice.
    """
    salted_df = df.withColumn(
        "_slice", pmod(xxhash64(salt_source), lit(_SALT_BUCKETS_PER_GROUP))
    )
    partial_aggs = [
        agg_fn(column).alias(name) for name, (agg_fn, column) in figures.items()
    ]
    final_aggs = {
        name: agg_fn(name).over(Window.partitionBy(key))
        for name, (agg_fn, _) in figures.items()
    }
    aggregates_df = (
        salted_df.groupBy(key, "_slice").agg(*partial_aggs).withColumns(final_aggs)
    )
    return salted_df.join(aggregates_df, [key, "_slice"]).drop("_slice")
