"""Helpers for partitioning, sorting within partitions and choosing join strategies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import broadcast, expr, xxhash64

from jobtally.session import get_shuffle_task_count

MAX_BROADCAST_ROWS = 500_000


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key for work that is compute-heavy relative to the data size. Group sizes must be bounded.

    The partition count is explicit because Spark would otherwise size partitions by bytes and run too few tasks.
    """
    return df.repartition(get_shuffle_task_count(df.sparkSession), *keys)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame that has fewer partitions than cores; otherwise return it without a shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def sort_prefix_hash(*keys: str) -> Column:
    """Return a hash of the keys to use as the leading column wherever Spark groups by sorting.

    Spark compares the first eight bytes of the first sort column quickly and everything else slowly. Years,
    states and zero-padded IDs barely differ in that prefix; a hash does, and leaves the groups unchanged.
    """
    return expr(f"hash({', '.join(keys)})")


def group_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by the keys, optimized for a very large number of small groups.

    Spark sorts again for each ``select`` that uses it; to share one sort, add ``sort_prefix_hash`` as a column.
    """
    return Window.partitionBy(sort_prefix_hash(*keys), *keys)


def broadcast_if_small(lookup: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow lookup table if its precomputed row count is small; otherwise let Spark decide.

    Spark overestimates the size of data derived from a large table, and would only learn the actual size after
    shuffling the other side of the join.
    """
    return broadcast(lookup) if row_count <= MAX_BROADCAST_ROWS else lookup


def left_join_skewed(
    df: DataFrame, aggregate_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join an aggregate to a DataFrame whose join key may be skewed.

    If the aggregate is too large to broadcast, Spark splits the hot key across many tasks, but only when
    both sides are shuffled for the join itself. The aggregate is therefore repartitioned to discard its existing
    partitioning, by hash rather than round-robin so that task retries are deterministic.
    """
    return df.join(aggregate_df.repartition(xxhash64(*keys)), list(keys), "left")
