"""Select releases of external time series, join their catalog names and resample them.

Observations are deduplicated before any window is applied, which bounds each series to one row per date
and release.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    last,
    lit,
    make_date,
    row_number,
    trunc,
    when,
)

from jobtally.operators.partitioning import sort_prefix_hash

SERIES_KEY = ("series_id", "geo")
OBSERVATION_KEY = (*SERIES_KEY, "obs_date")


def filter_by_provider(observations_df: DataFrame, provider: str) -> DataFrame:
    """Return the observations from one provider: ``forecast``, ``macro`` or ``labor``."""
    return observations_df.filter(col("provider") == provider)


def release(observations_df: DataFrame, vintage: str) -> DataFrame:
    """Return the distinct observations of one release."""
    return observations_df.filter(col("vintage") == vintage).distinct()


def release_summary_aggregates() -> list[Column]:
    """Return aggregates that summarize a stored release: row count, null value count and series count."""
    return [
        count("*").alias("row_count"),
        count_if(col("value").isNull()).alias("null_values"),
        count_distinct(*SERIES_KEY).alias("series_count"),
    ]


def get_latest_release(
    observations_df: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct observations of each series' latest release, without filling gaps from older ones."""
    return (
        observations_df.select(*OBSERVATION_KEY, "vintage", "value", *extra_columns)
        .distinct()
        .withColumn(
            "newest", F.max("vintage").over(Window.partitionBy("geo", "series_id"))
        )
        .filter("vintage = newest")
        .drop("newest")
    )


def get_catalog_entries(catalog_df: DataFrame, list_name: str) -> DataFrame:
    """Return the catalog entries in the given list."""
    return catalog_df.filter(col("list_name") == list_name)


def filter_listed_series(
    observations_df: DataFrame, entries_df: DataFrame
) -> DataFrame:
    """Keep observations whose series is listed in ``entries_df``. Ids must match exactly."""
    return observations_df.join(entries_df, "series_id", "left_semi")


def join_series_names(
    observations_df: DataFrame, entries_df: DataFrame, name_column: str = "var"
) -> DataFrame:
    """Join observations to each distinct catalog name for their series, dropping unmatched observations."""
    return observations_df.join(
        entries_df.select("series_id", name_column).dropna().distinct(), "series_id"
    )


def compute_annual_means(observations_df: DataFrame) -> DataFrame:
    """Compute annual means of each series' latest release, dated 1 January; null for incomplete years."""
    is_complete = count("value") == F.max("periods_per_year")
    return (
        get_latest_release(observations_df, ["periods_per_year"])
        .groupBy(*SERIES_KEY, trunc("obs_date", "year").alias("obs_date"), "vintage")
        .agg(when(is_complete, avg("value")).alias("value"))
    )


def pivot_monthly_releases(observations_df: DataFrame, year: int) -> DataFrame:
    """Pivot each observation's values in a year's twelve monthly releases into columns ``v01`` to ``v12``."""
    vintages = {f"v{month:02d}": f"{year}-{month:02d}" for month in range(1, 13)}
    value_columns = [
        expr(f"max(if(vintage = '{vintage}', value, NULL)) AS {name}")
        for name, vintage in vintages.items()
    ]
    # Count distinct releases with a bitmask (one bit per month) to avoid the second shuffle of a distinct count.
    release_count = expr(
        "bit_count(bit_or(shiftleft(1, try_cast(right(vintage, 2) AS int)))) AS releases"
    )
    return (
        observations_df.filter(col("vintage").isin(*vintages.values()))
        .groupBy(*OBSERVATION_KEY)
        .agg(*value_columns, release_count)
    )


def observed_since(year: int) -> Column:
    """Return a filter for observations dated in or after ``year``, in a form that allows predicate pushdown."""
    return col("obs_date") >= make_date(lit(year), lit(1), lit(1))


def fill_gaps(
    df: DataFrame,
    series_keys: Sequence[str],
    time_column: str,
    value_column: str,
    max_gap: int | None = None,
) -> DataFrame:
    """Add ``interpolated`` and ``filled`` columns. Expects one row per time step and measures distance in rows.

    ``interpolated`` fills runs of nulls by linear interpolation, or with the nearest value at either end of
    the series, but skips runs longer than ``max_gap``. ``filled`` also forward-fills or backfills those runs.
    """
    # Use a running frame in both directions: a frame ending at the last row would be recomputed for each row.
    running_window = Window.partitionBy("_lead", *series_keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    forward_window = running_window.orderBy(time_column)
    backward_window = running_window.orderBy(desc(time_column))
    non_null_position = expr(f"if({value_column} IS NULL, NULL, _at)")
    neighbour_columns = {
        "_before": last(value_column, ignorenulls=True).over(forward_window),
        "_before_at": F.max(non_null_position).over(forward_window),
        "_after": last(value_column, ignorenulls=True).over(backward_window),
        "_after_at": F.min(non_null_position).over(backward_window),
        "_last_at": F.max("_at").over(backward_window),
    }
    interpolation_expr = "_before + try_divide((_after - _before) * (_at - _before_at), _after_at - _before_at)"
    interpolated = expr(f"coalesce({interpolation_expr}, _before, _after)")
    if max_gap is not None:
        gap_length = expr("ifnull(_after_at, _last_at + 1) - ifnull(_before_at, 0) - 1")
        interpolated = when(gap_length <= max_gap, interpolated)
    return (
        df.withColumn("_lead", sort_prefix_hash(*series_keys))
        .withColumn("_at", row_number().over(forward_window))
        .withColumns(neighbour_columns)
        .withColumns(
            {
                "interpolated": interpolated,
                "filled": coalesce(interpolated, "_before", "_after"),
            }
        )
        .drop("_lead", "_at", *neighbour_columns)
    )
