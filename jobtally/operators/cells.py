"""Roll-ups of establishments by industry hierarchy, ownership and geography.

All four measures are sums or a maximum, so they support partial aggregation. Establishments are first aggregated
to the finest grain, with each task emitting one row per cell however many establishments a county or employer has.
The row count per year and state is then bounded by the code lists: three-digit counties times ownerships times
industries. Those cells are repartitioned by year and state, so their 20x fan-out to levels and areas is
aggregated within each partition and is never shuffled.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from jobtally.functions.codes import (
    ALL_INDUSTRIES,
    ALL_LEVELS,
    ALL_OWNERSHIP_CODE,
    AREA_KEY,
    CELL_KEY,
    COUNTY,
    GOVERNMENT_GROUP,
    GOVERNMENT_PREFIX,
    GROUP_LEVEL,
    LEVEL_COLUMNS,
    PRIVATE_OWNERSHIP_CODE,
    TOTAL_LEVEL,
    UNKNOWN_COUNTY,
    state_code,
)
from jobtally.functions.numbers import exact_job_sum, sum_columns, round_half_even
from jobtally.operators.partitioning import repartition_by_keys

COUNTY_CELL_KEY = ("year", "lvl", *COUNTY, "naics")

# In this year the legacy records duplicate establishments under the unknown county.
DOUBLE_LISTED_YEAR = 2006

# Cells are repartitioned by these columns, and the roll-ups preserve that partitioning.
YEAR_STATE_KEY = ("year", "state_fips")

_MEASURE_COLUMNS = ("employment", "wages", "largest_firm", "total_firms")
_DEFAULT_SUBSETS = {"": "true"}

# Industry code that also encodes ownership: 1001, 02, 022 and so on for government.
OWNERSHIP_INDUSTRY_CODE_SQL = f"""CASE
    WHEN own_code = '{PRIVATE_OWNERSHIP_CODE}' OR lvl = {TOTAL_LEVEL} THEN naics
    WHEN own_code != '{ALL_OWNERSHIP_CODE}' AND lvl = {GROUP_LEVEL} THEN '{GOVERNMENT_GROUP}'
    WHEN own_code != '{ALL_OWNERSHIP_CODE}' THEN '{GOVERNMENT_PREFIX}' || repeat(own_code, lvl - 1)
END"""


def explode_level_codes(levels: Collection[int] = tuple(LEVEL_COLUMNS)) -> Column:
    """Return a generator expression that unpivots the industry tree columns to one ``lvl`` and ``naics`` per level."""
    code_by_level = {TOTAL_LEVEL: f"'{ALL_INDUSTRIES}'", **LEVEL_COLUMNS}
    stack_args = ", ".join(
        f"{level}, {code_by_level[level]}" for level in sorted(levels)
    )
    return expr(f"stack({len(levels)}, {stack_args}) AS (lvl, naics)")


def join_areas(df: DataFrame, area_bridge: DataFrame, how: str = "inner") -> DataFrame:
    """Join county rows to the bridge table, producing one row for each area that contains the county."""
    return df.join(area_bridge.select(*COUNTY, *AREA_KEY), list(COUNTY), how)


def drop_double_listed_rows(df: DataFrame) -> DataFrame:
    """Drop unknown-county rows for the year in which they duplicate other counties' establishments."""
    return df.filter(
        f"NOT (county_fips <=> '{UNKNOWN_COUNTY}' AND year = {DOUBLE_LISTED_YEAR})"
    )


def aggregate_county_industry(listing: DataFrame) -> DataFrame:
    """Aggregate jobs, wages, largest establishment and establishment count by county, ownership and industry level."""
    return _roll_up(
        _expand_by_level(listing, LEVEL_COLUMNS),
        ["year", "lvl", *COUNTY, "own_code", "naics"],
    )


def select_private_cells(county_industry: DataFrame) -> DataFrame:
    """Return the private rows of ``county_industry`` with their original industry codes."""
    return county_industry.filter(col("own_code") == PRIVATE_OWNERSHIP_CODE).drop(
        "own_code"
    )


def build_government_cells(county_industry: DataFrame) -> DataFrame:
    """Aggregate the government rows of ``county_industry``, treating each government type as its own industry."""
    government = county_industry.filter(
        ~col("own_code").isin(ALL_OWNERSHIP_CODE, PRIVATE_OWNERSHIP_CODE)
    )
    return _roll_up(
        government.withColumn("naics", expr(OWNERSHIP_INDUSTRY_CODE_SQL)),
        COUNTY_CELL_KEY,
    )


def build_total_cells(county_industry: DataFrame) -> DataFrame:
    """Return each county's all-industry total, including establishments with unspecified ownership."""
    return county_cells(county_industry).filter(col("lvl") == TOTAL_LEVEL)


def county_cells(county_industry: DataFrame) -> DataFrame:
    """Build private, government and total cells in a single pass over ``county_industry``."""
    return _roll_up(_recode_by_ownership(county_industry), COUNTY_CELL_KEY)


def areas_nest_in_states(area_bridge: DataFrame) -> bool:
    """Return whether every area ID starts with its counties' state code, so that no area spans two states."""
    return area_bridge.filter(state_code("area_id") != col("state_fips")).isEmpty()


def aggregate_area_cells(
    cells: DataFrame,
    area_bridge: DataFrame,
    *,
    nested: bool = False,
    prefixes: Collection[str] = ("",),
) -> DataFrame:
    """Roll county cells up to counties, regions and states. Jobs are rounded only after aggregation.

    If areas are known to be ``nested`` in states, cells already partitioned by state need no further shuffle.
    The input must have all four measure columns for each of the ``prefixes``.
    """
    group_keys = (*CELL_KEY, "state_fips") if nested else CELL_KEY
    aggregated = _roll_up(
        join_areas(drop_double_listed_rows(cells), area_bridge), group_keys, prefixes
    )
    job_columns = [
        prefix + name for prefix in prefixes for name in ("employment", "largest_firm")
    ]
    return aggregated.withColumns(
        {name: round_half_even(name) for name in job_columns}
    ).drop("state_fips")


def area_cells_from_listing(
    listing: DataFrame,
    area_bridge: DataFrame,
    levels: Collection[int] = ALL_LEVELS,
    *,
    nested: bool = False,
    subsets: Mapping[str, str] = _DEFAULT_SUBSETS,
) -> DataFrame:
    """Run ``aggregate_area_cells`` at the given levels without building the two intermediate county tables.

    ``subsets`` maps measure column prefixes to SQL predicates on the listing, and each subset is aggregated into
    its own columns. A subset with no rows in a cell gets 0 firms and null for the other measures.
    """
    level_cells = _expand_by_level(listing, levels, subsets).withColumn(
        "naics", expr(OWNERSHIP_INDUSTRY_CODE_SQL)
    )
    return aggregate_area_cells(
        level_cells.filter("naics IS NOT NULL"),
        area_bridge,
        nested=nested,
        prefixes=subsets.keys(),
    )


def area_cells_from_industries(
    county_industry: DataFrame, area_bridge: DataFrame
) -> DataFrame:
    """Run ``aggregate_area_cells`` on a stored ``county_industry`` table."""
    return aggregate_area_cells(
        _recode_by_ownership(repartition_by_keys(county_industry, *YEAR_STATE_KEY)),
        area_bridge,
        nested=areas_nest_in_states(area_bridge),
    )


def aggregate_level_totals(cells: DataFrame) -> DataFrame:
    """Aggregate area cells by year, level and area type, without reconciling differences between the totals."""
    return cells.groupBy("year", "lvl", "area_type").agg(
        *sum_columns("employment"), *_rollup_aggregates()
    )


def _rollup_aggregates(prefix: str = "") -> list[Column]:
    largest_column = f"{prefix}largest_firm"
    return [
        *sum_columns(f"{prefix}wages"),
        expr(f"max({largest_column}) AS {largest_column}"),
        *sum_columns(f"{prefix}total_firms"),
    ]


def _roll_up(
    cells: DataFrame, group_keys: Sequence[str], prefixes: Collection[str] = ("",)
) -> DataFrame:
    aggregates = []
    for prefix in prefixes:
        aggregates += [
            exact_job_sum(f"{prefix}employment").alias(f"{prefix}employment"),
            *_rollup_aggregates(prefix),
        ]
    return cells.groupBy(*group_keys).agg(*aggregates)


def _conditional_aggregates(prefix: str, condition: str) -> list[Column]:
    """Return aggregate expressions for the four measures over the listing rows that match ``condition``."""
    jobs_sql = f"if({condition}, avg_emp_annual, NULL)"
    return [
        exact_job_sum(jobs_sql).alias(f"{prefix}employment"),
        expr(f"sum(if({condition}, tot_wages_annual, NULL)) AS {prefix}wages"),
        expr(f"max({jobs_sql}) AS {prefix}largest_firm"),
        expr(f"count(if({condition}, 1, NULL)) AS {prefix}total_firms"),
    ]


def _expand_by_level(
    listing: DataFrame,
    levels: Collection[int],
    subsets: Mapping[str, str] = _DEFAULT_SUBSETS,
) -> DataFrame:
    """Aggregate the listing to its finest grain, then explode each cell to one row per industry level."""
    base_keys = ("year", *COUNTY, "own_code")
    leaf_cells = listing.groupBy(
        *base_keys, *[name for level, name in LEVEL_COLUMNS.items() if level in levels]
    ).agg(
        *[
            measure
            for prefix, condition in subsets.items()
            for measure in _conditional_aggregates(prefix, condition)
        ]
    )
    measure_columns = [prefix + name for prefix in subsets for name in _MEASURE_COLUMNS]
    return (
        repartition_by_keys(leaf_cells, *YEAR_STATE_KEY)
        .select(*base_keys, explode_level_codes(levels), *measure_columns)
        .filter("naics IS NOT NULL")
    )


def _recode_by_ownership(cells: DataFrame) -> DataFrame:
    """Recode rows to their ownership-industry code, and emit group-level rows again for the all-industry total."""
    total_code_sql = f"if(lvl = {GROUP_LEVEL}, '{ALL_INDUSTRIES}', NULL)"
    stack_sql = f"stack(2, lvl, {OWNERSHIP_INDUSTRY_CODE_SQL}, {TOTAL_LEVEL}, {total_code_sql}) AS (lvl, naics)"
    return cells.selectExpr("year", *COUNTY, stack_sql, *_MEASURE_COLUMNS).filter(
        "naics IS NOT NULL"
    )
