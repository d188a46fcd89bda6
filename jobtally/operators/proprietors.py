"""Map sole proprietor data to payroll cells and nowcast the lagging series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, lit

from jobtally.functions.codes import (
    ALL_INDUSTRIES,
    AREA_KEY,
    CELL_KEY,
    SECTOR_LEVEL,
    SUBSECTOR_LEVEL,
    TOTAL_LEVEL,
)
from jobtally.functions.numbers import sum_columns
from jobtally.operators.cells import join_areas, explode_level_codes
from jobtally.operators.partitioning import group_window, left_join_skewed
from jobtally.operators.rows import union_by_name, previous_year_value

# Industry levels at which proprietors are counted.
LEVELS = (TOTAL_LEVEL, SECTOR_LEVEL, SUBSECTOR_LEVEL)

# The all-industries code used by the proprietor source.
SOURCE_TOTAL_CODE = "00"

_SERIES_KEY = ("lvl", *AREA_KEY, "naics")
_AMOUNT_COLUMNS = ("prop", "inc")
_FLAG_COLUMNS = ("f_prop", "f_inc")


def standardize_county_rows(
    survey_df: DataFrame, industry_tree_df: DataFrame
) -> DataFrame:
    """Map proprietor rows to the payroll codes and column names; ``lvl`` is null for unknown industries."""
    levels_df = (
        industry_tree_df.select("year", explode_level_codes())
        .groupBy("year", "naics")
        .agg(expr("min(lvl) AS lvl"))
    )
    recoded_df = survey_df.selectExpr(
        "*",
        "vintage AS year",
        f"if(industry_code = '{SOURCE_TOTAL_CODE}', '{ALL_INDUSTRIES}', industry_code) AS naics",
    )
    return left_join_skewed(recoded_df, levels_df, ["year", "naics"]).selectExpr(
        "year",
        "state_fips",
        "county AS county_fips",
        "naics",
        f"if(naics = '{ALL_INDUSTRIES}', {TOTAL_LEVEL}, lvl) AS lvl",
        "nestab AS prop",
        "nrcptot AS inc",
        "nestab_f AS f_prop",
        "nrcptot_f AS f_inc",
    )


def aggregate_area_cells(counties_df: DataFrame, bridge_df: DataFrame) -> DataFrame:
    """Aggregate proprietors, receipts and withheld-value counts by area for totals, sectors and subsectors.

    Counties missing from the bridge table are kept and grouped into one area with a null id.
    """
    with_areas_df = join_areas(
        counties_df.filter(f"lvl IN {LEVELS}"), bridge_df, "left"
    )
    return with_areas_df.groupBy(*CELL_KEY).agg(
        *sum_columns(*_AMOUNT_COLUMNS),
        *[count(name).alias(name) for name in _FLAG_COLUMNS],
    )


def compute_payroll_growth(payroll_df: DataFrame) -> DataFrame:
    """Compute the relative change in payroll jobs from each series' previous row, or 0 if undefined."""
    return (
        payroll_df.filter(f"lvl <= {SUBSECTOR_LEVEL}")
        .withColumn(
            "previous",
            lag("employment").over(group_window(*_SERIES_KEY).orderBy("year")),
        )
        .selectExpr(
            *CELL_KEY,
            "employment AS ws",
            f"{_relative_change_expr('previous', 'employment')} AS ws_change",
        )
    )


def get_last_detailed_year(df: DataFrame) -> int:
    """Return the last year with sector or subsector data in county rows or area cells, or 0 if none."""
    detailed_df = df.filter(f"lvl IN ({SECTOR_LEVEL}, {SUBSECTOR_LEVEL})")
    return detailed_df.selectExpr("ifnull(max(year), 0)").first()[0]


def nowcast(cells_df: DataFrame, payroll_df: DataFrame, last_year: int) -> DataFrame:
    """Append estimates for the year after ``last_year`` by applying each industry's payroll job growth.

    The new all-industry total is the sum of the projected sectors, unless the source already has one.
    ``cells_df`` is read twice, so it should be stored or materialized.
    """
    target_year = last_year + 1
    latest_df = cells_df.filter(
        f"year = if(lvl = {TOTAL_LEVEL}, {target_year}, {last_year})"
    ).drop("year")
    history_df = payroll_df.filter(f"lvl IN ({SECTOR_LEVEL}, {SUBSECTOR_LEVEL})")

    # Union instead of joining, so that each series' growth is computed and applied in a single shuffle.
    growth_expr = _relative_change_expr(
        f"max_by(employment, if(year < {target_year}, year, NULL))",
        f"max(if(year = {target_year}, employment, NULL))",
    )
    projected_df = (
        union_by_name(latest_df, history_df)
        .repartition(*AREA_KEY)
        .groupBy(*_SERIES_KEY)
        .agg(
            *[
                expr(f"sum({name}) * (1 + {growth_expr}) AS {name}")
                for name in _AMOUNT_COLUMNS
            ],
            *sum_columns(*_FLAG_COLUMNS),
        )
        .filter(
            "f_prop IS NOT NULL"
        )  # Only series that have a proprietor cell have flag counts.
    )
    return cells_df.unionByName(
        _add_sector_totals(projected_df).withColumn("year", lit(target_year))
    )


def build_year_pairs(cells_df: DataFrame) -> DataFrame:
    """Pair sector cells with their previous year's count (``earlier_prop``), dropping null area ids and counts."""
    sectors_df = cells_df.filter(col("lvl") == SECTOR_LEVEL).dropna(
        subset=["area_id", "prop"]
    )
    return sectors_df.withColumn(
        "earlier_prop", previous_year_value("prop", _SERIES_KEY)
    ).filter("earlier_prop IS NOT NULL")


def backtest(cells_df: DataFrame, growth_df: DataFrame) -> DataFrame:
    """Compute the nowcast's error on past years alongside that of a carry-forward baseline."""
    actual = col("prop")
    predicted = expr("earlier_prop * (1 + ifnull(ws_change, 0))")
    return (
        build_year_pairs(cells_df)
        .join(growth_df, list(CELL_KEY), "left")
        .groupBy("year", "area_type", "naics")
        .agg(
            count("*").alias("pairs"),
            F.sum(actual).alias("actual"),
            F.sum(predicted).alias("predicted"),
            F.round(F.sum(F.abs(predicted - actual)), 9).alias("nowcast_error"),
            F.sum(F.abs(col("earlier_prop") - actual)).alias("carry_error"),
        )
    )


def _relative_change_expr(before: str, after: str) -> str:
    return f"ifnull(try_divide({after} - {before}, {before}), 0)"


def _add_sector_totals(projected_df: DataFrame) -> DataFrame:
    """Add each area's sum of sectors. If the input has the source's own total, emit no total for that area."""
    stack_expr = f"""stack(
        2, lvl, naics, false, {TOTAL_LEVEL}, if(lvl = {SECTOR_LEVEL}, '{ALL_INDUSTRIES}', NULL), true
    ) AS (lvl, naics, summed)"""
    return (
        projected_df.selectExpr(*AREA_KEY, stack_expr, *_AMOUNT_COLUMNS, *_FLAG_COLUMNS)
        .filter("naics IS NOT NULL")
        .groupBy(*_SERIES_KEY)
        .agg(
            *[
                expr(f"sum(if(summed, ifnull({name}, 0), {name})) AS {name}")
                for name in _AMOUNT_COLUMNS
            ],
            *[
                expr(f"sum(if(summed, NULL, {name})) AS {name}")
                for name in _FLAG_COLUMNS
            ],
            expr(f"every(summed OR lvl != {TOTAL_LEVEL}) AS is_new"),
        )
        .filter("is_new")
        .drop("is_new")
    )
