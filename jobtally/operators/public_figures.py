"""Upsert, reconcile, aggregate and impute payroll figures published by another agency."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    length,
    lit,
    struct,
    substring_index,
    try_divide,
    when,
)

from jobtally.functions.codes import (
    ALL_INDUSTRIES,
    ALL_OWNERSHIP_CODE,
    AREA_KEY,
    CELL_KEY,
    GOVERNMENT_PREFIX,
    GOVERNMENT_SECTORS,
    PRIVATE_OWNERSHIP_CODE,
    SECTOR_LEVEL,
    STATEWIDE,
    SUBSECTOR_LEVEL,
    TOTAL_LEVEL,
    county_area_id,
    is_government,
    local_code,
    state_code,
)
from jobtally.functions.numbers import coalesce_zero, sum_or_zero
from jobtally.operators.cells import explode_level_codes
from jobtally.operators.rows import deduplicate_by_max

KEY = ("area_fips", "year", "own_code", "industry_code")
COMPARED_LEVELS = (SECTOR_LEVEL, SUBSECTOR_LEVEL)

# The publisher's codes for withheld values and aggregation levels.
WITHHELD_CODE = "N"
STATE_SECTOR = "54"
STATE_SUBSECTOR = "55"
COUNTY_SECTOR = "74"
COUNTY_SUBSECTOR = "75"

_VALUE_COLUMNS = (
    "disclosure_code",
    "annual_avg_estabs",
    "annual_avg_emplvl",
    "total_annual_wages",
)


def is_withheld() -> Column:
    """Return whether the publisher withheld a row's values; never null."""
    return col("disclosure_code").eqNullSafe(WITHHELD_CODE)


def get_latest_figures(downloaded_df: DataFrame) -> DataFrame:
    """Deduplicate archive records to the latest download per complete key, breaking ties on the value columns."""
    valid_df = downloaded_df.dropna(subset=list(KEY)).filter(
        col("year").rlike(r"\A[0-9]{4}\z")
    )
    tiebreakers = (
        "annual_avg_emplvl",
        "annual_avg_estabs",
        "total_annual_wages",
        "disclosure_code",
    )
    typed_df = valid_df.withColumn("year", col("year").try_cast("int"))
    return deduplicate_by_max(
        typed_df, KEY, ["fetched_at", "path", *tiebreakers]
    ).select(*KEY, *_VALUE_COLUMNS)


def upsert_revisions(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Upsert incoming records, replacing all value columns on a match; ``action`` records the outcome.

    Existing keys keep their ``agglvl_code``. For new keys it is derived from the key columns.
    """
    old_df = existing_df.select(
        *KEY, "agglvl_code", struct(*_VALUE_COLUMNS).alias("old")
    )
    new_df = incoming_df.select(*KEY, struct(*_VALUE_COLUMNS).alias("new"))
    action = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "kept")
        .otherwise("updated")
    )
    return (
        old_df.join(new_df, list(KEY), "full")
        .withColumns({"action": action, "figures": coalesce("new", "old")})
        .select(
            *KEY,
            coalesce("agglvl_code", _aggregation_level()).alias("agglvl_code"),
            "action",
            "figures.*"
        )
    )


def compare_with_payroll(
    payroll_df: DataFrame, public_df: DataFrame, tolerance: float = 1
) -> DataFrame:
    """Reconcile private-sector county and state cells with the published ones, assigning each a ``status``."""
    join_keys = ["year", "area_id", "naics"]
    reported_df = (
        payroll_df.filter(col("area_type").isin("county", "state"))
        .filter(col("lvl").isin(*COMPARED_LEVELS) & ~is_government())
        .groupBy(*join_keys)
        .agg(F.sum("employment").alias("employment"), lit(True).alias("reported"))
    )
    published_df = (
        public_df.filter(col("own_code") == PRIVATE_OWNERSHIP_CODE)
        .filter(
            col("agglvl_code").isin(
                STATE_SECTOR, STATE_SUBSECTOR, COUNTY_SECTOR, COUNTY_SUBSECTOR
            )
        )
        .withColumnsRenamed(
            {
                "area_fips": "area_id",
                "industry_code": "naics",
                "annual_avg_emplvl": "public_jobs",
            }
        )
    )
    difference = F.abs(col("employment") - col("public_jobs"))
    status = (
        when(col("agglvl_code").isNull(), "only_reports")
        .when(col("reported").isNull(), "only_public")
        .when(is_withheld(), "withheld")
        .when(difference.isNull(), "unknown")
        .when(difference <= tolerance, "agrees")
        .otherwise("differs")
    )
    return reported_df.join(published_df, join_keys, "full").select(
        *join_keys, "employment", "public_jobs", status.alias("status")
    )


def compute_area_totals(public_df: DataFrame, bridge_df: DataFrame) -> DataFrame:
    """Sum published county figures by area and count the withheld counties."""
    areas_df = bridge_df.select(county_area_id().alias("area_fips"), *AREA_KEY)
    return (
        public_df.join(areas_df, "area_fips")
        .groupBy("year", *AREA_KEY, "own_code", "industry_code")
        .agg(
            sum_or_zero("annual_avg_emplvl").alias("employment"),
            sum_or_zero("total_annual_wages").alias("wages"),
            sum_or_zero("annual_avg_estabs").alias("establishments"),
            count("*").alias("counties"),
            count_if(is_withheld()).alias("withheld_counties"),
        )
    )


def to_payroll_cells(
    public_df: DataFrame, bridge_df: DataFrame, industry_tree_df: DataFrame
) -> DataFrame:
    """Map published figures to the cell key, for counties, their sums by region, and the published state rows."""
    key_columns = ("year", *AREA_KEY, "own_code", "industry_code")
    area_totals_df = compute_area_totals(
        public_df, bridge_df.filter("area_type IN ('county', 'region')")
    )
    states_df = public_df.withColumnRenamed("area_fips", "area_id").withColumn(
        "area_type", lit("state")
    )
    combined_df = area_totals_df.selectExpr(
        *key_columns, "employment", "wages", "withheld_counties > 0 AS withheld"
    ).union(
        states_df.join(bridge_df, list(AREA_KEY), "left_semi").select(
            *key_columns,
            coalesce_zero("annual_avg_emplvl"),
            coalesce_zero("total_annual_wages"),
            is_withheld()
        )
    )
    grouped_levels = industry_tree_df.select(
        "year", explode_level_codes(COMPARED_LEVELS)
    ).groupBy("year", col("naics").alias("industry_code"))

    ownership_code = col("own_code")
    is_total = col("industry_code") == ALL_INDUSTRIES
    government_code = concat(lit(GOVERNMENT_PREFIX), ownership_code)
    is_government_total = is_total & government_code.isin(*GOVERNMENT_SECTORS)
    level = (
        when(is_total & (ownership_code == ALL_OWNERSHIP_CODE), TOTAL_LEVEL)
        .when(is_government_total, SECTOR_LEVEL)
        .when(ownership_code == PRIVATE_OWNERSHIP_CODE, col("lvl"))
    )
    return (
        combined_df.join(
            grouped_levels.agg(F.min("lvl").alias("lvl")),
            ["year", "industry_code"],
            "left",
        )
        .withColumns(
            {
                "lvl": level,
                "naics": when(is_government_total, government_code).otherwise(
                    col("industry_code")
                ),
            }
        )
        .filter("lvl IS NOT NULL")
        .select(*CELL_KEY, "employment", "wages", "withheld")
    )


def rake_withheld(public_df: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate withheld private-sector jobs by county and sector using iterative proportional fitting.

    Estimates are seeded with the establishment count. Each iteration scales them to the residual of their
    county total, then to that of their state and sector total. Both margins lie within one year and state,
    at most a thousand areas times the number of sectors, so all iterations share a single shuffle.
    """
    is_county_sector = col("agglvl_code") == COUNTY_SECTOR
    partition_keys = ("year", "state_fips")
    margins = {
        "county_target": (
            Window.partitionBy(*partition_keys, "area_fips"),
            col("industry_code") == ALL_INDUSTRIES,
        ),
        "sector_target": (
            Window.partitionBy(*partition_keys, "industry_code"),
            local_code("area_fips") == STATEWIDE,
        ),
    }
    disclosed_jobs = when(~is_withheld(), col("annual_avg_emplvl"))
    is_relevant, targets = is_county_sector, []
    for name, (window, is_total) in margins.items():
        residual = F.max(when(is_total, disclosed_jobs)).over(window) - coalesce_zero(
            F.sum(when(is_county_sector, disclosed_jobs)).over(window)
        )
        targets.append(when(residual < 0, 0).otherwise(residual).alias(name))
        is_relevant |= is_total

    initial_estimate = when(
        is_county_sector & is_withheld(), greatest("annual_avg_estabs", lit(0))
    )
    cells_df = (
        public_df.filter((col("own_code") == PRIVATE_OWNERSHIP_CODE) & is_relevant)
        .withColumn("state_fips", state_code("area_fips"))
        .repartition(*partition_keys)
        .select(
            *partition_keys,
            "area_fips",
            "industry_code",
            initial_estimate.alias("estimated_jobs"),
            *targets
        )
        .filter("estimated_jobs IS NOT NULL")
    )
    estimate = col("estimated_jobs")
    scaling_steps = [
        estimate * coalesce(try_divide(name, F.sum(estimate).over(window)), lit(1))
        for name, (window, _) in margins.items()
    ]
    for scaled_estimate in scaling_steps * iterations:
        cells_df = cells_df.withColumn("estimated_jobs", scaled_estimate)
    return cells_df.select("area_fips", "year", "industry_code", "estimated_jobs")


def _aggregation_level() -> Column:
    """Derive the publisher's aggregation level code: 5 (state) or 7 (county), then a digit for industry depth."""
    industry = col("industry_code")
    depth = (
        when(industry != ALL_INDUSTRIES, length(substring_index(industry, "-", 1)) + 2)
        .when(col("own_code") == ALL_OWNERSHIP_CODE, 0)
        .otherwise(1)
    )
    return concat(
        when(local_code("area_fips") == STATEWIDE, "5").otherwise("7"),
        depth.cast("string"),
    )
