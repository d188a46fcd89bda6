"""Compute total jobs (payroll jobs plus sole proprietors) and the datasets derived from them."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, when

from jobtally.functions.codes import ALL_LEVELS, AREA_KEY, CELL_KEY, county_area_id
from jobtally.functions.numbers import is_one_of, coalesce_zero, sum_columns
from jobtally.operators import proprietors
from jobtally.operators.partitioning import repartition_by_keys
from jobtally.operators.reshape import get_matching_columns
from jobtally.operators.rows import union_by_name
from jobtally.session import run_in_parallel

_PAYROLL_MEASURES = {
    "ws": "employment",
    "incws": "wages",
    "largest_firm": "largest_firm",
    "firmws": "total_firms",
}


def get_payroll_years(payroll: DataFrame) -> list[int]:
    """Return the distinct years in the payroll cells."""
    return [year for (year,) in payroll.select("year").distinct().collect()]


def total_jobs(
    payroll: DataFrame,
    proprietor_cells: DataFrame,
    last_proprietor_year: int,
    levels: Collection[int] = ALL_LEVELS,
    receipts_scale: float = 1,
) -> DataFrame:
    """Nowcast the proprietor cells one year ahead and combine them with the payroll cells.

    Proprietor cells are included if ``prop + inc`` is positive and the payroll covers their year. By default,
    receipts are added to wages unscaled; the source reports them in thousands, so a ``receipts_scale`` of 1000
    gives income in dollars. Totals depend on sector rows, so both inputs must include the sector level if
    totals are requested. Both inputs are scanned several times and should be stored or materialized.
    """
    nowcast_cells, payroll_years = run_in_parallel(
        payroll.sparkSession,
        lambda: proprietors.nowcast(proprietor_cells, payroll, last_proprietor_year),
        lambda: get_payroll_years(payroll),
    )
    self_employed = nowcast_cells.filter(
        expr("prop + inc > 0") & is_one_of("year", payroll_years)
    )

    # CELL_KEY is unique on each side, so union + groupBy acts as a full outer join that is null-safe on the
    # area. Partitioning by year and area lets the downstream disclosure windows run without another shuffle.
    shared_levels = set(levels) & set(proprietors.LEVELS)
    cells = (
        repartition_by_keys(
            union_by_name(payroll, self_employed).filter(
                is_one_of("lvl", shared_levels)
            ),
            "year",
            *AREA_KEY,
        )
        .groupBy(*CELL_KEY)
        .agg(
            *sum_columns(*_PAYROLL_MEASURES.values(), "prop", "inc", "f_prop", "f_inc")
        )
    )
    if payroll_only_levels := set(levels) - shared_levels:
        cells = union_by_name(
            cells, payroll.filter(is_one_of("lvl", payroll_only_levels))
        )
    return cells.selectExpr(
        *CELL_KEY,
        *[
            f"ifnull({source_col}, 0) AS {target_col}"
            for target_col, source_col in _PAYROLL_MEASURES.items()
        ],
        "ifnull(prop, 0) AS prop",
        f"ifnull(inc, 0) * {receipts_scale} AS incp",
        "ws + ifnull(prop, 0) AS jobs",
        "incws + incp AS inc",
        "firmws + ifnull(prop, 0) AS firms",
        "f_prop",
        "f_inc",
    )


def compute_total_jobs_from_published(
    payroll: DataFrame, proprietor_cells: DataFrame
) -> DataFrame:
    """Run ``total_jobs`` on published payroll cells, deriving no growth from ``withheld`` cells."""
    masked_payroll = payroll.selectExpr(
        *CELL_KEY,
        "if(withheld, NULL, employment) AS employment",
        "wages",
        "0 AS largest_firm",
        "0 AS total_firms",
    )
    jobs = total_jobs(
        masked_payroll,
        proprietor_cells,
        proprietors.get_last_detailed_year(proprietor_cells),
        proprietors.LEVELS,
    )
    return (
        jobs.filter("area_id IS NOT NULL")
        .join(payroll, list(CELL_KEY), "left")
        .withColumn("ws", coalesce_zero("employment"))
        .selectExpr(
            *CELL_KEY,
            "ws",
            "incws",
            "prop",
            "incp",
            "ws + prop AS jobs",
            "withheld IS TRUE AS withheld",
        )
    )


def with_scaled_receipts(jobs: DataFrame, receipts_scale: float) -> DataFrame:
    """Scale proprietor receipts to the same unit as wages and recompute total income."""
    scaled_receipts = col("incp") * receipts_scale
    return jobs.withColumns(
        {"incp": scaled_receipts, "inc": col("incws") + scaled_receipts}
    )


def compute_region_totals(jobs: DataFrame, area_bridge: DataFrame) -> DataFrame:
    """Roll up final county cells to regions, summing additive measures and taking the max of ``largest_firm``."""
    county_to_region = area_bridge.filter("area_type = 'region'").select(
        county_area_id().alias("county"), "area_id"
    )
    additive_cols = get_matching_columns(jobs, "ws|prop|inc|jobs|firms", exclude="^f_")
    return (
        jobs.filter("area_type = 'county'")
        .withColumnRenamed("area_id", "county")
        .join(county_to_region, "county")
        .groupBy("year", "lvl", "area_id", "naics")
        .agg(*sum_columns(*additive_cols), F.max("largest_firm").alias("largest_firm"))
    )


def add_farm_jobs(jobs: DataFrame, farm_jobs: DataFrame) -> DataFrame:
    """Add farm jobs to the farming sector of counties and states. Other cells are unchanged."""
    farm_cells = farm_jobs.select(
        "year", concat("state_fips", "area_id").alias("area_id"), "naics", "ag_jobs"
    )
    return (
        jobs.join(farm_cells, ["year", "area_id", "naics"], "left")
        .select(*CELL_KEY, "ws", "prop", coalesce_zero("ag_jobs").alias("ag_jobs"))
        .withColumn("jobs", expr("ws + prop + ag_jobs"))
    )


def compare_estimates(
    current: DataFrame, prior: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Return the cells that were added, removed or changed by more than ``tolerance`` between two estimates."""
    combined = union_by_name(
        prior.select(*CELL_KEY, col("jobs").alias("prior_jobs")),
        current.select(*CELL_KEY, col("jobs").alias("current_jobs")),
    )
    prior_jobs = F.max("prior_jobs")
    current_jobs = F.max("current_jobs")
    status = (
        when(prior_jobs.isNull(), "added")
        .when(current_jobs.isNull(), "removed")
        .when(F.abs(current_jobs - prior_jobs) > tolerance, "changed")
    )
    return (
        combined.groupBy(*CELL_KEY)
        .agg(
            status.alias("status"),
            prior_jobs.alias("prior_jobs"),
            current_jobs.alias("current_jobs"),
        )
        .filter("status IS NOT NULL")
    )
