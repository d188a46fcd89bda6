"""Regional indicators derived from the estimates: location quotients, economic base, real pay and labor balance."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    greatest,
    lit,
    try_divide,
    when,
)

from jobtally.functions.codes import (
    AREA_KEY,
    CELL_KEY,
    COUNTY,
    FARM_SECTOR,
    SECTOR_LEVEL,
    STATEWIDE,
    TOTAL_LEVEL,
    local_code,
    state_code,
)
from jobtally.functions.numbers import EPSILON, sum_or_zero
from jobtally.operators.demographics import in_dataset

# Sectors funded from outside an area regardless of their size: farming and the federal government.
ALWAYS_BASIC_SECTORS = (FARM_SECTOR, "01")


def with_location_quotients(jobs_df: DataFrame) -> DataFrame:
    """Return sector cells with their share of area jobs, the sector's share across all states, and the quotient.

    ``jobs_df`` is read twice, so it should be stored or materialized.
    """
    sectors_df = jobs_df.filter(
        (col("lvl") == SECTOR_LEVEL) & col("area_id").isNotNull()
    )
    # Both windows (by year, and by area and year) have at most one row per sector in each partition.
    overall_shares_df = (
        sectors_df.groupBy("year", "naics")
        .agg(
            sum_or_zero(when(col("area_type") == "state", col("jobs"))).alias(
                "in_states"
            )
        )
        .withColumn(
            "overall_share",
            try_divide(
                "in_states", F.sum("in_states").over(Window.partitionBy("year"))
            ),
        )
        .drop("in_states")
    )
    area_jobs = F.sum("jobs").over(Window.partitionBy("area_id", "year", "area_type"))
    return (
        sectors_df.withColumn("area_share", try_divide("jobs", area_jobs))
        .join(overall_shares_df, ["year", "naics"])
        .withColumn("quotient", try_divide("area_share", "overall_share"))
    )


def allocate_to_economic_base(
    jobs_df: DataFrame, always_basic: Collection[str] = ALWAYS_BASIC_SECTORS
) -> DataFrame:
    """Allocate all of an area's jobs and income to its basic sectors, those that serve external demand.

    A sector's ``direct_`` part serves external demand: the excess over its share across all states, or
    the whole sector if it is in ``always_basic``. The remainder (``local_``) depends on spending within
    the area and is allocated to the basic sectors in proportion to their direct income (``supported_``).
    ``assigned_`` is direct plus supported and sums to the area total. In an area with no basic sectors,
    each sector keeps its own jobs and income.
    """
    area_window = Window.partitionBy("area_id", "year", "area_type")
    basic_share = (
        when(col("jobs") <= 0, 0.0)
        .when(col("naics").isin(*always_basic) | (col("overall_share") == 0), 1.0)
        .when(col("quotient") > 1 + EPSILON, 1 - try_divide(lit(1), "quotient"))
        .otherwise(0.0)
    )
    basic_income, basic_jobs = (
        col("basic_share") * greatest(name, lit(0)) for name in ("inc", "jobs")
    )
    weight = coalesce(
        *[
            try_divide(amount, F.sum(amount).over(area_window))
            for amount in (basic_income, basic_jobs)
        ]
    )

    output_columns = []
    for name in ("jobs", "inc"):
        direct = col(name) * col("basic_share")
        local = col(name) - direct
        supported = coalesce(weight * F.sum(local).over(area_window), local)
        components = {
            "direct": direct,
            "local": local,
            "supported": supported,
            "assigned": direct + supported,
        }
        output_columns += [
            name,
            *[value.alias(f"{prefix}_{name}") for prefix, value in components.items()],
        ]
    return (
        with_location_quotients(jobs_df)
        .withColumn("basic_share", basic_share)
        .select(
            "year",
            *AREA_KEY,
            "naics",
            "quotient",
            (col("basic_share") > 0).alias("is_base"),
            *output_columns,
        )
    )


def compute_real_pay(
    payroll_df: DataFrame, prices_df: DataFrame, base_year: int
) -> DataFrame:
    """Compute each cell's nominal and real pay per job, deflated to ``base_year`` by its state's annual price index."""
    base_year_price = F.max(when(col("year") == base_year, col("price_index")))
    price_index_df = prices_df.selectExpr(
        "geo", "year(obs_date) AS year", "value AS price_index"
    ).withColumn("base_price", base_year_price.over(Window.partitionBy("geo")))
    nominal_pay = try_divide("wages", "employment")
    real_pay = try_divide(nominal_pay * col("base_price"), "price_index")
    return (
        payroll_df.withColumn("geo", concat(state_code("area_id"), lit(STATEWIDE)))
        .join(price_index_df, ["geo", "year"], "left")
        .select(
            *CELL_KEY,
            nominal_pay.alias("pay_per_job"),
            "price_index",
            real_pay.alias("real_pay_per_job"),
        )
    )


def compute_labor_balance(
    jobs_df: DataFrame, measures_df: DataFrame, annual_labor_df: DataFrame
) -> DataFrame:
    """Compare the employed residents implied by each county's jobs with the surveyed count.

    Jobs are converted to workers with the multiple-job-holding ratio. Net commuters are subtracted as nonresidents.
    """
    join_keys = [*COUNTY, "year"]
    is_commute = in_dataset("commute")
    is_multiple_jobs = in_dataset("multiple_jobs")
    all_jobs, primary_jobs = (
        F.sum(when(is_multiple_jobs, col(name)))
        for name in ("all_jobs", "primary_jobs")
    )
    adjustments_df = (
        measures_df.filter(is_commute | is_multiple_jobs)
        .withColumn("county_fips", format_string("%03d", "countyfips"))
        .groupBy(*join_keys)
        .agg(
            try_divide(all_jobs, primary_jobs).alias("mjhr"),
            F.sum(when(is_commute, col("net_commute"))).alias("net_commute"),
        )
    )
    return (
        jobs_df.filter((col("area_type") == "county") & (col("lvl") == TOTAL_LEVEL))
        .withColumns(
            {"state_fips": state_code("area_id"), "county_fips": local_code("area_id")}
        )
        .join(adjustments_df, join_keys, "left")
        .join(annual_labor_df, join_keys, "left")
        .selectExpr(
            "year",
            "area_id",
            "jobs",
            "mjhr",
            "net_commute",
            "try_divide(jobs, mjhr) - net_commute AS implied_workers",
            "empl AS surveyed_workers",
        )
    )
