"""Approximate aggregations over payroll reports. Each uses a fixed-size sketch per group, regardless of row count."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    try_divide,
    xxhash64,
)

from jobtally.functions.numbers import job_months
from jobtally.operators.establishments import filter_valid_reports, with_sector


def estimate_employer_counts(
    reports: DataFrame, industry_tree: DataFrame, precision: int = 13
) -> DataFrame:
    """Estimate distinct employers by sector, state and year, with subtotals (null keys) across states or years.

    HyperLogLog sketches of ``2 ** precision`` buckets are built once at the finest grain and merged for the
    subtotals. The default gives a standard error of about one percent.
    """
    group_cols = ("sector_code", "state_fips", "year")
    grouping_sets = [
        list(group_cols),
        ["sector_code", "state_fips"],
        ["sector_code", "year"],
        ["sector_code"],
    ]
    # Hash the EIN first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("ein"), precision)
    return (
        with_sector(
            filter_valid_reports(reports).filter("ein IS NOT NULL"), industry_tree
        )
        .groupBy(*group_cols)
        .agg(sketch.alias("sketch"))
        .groupingSets(grouping_sets, *group_cols)
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("employers"))
    )


def estimate_wage_quantiles(
    reports: DataFrame, industry_tree: DataFrame, relative_error: float = 0.002
) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of quarterly pay per job for reports with jobs and wages."""
    group_cols = ("state_fips", "year", "sector_code")
    reports_with_wages = filter_valid_reports(reports).filter(
        (col("total_wages") > 0) & (job_months() > 0)
    )
    pay_per_job = try_divide("total_wages", job_months() / 3)
    return (
        with_sector(reports_with_wages, industry_tree)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("reports"),
            percentile_approx(
                pay_per_job, [0.1, 0.5, 0.9], int(1 / relative_error)
            ).alias("pay"),
        )
        .selectExpr(
            *group_cols, "reports", "pay[0] AS p10", "pay[1] AS p50", "pay[2] AS p90"
        )
    )


def find_dominant_employers(reports: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find employers that file at least ``min_share`` of a state's reports in a year.

    The frequent-items sketch is sized to keep the count error below a quarter of ``min_share``. Filtering
    at 75% of ``min_share`` therefore gives no false negatives, and no false positives below half of it.
    """
    candidates = expr(f"approx_top_k(ein, {int(2 / min_share)}, {int(12 / min_share)})")
    return (
        reports.filter("ein IS NOT NULL")
        .groupBy("state_fips", "year")
        .agg(candidates.alias("candidates"), count("*").alias("all_reports"))
        .select(
            "state_fips",
            "year",
            inline("candidates").alias("ein", "reports"),
            "all_reports",
        )
        .filter(col("reports") >= 0.75 * min_share * col("all_reports"))
    )
