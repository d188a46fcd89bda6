"""Data quality checks for payroll records that the estimates would drop, double-count or fail to map."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, expr, lit, when

from jobtally.functions.codes import (
    AREA_KEY,
    SECTOR_LEVEL,
    TOTAL_LEVEL,
    establishment_id,
    has_known_county,
    has_valid_quarter,
)
from jobtally.functions.numbers import job_months, sum_or_zero
from jobtally.operators.establishments import (
    REPORT_KEY,
    current_reports,
    filter_valid_reports,
    with_sector,
)
from jobtally.operators.partitioning import left_join_skewed
from jobtally.operators.rows import find_duplicate_keys, union_by_name

OK = "ok"


def rejection_reason() -> Column:
    """Return the reason a report fails the checks that need no lookup, or null if it passes."""
    return when(~has_valid_quarter(), "bad_quarter").when(
        ~has_known_county(), "no_county"
    )


def validate_reports(
    reports_df: DataFrame, industry_tree_df: DataFrame, bridge_df: DataFrame
) -> DataFrame:
    """Add a ``verdict`` column with the first reason the estimates would drop a report's jobs, or ``ok``."""
    mapped_counties_df = bridge_df.selectExpr(
        "state_fips", "county_fips AS cnty", "true AS mapped"
    ).distinct()
    verdict = (
        rejection_reason()
        .when(col("sector_code").isNull(), "unknown_industry")
        .when(col("mapped").isNull(), "unmapped_county")
        .when(job_months().isNull(), "missing_month")
        .otherwise(OK)
    )
    enriched_df = left_join_skewed(
        with_sector(reports_df, industry_tree_df, "left"),
        mapped_counties_df,
        ["state_fips", "cnty"],
    )
    return enriched_df.select(*reports_df.columns, verdict.alias("verdict"))


def summarize_verdicts(validated_df: DataFrame) -> DataFrame:
    """Count reports and sum wages by state, year and verdict."""
    return validated_df.groupBy("state_fips", "year", "verdict").agg(
        count("*").alias("reports"), sum_or_zero("total_wages").alias("wages")
    )


def find_duplicate_reports(reports_df: DataFrame) -> DataFrame:
    """Find establishments with multiple rows for one quarter. More than one filing indicates amendments."""
    keyed_df = reports_df.withColumn("seasid", establishment_id())
    return find_duplicate_keys(
        keyed_df, REPORT_KEY, count_distinct("report_id").alias("filings")
    )


def compute_overcount(reports_df: DataFrame) -> DataFrame:
    """Compute the jobs and wages overcounted per state and year due to duplicates and superseded filings."""
    metrics = {"reports": lit(1), "months": job_months(), "wages": col("total_wages")}
    valid_df = filter_valid_reports(reports_df)

    def sum_metrics(df: DataFrame, prefix: str) -> DataFrame:
        aggregates = [
            sum_or_zero(value).alias(prefix + name) for name, value in metrics.items()
        ]
        return df.groupBy("state_fips", "year").agg(*aggregates)

    return (
        sum_metrics(valid_df, "")
        .join(
            sum_metrics(current_reports(valid_df), "current_"), ["state_fips", "year"]
        )
        .selectExpr(
            "state_fips",
            "year",
            "reports",
            "reports - current_reports AS surplus_reports",
            "months / 12 AS jobs",
            "(months - current_months) / 12 AS surplus_jobs",
            "wages",
            "wages - current_wages AS surplus_wages",
        )
    )


def compute_total_discrepancies(jobs_df: DataFrame) -> DataFrame:
    """Compute each area's all-industry total minus the sum of its sectors, for each job type."""
    sign_expr = f"if(lvl = {TOTAL_LEVEL}, 1, -1)"
    discrepancies = [
        expr(f"sum({sign_expr} * {name}) AS {name}_gap")
        for name in ("ws", "prop", "jobs")
    ]
    return (
        jobs_df.filter(
            f"area_id IS NOT NULL AND lvl IN ({TOTAL_LEVEL}, {SECTOR_LEVEL})"
        )
        .groupBy("year", *AREA_KEY)
        .agg(
            expr(f"sum(if(lvl = {TOTAL_LEVEL}, jobs, NULL)) AS total_jobs"),
            *discrepancies,
        )
    )


def ambiguous_cells(cells_df: DataFrame) -> DataFrame:
    """Find cells that are not unique by year, area id and industry code without level and area type."""
    return find_duplicate_keys(cells_df, ["year", "area_id", "naics"])


def find_unmatched_codes(
    sources: Mapping[str, DataFrame], industry_tree_df: DataFrame, bridge_df: DataFrame
) -> DataFrame:
    """Find industry and county codes in the named payroll tables that are missing from the crosswalks.

    Codes are aggregated before the lookup, so the joins process each code once per state and year.
    """
    stacked_codes = expr("stack(2, 'industry', naics, 'county', cnty) AS (gap, code)")
    code_dfs = [
        df.select(
            lit(name).alias("source"),
            "state_fips",
            "year",
            "total_wages",
            stacked_codes,
        )
        for name, df in sources.items()
    ]
    industries_df = industry_tree_df.selectExpr(
        "'industry' AS gap", "year", "naics6_code AS code"
    )
    counties_df = bridge_df.selectExpr(
        "'county' AS gap", "state_fips", "county_fips AS code"
    )
    group_keys = ("source", "gap", "state_fips", "year", "code")
    return (
        union_by_name(*code_dfs)
        .groupBy(*group_keys)
        .agg(count("*").alias("row_count"), sum_or_zero("total_wages").alias("wages"))
        .join(industries_df, industries_df.columns, "left_anti")
        .join(counties_df, counties_df.columns, "left_anti")
        .select(*group_keys, "row_count", "wages")
    )
