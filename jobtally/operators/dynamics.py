"""Employment dynamics within and across years, computed from the quarterly reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    lag,
    lead,
    posexplode,
    struct,
    when,
)

from jobtally.functions.codes import AREA_KEY, COUNTY
from jobtally.functions.numbers import job_months, sum_or_zero, sum_columns
from jobtally.operators.cells import join_areas
from jobtally.operators.establishments import (
    REPORT_KEY,
    current_reports,
    filter_valid_reports,
    with_sector,
)
from jobtally.operators.partitioning import group_window
from jobtally.operators.rows import previous_year_value

_ESTABLISHMENT_KEY = ("state_fips", "seasid")
_MONTH_COLUMNS = ("m1emp", "m2emp", "m3emp")


def aggregate_monthly_jobs(
    reports: DataFrame, tree: DataFrame, bridge: DataFrame
) -> DataFrame:
    """Aggregate jobs by area, sector and calendar month, with the year-over-year change."""
    series_key = (*AREA_KEY, "sector_code")
    by_county = with_sector(filter_valid_reports(reports), tree).groupBy(
        *COUNTY, "sector_code", "year", "quarter"
    )
    # Keep a quarter's three months in one row until the final explode. The aggregation and window share one shuffle.
    yoy_changes = [
        F.col(month) - previous_year_value(month, (*series_key, "quarter"))
        for month in _MONTH_COLUMNS
    ]
    return (
        join_areas(by_county.agg(*sum_columns(*_MONTH_COLUMNS)), bridge)
        .repartition(*series_key, "quarter")
        .groupBy(*series_key, "year", "quarter")
        .agg(*sum_columns(*_MONTH_COLUMNS))
        .withColumn("changes", array(*yoy_changes))
        .select("*", posexplode(array(*_MONTH_COLUMNS)).alias("place", "jobs"))
        .filter("jobs IS NOT NULL")
        .selectExpr(
            *series_key,
            "year",
            "3 * quarter - 2 + place AS month",
            "jobs",
            "changes[place] AS change_12m",
        )
    )


def compute_job_flows(reports: DataFrame) -> DataFrame:
    """Split each state's year-over-year job change into openings, closings, expansions and contractions."""
    year_window = group_window(*_ESTABLISHMENT_KEY).orderBy("year")
    adjacent_year_columns = {
        "months_before": previous_year_value("months", _ESTABLISHMENT_KEY),
        "continues": lead("year").over(year_window).eqNullSafe(F.col("year") + 1),
    }
    establishment_years = (
        filter_valid_reports(reports)
        .groupBy(*_ESTABLISHMENT_KEY, "year")
        .agg(sum_or_zero(job_months()).alias("months"))
        .withColumns(adjacent_year_columns)
    )
    # If an establishment is absent the next year, emit an extra row for that year to record the closing.
    transitions = establishment_years.selectExpr(
        "state_fips",
        """stack(2, year, months_before, months, if(continues, NULL, year + 1), months, NULL)
           AS (year, earlier, later)""",
    ).filter("year IS NOT NULL")

    earlier, later = F.col("earlier"), F.col("later")

    def sum_jobs_if(condition: Column, months: Column) -> Column:
        return sum_or_zero(when(condition, months)) / 12

    return (
        transitions.groupBy("state_fips", "year")
        .agg(
            count_if(earlier.isNull()).alias("openings"),
            count_if(later.isNull()).alias("closings"),
            sum_jobs_if(earlier.isNull(), later).alias("opening_jobs"),
            sum_jobs_if(later.isNull(), earlier).alias("closing_jobs"),
            sum_jobs_if(later > earlier, later - earlier).alias("expansion_jobs"),
            sum_jobs_if(later < earlier, earlier - later).alias("contraction_jobs"),
            ((count(earlier) > 0) & (count(later) > 0)).alias("has_both_years"),
        )
        .filter("has_both_years")
        .drop("has_both_years")
    )


def find_reclassifications(reports: DataFrame) -> DataFrame:
    """Return current reports whose industry, county or ownership differs from the establishment's previous report.

    Superseded filings are dropped first, which limits each establishment's history to one row per quarter.
    """
    code_columns = ("naics", "cnty", "own_code")
    quarter_window = group_window(*_ESTABLISHMENT_KEY).orderBy("year", "quarter")
    comparison_columns = [
        col
        for code in code_columns
        for col in (F.col("prev")[code].alias(f"prev_{code}"), code)
    ]
    return (
        current_reports(filter_valid_reports(reports))
        .withColumn("prev", lag(struct(*code_columns)).over(quarter_window))
        .filter(F.col("prev") != struct(*code_columns))
        .select(*REPORT_KEY, *comparison_columns, (job_months() / 3).alias("avg_emp"))
    )
