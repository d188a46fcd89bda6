"""Simple linear regressions. Each is fitted from sums, so one aggregation fits any number of models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    ln,
    regr_intercept,
    regr_slope,
    try_divide,
    when,
)

from jobtally.functions.codes import AREA_KEY, CELL_KEY
from jobtally.operators.proprietors import build_year_pairs

_LOCAL_SERIES_KEY = (*AREA_KEY, "ind")


def fit_national_regressions(
    local_jobs: DataFrame, national_jobs: DataFrame, min_years: int = 5
) -> DataFrame:
    """Fit ``ln(jobs) = intercept + slope * ln(national_jobs)`` for each area and named industry.

    Only years in which both values are positive are used. A series is skipped if it has fewer than
    ``min_years`` such years or its national series is constant.
    """
    x, y = ln("national_jobs"), ln("jobs")
    return (
        local_jobs.groupBy(*_LOCAL_SERIES_KEY, "year")
        .agg(F.sum("jobs").alias("jobs"))
        .join(national_jobs, ["ind", "year"])
        .filter("jobs > 0 AND national_jobs > 0")
        .groupBy(*_LOCAL_SERIES_KEY)
        .agg(
            count("*").cast("int").alias("training_years"),
            regr_intercept(y, x).alias("intercept"),
            regr_slope(y, x).alias("slope"),
            (F.min("national_jobs") < F.max("national_jobs")).alias("varies"),
        )
        .filter(col("varies") & (col("training_years") >= min_years))
        .drop("varies")
    )


def project_from_national_forecast(
    coefficients: DataFrame, national_jobs: DataFrame, after_year: int
) -> DataFrame:
    """Apply the fitted coefficients to the national forecast for the years after ``after_year``."""
    forecast = national_jobs.filter(
        (col("year") > after_year) & (col("national_jobs") > 0)
    )
    return coefficients.join(forecast, "ind").selectExpr(
        *_LOCAL_SERIES_KEY,
        "year",
        "training_years",
        "exp(intercept + slope * ln(national_jobs)) AS forecast_jobs"
    )


def fit_proprietor_growth(
    proprietor_cells: DataFrame, payroll_growth: DataFrame
) -> DataFrame:
    """Regress county proprietor growth on payroll growth for each sector.

    Uses weighted least squares with the earlier year's proprietor count as the weight. The nowcast
    assumes an intercept of 0 and a slope of 1.
    """
    weight = col("earlier_prop")
    x = col("ws_change")
    y = col("prop") / weight - 1

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    covariance = weighted_mean(x * y) - weighted_mean(x) * weighted_mean(y)
    variance = weighted_mean(x * x) - weighted_mean(x) * weighted_mean(x)
    slope = when(F.min(x) < F.max(x), try_divide(covariance, variance))
    return (
        build_year_pairs(proprietor_cells.filter("area_type = 'county' AND prop > 0"))
        .join(payroll_growth, list(CELL_KEY))
        .groupBy("naics")
        .agg(
            count("*").alias("examples"),
            (weighted_mean(y) - slope * weighted_mean(x)).alias("intercept"),
            slope.alias("slope"),
        )
    )
