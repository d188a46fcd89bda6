"""Jobs that fit and apply models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, year

from jobtally.functions.codes import SECTOR_LEVEL
from jobtally.models import clusters, imputation, names, regressions
from jobtally.operators import job_series, proprietors, series
from jobtally.plans import stages
from jobtally.plans.cycle import ESTIMATE_YEAR, FIRST_MODEL_YEAR, JOBS_VINTAGE
from jobtally.session import run_in_parallel
from jobtally.sources.inputs import Inputs
from jobtally.storage.folders import materialize
from jobtally.storage.tables import report_metrics, store_table


def area_jobs_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    vintage: str = JOBS_VINTAGE,
    after_year: int = ESTIMATE_YEAR,
) -> DataFrame:
    """Project jobs by area and industry from the national forecast for the same industry.

    The fitted coefficients are stored as ``forecast_coefficients``.
    """
    inputs = Inputs(spark, data_dir)
    observations_df = series.filter_by_provider(inputs["series_points"], "forecast")
    release_df = series.release(
        observations_df.filter(
            (col("geo") == "us") & series.observed_since(FIRST_MODEL_YEAR)
        ),
        vintage,
    )
    national_annual_df = (
        job_series.build_national_series(release_df, inputs["series_catalog"])
        .groupBy("ind", year("obs_date").alias("year"))
        .agg(avg("value").alias("national_jobs"))
    )
    local_df, national_df = run_in_parallel(
        spark,
        lambda: stages.build_model_industry_measures(inputs),
        lambda: stages.materialize_lookup(national_annual_df),
    )
    coefficients_df = regressions.fit_national_regressions(local_df, national_df)
    return regressions.project_from_national_forecast(
        store_table(coefficients_df, out_dir, "forecast_coefficients"),
        national_df,
        after_year,
    )


def proprietor_growth_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress proprietor growth on payroll growth for each sector."""
    inputs = Inputs(spark, data_dir)
    growth_df = proprietors.compute_payroll_growth(
        stages.build_payroll_cells(inputs, [SECTOR_LEVEL])
    )
    return regressions.fit_proprietor_growth(stages.proprietor_cells(inputs), growth_df)


def employment_imputation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    holdout_from: int = ESTIMATE_YEAR,
) -> DataFrame:
    """Estimated employment for reports with missing months; the holdout error goes to ``imputation_quality``."""
    estimates_df = imputation.impute_employment(
        Inputs(spark, data_dir)["payroll_quarters"], holdout_from
    )
    report_metrics(
        spark,
        out_dir,
        "imputation_quality",
        holdout_error=imputation.holdout_error(estimates_df),
    )
    return estimates_df


def sector_from_name(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Suggested sectors for accounts without a known industry; the accuracy goes to ``suggestion_quality``."""
    inputs = Inputs(spark, data_dir)
    predictions_df = materialize(
        names.predict_sectors(inputs["payroll_quarters"], inputs["industry_tree"])
    )
    report_metrics(
        spark,
        out_dir,
        "suggestion_quality",
        holdout_accuracy=names.holdout_accuracy(predictions_df),
    )
    return predictions_df


def county_industry_clusters(
    spark: SparkSession, data_dir: str, *, count: int = 4
) -> DataFrame:
    """Cluster counties by private industry mix into peer groups for comparison and forecasting."""
    inputs = Inputs(spark, data_dir)
    industry_mix_df = clusters.compute_industry_mix(
        inputs["payroll_quarters"], inputs["industry_tree"], inputs["area_bridge"]
    )
    return clusters.cluster_counties(industry_mix_df, count)
