"""Jobs that prepare employment and economic series for the forecasting model. Export jobs return long format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from jobtally.operators import job_series, labor, series
from jobtally.plans import stages
from jobtally.plans.cycle import (
    ESTIMATE_YEAR,
    FIRST_MODEL_YEAR,
    JOBS_VINTAGE,
    NATIONAL_VINTAGE,
)
from jobtally.plans.deliverables import (
    export_dated_series,
    export_job_series,
    get_forecast_release_store,
)
from jobtally.sources.inputs import Inputs
from jobtally.storage.folders import materialize, resolve_output_folder

_NAMED_OBSERVATION_KEY = ("series_id", "geo", "var", "obs_date")


def forecast_job_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export total jobs and income as named annual series, one confidential wide-format output per area type."""
    return export_job_series(
        stages.build_model_industry_measures(Inputs(spark, data_dir)), out_dir
    )


def forecast_pull_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    vintage: str = NATIONAL_VINTAGE,
    version: str = "v1",
    latest: bool = True,
    overwrite: bool = False,
) -> DataFrame:
    """Publish one monthly vintage of all forecast series to ``national_forecast`` and list all its releases."""
    observations_df = series.filter_by_provider(
        Inputs(spark, data_dir)["series_points"], "forecast"
    )
    release_store = get_forecast_release_store(
        spark, resolve_output_folder(spark, out_dir)
    )
    release_store.publish(
        series.release(observations_df, vintage),
        vintage,
        version,
        latest=latest,
        overwrite=overwrite,
    )
    return release_store.inventory(*series.release_summary_aggregates())


def national_job_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    vintage: str = JOBS_VINTAGE,
) -> DataFrame:
    """Store the forecast provider's job series as a release and export them by industry as ``national_jobs``."""
    inputs = Inputs(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    release_df = series.release(
        stages.get_listed_series(inputs, "forecast", "jobs"), vintage
    )
    release_store = get_forecast_release_store(spark, out_dir)
    stored_df = release_store.read(
        release_store.publish(release_df, vintage, overwrite=True)
    )
    export_df = job_series.build_national_series(
        stored_df.filter(series.observed_since(FIRST_MODEL_YEAR)),
        inputs["series_catalog"],
    )
    export_dated_series(export_df, out_dir, "national_jobs")
    return export_df.select(*_NAMED_OBSERVATION_KEY, "value", "description")


def national_macro_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    vintage: str = NATIONAL_VINTAGE,
    jobs_vintage: str = JOBS_VINTAGE,
) -> DataFrame:
    """Store the forecast job and macro series as one release and export the latter as ``national_macro``."""
    inputs = Inputs(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    jobs_df = series.release(
        stages.get_listed_series(inputs, "forecast", "jobs"), jobs_vintage
    )
    macro_df = series.get_latest_release(
        stages.get_listed_series(inputs, "forecast", "national"),
        ["provider", "periods_per_year", "description"],
    )
    release_df = jobs_df.withColumn("list_name", lit("jobs")).unionByName(
        macro_df.withColumn("list_name", lit("national"))
    )
    release_store = get_forecast_release_store(spark, out_dir)
    stored_df = release_store.read(
        release_store.publish(release_df, vintage, overwrite=True)
    )
    recent_df = series.get_catalog_entries(stored_df, "national").filter(
        series.observed_since(FIRST_MODEL_YEAR)
    )
    export_df = series.join_series_names(
        recent_df, series.get_catalog_entries(inputs["series_catalog"], "national")
    )
    export_dated_series(export_df, out_dir, "national_macro")
    return export_df.select(*_NAMED_OBSERVATION_KEY, "vintage", "value")


def macro_annual_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the annual means of the economic series in the catalog as ``macro_annual``."""
    export_df = materialize(
        stages.build_annual_macro_series(Inputs(spark, data_dir)).select(
            *_NAMED_OBSERVATION_KEY, "vintage", "value"
        )
    )
    export_dated_series(export_df, out_dir, "macro_annual")
    return export_df


def forecast_vintage_panel(
    spark: SparkSession, data_dir: str, *, year: int = ESTIMATE_YEAR
) -> DataFrame:
    """Pivot a year's twelve monthly releases of each forecast series into columns to show revisions."""
    observations_df = series.filter_by_provider(
        Inputs(spark, data_dir)["series_points"], "forecast"
    )
    return series.pivot_monthly_releases(observations_df, year)


def series_gap_fill(
    spark: SparkSession, data_dir: str, *, max_gap: int = 24
) -> DataFrame:
    """Fill gaps in economic series by linear interpolation, carrying values across gaps that are too long."""
    latest_df = series.get_latest_release(
        series.filter_by_provider(Inputs(spark, data_dir)["series_points"], "macro")
    )
    return series.fill_gaps(
        latest_df.drop("vintage"), series.SERIES_KEY, "obs_date", "value", max_gap
    )


def series_id_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every series ID, parsing the area and measure out of labor series IDs."""
    return labor.parse_series_ids(Inputs(spark, data_dir)["series_points"])


def labor_series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the county unemployment series IDs to request from the provider."""
    return labor.series_catalog(Inputs(spark, data_dir)["area_bridge"])


def county_labor_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's unemployment rate and unemployed and employed counts in long format."""
    inputs = Inputs(spark, data_dir)
    return labor.build_county_series(inputs["series_points"], inputs["area_bridge"])


def area_labor_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute employed and unemployed counts and the unemployment rate by county, region and state."""
    return labor.compute_area_unemployment_rates(
        county_labor_series(spark, data_dir), Inputs(spark, data_dir)["area_bridge"]
    )
