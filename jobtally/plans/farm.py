"""Jobs that process the farm census."""

import logging
from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from jobtally.operators import farm, totals
from jobtally.operators.disclosure import FIRST_PUBLISHED_YEAR
from jobtally.plans import stages
from jobtally.plans.cycle import ESTIMATE_YEAR, FARM_CENSUS_YEAR
from jobtally.session import run_in_parallel
from jobtally.sources.csv_files import export_csv
from jobtally.sources.inputs import Inputs
from jobtally.storage.folders import materialize
from jobtally.storage.tables import report_findings

log = logging.getLogger(__name__)

LATEST_CENSUS_FILTERS = MappingProxyType(
    {"source_desc": "CENSUS", "year": FARM_CENSUS_YEAR}
)
LATEST_COUNTY_TOTAL_FILTERS = MappingProxyType(
    {**LATEST_CENSUS_FILTERS, "agg_level_desc": "COUNTY", "domain_desc": "TOTAL"}
)


def farm_census_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return farm operator and long-term farm worker counts by county and census year."""
    return farm.compute_census_measures(Inputs(spark, data_dir)["farm_census"])


def farm_census_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    withheld_as_zero: bool = True,
) -> DataFrame:
    """Build the complete panel of farm operators, workers and their sum by county and census year.

    Rows with a withheld or missing value are first written to ``missing_farm_figures``, with a warning.
    """
    panel_df = materialize(
        farm.build_census_panel(farm_census_measures(spark, data_dir))
    )
    _report_missing(panel_df, out_dir)
    return farm.fill_missing_with_zero(panel_df) if withheld_as_zero else panel_df


def farm_jobs_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    last_year: int = ESTIMATE_YEAR,
    withheld_as_zero: bool = True,
) -> DataFrame:
    """Export annual farm jobs for each county and state as ``farm_jobs``.

    Withheld and missing census values are first written to ``missing_farm_figures``, with a warning.
    """
    census_df = Inputs(spark, data_dir)["farm_census"]
    panel_df = materialize(
        farm.build_census_panel(farm.compute_census_measures(census_df))
    )
    filled_df = farm.fill_missing_with_zero(panel_df) if withheld_as_zero else panel_df
    place_names_df = farm.get_place_names(census_df).withColumnRenamed(
        "county_code", "area_id"
    )
    annual_df = (
        farm.interpolate_annual_jobs(filled_df, FIRST_PUBLISHED_YEAR, last_year)
        .join(place_names_df, ["state_fips", "area_id"], "left")
        .select("state_fips", "area_id", "year", "county_name", "naics", "ag_jobs")
    )
    export_df, _ = run_in_parallel(
        spark,
        lambda: materialize(annual_df),
        lambda: _report_missing(panel_df, out_dir),
    )
    export_csv(export_df, out_dir, "farm_jobs")
    return export_df


def total_jobs_with_farm(
    spark: SparkSession, data_dir: str, *, last_year: int = ESTIMATE_YEAR
) -> DataFrame:
    """Return total jobs with interpolated farm jobs added to the farming sector."""
    panel_df = farm.fill_missing_with_zero(
        farm.build_census_panel(farm_census_measures(spark, data_dir))
    )
    farm_jobs_df = farm.interpolate_annual_jobs(
        panel_df, FIRST_PUBLISHED_YEAR, last_year
    )
    total_and_farm_dfs = run_in_parallel(
        spark,
        lambda: stages.total_jobs(Inputs(spark, data_dir)),
        lambda: stages.materialize_lookup(farm_jobs_df),
    )
    return totals.add_farm_jobs(*total_and_farm_dfs)


def farm_facet_query(
    spark: SparkSession,
    data_dir: str,
    *,
    filters: Mapping[str, str | int | None] = LATEST_COUNTY_TOTAL_FILTERS,
) -> DataFrame:
    """Return the farm statistics matching all facet filters, by default the latest census's county totals."""
    filtered_df = Inputs(spark, data_dir)["farm_census"].filter(
        farm.matches_facets(**filters)
    )
    _warn_if_empty(filtered_df, filters)
    return filtered_df.drop(
        "source_desc", "domain_desc", "agg_level_desc", "state_alpha"
    )


def farm_facet_values(
    spark: SparkSession,
    data_dir: str,
    *,
    facets: Sequence[str] = farm.FACETS,
    filters: Mapping[str, str | int | None] = LATEST_CENSUS_FILTERS,
) -> DataFrame:
    """List each facet's values under the given filters, by default for all facets in the latest census."""
    filtered_df = Inputs(spark, data_dir)["farm_census"].filter(
        farm.matches_facets(**filters)
    )
    facet_values_df = farm.get_facet_values(filtered_df, facets)
    _warn_if_empty(filtered_df.dropna("all", subset=list(facets)), filters)
    return facet_values_df


def _report_missing(panel_df: DataFrame, out_dir: str | None) -> None:
    report_findings(panel_df.filter("jobs IS NULL"), out_dir, "missing_farm_figures")


def _warn_if_empty(df: DataFrame, filters: Mapping[str, str | int | None]) -> None:
    if df.isEmpty():
        log.warning("no farm statistics match %s", dict(filters))
