"""Jobs that prepare population, labor force and commuting data for the forecasting model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from jobtally.operators import demographics
from jobtally.plans.cycle import ESTIMATE_YEAR
from jobtally.sources.csv_files import export_csv
from jobtally.sources.inputs import Inputs
from jobtally.storage.folders import materialize


def population_age_bands(
    spark: SparkSession,
    data_dir: str,
    *,
    breaks: Sequence[int] = demographics.AGE_BREAKS
) -> DataFrame:
    """Aggregate annual state and county population into age bands with lower bounds at ``breaks``."""
    return demographics.pivot_age_bands(
        Inputs(spark, data_dir)["population_ages"], breaks
    )


def projection_splice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splice projections onto the historical series of births, deaths, migration, households and population."""
    return demographics.splice_projections(Inputs(spark, data_dir)["county_measures"])


def participation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's labor force, adult population and participation rate for all years in the source."""
    return demographics.compute_participation_rates(
        Inputs(spark, data_dir)["county_measures"]
    )


def participation_projection(
    spark: SparkSession, data_dir: str, *, base_year: int = ESTIMATE_YEAR
) -> DataFrame:
    """Project each county's labor force participation by age and sex using the trend in national rates."""
    inputs = Inputs(spark, data_dir)
    return demographics.project_participation(
        inputs["county_measures"], inputs["series_points"], base_year
    )


def demographic_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each state's age bands, population change, households and participation as ``demographics``."""
    inputs = Inputs(spark, data_dir)
    panel = demographics.build_state_panel(
        inputs["population_ages"], inputs["county_measures"]
    )
    return _export_panel(panel, out_dir, "demographics")


def commuting_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each state's net commuters and multiple-job-holding ratio as ``commuting``."""
    panel = demographics.build_commuting_panel(
        Inputs(spark, data_dir)["county_measures"]
    )
    return _export_panel(panel, out_dir, "commuting")


def _export_panel(panel: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    materialized_panel = materialize(panel)
    export_csv(materialized_panel.orderBy(*demographics.STATE_YEAR_KEY), out_dir, name)
    return materialized_panel
