"""Downstream outputs of the estimates: the public release and the exports for the forecasting model."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    isnull,
    lit,
    posexplode,
    split,
    substring_index,
)

from jobtally.functions.codes import CELL_KEY, STATEWIDE
from jobtally.operators import disclosure, job_series, margins
from jobtally.operators.reshape import get_matching_columns
from jobtally.sources.csv_files import export_by_date, export_csv, read_export
from jobtally.storage.folders import materialize
from jobtally.storage.releases import (
    MONTHLY_VINTAGE_PATTERN,
    YEARLY_VINTAGE_PATTERN,
    Release,
    ReleaseStore,
)
from jobtally.storage.tables import report_findings

SERIES_NAME_COLUMNS = ("series_id", "geo", "var")


def get_jobs_release_store(spark: SparkSession, out_dir: str) -> ReleaseStore:
    """Return the release store for published job estimates, with one vintage per estimate year."""
    return ReleaseStore(spark, f"{out_dir}/jobs_estimates", YEARLY_VINTAGE_PATTERN)


def get_forecast_release_store(spark: SparkSession, out_dir: str) -> ReleaseStore:
    """Return the release store for data from the external forecast provider, with one vintage per month."""
    return ReleaseStore(spark, f"{out_dir}/national_forecast", MONTHLY_VINTAGE_PATTERN)


def get_confidential_folder(out_dir: str, release: Release) -> str:
    """Return the directory for a release's unmasked results and audit findings."""
    return f"{out_dir}/confidential/{release.vintage}-{release.version}"


@dataclass(frozen=True)
class Masking:
    """Options for suppressing cells in a release beyond the basic 80/3 rule.

    With ``strict``, a sensitive cell without a published value also gets complementary suppression. With
    ``closure``, more cells are suppressed until none can be derived from a single total or is exposed by an
    enclosing area.
    """

    strict: bool = False
    closure: bool = False

    def apply(self, cells: DataFrame, area_bridge: DataFrame) -> DataFrame:
        """Apply suppression to publication cells, adding ``final_suppression`` and ``final_jobs``."""
        masked_cells = disclosure.suppress(cells, strict=self.strict)
        if self.closure:
            return margins.apply_suppression_closure(
                masked_cells, area_bridge
            ).withColumn("final_suppression", isnull("final_jobs"))
        return masked_cells


def publish_jobs(
    release_store: ReleaseStore,
    masked_cells: DataFrame,
    release: Release,
    area_bridge: DataFrame,
    findings_dir: str,
) -> None:
    """Report ``exposed_pairs``, then publish the masked cells as the latest release unless it already exists."""
    masked_cells = materialize(
        masked_cells.select(*CELL_KEY, "jobs", "firms", "final_jobs")
    )
    report_findings(
        disclosure.find_exposed_pairs(masked_cells, area_bridge),
        findings_dir,
        "exposed_pairs",
    )
    release_cols = {name: lit(value) for name, value in release._asdict().items()}
    release_store.publish(
        disclosure.build_public_release(masked_cells).withColumns(release_cols),
        *release,
    )


def export_job_series(measures: DataFrame, out_dir: str | None) -> DataFrame:
    """Export ``forecast_jobs`` in wide format, split by area type, and return the same series in long format."""
    measures = materialize(measures)
    sorted_series = job_series.build_wide_local_series(measures).sortWithinPartitions(
        "area_type", "var"
    )
    export_csv(sorted_series, out_dir, "forecast_jobs", split_by=["area_type"])
    return job_series.build_local_series(measures)


def export_dated_series(series: DataFrame, out_dir: str | None, name: str) -> None:
    """Export one row per series and variable, with one column per date. Scans ``series`` twice."""
    export_by_date(
        series,
        out_dir,
        name,
        SERIES_NAME_COLUMNS,
        get_matching_columns(series, "^(vintage|description)$"),
    )


def read_delivered_figures(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read a forecasting model export from its files and unpivot it to ``geo``, ``var``, ``year`` and ``value``.

    An export has either one column per variable and one row per state and year, or one column per period.
    """
    wide_df = read_export(spark, out_dir, name)
    is_state_panel = "state_fips" in wide_df.columns
    value_cols = (
        get_matching_columns(wide_df, exclude="^(state_fips|year)$")
        if is_state_panel
        else get_matching_columns(wide_df, r"^\d")
    )
    values = array(*[f"`{col_name}`" for col_name in value_cols]).cast("array<string>")
    header = split(lit(",".join(value_cols)), ",")[col("place")]
    if is_state_panel:
        geo = concat("state_fips", lit(STATEWIDE))
        var = header
        year = col("year")
    else:
        geo = (
            col("geo") if "geo" in wide_df.columns else substring_index("var", "_c", -1)
        )
        var = col("var")
        year = substring_index(header, "-", 1)
    return (
        wide_df.select("*", posexplode(values).alias("place", "field"))
        .select(geo, var, year.cast("int"), col("field").try_cast("double"))
        .toDF("geo", "var", "year", "value")
        .filter("value IS NOT NULL")
    )
