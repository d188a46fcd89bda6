"""Jobs that incrementally update stored tables with late-arriving or revised data."""

from pyspark.sql import DataFrame, SparkSession

from jobtally.incremental import CountyIndustryTable, CurrentReports, AffectedPartitions
from jobtally.operators import public_figures
from jobtally.operators.establishments import received_before
from jobtally.plans.cycle import ESTIMATE_YEAR
from jobtally.sources.archives import parse_archives
from jobtally.sources.downloads import filter_by_source, problems, select_records
from jobtally.sources.inputs import Inputs
from jobtally.storage.folders import materialize, resolve_output_folder
from jobtally.storage.tables import StoredTable, report_findings


def current_reports_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert reports into ``current_reports``, which holds the latest filing per establishment and quarter."""
    table = CurrentReports(
        spark, f"{resolve_output_folder(spark, out_dir)}/current_reports"
    )
    table.merge(Inputs(spark, data_dir)["payroll_quarters"])
    return table.read()


def late_report_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    since: str = f"{ESTIMATE_YEAR + 1}-01-01",
) -> DataFrame:
    """Rebuild the states and years of ``county_industry_by_year`` for which reports arrived ``since`` a date.

    If the table is not stored yet, it is first built as it stood on that date. Rebuilt rows come back
    marked ``refreshed``.
    """
    inputs = Inputs(spark, data_dir)
    table_path = f"{resolve_output_folder(spark, out_dir)}/county_industry_by_year"
    reports_df = inputs["payroll_quarters"]
    county_industry = CountyIndustryTable(
        spark, table_path, inputs["payroll_legacy"], inputs["industry_tree"]
    )
    if not county_industry.table.exists():
        county_industry.build(reports_df.filter(received_before(since)))
    affected_partitions = AffectedPartitions(reports_df.filter(~received_before(since)))
    county_industry.refresh(reports_df, affected_partitions)
    return county_industry.table.read().withColumn(
        "refreshed", affected_partitions.contains()
    )


def public_revision_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert downloaded archives into the stored ``public_annual`` table, which is initialized from the input.

    Other jobs can use that table as their input. Read and parse failures are written to ``archive_problems``.
    """
    inputs = Inputs(spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    table = StoredTable(spark, f"{out_dir}/public_annual")
    existing_df = table.read() if table.exists() else inputs["public_annual"]
    parsed_df = materialize(
        parse_archives(filter_by_source(inputs["source_files"], "archive")).drop(
            "fields"
        )
    )
    report_findings(problems(parsed_df), out_dir, "archive_problems")
    table.replace(
        public_figures.upsert_revisions(
            existing_df, public_figures.get_latest_figures(select_records(parsed_df))
        )
    )
    return table.read().drop("agglvl_code")
