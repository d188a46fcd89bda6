"""Data quality jobs for the payroll records and the cells aggregated from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobtally.operators import cells, public_figures, quality
from jobtally.operators.disclosure import PUBLISHED_LEVELS
from jobtally.plans import stages
from jobtally.sources.inputs import Inputs
from jobtally.storage.tables import report_findings


def report_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize reports and wages by state, year and verdict, writing invalid reports to ``report_quarantine``."""
    inputs = Inputs(spark, data_dir)
    validated_df = quality.validate_reports(
        inputs["payroll_quarters"], inputs["industry_tree"], inputs["area_bridge"]
    )
    report_findings(
        validated_df.filter(col("verdict") != quality.OK), out_dir, "report_quarantine"
    )
    return quality.summarize_verdicts(validated_df)


def duplicate_report_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find establishments with multiple reports for a quarter, which the estimates double-count."""
    return quality.find_duplicate_reports(Inputs(spark, data_dir)["payroll_quarters"])


def amendment_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the jobs and wages that the estimates overcount by summing duplicate and amended reports."""
    return quality.compute_overcount(Inputs(spark, data_dir)["payroll_quarters"])


def crosswalk_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find industry and county codes in the payroll records that are missing from the crosswalks."""
    inputs = Inputs(spark, data_dir)
    source_dfs = {name: inputs[name] for name in ("payroll_quarters", "payroll_legacy")}
    return quality.find_unmatched_codes(
        source_dfs, inputs["industry_tree"], inputs["area_bridge"]
    )


def level_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payroll totals by year, industry level and area type for reconciliation."""
    return cells.aggregate_level_totals(
        stages.build_payroll_cells(Inputs(spark, data_dir))
    )


def sector_total_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap between each area's total jobs and the sum of its sectors, which data users will ask about."""
    return quality.compute_total_discrepancies(
        stages.total_jobs(Inputs(spark, data_dir), PUBLISHED_LEVELS)
    )


def payroll_public_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare payroll cells built from the confidential reports with the published figures."""
    inputs = Inputs(spark, data_dir)
    payroll_df = stages.build_payroll_cells(inputs, public_figures.COMPARED_LEVELS)
    return public_figures.compare_with_payroll(payroll_df, inputs["public_annual"])
