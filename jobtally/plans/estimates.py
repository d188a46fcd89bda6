"""Jobs that estimate total jobs (payroll plus sole proprietors). Results built from payroll reports are confidential."""

from pyspark.sql import DataFrame, SparkSession

from jobtally.functions.codes import CELL_KEY, CELL_KEY_SCHEMA, SECTOR_LEVEL
from jobtally.operators import proprietors, public_figures, totals
from jobtally.operators.quality import ambiguous_cells
from jobtally.plans import stages
from jobtally.plans.cycle import ESTIMATE_YEAR
from jobtally.session import run_in_parallel
from jobtally.sources.csv_files import export_csv, read_csv
from jobtally.sources.inputs import Inputs
from jobtally.storage.catalog import register_temp_view
from jobtally.storage.folders import materialize, resolve_output_folder
from jobtally.storage.tables import report_findings, store_table


def proprietor_county_rows(
    spark: SparkSession, data_dir: str, *, drop_repeats: bool = False
) -> DataFrame:
    """Conform proprietor rows to the payroll codes, levels and names. Also registers a temp view of the same name."""
    proprietor_rows = stages.build_proprietor_rows(Inputs(spark, data_dir))
    return register_temp_view(
        proprietor_rows.distinct() if drop_repeats else proprietor_rows,
        "proprietor_county_rows",
    )


def proprietor_area_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate proprietors and receipts by year, industry and county, region or state. Also registers a temp view."""
    return register_temp_view(
        stages.proprietor_cells(Inputs(spark, data_dir)), "proprietor_area_cells"
    )


def proprietor_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the proprietor cells, which lag the payroll data, by one year using payroll growth."""
    components = stages.build_job_components(
        Inputs(spark, data_dir), proprietors.LEVELS
    )
    return proprietors.nowcast(
        components.proprietor_cells, components.payroll, components.last_proprietor_year
    )


def nowcast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the proprietor nowcast against a naive baseline that carries the prior year's count forward."""
    inputs = Inputs(spark, data_dir)
    growth = proprietors.compute_payroll_growth(
        stages.build_payroll_cells(inputs, [SECTOR_LEVEL])
    )
    return proprietors.backtest(stages.proprietor_cells(inputs), growth)


def total_jobs_estimate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    receipts_scale: float = 1,
) -> DataFrame:
    """Write total jobs, income and firms by year, area and industry to ``total_jobs``.

    Payroll cells that are not unique on year, area and industry code are reported in ``ambiguous_cells``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    components = stages.build_job_components(Inputs(spark, data_dir))
    total_jobs, _ = run_in_parallel(
        spark,
        lambda: store_table(
            totals.total_jobs(*components, receipts_scale=receipts_scale),
            out_dir,
            "total_jobs",
        ),
        lambda: report_findings(
            ambiguous_cells(components.payroll), out_dir, "ambiguous_cells"
        ),
    )
    return total_jobs


def region_jobs_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up total jobs, income and firms from the final county cells to regions."""
    inputs = Inputs(spark, data_dir)
    return totals.compute_region_totals(
        stages.total_jobs(inputs, areas=stages.COUNTY_FILTER), inputs["area_bridge"]
    )


def release_comparison(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    year: int = ESTIMATE_YEAR,
    prior_csv: str = "",
) -> DataFrame:
    """Return the cells added, removed or revised since the prior year's estimate.

    The prior estimate is read from ``prior_csv``, which contains the cell key and ``jobs``. If omitted, it is
    first rebuilt from the data available as of the middle of ``year`` and exported as ``prior_total_jobs``.
    """
    inputs = Inputs(spark, data_dir)
    current, prior_path = run_in_parallel(
        spark,
        lambda: stages.total_jobs(inputs),
        lambda: prior_csv or _export_prior(inputs, year, out_dir),
    )
    return totals.compare_estimates(
        current, read_csv(spark, prior_path, f"{CELL_KEY_SCHEMA}, jobs double")
    )


def public_jobs_estimate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate total jobs from published payroll data, using no confidential records, and write ``public_jobs``.

    A cell is flagged ``withheld`` if any of its source values is withheld. It then provides no growth rate,
    so the last year's proprietor values are carried forward unchanged.
    """
    inputs = Inputs(spark, data_dir)
    published_cells = public_figures.to_payroll_cells(
        inputs["public_annual"], inputs["area_bridge"], inputs["industry_tree"]
    )
    payroll, proprietor_cells = run_in_parallel(
        spark,
        lambda: materialize(published_cells),
        lambda: materialize(stages.proprietor_cells(inputs)),
    )
    return store_table(
        totals.compute_total_jobs_from_published(payroll, proprietor_cells),
        out_dir,
        "public_jobs",
    )


def _export_prior(inputs: Inputs, year: int, out_dir: str | None) -> str:
    prior = stages.total_jobs(stages.get_prior_year_inputs(inputs, year))
    return export_csv(prior.select(*CELL_KEY, "jobs"), out_dir, "prior_total_jobs")
