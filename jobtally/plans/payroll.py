"""Jobs that aggregate establishment records into payroll cells."""

from pyspark.sql import DataFrame, SparkSession

from jobtally.functions.codes import (
    SUBSECTOR_LEVEL,
    establishment_id,
    has_valid_quarter,
)
from jobtally.operators import cells, editions, establishments, proprietors
from jobtally.plans import stages
from jobtally.sources.inputs import Inputs
from jobtally.storage.catalog import register_temp_view
from jobtally.storage.tables import store_table


def clean_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports with a valid quarter and county, with their average employment.

    Also registers the result as the temp view ``clean_quarters``.
    """
    reports_df = Inputs(spark, data_dir)["payroll_quarters"]
    return register_temp_view(
        establishments.compute_quarterly_employment(reports_df), "clean_quarters"
    )


def firm_listing_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the annual establishment listing, with parent industry codes, as ``firm_listing``."""
    return store_table(
        stages.build_listing(Inputs(spark, data_dir)), out_dir, "firm_listing"
    )


def county_industry_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store payroll aggregates by county, ownership and industry at six levels as ``county_industry``."""
    return store_table(
        cells.aggregate_county_industry(stages.build_listing(Inputs(spark, data_dir))),
        out_dir,
        "county_industry",
    )


def county_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build county cells with separate government industries and an all-industry total.

    Also registers the temp views ``private_cells``, ``government_cells``, ``total_cells`` and ``county_cells``.
    """
    county_industry_df = cells.aggregate_county_industry(
        stages.build_listing(Inputs(spark, data_dir))
    )
    register_temp_view(cells.select_private_cells(county_industry_df), "private_cells")
    register_temp_view(
        cells.build_government_cells(county_industry_df), "government_cells"
    )
    register_temp_view(cells.build_total_cells(county_industry_df), "total_cells")
    return register_temp_view(cells.county_cells(county_industry_df), "county_cells")


def payroll_area_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payroll jobs and wages by year, industry and area (county, region or state).

    Also registers the result as the temp view ``payroll_area_cells``.
    """
    return register_temp_view(
        stages.build_payroll_cells(Inputs(spark, data_dir)), "payroll_area_cells"
    )


def current_area_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build payroll cells from the latest filing per establishment and quarter, alongside totals of all filings."""
    inputs = Inputs(spark, data_dir)
    filings_df = (
        inputs["payroll_quarters"]
        .filter(has_valid_quarter())
        .withColumn("seasid", establishment_id())
    )
    comparison_df = stages.build_current_and_additive_cells(
        inputs, establishments.current_reports(filings_df)
    )
    return comparison_df.drop("additive_largest_firm", "additive_total_firms")


def payroll_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in payroll jobs by area and industry, down to three-digit codes."""
    levels = range(SUBSECTOR_LEVEL + 1)
    return proprietors.compute_payroll_growth(
        stages.build_payroll_cells(Inputs(spark, data_dir), levels)
    )


def edition_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate each year's jobs and wages by state in the latest industry code edition so years are comparable."""
    inputs = Inputs(spark, data_dir)
    return editions.restate_to_latest_codes(
        stages.build_listing(inputs), inputs["industry_tree"]
    )
