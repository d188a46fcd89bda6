"""Pipeline stages shared by several jobs, chiefly those that build total jobs from the input tables."""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from jobtally.functions.codes import ALL_LEVELS, SECTOR_LEVEL, TOTAL_LEVEL
from jobtally.functions.numbers import is_one_of
from jobtally.operators import (
    cells,
    disclosure,
    establishments,
    job_series,
    proprietors,
    series,
    totals,
)
from jobtally.operators.partitioning import broadcast_if_small
from jobtally.operators.rows import union_by_name
from jobtally.plans.cycle import FIRST_MODEL_YEAR
from jobtally.session import run_in_parallel
from jobtally.sources.inputs import TOTAL_JOBS, Inputs
from jobtally.storage.folders import materialize

PAYROLL_TABLES = ("payroll_quarters", "payroll_legacy", "industry_tree", "area_bridge")
ESTIMATE_TABLES = (*PAYROLL_TABLES, "proprietor_survey")

ALL_AREAS_FILTER = "true"
COUNTY_FILTER = "area_type = 'county'"


def build_listing(inputs: Inputs) -> DataFrame:
    """Build the firm listing, with one row per establishment, year, industry, ownership and county."""
    return establishments.build_firm_listing(
        inputs["payroll_quarters"], inputs["payroll_legacy"], inputs["industry_tree"]
    )


def build_payroll_cells(
    inputs: Inputs, levels: Collection[int] = ALL_LEVELS
) -> DataFrame:
    """Aggregate payroll jobs by year, area and industry. Only the requested levels are computed."""
    inputs.check(PAYROLL_TABLES)
    bridge_df = inputs["area_bridge"]
    listing_df, is_nested = run_in_parallel(
        inputs.spark,
        lambda: build_listing(inputs),
        lambda: cells.areas_nest_in_states(bridge_df),
    )
    return cells.area_cells_from_listing(
        listing_df, bridge_df, levels, nested=is_nested
    )


def build_current_and_additive_cells(
    inputs: Inputs, current_df: DataFrame
) -> DataFrame:
    """Build payroll cells from the reports in ``current_df``, plus ``additive_`` measures from all reports.

    Both are aggregated in one pass to avoid joining the results. Legacy records for years and states
    without reports contribute equally to both, so they are listed only once.
    """
    inputs.check(PAYROLL_TABLES)
    reports_df, legacy_df, industry_tree_df, bridge_df = (
        inputs[name] for name in PAYROLL_TABLES
    )
    in_both_sources, is_nested = run_in_parallel(
        inputs.spark,
        lambda: establishments.is_in_both_sources(reports_df, legacy_df),
        lambda: cells.areas_nest_in_states(bridge_df),
    )

    def build_tagged_listing(
        tag: str, filings_df: DataFrame, legacy_subset_df: DataFrame
    ) -> DataFrame:
        return establishments.build_firm_listing(
            filings_df, legacy_subset_df, industry_tree_df, in_both_sources
        ).withColumn("way", lit(tag))

    listing_df = union_by_name(
        build_tagged_listing("current", current_df, legacy_df.filter(in_both_sources)),
        build_tagged_listing("additive", reports_df, legacy_df.filter(in_both_sources)),
        build_tagged_listing(
            "both", reports_df.limit(0), legacy_df.filter(~in_both_sources)
        ),
    )
    filters_by_prefix = {"": "way != 'additive'", "additive_": "way != 'current'"}
    return cells.area_cells_from_listing(
        listing_df, bridge_df, nested=is_nested, subsets=filters_by_prefix
    )


def build_proprietor_rows(inputs: Inputs) -> DataFrame:
    """Return sole proprietors by year, county and industry."""
    return proprietors.standardize_county_rows(
        inputs["proprietor_survey"], inputs["industry_tree"]
    )


def proprietor_cells(inputs: Inputs) -> DataFrame:
    """Aggregate sole proprietors by year, area and industry."""
    return proprietors.aggregate_area_cells(
        build_proprietor_rows(inputs), inputs["area_bridge"]
    )


class JobComponents(NamedTuple):
    """Inputs to the total jobs estimate. The cells are materialized so payroll records are aggregated only once."""

    payroll: DataFrame
    proprietor_cells: DataFrame
    last_proprietor_year: int


def build_job_components(
    inputs: Inputs, levels: Collection[int] = ALL_LEVELS, areas: str = ALL_AREAS_FILTER
) -> JobComponents:
    """Build the payroll and proprietor cells needed to compute total jobs for the given levels and areas."""
    # The proprietor total is recomputed from its sectors; the payroll totals determine which years payroll covers.
    required_levels = {SECTOR_LEVEL, *levels} if TOTAL_LEVEL in levels else set(levels)
    inputs.check(ESTIMATE_TABLES)

    def build_proprietor_components() -> tuple[DataFrame, int]:
        proprietors_df = materialize(proprietor_cells(inputs))
        return proprietors_df.filter(areas).filter(
            is_one_of("lvl", required_levels)
        ), proprietors.get_last_detailed_year(proprietors_df)

    payroll_df, proprietor_components = run_in_parallel(
        inputs.spark,
        lambda: materialize(
            build_payroll_cells(inputs, {TOTAL_LEVEL, *required_levels}).filter(
                f"{areas} OR lvl = {TOTAL_LEVEL}"
            )
        ),
        build_proprietor_components,
    )
    return JobComponents(payroll_df, *proprietor_components)


def total_jobs(
    inputs: Inputs, levels: Collection[int] = ALL_LEVELS, areas: str = ALL_AREAS_FILTER
) -> DataFrame:
    """Combine payroll jobs and proprietors at the given levels, for areas matching the ``areas`` SQL predicate.

    If the inputs include a stored estimate, it is read instead of the source records.
    """
    if inputs.has_total_jobs:
        return inputs[TOTAL_JOBS].filter(is_one_of("lvl", levels)).filter(areas)
    return totals.total_jobs(
        *build_job_components(inputs, levels, areas), levels
    ).filter(areas)


def get_prior_year_inputs(inputs: Inputs, year: int) -> Inputs:
    """Return the inputs of the previous year's estimate, using the data available as of mid-``year``."""
    as_of_filter = (col("year") < year) & establishments.received_before(
        f"{year}-07-01"
    )
    return inputs.replacing(
        payroll_quarters=inputs["payroll_quarters"].filter(as_of_filter),
        proprietor_survey=inputs["proprietor_survey"].filter(col("vintage") < year - 1),
    )


def publication_cells(inputs: Inputs) -> DataFrame:
    """Build the cells for publication, before masking."""
    total_jobs_df = total_jobs(inputs, disclosure.PUBLISHED_LEVELS)
    return disclosure.publication_cells(total_jobs_df, inputs["public_annual"])


def build_model_industry_measures(inputs: Inputs) -> DataFrame:
    """Compute total jobs and income for the forecasting model's industries."""
    levels = job_series.get_model_levels(
        inputs["series_catalog"], inputs["industry_tree"]
    )
    return job_series.compute_industry_measures(
        total_jobs(inputs, set(ALL_LEVELS) & levels), inputs["series_catalog"]
    )


def get_listed_series(inputs: Inputs, provider: str, list_name: str) -> DataFrame:
    """Return a provider's observations for the series in the given catalog list."""
    observations_df = series.filter_by_provider(inputs["series_points"], provider)
    return series.filter_listed_series(
        observations_df, series.get_catalog_entries(inputs["series_catalog"], list_name)
    )


def build_annual_macro_series(inputs: Inputs) -> DataFrame:
    """Aggregate the catalog's monthly, quarterly and semiannual economic series into named annual means."""
    annual_df = series.compute_annual_means(
        get_listed_series(inputs, "macro", "macro")
    ).filter(series.observed_since(FIRST_MODEL_YEAR))
    return series.join_series_names(
        annual_df, series.get_catalog_entries(inputs["series_catalog"], "macro")
    )


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table and mark it for broadcast joins if it is small enough."""
    df = materialize(df)
    return broadcast_if_small(df, df.count())
