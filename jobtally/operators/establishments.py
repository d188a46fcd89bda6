"""Build the annual establishment listing from quarterly reports and legacy annual records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, lit

from jobtally.functions.codes import (
    COUNTY,
    LEVEL_COLUMNS,
    establishment_id,
    has_known_county,
    has_valid_quarter,
)
from jobtally.functions.numbers import is_one_of, job_months
from jobtally.operators.partitioning import sort_prefix_hash
from jobtally.operators.rows import deduplicate_by_max

REPORT_KEY = ("state_fips", "seasid", "year", "quarter")
FILING_ORDER_COLUMNS = ("received_at", "report_id")

_KEY = ("year", "seasid", "naics6_code", "own_code", *COUNTY)
_NAME_ADDRESS_COLUMNS = (
    "lglname",
    "trdname",
    "pl_add",
    "pl_city",
    "pl_state",
    "pl_zip",
)
_MEASURES = ("avg_emp_annual", "tot_wages_annual", "tax_wages_annual")
_COLUMNS = (*_KEY, *_NAME_ADDRESS_COLUMNS, *_MEASURES)


def filter_valid_reports(reports: DataFrame) -> DataFrame:
    """Keep reports with a valid quarter and a known county, and add ``seasid`` and ``county_fips``.

    Duplicate and amended reports are retained.
    """
    valid_reports = reports.filter(has_valid_quarter() & has_known_county())
    return valid_reports.withColumns(
        {"seasid": establishment_id(), "county_fips": col("cnty")}
    )


def compute_quarterly_employment(reports: DataFrame) -> DataFrame:
    """Return valid reports with their average employment and its contribution to the annual average."""
    mean_jobs = job_months() / 3
    return filter_valid_reports(reports).select(
        "report_id",
        "ein",
        "year",
        col("quarter").alias("qtr"),
        "seasid",
        "naics",
        "own_code",
        *COUNTY,
        mean_jobs.alias("avg_emp"),
        (mean_jobs / 4).alias("avg_emp_annual_share"),
        "total_wages",
        "tax_wages",
    )


def current_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate reports, keeping the latest filing for each establishment (``seasid``) and quarter."""
    return deduplicate_by_max(reports, REPORT_KEY, FILING_ORDER_COLUMNS)


def with_sector(reports: DataFrame, tree: DataFrame, how: str = "inner") -> DataFrame:
    """Add the ``sector_code`` of each report's industry as of the report year."""
    sectors = tree.select("year", col("naics6_code").alias("naics"), "sector_code")
    return reports.join(sectors, ["year", "naics"], how)


def annualize_reports(reports: DataFrame) -> DataFrame:
    """Aggregate reports to one row per establishment, year, industry, ownership and county.

    A missing quarter counts as zero jobs. All name and address fields come from the year's first report.
    """
    first_report_expr = """min(struct(
        quarter, report_id, lglnm AS lglname, trdnm AS trdname, concat_ws(', ', pl_add1, pl_add2) AS pl_add,
        pl_city, pl_state, pl_zip
    )) AS first_report"""
    return (
        filter_valid_reports(reports)
        .withColumnRenamed("naics", "naics6_code")
        .groupBy(sort_prefix_hash("seasid", "year"), *_KEY)
        .agg(
            expr(first_report_expr),
            (F.sum(job_months()) / 12).alias("avg_emp_annual"),
            expr("sum(total_wages) AS tot_wages_annual"),
            expr("sum(tax_wages) AS tax_wages_annual"),
        )
        .selectExpr(
            *_KEY,
            *[f"first_report.{name}" for name in _NAME_ADDRESS_COLUMNS],
            *_MEASURES,
        )
    )


def align_legacy_schema(legacy: DataFrame) -> DataFrame:
    """Map legacy annual records to the output schema of ``annualize_reports``. Taxable wages are null."""
    column_mapping = {
        "seasid": "equisesakey",
        "naics6_code": "naics",
        "county_fips": "cnty",
        "pl_add": "pl_add1",
        "avg_emp_annual": "double(avg_emp)",
        "tot_wages_annual": "total_wages",
        "tax_wages_annual": "bigint(NULL)",
    }
    return legacy.selectExpr(
        *[f"{column_mapping.get(name, name)} AS {name}" for name in _COLUMNS]
    )


def build_establishment_years(
    reports: DataFrame, legacy: DataFrame, overlap: Column | None = None
) -> DataFrame:
    """Union annualized reports with legacy records and drop exact duplicates.

    Annualized rows are already distinct, so they only need deduplicating in the states and years that both
    sources cover, which are looked up first. Most reports therefore avoid a second shuffle, and their name
    and address columns are pruned from the scan when only the measures are selected.

    To skip the lookup, pass ``overlap``: the ``is_in_both_sources`` predicate for these sources or supersets of them.
    """
    overlap = is_in_both_sources(reports, legacy) if overlap is None else overlap
    annualized = annualize_reports(reports)
    aligned_legacy = align_legacy_schema(legacy)
    return annualized.filter(~overlap).union(
        annualized.filter(overlap).union(aligned_legacy).distinct()
    )


def build_firm_listing(
    reports: DataFrame,
    legacy: DataFrame,
    tree: DataFrame,
    overlap: Column | None = None,
) -> DataFrame:
    """Return establishment years with their NAICS edition and ancestor codes, dropping unknown industries."""
    ancestor_columns = [
        name for name in LEVEL_COLUMNS.values() if name != "naics6_code"
    ]
    classified = build_establishment_years(reports, legacy, overlap).join(
        tree, ["year", "naics6_code"]
    )
    return classified.selectExpr(*_COLUMNS, "naics_year", *ancestor_columns)


def received_before(cutoff: str) -> Column:
    """Return a predicate for reports received before a date or timestamp. ``received_at`` has no time zone."""
    return col("received_at") < lit(cutoff).cast("timestamp_ntz")


def is_in_both_sources(reports: DataFrame, legacy: DataFrame) -> Column:
    """Return a predicate for rows whose year and state are in both sources. The code lists bound the collected pairs."""
    key_columns = ("year", "state_fips")
    composite_key = concat_ws(" ", "year", "state_fips")
    tagged_keys = reports.selectExpr(*key_columns, "true AS reported").union(
        legacy.selectExpr(*key_columns, "false")
    )
    coverage = tagged_keys.groupBy(*key_columns).agg(
        expr("min(reported) != max(reported) AS in_both")
    )
    year_by_key = dict(
        coverage.filter("in_both AND year IS NOT NULL")
        .select(composite_key, "year")
        .collect()
    )
    # Only the year predicate is pushed down to the scan.
    return is_one_of("year", set(year_by_key.values())) & composite_key.isin(
        list(year_by_key)
    )
