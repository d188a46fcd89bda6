"""Farm jobs not covered by payroll data, extracted from the farm census and interpolated between census years."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    lit,
    map_from_entries,
    map_keys,
    sequence,
    struct,
    try_element_at,
    when,
)

from jobtally.functions.codes import FARM_SECTOR, STATEWIDE
from jobtally.functions.numbers import coalesce_zero
from jobtally.functions.text import parse_formatted_number
from jobtally.operators.series import fill_gaps

# The columns by which farm statistics can be filtered.
FACETS = (
    "source_desc",
    "sector_desc",
    "group_desc",
    "commodity_desc",
    "class_desc",
    "statisticcat_desc",
    "state_alpha",
    "state_fips",
    "agg_level_desc",
    "domain_desc",
    "domaincat_desc",
    "unit_desc",
    "year",
)

# Substrings that identify operator counts, and the overlapping 2017 item to exclude.
OPERATOR_FILTERS = {
    "short_desc": "PRIMARY OCCUPATION, FARMING",
    "class_desc": "ALL",
    "domain_desc": "TOTAL",
}
OVERLAPPING_ITEM = {"year": 2017, "commodity_desc": "PRODUCERS"}

# Each census year's ``short_desc`` for the state-level count of operators whose primary occupation is farming.
OPERATOR_DESCRIPTIONS_BY_YEAR = {
    2007: "OPERATORS, PRINCIPAL, PRIMARY OCCUPATION, FARMING - NUMBER OF OPERATORS",
    2012: "OPERATORS, PRINCIPAL, PRIMARY OCCUPATION, FARMING - NUMBER OF OPERATORS",
    2017: "PRODUCERS, PRINCIPAL, PRIMARY OCCUPATION, FARMING - NUMBER OF PRODUCERS",
    2022: "PRODUCERS, PRIMARY OCCUPATION, FARMING - NUMBER OF PRODUCERS",
}

# Filters for the hired worker count, and the class pattern for 150 or more days of work.
HIRED_WORKER_FILTERS = {
    "sector_desc": "ECONOMICS",
    "group_desc": "EXPENSES",
    "commodity_desc": "LABOR",
    "statisticcat_desc": "WORKERS",
    "domain_desc": "TOTAL",
    "unit_desc": "NUMBER",
}
LONG_TERM_CLASS_PATTERN = "GT 150|GE 150"

_COUNTY_KEY = ("state_fips", "county_code")


def matches_facets(**facets: str | int | None) -> Column:
    """Return a predicate for rows that match all given facets. Facets set to None are ignored."""
    _validate_facets(facets)
    return reduce(
        and_,
        [col(name) == value for name, value in facets.items() if value is not None],
        lit(True),
    )


def get_facet_values(census: DataFrame, facets: Sequence[str]) -> DataFrame:
    """Return the distinct non-null values of the given facets as strings."""
    if not facets:
        raise ValueError("name at least one facet")
    _validate_facets(facets)
    facet_values = census.select(
        [col(name).cast("string") for name in dict.fromkeys(facets)]
    )
    return facet_values.unpivot([], None, "param", "param_value").dropna().distinct()


def compute_census_measures(census: DataFrame) -> DataFrame:
    """Return operators (``prop``) and long-term workers (``ws``) by county and year. State totals use county 000."""
    county = when(col("agg_level_desc") == "STATE", STATEWIDE).otherwise(
        col("county_code")
    )
    expected_desc = coalesce(
        *[
            when(col("year") == year, text)
            for year, text in OPERATOR_DESCRIPTIONS_BY_YEAR.items()
        ]
    )
    is_operator_count = (
        reduce(
            and_,
            [
                col(name).contains(substring)
                for name, substring in OPERATOR_FILTERS.items()
            ],
        )
        & ~matches_facets(**OVERLAPPING_ITEM)
        & (
            (county != STATEWIDE)
            | expected_desc.isNull()
            | (col("short_desc") == expected_desc)
        )
    )
    is_worker_count = matches_facets(**HIRED_WORKER_FILTERS) & col("class_desc").rlike(
        LONG_TERM_CLASS_PATTERN
    )
    return (
        census.filter(county.isNotNull() & (is_operator_count | is_worker_count))
        .withColumn(
            "measure",
            explode(
                array(when(is_operator_count, "prop"), when(is_worker_count, "ws"))
            ),
        )
        .filter("measure IS NOT NULL")
        .groupBy("state_fips", county.alias("county_code"), "year", "measure")
        .agg(F.max(parse_formatted_number(col("value"))).alias("amount"))
    )


def build_census_panel(measures: DataFrame) -> DataFrame:
    """Build a panel of both measures and their sum by county, for each census year in which the state counted operators.

    Withheld and missing values are null, as is their sum; ``interpolate_annual_jobs`` fills these gaps.
    """

    def collect_by_year(measure: str) -> Column:
        entries = collect_list(
            when(col("measure") == measure, struct("year", "amount"))
        )
        return map_from_entries(entries).alias(measure)

    # The window runs after aggregating to one row per county, so each state partition has at most 1,000 rows.
    state_years = flatten(
        collect_set(map_keys("prop")).over(Window.partitionBy("state_fips"))
    )
    prop, ws = (try_element_at(name, col("year")) for name in ("prop", "ws"))
    return (
        measures.groupBy(*_COUNTY_KEY)
        .agg(collect_by_year("prop"), collect_by_year("ws"))
        .filter("size(prop) > 0")
        .withColumn("years", array_distinct(state_years))
        .withColumn("year", explode("years"))
        .select(
            *_COUNTY_KEY,
            "year",
            prop.alias("prop"),
            ws.alias("ws"),
            (prop + ws).alias("jobs"),
        )
    )


def fill_missing_with_zero(panel: DataFrame) -> DataFrame:
    """Replace withheld and missing values with 0 and recompute ``jobs`` so that it is never null."""
    return panel.withColumns(
        {
            "prop": coalesce_zero("prop"),
            "ws": coalesce_zero("ws"),
            "jobs": coalesce_zero("prop") + coalesce_zero("ws"),
        }
    )


def get_place_names(census: DataFrame) -> DataFrame:
    """Return one name per county. Statewide rows use the state's postal abbreviation."""
    places = census.selectExpr(
        "state_fips",
        f"""stack(2, nullif(county_code, '{STATEWIDE}'), county_name, '{STATEWIDE}', state_alpha)
            AS (county_code, county_name)""",
    )
    return (
        places.dropna()
        .groupBy(*_COUNTY_KEY)
        .agg(F.min("county_name").alias("county_name"))
    )


def interpolate_annual_jobs(
    panel: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Linearly interpolate each county's annual farm jobs over a year range, using only censuses in that range."""
    county_years = (
        panel.groupBy(*_COUNTY_KEY)
        .agg(map_from_entries(collect_list(struct("year", "jobs"))).alias("censuses"))
        .withColumn("year", explode(sequence(lit(first_year), lit(last_year))))
        .select(
            *_COUNTY_KEY, "year", try_element_at("censuses", col("year")).alias("jobs")
        )
    )
    return fill_gaps(county_years, _COUNTY_KEY, "year", "jobs").select(
        "state_fips",
        col("county_code").alias("area_id"),
        "year",
        lit(FARM_SECTOR).alias("naics"),
        col("filled").alias("ag_jobs"),
    )


def _validate_facets(names: Iterable[str]) -> None:
    unknown = [name for name in names if name not in FACETS]
    if unknown:
        raise ValueError(f"unknown facets {unknown}; choose from {', '.join(FACETS)}")
