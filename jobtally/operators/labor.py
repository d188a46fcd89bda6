"""County unemployment series, whose IDs encode the county and the measure."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    lit,
    nullif,
    regexp_extract,
    try_divide,
    when,
    year,
)

from jobtally.functions.codes import AREA_KEY, COUNTY, county_area_id
from jobtally.operators.cells import join_areas
from jobtally.operators.series import get_latest_release

# Labor series ID format: prefix + area ID + padding + measure digit + suffix.
ID_PREFIX = "LAUCN"
ID_PADDING = "000000000"
ID_MEASURES = {"3": "ur", "4": "unem", "5": "empl"}
ID_SUFFIX = "A"

# The provider has no series for this county.
COUNTIES_WITHOUT_SERIES = ("014",)


def series_catalog(bridge: DataFrame) -> DataFrame:
    """Build the series ID and variable name for each county's unemployment rate, unemployed and employed counts."""
    stack_args = ", ".join(
        f"'{digit}', '{name}'" for digit, name in ID_MEASURES.items()
    )
    series_id = concat(
        lit(ID_PREFIX), county_area_id(), lit(ID_PADDING), "digit", lit(ID_SUFFIX)
    )
    return (
        bridge.filter(~col("county_fips").isin(*COUNTIES_WITHOUT_SERIES))
        .select(*COUNTY)
        .distinct()
        .selectExpr(*COUNTY, f"stack({len(ID_MEASURES)}, {stack_args}) AS (digit, var)")
        .select(*COUNTY, "var", series_id.alias("series_id"))
    )


def build_county_series(observations: DataFrame, bridge: DataFrame) -> DataFrame:
    """Return the latest release of each county's labor series in long format."""
    latest_release = get_latest_release(
        observations.filter(col("series_id").startswith(ID_PREFIX))
    )
    return latest_release.join(series_catalog(bridge), "series_id").select(
        *COUNTY,
        "var",
        "geo",
        "obs_date",
        "series_id",
        year("obs_date").alias("year"),
        "value",
    )


def compute_county_annual_means(series: DataFrame) -> DataFrame:
    """Average the unemployed (``unem``) and employed (``empl``) counts by county and year."""
    means = [
        avg(when(col("var") == name, col("value"))).alias(name)
        for name in ("unem", "empl")
    ]
    return series.groupBy(*COUNTY, "year").agg(*means)


def compute_area_unemployment_rates(series: DataFrame, bridge: DataFrame) -> DataFrame:
    """Aggregate unemployment by area over counties that have both counts, computing the rate from the sums."""
    unemployed = F.sum("unem")
    employed = F.sum("empl")
    return (
        join_areas(
            compute_county_annual_means(series).dropna(subset=["unem", "empl"]), bridge
        )
        .groupBy("year", *AREA_KEY)
        .agg(
            unemployed.alias("unem"),
            employed.alias("empl"),
            try_divide(100 * unemployed, unemployed + employed).alias("ur"),
            count("*").alias("counties"),
        )
    )


def parse_series_ids(observations: DataFrame) -> DataFrame:
    """Return each series ID with its row count and, for labor series, the parsed area and measure."""
    pattern = (
        rf"\A{ID_PREFIX}([0-9]+){ID_PADDING}([{''.join(ID_MEASURES)}]){ID_SUFFIX}\z"
    )
    area_id, digit = (
        nullif(regexp_extract("series_id", pattern, group), lit("")) for group in (1, 2)
    )
    measure = coalesce(
        *[when(digit == code, name) for code, name in ID_MEASURES.items()]
    )
    return observations.groupBy("series_id").agg(
        area_id.alias("area_id"), measure.alias("var"), count("*").alias("row_count")
    )
