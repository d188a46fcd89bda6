"""Transformations that prepare population, household, labour force and commuting inputs for the forecast."""

from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    concat,
    expr,
    lit,
    try_divide,
    when,
    year,
)

from jobtally.functions.numbers import sum_if_complete, sum_or_zero
from jobtally.operators.reshape import rename_columns
from jobtally.operators.series import get_latest_release

# Inclusive lower bounds of the age bands; each is also the exclusive upper bound of the previous band.
AGE_BREAKS = (0, 4, 19, 24, 44, 64, 74, 84)

COUNTY_YEAR_KEY = ("state_fips", "countyfips", "year")
STATE_YEAR_KEY = ("state_fips", "year")

# National participation series IDs consist of this prefix, the sex and the age group.
PARTICIPATION_PREFIX = "PR"


def in_dataset(*names: str) -> Column:
    """Return a predicate matching rows of the unioned county measures that belong to any of the named datasets."""
    return col("dataset").isin(*names)


def pivot_age_bands(
    population: DataFrame, breaks: Sequence[int] = AGE_BREAKS
) -> DataFrame:
    """Pivot population by county and year to one column per age band; null where a band's counts are incomplete."""
    age, band_columns = col("age"), []
    for low, high in zip_longest(breaks, breaks[1:]):
        in_band = age >= low if high is None else (age >= low) & (age < high)
        band_columns.append(
            sum_if_complete("totalpopulation", in_band).alias(f"pop{low}{high or ''}")
        )
    return population.groupBy(*COUNTY_YEAR_KEY).agg(*band_columns)


def splice_projections(measures: DataFrame) -> DataFrame:
    """Return population change by county and year, using historical data where available and projections otherwise."""
    is_history = in_dataset("profile")
    is_projection = in_dataset("component") & (col("datatype") == "Projection")
    is_household_total = in_dataset("household") & expr(
        "age_group_id = 0 AND household_type_id = 0"
    )

    def max_if(condition: Column, column: str) -> Column:
        return F.max(when(condition, col(column)))

    # Output column -> (historical column name, projected value expression).
    sources = {
        "births": ("births", max_if(is_projection, "births")),
        "deaths": ("deaths", max_if(is_projection, "deaths")),
        "netmig": ("netmigration", max_if(is_projection, "netmig")),
        "hh": ("households", max_if(is_household_total, "total_households")),
        "hu": ("totalhousingunits", lit(None)),
        "poptot": ("totalpopulation", max_if(is_projection, "estimate")),
    }
    use_projection = ~bool_or(is_history)
    spliced_columns = [
        when(use_projection, projected_value)
        .otherwise(max_if(is_history, history_column))
        .alias(name)
        for name, (history_column, projected_value) in sources.items()
    ]
    return (
        measures.filter(is_history | is_projection | is_household_total)
        .groupBy(*COUNTY_YEAR_KEY)
        .agg(
            use_projection.alias("projected"),
            *spliced_columns,
            bool_or(is_history | is_projection).alias("covered"),
        )
        .filter("covered")
        .drop("covered")
    )


def compute_participation_rates(measures: DataFrame) -> DataFrame:
    """Sum the labour force and civilian population aged 16+ by state and year, and compute their ratio."""
    labor_force = sum_if_complete("laborforce")
    civilian_population = sum_if_complete("cni_pop_16pl")
    return (
        measures.filter(in_dataset("labor_force"))
        .groupBy(*STATE_YEAR_KEY)
        .agg(
            labor_force.alias("lf"),
            civilian_population.alias("cni16"),
            try_divide(labor_force, civilian_population).alias("lfpr"),
        )
    )


def build_state_panel(population: DataFrame, measures: DataFrame) -> DataFrame:
    """Join age bands, population change and participation by state and year, as ``demo_``-prefixed columns."""
    is_statewide = col("countyfips") == 0
    join_keys = list(STATE_YEAR_KEY)
    age_bands = pivot_age_bands(population.filter(is_statewide)).drop("countyfips")
    population_change = splice_projections(measures.filter(is_statewide)).drop(
        "countyfips", "projected"
    )
    panel = age_bands.join(population_change, join_keys, "left").join(
        compute_participation_rates(measures), join_keys, "left"
    )
    return rename_columns(panel, "demo_{}".format, keep=join_keys)


def build_commuting_panel(measures: DataFrame) -> DataFrame:
    """Compute net commuters and jobs per job holder by state, for the years present in both datasets."""
    is_commute = in_dataset("commute")
    is_multiple_jobs = in_dataset("multiple_jobs")
    all_jobs, primary_jobs = (
        sum_or_zero(when(is_multiple_jobs, col(name)))
        for name in ("all_jobs", "primary_jobs")
    )
    return (
        measures.filter(is_commute | is_multiple_jobs)
        .groupBy(*STATE_YEAR_KEY)
        .agg(
            sum_or_zero(when(is_commute, col("net_commute"))).alias("lehd_commute"),
            try_divide(all_jobs, primary_jobs).alias("lehd_mjhr"),
            (bool_or(is_commute) & bool_or(is_multiple_jobs)).alias("covered"),
        )
        .filter("covered")
        .drop("covered")
    )


def project_participation(
    measures: DataFrame, observations: DataFrame, base_year: int
) -> DataFrame:
    """Project county participation rates by age and sex in proportion to the national rates, capped at 1."""
    group_keys = ("state_fips", "countyfips", "age_group_id", "sex")
    county_rates = (
        measures.filter(in_dataset("labor_force") & (col("year") == base_year))
        .dropna(subset=["age_group_id", "sex", "laborforce", "cni_pop_16pl"])
        .groupBy(*group_keys)
        .agg(try_divide(F.sum("laborforce"), F.sum("cni_pop_16pl")).alias("base_rate"))
        .withColumn(
            "series_id", concat(lit(PARTICIPATION_PREFIX), "sex", "age_group_id")
        )
    )
    national_series = observations.filter(
        (col("geo") == "us") & col("series_id").startswith(PARTICIPATION_PREFIX)
    )
    base_year_rate = F.max(when(col("year") == base_year, col("national")))
    national_rates = (
        get_latest_release(national_series)
        .filter("value IS NOT NULL")
        .groupBy("series_id", "geo", year("obs_date").alias("year"))
        .agg(avg("value").alias("national"))
        .withColumn(
            "national_base", base_year_rate.over(Window.partitionBy("series_id", "geo"))
        )
        .filter(col("year") > base_year)
    )
    projected_rate = try_divide(col("base_rate") * col("national"), "national_base")
    capped_rate = when(projected_rate > 1, 1.0).otherwise(projected_rate)
    return county_rates.join(national_rates, "series_id").select(
        *group_keys, "year", "base_rate", capped_rate.alias("lfpr")
    )
