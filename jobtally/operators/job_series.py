"""Map total jobs and national job forecasts to the series names used by the forecasting model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_set,
    concat_ws,
    length,
    lit,
    posexplode,
    stack,
    when,
)

from jobtally.functions.codes import (
    AREA_KEY,
    GOVERNMENT_GROUP,
    GOVERNMENT_SECTORS,
    GROUP_LEVEL,
    SECTOR_LEVEL,
    TOTAL_LEVEL,
    is_government,
    external_code_columns,
)
from jobtally.operators.cells import explode_level_codes
from jobtally.operators.reshape import pivot_periods
from jobtally.operators.series import get_catalog_entries, join_series_names

MEASURES = ("jobs", "ws", "prop", "inc", "incws", "incp")

# Model-specific codes for government and for the combined trade, transport and utilities group.
GOVERNMENT_CODE = "100"
TRADE_GROUP = "ttu"
TRADE_GROUP_CODE = "200"
TRADE_GROUP_MEMBERS = ("traderet", "tradewh", "transware", "util")

_INDUSTRY_KEY = (*AREA_KEY, "ind", "naics")
_SERIES_NAME_EXPR = "concat(measure, '_', ind, '_c', area_id) AS var"


def get_model_industries(catalog: DataFrame) -> DataFrame:
    """Return the industry and ownership codes for each of the model's industry names (``ind``)."""
    entries = get_catalog_entries(catalog, "jobs").filter("ind IS NOT NULL")
    return entries.select("naics", "own_code", "ind").distinct()


def get_model_levels(catalog: DataFrame, tree: DataFrame) -> set[int]:
    """Return the industry levels whose cells can map to a model industry, so estimation can skip the rest."""
    government_level = when(col("naics") == GOVERNMENT_GROUP, GROUP_LEVEL).when(
        is_government(), length("naics")
    )
    levels = (
        get_model_industries(catalog)
        .join(tree.select(explode_level_codes()), "naics", "left")
        .agg(array_union(collect_set("lvl"), collect_set(government_level)))
    )
    return {TOTAL_LEVEL, SECTOR_LEVEL, *levels.first()[0]}


def compute_industry_measures(jobs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sum the six measures by year, area and model industry, adding the trade group and dropping unmapped industries."""
    model_industries = get_model_industries(catalog).withColumnRenamed(
        "naics", "industry_code"
    )
    model_code = when(
        col("naics").isin(*GOVERNMENT_SECTORS), GOVERNMENT_CODE
    ).otherwise(col("naics"))
    trade_group = when(col("ind").isin(*TRADE_GROUP_MEMBERS), TRADE_GROUP)
    industry_labels = stack(
        lit(2), "ind", model_code, trade_group, lit(TRADE_GROUP_CODE)
    )
    return (
        jobs.filter("area_id IS NOT NULL")
        .withColumns(external_code_columns())
        .join(model_industries, ["industry_code", "own_code"])
        .select("year", *AREA_KEY, industry_labels.alias("ind", "naics"), *MEASURES)
        .filter("ind IS NOT NULL")
        .groupBy("year", *_INDUSTRY_KEY)
        .agg(*[F.sum(name).cast("double").alias(name) for name in MEASURES])
    )


def build_local_series(measures: DataFrame) -> DataFrame:
    """Unpivot ``compute_industry_measures`` output to one row per year and series, named like ``ws_util_c0001000``."""
    long_df = measures.unpivot(
        ["year", *_INDUSTRY_KEY], list(MEASURES), "measure", "value"
    )
    return long_df.selectExpr("year", *AREA_KEY, _SERIES_NAME_EXPR, "naics", "value")


def build_wide_local_series(measures: DataFrame) -> DataFrame:
    """Return the ``build_local_series`` data as ``area_type``, ``var`` and one column per year. Reads ``measures`` twice.

    The six measures are packed into one array for the shuffle and exploded only after the pivot.
    """
    wide_df = pivot_periods(
        measures.withColumn("values", array(*MEASURES)), _INDUSTRY_KEY, "year", "values"
    )
    year_exprs = [
        f"`{year}`[place] AS `{year}`"
        for year in wide_df.columns
        if year not in _INDUSTRY_KEY
    ]
    exploded_df = wide_df.select(
        "*", posexplode(lit(list(MEASURES))).alias("place", "measure")
    )
    return exploded_df.selectExpr("area_type", _SERIES_NAME_EXPR, *year_exprs)


def build_national_series(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the forecaster's job observations with their industry and a series name like ``jobs_util_us``."""
    job_observations = join_series_names(
        observations, get_catalog_entries(catalog, "jobs"), "ind"
    )
    return job_observations.withColumn("var", concat_ws("_", lit("jobs"), "ind", "geo"))
