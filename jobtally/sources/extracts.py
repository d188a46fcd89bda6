"""Parse the labor office's CSV extracts of employment and wages, with one file per area and year."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    grouping,
    row_number,
    when,
)
from pyspark.sql.types import DoubleType, IntegerType, StringType

from jobtally.functions.text import parse_as, nullify_missing_markers
from jobtally.operators.rows import null_safe_join
from jobtally.sources.downloads import CsvSplitter, select_records
from jobtally.storage.folders import materialize

FIELDS = {
    "stfips": StringType(),
    "areatype": StringType(),
    "area": StringType(),
    "areaname": StringType(),
    "periodyear": IntegerType(),
    "periodtype": StringType(),
    "period": StringType(),
    "ownership": StringType(),
    "ownershipdesc": StringType(),
    "code": StringType(),
    "title": StringType(),
    "naicsector": StringType(),
    "industry": StringType(),
    "sortindcode": StringType(),
    "avgemp": DoubleType(),
    "estab": DoubleType(),
    "totwage": DoubleType(),
    "avgwkwage": DoubleType(),
    "timeperiod": StringType(),
}

# The labor office's codes for the annual period, the statewide area and private ownership.
ANNUAL_PERIOD_CODE = "00"
STATEWIDE_AREA_CODE = "000000"
PRIVATE_OWNERSHIP_CODE = "50"

DIMENSIONS = {
    "period": ("periodtype", "period"),
    "industry": ("code", "title", "naicsector", "industry"),
    "area": ("stfips", "areatype", "area"),
}


def parse_extracts(
    files_df: DataFrame,
    fields: Sequence[str] = tuple(FIELDS),
    carry: Sequence[str] = ("path",),
) -> DataFrame:
    """Parse extract files into typed records and error rows. Also supports streaming DataFrames."""
    typed_cols = [
        parse_as(nullify_missing_markers(col(name)), FIELDS[name]).alias(name)
        for name in fields
    ]
    return (
        CsvSplitter(fields, carry)
        .split(files_df)
        .select(*carry, "problem", *typed_cols)
    )


def parse_annual_records(
    files_df: DataFrame, fields: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Parse extract files and return the annual records, excluding quarterly ones."""
    parsed_df = parse_extracts(files_df, ["period", *fields], carry)
    return (
        select_records(parsed_df)
        .filter(col("period") == ANNUAL_PERIOD_CODE)
        .drop("period")
    )


def rank_area_industries(
    files_df: DataFrame, area: str, year: int, ownership: str
) -> DataFrame:
    """Rank an area's annual industry records within each state by the labor office's display order.

    Ranks are derived from record counts per sort code, so duplicate downloads cannot skew a single task.
    """
    output_cols = ("sortindcode", "code", "title", "avgemp", "estab", "totwage")
    predicate = (
        (col("area") == area)
        & (col("periodyear") == year)
        & (col("ownership") == ownership)
    )
    annual_df = parse_annual_records(
        files_df, ["area", "periodyear", "ownership", "stfips", *output_cols]
    )
    filtered_df = materialize(
        annual_df.filter(predicate).select("stfips", *output_cols)
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("stfips").orderBy(asc_nulls_last("sortindcode"))
    )
    ranks_df = (
        filtered_df.groupBy("stfips", "sortindcode")
        .count()
        .withColumn("display_order", (cumulative_count - col("count") + 1).cast("int"))
    )
    ranked_df = null_safe_join(
        filtered_df, ranks_df, ["stfips", "sortindcode"], "inner"
    )
    return ranked_df.select("stfips", "display_order", *output_cols)


def extract_dimensions(files_df: DataFrame) -> DataFrame:
    """Extract the distinct periods, industries and areas in one pass, labeled by the ``dimension`` column."""
    fields = [name for names in DIMENSIONS.values() for name in names]
    labels = [
        when(grouping(names[0]) == 0, dimension)
        for dimension, names in DIMENSIONS.items()
    ]
    return (
        select_records(parse_extracts(files_df, fields, carry=()))
        .groupingSets([list(names) for names in DIMENSIONS.values()], *fields)
        .agg(coalesce(*labels).alias("dimension"))
        .select("dimension", *fields)
    )


def preview(files_df: DataFrame, num_rows: int) -> DataFrame:
    """Return the first ``num_rows`` records in a deterministic order, regardless of partitioning."""
    fields = ("stfips", "area", "periodyear", "period", "ownership", "code", "avgemp")
    sort_cols = [asc_nulls_last(name) for name in fields]
    head_df = (
        select_records(parse_extracts(files_df, fields, carry=()))
        .orderBy(*sort_cols)
        .limit(num_rows)
    )
    return head_df.select(
        row_number().over(Window.orderBy(*sort_cols)).alias("row_no"), *fields
    )
