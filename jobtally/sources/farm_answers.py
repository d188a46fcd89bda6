"""Parse saved JSON and CSV responses from the farm statistics API."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_position,
    col,
    concat,
    explode_outer,
    get,
    lit,
    lower,
    map_keys,
    map_values,
    size,
    transform,
    when,
)

from jobtally.functions.text import (
    parse_json,
    parse_formatted_number,
    nullify_missing_markers,
)
from jobtally.sources.downloads import EMPTY_FILE, UNREADABLE_FILE, CsvSplitter

_TEXT_FIELDS = (
    "short_desc",
    "source_desc",
    "commodity_desc",
    "class_desc",
    "domain_desc",
    "domaincat_desc",
    "unit_desc",
    "state_fips_code",
    "county_code",
)
_FIELDS = (*_TEXT_FIELDS, "year", "value")


def parse_responses(files_df: DataFrame) -> DataFrame:
    """Parse responses into records and error rows. ``amount`` is the parsed ``raw_value``, or null if non-numeric."""
    is_csv = col("path").endswith(".csv")
    csv_df = (
        CsvSplitter(_FIELDS, keep_ragged=True)
        .split(files_df.filter(is_csv))
        .drop("member")
    )
    return csv_df.unionByName(_split_json(files_df.filter(~is_csv))).select(
        "path",
        "problem",
        *[nullify_missing_markers(col(name)).alias(name) for name in _TEXT_FIELDS],
        col("year").try_cast("int").alias("year"),
        nullify_missing_markers(col("value")).alias("raw_value"),
        parse_formatted_number(col("value")).alias("amount"),
    )


def _split_json(files_df: DataFrame) -> DataFrame:
    """Explode JSON responses into records, parsed as maps because the API's field name casing is inconsistent."""
    response = parse_json(
        col("content"), "struct<data array<map<string,string>>, error string>"
    )
    data = array_compact("answer.value.data")
    error = col("answer.value.error")
    problem = (
        when(col("answer.complete").isNull(), UNREADABLE_FILE)
        .when(size(data) > 0, None)
        .when(error.isNotNull(), concat(lit("error answer: "), error))
        .when(data.isNotNull(), EMPTY_FILE)
        .otherwise(UNREADABLE_FILE)
    )
    values = map_values("record")
    field_cols = [
        get(values, (array_position("names", n) - 1).cast("int")).alias(n)
        for n in _FIELDS
    ]
    return (
        files_df.select("path", response.alias("answer"))
        .withColumn("problem", problem)
        .select(
            "path",
            "problem",
            explode_outer(when(col("problem").isNull(), data)).alias("record"),
        )
        .withColumn("names", transform(map_keys("record"), lambda name: lower(name)))
        .select("path", "problem", *field_cols)
    )
