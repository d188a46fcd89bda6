"""Load saved responses from the proprietor statistics API: JSON tables whose schema varies by year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    col,
    explode,
    forall,
    get,
    lit,
    lower,
    regexp_replace,
    size,
    transform,
    when,
)
from pyspark.sql.types import LongType, StringType

from jobtally.functions.text import parse_as, parse_json
from jobtally.operators.partitioning import broadcast_if_small
from jobtally.sources.downloads import UNREADABLE_FILE, problems, select_records
from jobtally.storage.folders import materialize
from jobtally.storage.tables import StoredTable, report_findings, store_table

FIRST_VINTAGE = 2000

# The industry column is named after the NAICS edition in use, e.g. ``naics07`` or ``naics2017``.
INDUSTRY_COLUMN_PATTERN = r"\Anaics[0-9]{2,4}\z"

_FIELDS = {
    "state": StringType(),
    "county": StringType(),
    "industry_code": StringType(),
    "nestab": LongType(),
    "nestab_f": StringType(),
    "nrcptot": LongType(),
    "nrcptot_f": StringType(),
}
_STATE_YEAR_KEY = ["state_fips", "year"]


def parse_responses(
    files_df: DataFrame, industry_pattern: str = INDUSTRY_COLUMN_PATTERN
) -> DataFrame:
    """Parse responses into records and error rows with a common schema.

    A response is an array of arrays whose first element is the header. Apart from state and county, only
    the data variables in its layout are used; predicate-only variables are ignored.
    """
    table = col("answer.value")
    is_valid = (
        col("answer.complete")
        & (size(table) > 0)
        & forall(table, lambda row: row.isNotNull())
    )
    data_variables = F.filter("layout", lambda field: field["predicate_only"].isNull())[
        "name"
    ]
    field_names = transform(
        get(table, 0),
        lambda name: when(
            name.isin("state", "county") | array_contains(data_variables, name),
            regexp_replace(lower(name), industry_pattern, "industry_code"),
        ),
    )
    # Give an unreadable response one null record so that it produces an error row after the explode.
    body = when(is_valid, F.slice(table, 2, size(table))).otherwise(array(lit(None)))
    field_indices = [
        (array_position("names", name) - 1).cast("int").alias(name) for name in _FIELDS
    ]
    typed_cols = [
        parse_as(get("record", col(name)), data_type).alias(name)
        for name, data_type in _FIELDS.items()
    ]
    return (
        files_df.withColumn(
            "answer", parse_json(col("content"), "array<array<string>>")
        )
        .withColumns({"names": field_names, "body": body})
        .select("path", "year", "body", *field_indices)
        .select("path", "year", *_FIELDS, explode("body").alias("record"))
        .withColumn("problem", when(col("record").isNull(), UNREADABLE_FILE))
        .select("path", "problem", col("year").alias("vintage"), *typed_cols)
        .withColumnRenamed("state", "state_fips")
    )


def missing_vintages(
    files_df: DataFrame, existing_df: DataFrame, first_vintage: int = FIRST_VINTAGE
) -> DataFrame:
    """Return the (state, year) pairs that have a saved response but no rows in ``existing_df``."""
    loaded_keys_df = existing_df.select(
        "state_fips", col("vintage").alias("year")
    ).distinct()
    return (
        files_df.filter(col("year") >= first_vintage)
        .select(_STATE_YEAR_KEY)
        .distinct()
        .join(loaded_keys_df, _STATE_YEAR_KEY, "left_anti")
    )


class ProprietorTable:
    """Stored copy of the proprietor data, loaded incrementally as responses for more years are saved.

    Other jobs can read ``root`` as their input table.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._root = root
        self._table = StoredTable(spark, root)

    def start_from(self, survey_df: DataFrame) -> None:
        """Seed the table with existing survey rows, unless it already exists."""
        if not self._table.exists():
            self._table.replace(survey_df.withColumn("path", lit(None).cast("string")))

    def read(self) -> DataFrame:
        """Return all stored rows."""
        return self._table.read().drop("path")

    def load_missing(self, files_df: DataFrame) -> DataFrame:
        """Append the responses for missing vintages and return the new rows.

        The missing (state, year) pairs and any unreadable files are reported alongside the table.
        """
        existing_df = self._table.read()
        missing_keys_df = store_table(
            missing_vintages(files_df, existing_df), self._root, "missing_vintages"
        )
        # A response saved under the wrong state leaves its key missing forever, so also skip paths already loaded.
        loaded_paths_df = (
            existing_df.filter("path IS NOT NULL").select("path").distinct()
        )
        new_paths_df = materialize(
            files_df.join(missing_keys_df, _STATE_YEAR_KEY, "left_semi")
            .select("path")
            .join(loaded_paths_df, "path", "left_anti")
        )
        new_files_df = files_df.join(
            broadcast_if_small(new_paths_df, new_paths_df.count()), "path", "left_semi"
        )
        parsed_df = materialize(parse_responses(new_files_df))
        report_findings(problems(parsed_df), self._root, "unreadable_answers")
        label = f"load-{len(self._table.parts())}"
        self._table.append(select_records(parsed_df), label)
        return self._table.read([label]).drop("path")
