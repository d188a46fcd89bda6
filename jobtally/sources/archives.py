"""Load published payroll data from yearly ZIP archives that contain one CSV file per area."""

from functools import reduce
from itertools import starmap
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    expr,
    get,
    lit,
    lower,
    posexplode,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StructField

from jobtally.functions.text import parse_as, parse_json
from jobtally.operators.partitioning import broadcast_if_small
from jobtally.sources.csv_files import LAYOUT_TYPES, build_layout_schema
from jobtally.sources.downloads import CsvSplitter, problems, select_records
from jobtally.storage.folders import materialize
from jobtally.storage.tables import StoredTable

# Matches county and statewide archive members, excluding metro areas and notes.
AREA_MEMBER_PATTERN = "County|Statewide"

# Fields that downstream jobs depend on, regardless of what else a year's layout contains.
STANDARD_SCHEMA = build_layout_schema(
    [
        ("area_fips", "Text"),
        ("own_code", "Text"),
        ("industry_code", "Text"),
        ("year", "Text"),
        ("qtr", "Text"),
        ("released", "Date"),
        ("disclosure_code", "Text"),
        ("area_title", "Text"),
        ("annual_avg_estabs", "Numeric"),
        ("annual_avg_emplvl", "Numeric"),
        ("total_annual_wages", "Numeric"),
    ]
)

# Each archive has a JSON sidecar file, named by appending this suffix. It contains the provider's field list
# and, optionally, a logical path that overrides the archive's path on disk.
SIDECAR_SUFFIX = ".json"
_SIDECAR_SCHEMA = "path string, layout array<struct<name string, data_type string>>"


def read_archive_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the ZIP files in a folder, joining each to the ``layout`` from its sidecar file."""

    def read_binary_files(pattern: str) -> DataFrame:
        return spark.read.format("binaryFile").load(
            folder, pathGlobFilter=pattern, recursiveFileLookup=True
        )

    sidecars_df = read_binary_files(f"*.zip{SIDECAR_SUFFIX}").select(
        col("path").alias("beside"),
        parse_json(col("content"), f"struct<{_SIDECAR_SCHEMA}>")["value"].alias(
            "stated"
        ),
    )
    joined_df = read_binary_files("*.zip").join(
        sidecars_df, expr(f"beside = concat(path, '{SIDECAR_SUFFIX}')"), "left"
    )
    return joined_df.selectExpr(
        "coalesce(stated.path, path) AS path",
        "CAST(modificationTime AS timestamp_ntz) AS fetched_at",
        "stated.layout",
        "content",
    )


def parse_archives(
    archives_df: DataFrame, member_pattern: str = AREA_MEMBER_PATTERN
) -> DataFrame:
    """Parse the matching members into records and error rows, using each archive's own layout.

    ``fields`` contains every layout field, in order, with its ``name`` and its value as ``text_value``,
    ``number_value`` or ``date_value``, so provider field names never collide with column names. The standard
    fields are also top-level columns; they are null if missing from the layout or invalid for its declared type.
    """
    field_names = transform("layout.name", lambda name: lower(name))
    field_indices = [
        (array_position(field_names, name) - 1).cast("int")
        for name in STANDARD_SCHEMA.names
    ]
    type_names = array(*[get("layout.data_type", index) for index in field_indices])
    passthrough_cols = ("path", "fetched_at", "layout", "kinds")
    splitter = CsvSplitter(
        STANDARD_SCHEMA.names, passthrough_cols, member_pattern, by_layout=True
    )

    def parse_standard_field(index: int, field: StructField) -> Column:
        text = col(field.name)
        is_valid = reduce(
            or_,
            [
                value.isNotNull()
                for value in _parse_typed_values(text, col("kinds")[index]).values()
            ],
        )
        return parse_as(when(is_valid, text), field.dataType).alias(field.name)

    def build_field_struct(layout_field: Column, text: Column) -> Column:
        values = [
            value.alias(name)
            for name, value in _parse_typed_values(
                text, layout_field["data_type"]
            ).items()
        ]
        return struct(layout_field["name"].alias("name"), *values)

    return splitter.split(archives_df.withColumn("kinds", type_names)).select(
        *("path", "fetched_at", "member", "problem", "record_no"),
        *starmap(parse_standard_field, enumerate(STANDARD_SCHEMA)),
        zip_with("layout", "texts", build_field_struct).alias("fields"),
    )


def select_standard_fields(parsed_df: DataFrame) -> DataFrame:
    """Select the standard fields along with each record's source path and archive member."""
    return parsed_df.select("path", "member", *STANDARD_SCHEMA.names)


def explode_field_values(parsed_df: DataFrame) -> DataFrame:
    """Explode records into long format, with one row per layout field, numbered from 1."""
    return parsed_df.select(
        "path", "member", "record_no", posexplode("fields")
    ).selectExpr(
        *("path", "member", "record_no", "pos + 1 AS field_no", "col.name AS field"),
        *("col.text_value", "col.number_value", "col.date_value"),
    )


def _parse_typed_values(text: Column, type_name: Column) -> dict[str, Column]:
    is_number = type_name.eqNullSafe("Numeric")
    is_date = type_name.eqNullSafe("Date")
    return {
        "text_value": when(~is_number & ~is_date & (text != ""), text),
        "number_value": when(is_number, parse_as(text, LAYOUT_TYPES["Numeric"])),
        "date_value": when(is_date, parse_as(text, LAYOUT_TYPES["Date"])),
    }


class ArchiveTable:
    """Incrementally loaded table of published payroll data, with a ledger of ingested archive paths."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._parsed = StoredTable(spark, f"{root}/parsed")
        self._ledger = StoredTable(spark, f"{root}/ledger")

    def load_new(self, archives_df: DataFrame) -> int:
        """Append archives that are not yet in the ledger and return their count. Other archives are not opened.

        Rows are appended before the ledger is updated, and both writes are labeled with the run number. A run
        that fails between the two is retried with the same number, which overwrites its rows.
        """
        run_number = len(self._ledger.parts()) + 1
        candidates_df = archives_df.select("path", "year")
        new_paths_df = materialize(
            candidates_df.join(self._ledger.read(), "path", "left_anti")
            if run_number > 1
            else candidates_df
        )
        counts_by_year = dict(new_paths_df.groupBy("year").count().collect())
        new_count = sum(counts_by_year.values())
        if new_count or run_number == 1:
            # The year filter is pushed down to the scan, so content from other years is never read.
            filtered_df = archives_df.filter(col("year").isin(*counts_by_year))
            new_archives_df = filtered_df.join(
                broadcast_if_small(new_paths_df, new_count), "path", "left_semi"
            )
            self._parsed.append(parse_archives(new_archives_df), f"run-{run_number}")
            self._ledger.append(
                new_paths_df.select("path", lit(run_number).alias("loaded_in_run")),
                f"run-{run_number}",
            )
        return sum(counts_by_year.values())

    def figures(self) -> DataFrame:
        """Return all loaded records, each with its source archive."""
        return select_records(self._parsed.read()).drop("fetched_at")

    def problems(self) -> DataFrame:
        """Return the parse errors from all loaded archives."""
        return problems(self._parsed.read())

    def summary(self) -> DataFrame:
        """Return the run number, record count and total jobs for each archive in the ledger."""
        stats_df = (
            self.figures()
            .groupBy("path")
            .agg(
                count("*").alias("row_count"), F.sum("annual_avg_emplvl").alias("jobs")
            )
        )
        return (
            self._ledger.read().join(stats_df, "path", "left").fillna({"row_count": 0})
        )
