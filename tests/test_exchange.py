"""Tests for data import and export through CSV files and the SQL catalog."""

import os
from datetime import date, datetime

import pytest
from jobtally.sources.csv_files import export_csv, read_csv, read_csv_by_layout
from jobtally.storage.catalog import store_in_catalog
from tests.building import make_df, values
from tests.comparing import assert_same_rows
from tests.messy_tables import TEXT_SAMPLES

# Synthetic strings that exercise CSV quoting, escaping and parsing edge cases.
EDGE_CASE_STRINGS = [
    *TEXT_SAMPLES,
    '"',
    '""',
    '\\"',
    "\n",
    "\r",
    "\t",
    " ",
    " NA",
    "a\0b",
    "x" * 5000,
    "007",
]


def test_csv_round_trips_edge_case_strings_in_any_column(spark, tmp_path):
    df = make_df(
        spark,
        "first string, id int, last string",
        [(text, n, text) for n, text in enumerate(EDGE_CASE_STRINGS)],
    )
    actual_df = read_csv(
        spark, export_csv(df, str(tmp_path), "awkward"), df.schema, line_end="\n"
    )
    expected = [None if text in ("", "NA") else text for text in EDGE_CASE_STRINGS]
    assert values(actual_df, "id", "first", "last") == [
        (n, text, text) for n, text in enumerate(expected)
    ]


def test_csv_round_trips_temporal_and_numeric_types(spark, tmp_path):
    row = (
        datetime(2024, 3, 10, 2, 30, 0, 123456),
        date(1988, 12, 31),
        0.1 + 0.2,
        2**62,
    )
    df = make_df(
        spark,
        "moment timestamp_ntz, day date, share double, wages bigint",
        [row, [None] * 4],
    )
    assert_same_rows(
        read_csv(spark, export_csv(df, str(tmp_path), "figures"), df.schema), df
    )


def test_reads_multiple_files_into_one_dataframe(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"\xef\xbb\xbfcode,jobs\r\n001,NA\r\n")
    (tmp_path / "b.csv").write_bytes(b'code,jobs\n"31-33",4\n,\n')
    df = read_csv(spark, f"{tmp_path}/*.csv", "code string, jobs int")
    assert values(df) == [("001", None), ("31-33", 4), (None, None)]


def test_header_schema_mismatch_raises(spark, tmp_path):
    (tmp_path / "a.csv").write_text("county,state\n001,08\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|header"):
        read_csv(spark, str(tmp_path), "state string, county string").collect()


def test_layout_assigns_column_names_and_types_by_position(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y,z\n001,2024-09-03,n/a\n")
    df = read_csv_by_layout(
        spark, str(tmp_path), [("area", "Code"), ("day", "Date"), ("jobs", "Numeric")]
    )
    assert df.first().asDict() == {"area": "001", "day": date(2024, 9, 3), "jobs": None}


def test_managed_table_is_not_overwritten(spark, tmp_path):
    spark.range(1).write.saveAsTable("default.precious")
    with pytest.raises(ValueError, match="not an external table"):
        store_in_catalog(spark.range(5), str(tmp_path), "default", "precious")
    assert spark.table("default.precious").count() == 1
