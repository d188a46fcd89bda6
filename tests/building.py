"""Builders for small test tables. All businesses, places and figures in the tests are fictional."""

from datetime import datetime
from functools import cache
from itertools import count
from pathlib import Path

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobtally.sources.inputs import SCHEMAS

_report_ids = count(1)


@cache
def arrow_schema(ddl: str) -> pa.Schema:
    """Return the Arrow schema for a DDL string or an input table name."""
    return to_arrow_schema(StructType.fromDDL(SCHEMAS.get(ddl, ddl)))


def make_arrow_table(ddl: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    schema = arrow_schema(ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, ddl: str, rows: list) -> DataFrame:
    """Build a DataFrame from the same arguments as ``make_arrow_table``."""
    return spark.createDataFrame(make_arrow_table(ddl, rows), SCHEMAS.get(ddl, ddl))


def write_tables(folder: Path, **rows_by_table: list) -> str:
    """Write every input table to a folder as Parquet. Unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        parquet.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_rows(folder: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return parquet.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls last."""
    rows = [tuple(row) for row in df.select(*columns or ["*"]).collect()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def make_report(jobs: int | None = 10, **overrides) -> dict:
    """Build a valid quarterly report with the same job count in each month."""
    return {
        "report_id": next(_report_ids),
        "received_at": datetime(2020, 5, 1),
        "state_fips": "0001",
        "year": 2020,
        "quarter": 1,
        "ein": "E1",
        "ui_acct_num": "A1",
        "run": "0",
        "naics": "111110",
        "own_code": "5",
        "cnty": "001",
        "m1emp": jobs,
        "m2emp": jobs,
        "m3emp": jobs,
        "total_wages": 1000,
        "tax_wages": 100,
        **overrides,
    }


def make_industry(code: str, year: int = 2020, **overrides) -> dict:
    """Build an industry tree row whose ancestors are prefixes of ``code``."""
    ancestors = {
        "sector_code": code[:2],
        **{f"naics{depth}_code": code[:depth] for depth in (3, 4, 5, 6)},
    }
    return {
        "year": year,
        "naics_year": 2017,
        "naics1_code": "101",
        **ancestors,
        **overrides,
    }


def make_bridge_rows(
    county: str, region: str | None = "801", state: str = "0001"
) -> list[tuple]:
    """Build the bridge table rows for one county."""
    areas = {"county": county, "region": region, "state": "000"}
    return [
        (state, county, area_type, state + code, f"{area_type} {code}")
        for area_type, code in areas.items()
        if code
    ]


def make_download(path: str, content: bytes | str, **overrides) -> dict:
    """Build a downloaded file row, using the first path segment as its source."""
    return {
        "path": path,
        "source": path.split("/")[0],
        "state_fips": "0001",
        "year": 2024,
        "fetched_at": datetime(2025, 9, 1),
        "content": content.encode() if isinstance(content, str) else content,
        **overrides,
    }
