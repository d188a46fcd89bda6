"""Helpers for comparing job output with expected rows, ignoring row order and with floating-point tolerance."""

import duckdb
import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame

from jobtally.sources.inputs import SCHEMAS


def run_sql(query: str, folder: str, **predicates: str) -> pa.Table:
    """Run a DuckDB query over the tables in a folder, applying an optional filter predicate to each table."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            view_sql = f"SELECT * FROM '{folder}/{name}.parquet' WHERE {predicates.get(name, 'true')}"
            conn.execute(f"CREATE VIEW {name} AS {view_sql}")
        return pa.table(conn.sql(query))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[dict]
) -> None:
    """Assert that both inputs have the same column names, types and rows."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    elif isinstance(expected, list):
        assert not expected or set(expected[0]) >= set(actual.column_names)
        expected = pa.Table.from_pylist(expected, actual.schema)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            is_equal = np.isclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-9, atol=1e-9
            )
        else:
            is_equal = pc.equal(actual_col, expected_col).fill_null(False).to_numpy()
        mismatch_indices = np.flatnonzero(
            ~(
                is_equal
                | pc.and_(actual_col.is_null(), expected_col.is_null()).to_numpy()
            )
        )
        assert not len(mismatch_indices), (
            f"{field.name} differs in {len(mismatch_indices)} rows: "
            f"{actual.take(mismatch_indices[:2]).to_pylist()} instead of {expected.take(mismatch_indices[:2]).to_pylist()}"
        )


def _sort_table(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])
