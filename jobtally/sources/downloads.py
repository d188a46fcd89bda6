"""Read downloaded files as rows of ``path`` and ``content``, and split their CSV content into records.

Every download parser returns records and errors in one DataFrame: a row with a non-null ``problem``
describes a parse error. A single pass over the files therefore feeds both the load and its error report.
"""

import csv
import io
import json
import lzma
import re
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit
from pyspark.sql.types import StringType, StructField, StructType

from jobtally.sources.inputs import SCHEMAS

UNREADABLE_FILE = "unreadable file"
EMPTY_FILE = "no records"

_RAW_RECORD_FIELDS = {"record_no": pa.int64(), "texts": pa.list_(pa.string())}

# Exceptions that a corrupt archive or non-UTF-8 text can raise.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)


def read_downloads(
    spark: SparkSession,
    pattern: str,
    source: str,
    state_fips: str,
    year: int,
    layout: list[dict] | None = None,
) -> DataFrame:
    """Read the files matching a glob pattern into the schema of the ``source_files`` input table."""
    schema = StructType.fromDDL(SCHEMAS["source_files"])
    metadata_cols = {
        "source": lit(source),
        "state_fips": lit(state_fips),
        "year": lit(year),
        "fetched_at": col("modificationTime").cast("timestamp_ntz"),
        "layout": from_json(lit(json.dumps(layout)), schema["layout"].dataType),
    }
    return (
        spark.read.format("binaryFile")
        .load(pattern)
        .withColumns(metadata_cols)
        .select(schema.names)
    )


def filter_by_source(files_df: DataFrame, source: str) -> DataFrame:
    """Return the files from the given provider."""
    return files_df.filter(col("source") == source)


def select_records(parsed_df: DataFrame) -> DataFrame:
    """Return the successfully parsed records from a parser's output."""
    return parsed_df.filter("problem IS NULL").drop("problem")


def problems(parsed_df: DataFrame) -> DataFrame:
    """Return the errors from a parser's output, each with its source file."""
    source_cols = [name for name in ("path", "member") if name in parsed_df.columns]
    return parsed_df.filter("problem IS NOT NULL").select(*source_cols, "problem")


@dataclass(frozen=True)
class CsvSplitter:
    """Splits UTF-8 CSV content into string columns, leaving type casting to Spark.

    Attributes:
        fields: Lowercase names of the fields to extract. Missing fields are null; a file whose header has
            none of them is reported as unreadable.
        carry: File-level columns to pass through to each record.
        members: If set, the content is a ZIP archive and this regex selects members by file name.
        by_layout: Assign field names by position from the file's ``layout`` instead of its header, and add
            each record's ``record_no`` within its member and all of its raw values as the array ``texts``.
        keep_ragged: Pad or truncate records with the wrong number of fields instead of dropping them.
    """

    fields: Sequence[str]
    carry: Sequence[str] = ("path",)
    members: str | None = None
    by_layout: bool = False
    keep_ragged: bool = False

    def split(self, files_df: DataFrame) -> DataFrame:
        """Return one row per record or error, with the ``carry`` columns, ``member``, ``problem`` and the fields."""
        string_fields = [
            StructField(name, StringType())
            for name in ("member", "problem", *self.fields)
        ]
        raw_record_fields = (
            StructType.fromDDL("record_no bigint, texts array<string>")
            if self.by_layout
            else []
        )
        field_names = (
            col("layout.name") if self.by_layout else lit(None).cast("array<string>")
        )
        return files_df.select(
            *self.carry, "content", field_names.alias("names")
        ).mapInArrow(
            self._split_batches,
            StructType(
                [
                    *files_df.select(*self.carry).schema,
                    *string_fields,
                    *raw_record_fields,
                ]
            ),
        )

    def _split_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(batch.num_rows):
                content = batch["content"][index].as_py()
                field_names = batch["names"][index].as_py()
                for member, table in self._split_file(content, field_names):
                    num_rows = table.num_rows
                    columns = {
                        name: batch[name].take(np.full(num_rows, index))
                        for name in self.carry
                    }
                    columns["member"] = pa.repeat(
                        pa.scalar(member, pa.string()), num_rows
                    )
                    available_cols = set(table.column_names)
                    null_array = pa.nulls(num_rows, pa.string())
                    for name in ("problem", *self.fields):
                        columns[name] = (
                            table[name] if name in available_cols else null_array
                        )
                    for name, data_type in (
                        _RAW_RECORD_FIELDS.items() if self.by_layout else ()
                    ):
                        columns[name] = (
                            table[name]
                            if name in available_cols
                            else pa.nulls(num_rows, data_type)
                        )
                    yield from pa.table(columns).to_batches(max_chunksize=10_000)

    def _split_file(
        self, content: bytes, field_names: list[str] | None
    ) -> Iterator[tuple[str | None, pa.Table]]:
        if self.by_layout and not field_names:
            yield None, _build_problem_table("no layout")
            return
        # Check the whole file for corruption before yielding any records, loading one member at a time.
        try:
            for _, csv_bytes in self._texts(content):
                csv_bytes.decode()
        except _CORRUPT_FILE_ERRORS:
            yield None, _build_problem_table(UNREADABLE_FILE)
            return
        for member, csv_bytes in self._texts(content):
            for table in self._split_text(csv_bytes, field_names):
                yield member, table

    def _texts(self, content: bytes) -> Iterator[tuple[str | None, bytes]]:
        if self.members is None:
            yield None, content
            return
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            for entry in archive.infolist():
                member = entry.filename.rpartition("/")[2]
                if member and re.search(self.members, member):
                    yield member, archive.read(entry)

    def _split_text(
        self, csv_bytes: bytes, field_names: list[str] | None
    ) -> list[pa.Table]:
        try:
            field_names = [
                (name or "").lower() for name in field_names or _read_header(csv_bytes)
            ]
            field_indices = {
                field: field_names.index(field)
                for field in self.fields
                if field in field_names
            }
            if field_names and not field_indices and not self.by_layout:
                return [_build_problem_table(UNREADABLE_FILE)]
            raw_table, ragged_records = _read_fields(csv_bytes, len(field_names))
            selected_cols = {
                field: raw_table[index] for field, index in field_indices.items()
            }
            table = pa.table(
                selected_cols | (_pack_raw_records(raw_table) if self.by_layout else {})
            )
            if ragged_records and self.keep_ragged:
                return [table, _pad_ragged_records(ragged_records, field_indices)]
        except (csv.Error, pa.ArrowInvalid):
            return [_build_problem_table(UNREADABLE_FILE)]
        if ragged_records:
            return [
                table,
                _build_problem_table(
                    f"records of the wrong length: {len(ragged_records)}"
                ),
            ]
        return [table if table.num_rows else _build_problem_table(EMPTY_FILE)]


def _build_problem_table(description: str) -> pa.Table:
    return pa.table({"problem": [description]})


def _read_header(csv_bytes: bytes) -> list[str]:
    return next(
        csv.reader(io.TextIOWrapper(io.BytesIO(csv_bytes), "utf-8-sig", newline="")), []
    )


def _read_fields(csv_bytes: bytes, num_fields: int) -> tuple[pa.Table, list[str]]:
    """Return a table of the records with exactly ``num_fields`` fields, and the raw text of all other records."""
    ragged_records = []

    def handle_invalid_row(row: arrow_csv.InvalidRow) -> str:
        ragged_records.append(row.text)
        return "skip"

    column_names = [str(index) for index in range(num_fields)]
    if num_fields == 0 or not re.search(rb"[\r\n][^\r\n]", csv_bytes):
        return (
            pa.schema(dict.fromkeys(column_names, pa.string())).empty_table(),
            ragged_records,
        )
    table = arrow_csv.read_csv(
        pa.BufferReader(csv_bytes),
        arrow_csv.ReadOptions(
            column_names=column_names,
            skip_rows_after_names=1,
            use_threads=False,
            block_size=1 << 24,
        ),
        arrow_csv.ParseOptions(
            newlines_in_values=True, invalid_row_handler=handle_invalid_row
        ),
        arrow_csv.ConvertOptions(
            column_types=dict.fromkeys(column_names, pa.string()), check_utf8=False
        ),
    )
    return table, ragged_records


def _pack_raw_records(table: pa.Table) -> dict[str, pa.Array]:
    num_rows, num_cols = table.shape
    column_major = pa.concat_arrays(
        [column.combine_chunks() for column in table.columns]
    )
    row_major = column_major.take(
        np.arange(num_rows * num_cols).reshape(num_cols, num_rows).T.ravel()
    )
    raw_records = pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, row_major
    )
    return {"record_no": pa.array(np.arange(1, num_rows + 1)), "texts": raw_records}


def _pad_ragged_records(
    ragged_records: list[str], field_indices: dict[str, int]
) -> pa.Table:
    rows = [dict(enumerate(row)) for row in csv.reader(ragged_records)]
    columns = {
        field: [row.get(index) for row in rows]
        for field, index in field_indices.items()
    }
    return pa.table(columns, pa.schema(dict.fromkeys(field_indices, pa.string())))
