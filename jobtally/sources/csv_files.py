"""Read and write analyst-facing CSV files: a header row, ``NA`` for null, doubled quotes, and no trimming."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    split,
    struct,
    to_csv,
    when,
)
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from jobtally.functions.text import MISSING_MARKER, parse_as, nullify_missing_markers
from jobtally.storage.folders import resolve_output_folder
from jobtally.storage.manifest import Manifest

# Maps the type names in a provider's layout to Spark types; any other name is treated as a string.
LAYOUT_TYPES = {"Numeric": DoubleType(), "Date": DateType()}

_CSV_OPTIONS = {
    "header": "true",
    "nullValue": MISSING_MARKER,
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_WRITE_OPTIONS = {
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    # Cap the file size because multiline CSV files are not splittable: each is read by a single task.
    "maxRecordsPerFile": "1000000",
}


def export_csv(
    df: DataFrame, out_dir: str | None, name: str, split_by: Sequence[str] = ()
) -> str:
    """Write the export ``name`` to a new folder of CSV files and return its path.

    The output is partitioned by the ``split_by`` columns. Once the export is committed,
    ``get_latest_export_path`` returns its folder; earlier exports are retained.
    """
    writer = (
        df.write.options(**_CSV_OPTIONS, **_WRITE_OPTIONS)
        .partitionBy(*split_by)
        .format("csv")
    )
    header = [column for column in df.columns if column not in split_by]
    return _commit_export(df.sparkSession, writer, header, out_dir, name)


def export_by_date(
    df: DataFrame,
    out_dir: str | None,
    name: str,
    key_cols: Sequence[str],
    label_cols: Sequence[str] = (),
) -> str:
    """Export ``value`` pivoted on ``obs_date`` as CSV, with one row per key and the minimum of each label column.

    Rows are built as strings so that the number of dates is not limited by the width of the query plan.
    The distinct dates, a set bounded by the calendar, are collected first, so ``df`` should be cheap to scan twice.
    """
    spark = df.sparkSession
    dates = [
        day.isoformat() for (day,) in sorted(df.select("obs_date").distinct().collect())
    ]
    if not dates:
        return export_csv(df.select(*key_cols, *label_cols), out_dir, name)
    date_index_df = spark.range(1).select(
        posexplode(split(lit(",".join(dates)), ",")).alias("place", "day")
    )
    series_df = (
        df.join(date_index_df, col("obs_date") == col("day").cast("date"))
        .groupBy(*key_cols)
        .agg(
            sort_array(collect_list(struct("place", "value"))).alias("points"),
            *map(_min_column, label_cols),
        )
        .sortWithinPartitions(*key_cols)
    )
    gap_size_sql = "point.place - ifnull(get(points, i - 1).place, -1) - 1"
    values_sql = f"""array_join(transform(points, (point, i) -> concat(
        if({gap_size_sql} < 0, raise_error('a series has a date twice'), repeat(',{MISSING_MARKER}', {gap_size_sql})),
        ',', ifnull(string(point.value), '{MISSING_MARKER}')
    )), '') || repeat(',{MISSING_MARKER}', {len(dates) - 1} - element_at(points, -1).place)"""
    header = [*key_cols, *label_cols, *dates]
    # The lower 33 bits of this ID are the row index within a partition, and each partition is written as one file.
    is_first_row = monotonically_increasing_id() % 2**33 == 0
    line = concat(
        to_csv(struct(*key_cols, *label_cols), _CSV_OPTIONS), expr(values_sql)
    )
    lines_df = series_df.select(
        concat_ws("\n", when(is_first_row, ",".join(header)), line)
    )
    return _commit_export(
        spark,
        lines_df.write.format("text").option("maxRecordsPerFile", 0),
        header,
        out_dir,
        name,
    )


def get_latest_export_path(spark: SparkSession, out_dir: str, name: str) -> str:
    """Return the folder of the latest committed export called ``name``."""
    return _resolve_latest_export(spark, out_dir, name)[0]


def read_export(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read all files of the latest committed export, returning every field as the string that was written."""
    folder, header = _resolve_latest_export(spark, out_dir, name)
    reader = spark.read.schema(
        StructType([StructField(column, StringType()) for column in header])
    )
    reader = reader.options(**_CSV_OPTIONS).options(
        nullValue="", maxColumns=len(header) + 1, recursiveFileLookup=True
    )
    return reader.csv(
        folder,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        lineSep=_WRITE_OPTIONS["lineSep"],
    )


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: StructType | str,
    line_end: str | None = None,
) -> DataFrame:
    """Read files, folders or glob patterns into one DataFrame, treating ``NA`` and empty fields as null.

    An explicit schema is required because inference would strip leading zeros from codes. A header
    mismatch or a malformed record fails the job. Line endings are auto-detected unless ``line_end`` is
    set, which also preserves carriage returns inside fields.
    """
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    df = reader.csv(
        paths, multiLine=True, enforceSchema=False, mode="FAILFAST", lineSep=line_end
    )
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    return df.withColumns(
        {name: nullify_missing_markers(col(f"`{name}`")) for name in string_cols}
    )


def build_layout_schema(layout: Iterable[tuple[str, str]]) -> StructType:
    """Build a schema from a provider's field names and type names. Conflicting types fall back to string."""
    field_types = {}
    for name, type_name in layout:
        data_type = LAYOUT_TYPES.get(type_name, StringType())
        field_types[name] = (
            data_type if field_types.get(name, data_type) == data_type else StringType()
        )
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def read_csv_by_layout(
    spark: SparkSession, paths: str | list[str], layout: Iterable[tuple[str, str]]
) -> DataFrame:
    """Read CSV files, applying the layout's names and types by position and ignoring the file headers."""
    schema = build_layout_schema(layout)
    string_schema = StructType(
        [StructField(field.name, StringType()) for field in schema]
    )
    raw_df = spark.read.csv(
        paths, string_schema, header=True, escape='"', multiLine=True, mode="FAILFAST"
    )
    return raw_df.select(
        [parse_as(col(f"`{f.name}`"), f.dataType).alias(f.name) for f in schema]
    )


def _min_column(column: str) -> Column:
    return F.min(column).alias(column)


def _commit_export(
    spark: SparkSession,
    writer: DataFrameWriter,
    header: list[str],
    out_dir: str | None,
    name: str,
) -> str:
    manifest = Manifest(spark, f"{resolve_output_folder(spark, out_dir)}/{name}")
    folder = manifest.new_folder()
    writer.save(manifest.locate(folder))
    # Spark's text writer gives preformatted CSV output a .txt extension.
    for filename in manifest.children(folder):
        if filename.endswith(".txt"):
            manifest.rename(
                f"{folder}/{filename}", f"{folder}/{filename.removesuffix('.txt')}.csv"
            )
    manifest.commit({"folder": folder, "header": header})
    return manifest.locate(folder)


def _resolve_latest_export(
    spark: SparkSession, out_dir: str, name: str
) -> tuple[str, list[str]]:
    manifest = Manifest(spark, f"{out_dir}/{name}")
    state = manifest.read()
    if not state:
        raise FileNotFoundError(f"nothing has been exported to {manifest.root}")
    return manifest.locate(state["folder"]), state["header"]
