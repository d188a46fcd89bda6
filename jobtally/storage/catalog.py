"""Register catalog tables and views so that analysts can query the results with SQL."""

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jobtally.storage.manifest import Manifest
from jobtally.storage.tables import StoredTable

_IDENTIFIER_PATTERN = re.compile(r"\w+(\.\w+){0,2}")


class BucketSpec(NamedTuple):
    """Bucket count and bucketing columns for a table. Queries that group by at least ``keys`` avoid a shuffle."""

    number: int
    keys: Sequence[str]


class _TableFiles(StoredTable):
    """Data files backing a catalog table, compressed with zstd because they are retained long term."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        bucket_spec: BucketSpec | None,
    ) -> None:
        super().__init__(spark, root)
        self._schema, self._buckets = schema, bucket_spec

    def _write(self, df: DataFrame) -> str:
        folder = self.manifest.new_folder()
        writer = df.write.format("parquet").options(
            path=self.manifest.locate(folder), compression="zstd"
        )
        if self._buckets:
            # Bucketed writes require saveAsTable. The staging table is external, so dropping it keeps the files.
            staging_table = f"{self._schema}.draft_{uuid.uuid4().hex}"
            writer.bucketBy(self._buckets.number, *self._buckets.keys).saveAsTable(
                staging_table
            )
            self.spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": staging_table})
        else:
            writer.save()
        return folder


def register_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a session-scoped temporary view and return the DataFrame unchanged."""
    df.createOrReplaceTempView(name)
    return df


def store_in_catalog(
    df: DataFrame,
    out_dir: str,
    schema: str,
    name: str,
    bucket_spec: BucketSpec | None = None,
) -> DataFrame:
    """Create or replace the table ``schema.name``, with its files under ``out_dir``.

    The table is external, so replacing its catalog entry deletes no files. An existing entry of any other
    type raises ``ValueError``, because it may own its data.
    """
    spark = df.sparkSession
    qualified_name = f"{schema}.{name}"
    table = _TableFiles(
        spark, f"{create_schema(spark, out_dir, schema)}/{name}", schema, bucket_spec
    )
    _check_replaceable(spark, qualified_name)
    table.replace(df)
    (folder,) = table.parts().values()
    return register_folder(
        spark, table.manifest.locate(folder), qualified_name, df.schema, bucket_spec
    )


def create_schema(spark: SparkSession, out_dir: str, schema: str) -> str:
    """Create a schema if it does not exist, and return the folder for its files under ``out_dir``."""
    location = Manifest(spark, out_dir).locate(schema)
    spark.sql(
        "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name) LOCATION :home",
        {"name": schema, "home": location},
    )
    return location


def register_folder(
    spark: SparkSession,
    folder: str,
    qualified_name: str,
    table_schema: StructType,
    bucket_spec: BucketSpec | None = None,
) -> DataFrame:
    """Create or replace an external table over a folder of Parquet files, which may be bucketed."""
    _check_replaceable(spark, qualified_name)
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": qualified_name})
    if not bucket_spec:
        return spark.catalog.createTable(
            qualified_name, folder, "parquet", table_schema
        )
    statement = f"""CREATE TABLE IDENTIFIER(:name) ({table_schema.toNullable().toDDL()}) USING parquet
        CLUSTERED BY ({", ".join(bucket_spec.keys)}) INTO {bucket_spec.number:d} BUCKETS LOCATION :folder"""
    spark.sql(statement, {"name": qualified_name, "folder": folder})
    return spark.table(qualified_name)


def create_view(spark: SparkSession, qualified_name: str, query: str) -> DataFrame:
    """Create or replace a permanent view in the catalog."""
    if not _IDENTIFIER_PATTERN.fullmatch(qualified_name):
        raise ValueError(f"{qualified_name!r} is not a plain name")
    spark.sql(f"CREATE OR REPLACE VIEW {qualified_name} AS {query}")
    return spark.table(qualified_name)


def read_source(spark: SparkSession, source: str) -> DataFrame:
    """Read ``source`` as a table or view name if it is an identifier; otherwise run it as SQL."""
    source = source.strip()
    return (
        spark.table(source)
        if _IDENTIFIER_PATTERN.fullmatch(source)
        else spark.sql(source)
    )


def _check_replaceable(spark: SparkSession, qualified_name: str) -> None:
    if (
        spark.catalog.tableExists(qualified_name)
        and spark.catalog.getTable(qualified_name).tableType != "EXTERNAL"
    ):
        raise ValueError(f"{qualified_name} exists and is not an external table")
