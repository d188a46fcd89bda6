"""Parquet tables with atomic overwrite, append and merge, so that readers never see a partial write."""

import logging
import math
import uuid
from collections.abc import Callable, Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit
from pyspark.sql.types import StructType

from jobtally.storage.folders import resolve_output_folder
from jobtally.storage.manifest import Manifest

log = logging.getLogger(__name__)

MAX_PARTS = 8

# Target Parquet bytes per merge task. The rows take about ten times as much space in memory.
BYTES_PER_TASK = 32 * 2**20

_PART_COLUMN = "stored_part"


class StoredTable:
    """A table made of labelled parts, each stored as a Parquet folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.manifest = Manifest(spark, root)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self.manifest.read())

    def parts(self) -> dict[str, str]:
        """Return a mapping from part label to folder, relative to the table root."""
        return self.manifest.read().get("parts", {})

    def read(self, labels: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the given parts, defaulting to all. Later writes do not affect the result."""
        state = self.manifest.read()
        if not state:
            raise FileNotFoundError(f"no table has been stored in {self.manifest.root}")
        folders = [
            folder
            for label, folder in state["parts"].items()
            if labels is None or label in labels
        ]
        schema = StructType.fromJson(state["schema"])
        if not folders:
            return self._no_rows(schema)
        return self.spark.read.schema(schema).parquet(
            *map(self.manifest.locate, folders)
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self._commit(df, {"all": self._write(df)})

    def replace_with_sound(self, df: DataFrame, error_col: str) -> DataFrame:
        """Overwrite the table with rows whose ``error_col`` is null. Return the rest, quarantined in the same pass."""
        folder = self.manifest.new_folder()
        df.withColumn(_PART_COLUMN, isnull(error_col)).write.partitionBy(
            _PART_COLUMN
        ).parquet(self.manifest.locate(folder))
        valid_folder = f"{folder}/{_PART_COLUMN}=true"
        invalid_folder = f"{folder}/{_PART_COLUMN}=false"
        self._commit(
            df.drop(error_col),
            {"all": valid_folder} if self.manifest.holds(valid_folder) else {},
        )
        if not self.manifest.holds(invalid_folder):
            return self._no_rows(df.schema)
        return self.spark.read.schema(df.schema).parquet(
            self.manifest.locate(invalid_folder)
        )

    def append(self, df: DataFrame, label: str) -> None:
        """Append a DataFrame as one part. Reusing a label replaces that part, so retries are idempotent."""
        self._commit(df, {**self.parts(), label: self._write(df)})

    def _no_rows(self, schema: StructType) -> DataFrame:
        return self.spark.range(0).select(
            [lit(None).cast(f.dataType).alias(f.name) for f in schema]
        )

    def _write(self, df: DataFrame) -> str:
        folder = self.manifest.new_folder()
        df.write.parquet(self.manifest.locate(folder))
        return folder

    def _commit(self, df: DataFrame, parts: dict[str, str]) -> None:
        self.manifest.commit({"parts": parts, "schema": df.schema.jsonValue()})


class PartitionedTable(StoredTable):
    """A table with one part per partition, so that overwriting some partitions leaves the others untouched.

    ``partition_expr`` computes a row's partition label, such as its state and year. It must be non-null,
    with cardinality bounded by code lists.
    """

    def __init__(self, spark: SparkSession, root: str, partition_expr: Column) -> None:
        super().__init__(spark, root)
        self._label = partition_expr

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self._commit(df, self._write_slices(df))

    def replace_slices(self, df: DataFrame, labels: Collection[str]) -> None:
        """Overwrite the given partitions. Any that have no rows in ``df`` are cleared."""
        retained_parts = {
            label: folder
            for label, folder in self.parts().items()
            if label not in labels
        }
        self._commit(df, {**retained_parts, **self._write_slices(df)})

    def _write_slices(self, df: DataFrame) -> dict[str, str]:
        folder = self.manifest.new_folder()
        # Rebalance so that a small partition becomes one file and a large one is split across tasks.
        labelled_df = df.withColumn(_PART_COLUMN, self._label).hint(
            "rebalance", _PART_COLUMN
        )
        labelled_df.write.partitionBy(_PART_COLUMN).parquet(
            self.manifest.locate(folder)
        )
        partition_dirs = [
            name
            for name in self.manifest.children(folder)
            if name.startswith(_PART_COLUMN)
        ]
        return {
            unquote(name.removeprefix(f"{_PART_COLUMN}=")): f"{folder}/{name}"
            for name in partition_dirs
        }


class MergeOnReadTable(StoredTable):
    """A table that appends each batch as a new part and merges on read, so write cost scales with batch size.

    ``merge_fn`` reduces rows to one per key, such as the latest record or a sum. By default all rows are
    kept. Parts are sorted by ``order``, so filters on those columns can skip most of a large part.
    If ``merge_fn`` sorts, pass its ``key`` so that reads repartition by it and bound the data per task.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
        order: Sequence[str] = (),
        key: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, root)
        self._combine = merge_fn
        self._order = order
        self._key = key

    def read(self, labels: Collection[str] | None = None) -> DataFrame:
        """Read and merge the given parts, defaulting to all."""
        parts = {
            label: folder
            for label, folder in self.parts().items()
            if labels is None or label in labels
        }
        df = super().read(parts)
        return (
            self._combine(self._dealt_by_key(df, parts.values()))
            if len(parts) > 1
            else df
        )

    def add(self, batch_df: DataFrame, label: str | None = None) -> DataFrame:
        """Write a batch and return it as stored. Replaying the last batch under the same label is a no-op."""
        label = label or uuid.uuid4().hex
        if label not in (parts := self.parts()):
            if len(parts) >= MAX_PARTS:
                self.compact(self._small_tail(parts))
            self.append(self._arranged(self._combine(batch_df)), label)
        return self.read([label])

    def compact(self, labels: Collection[str] | None = None) -> None:
        """Compact the given parts, defaulting to all, into one without changing the table's contents."""
        retained_parts = {
            label: folder
            for label, folder in self.parts().items()
            if labels is not None and label not in labels
        }
        compacted_df = self._arranged(self.read(labels))
        self._commit(
            compacted_df,
            {**retained_parts, uuid.uuid4().hex: self._write(compacted_df)},
        )

    def _dealt_by_key(self, df: DataFrame, folders: Collection[str]) -> DataFrame:
        """Repartition by key, deriving the partition count from the size of the folders.

        Each key appears at most once per part, so there are no hot keys. Sorting each input split for
        map-side aggregation would use a lot of memory while barely reducing the shuffle.
        """
        if not self._key:
            return df
        num_partitions = math.ceil(
            sum(map(self.manifest.size, folders)) / BYTES_PER_TASK
        )
        return df.repartition(
            max(num_partitions, self.spark.sparkContext.defaultParallelism), *self._key
        )

    def _small_tail(self, parts: dict[str, str]) -> list[str]:
        """Select at least two of the newest parts to compact, stopping at one larger than all newer parts combined.

        This limits write amplification, since large parts are rarely rewritten.
        """
        selected_labels, total_bytes = [], 0
        for label, folder in reversed(parts.items()):
            part_bytes = self.manifest.size(folder)
            if len(selected_labels) >= 2 and part_bytes > total_bytes:
                break
            selected_labels.append(label)
            total_bytes += part_bytes
        return selected_labels

    def _arranged(self, df: DataFrame) -> DataFrame:
        return (
            df.hint("rebalance", *self._order).sortWithinPartitions(*self._order)
            if self._order
            else df
        )


def store_table(df: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    """Create or replace the table ``name`` in the output folder and read it back."""
    table = StoredTable(
        df.sparkSession, f"{resolve_output_folder(df.sparkSession, out_dir)}/{name}"
    )
    table.replace(df)
    return table.read()


def report_findings(findings_df: DataFrame, out_dir: str | None, name: str) -> int:
    """Write rows that need manual review, log a warning if there are any, and return the row count."""
    out_dir = resolve_output_folder(findings_df.sparkSession, out_dir)
    if count := store_table(findings_df, out_dir, name).count():
        log.warning("%s: %d found, listed in %s/%s", name, count, out_dir, name)
    return count


def report_metrics(
    spark: SparkSession, out_dir: str | None, name: str, **metrics: float | None
) -> None:
    """Log run metrics and append them to the metrics history stored under ``name``."""
    Manifest(spark, f"{resolve_output_folder(spark, out_dir)}/{name}").commit(metrics)
    log.info("%s: %s", name, metrics)
