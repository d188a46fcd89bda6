"""Shared streaming infrastructure: the landing folder source, checkpointing and micro-batch writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from jobtally.sources.inputs import SCHEMAS, Inputs
from jobtally.storage.folders import resolve_output_folder


def read_landing(
    spark: SparkSession, folder: str, table_name: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Stream Parquet files from a landing folder using the declared schema of an input table."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(folder)
    )


def format_batch_label(batch_id: int) -> str:
    """Return the storage label for a micro-batch, which tables use to detect replays."""
    return f"batch-{batch_id}"


class StreamJob(ABC):
    """Base class for streaming jobs that maintain stored tables under ``<out_dir>/<name>``.

    Spark's checkpoint tracks processed files and replays the unfinished micro-batch after a restart,
    so every ``absorb`` implementation must be idempotent.
    """

    name: str
    input_table: str

    def __init__(self, inputs: Inputs, out_dir: str | None = None) -> None:
        self.inputs = inputs
        self.root = f"{resolve_output_folder(inputs.spark, out_dir)}/{self.name}"

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the last completed micro-batch."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query with an interval such as ``"10 minutes"``, or ``availableNow`` if omitted."""
        writer = self.prepare(stream_df).writeStream.foreachBatch(self.absorb)
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        return writer.start(checkpointLocation=f"{self.root}/checkpoint")

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all currently available files and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()
