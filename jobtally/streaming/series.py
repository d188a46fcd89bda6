"""Streaming ingestion of time series releases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    collect_set,
    flatten,
    max_by,
    min_by,
    size,
)

from jobtally.operators.partitioning import sort_prefix_hash
from jobtally.operators.series import OBSERVATION_KEY
from jobtally.sources.inputs import Inputs
from jobtally.storage.tables import MergeOnReadTable
from jobtally.streaming.base import StreamJob, format_batch_label


class LatestSeries(StreamJob):
    """Maintains the latest and first published value of each observation, even if releases arrive out of order."""

    name = "latest_series"
    input_table = "series_points"

    def __init__(self, inputs: Inputs, out_dir: str | None = None) -> None:
        super().__init__(inputs, out_dir)
        self._observations = MergeOnReadTable(
            inputs.spark, f"{self.root}/observations", _combine, key=OBSERVATION_KEY
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.selectExpr(
            *OBSERVATION_KEY,
            "vintage",
            "value",
            "vintage AS first_vintage",
            "value AS first_value",
            "array(vintage) AS seen",
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self._observations.add(batch_df, format_batch_label(batch_id))

    def result(self) -> DataFrame:
        return (
            self._observations.read().withColumn("vintages", size("seen")).drop("seen")
        )


def _combine(observations: DataFrame) -> DataFrame:
    """Merge to one row per observation, keeping its latest and first published values.

    Storing the distinct vintages (at most one per month) instead of a count makes replays idempotent.
    """
    merged_df = observations.groupBy(
        sort_prefix_hash(*OBSERVATION_KEY).alias("lead"), *OBSERVATION_KEY
    ).agg(
        F.max("vintage").alias("vintage"),
        max_by("value", "vintage").alias("value"),
        F.min("first_vintage").alias("first_vintage"),
        min_by("first_value", "first_vintage").alias("first_value"),
        array_distinct(flatten(collect_set("seen"))).alias("seen"),
    )
    return merged_df.drop("lead")
