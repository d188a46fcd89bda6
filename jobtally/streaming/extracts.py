"""Streaming ingestion of downloaded extract files."""

from pyspark.sql import DataFrame

from jobtally.operators.rows import deduplicate_by_max
from jobtally.sources.downloads import filter_by_source
from jobtally.sources.extracts import parse_annual_records
from jobtally.sources.inputs import Inputs
from jobtally.storage.tables import MergeOnReadTable
from jobtally.streaming.base import StreamJob, format_batch_label

_KEY = ("stfips", "area", "periodyear", "ownership", "code")
_VALUE_COLUMNS = ("avgemp", "estab")
_PROVENANCE_COLUMNS = ("fetched_at", "path")


class NewestExtracts(StreamJob):
    """Maintains the labour office's annual figures by area and industry, keeping the latest download per key."""

    name = "newest_extracts"
    input_table = "source_files"

    def __init__(self, inputs: Inputs, out_dir: str | None = None) -> None:
        super().__init__(inputs, out_dir)
        self._figures = MergeOnReadTable(
            inputs.spark, f"{self.root}/figures", _get_latest_figures, key=_KEY
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_annual_records(
            filter_by_source(stream_df, "extract"),
            [*_KEY, *_VALUE_COLUMNS],
            carry=_PROVENANCE_COLUMNS,
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self._figures.add(batch_df, format_batch_label(batch_id))

    def result(self) -> DataFrame:
        return self._figures.read().select(*_KEY, *_VALUE_COLUMNS, "path")


def _get_latest_figures(figures: DataFrame) -> DataFrame:
    return deduplicate_by_max(figures, _KEY, [*_PROVENANCE_COLUMNS, *_VALUE_COLUMNS])
