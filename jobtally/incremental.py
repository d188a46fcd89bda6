"""Payroll tables that are updated incrementally as reports arrive, without a full rebuild."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from jobtally.functions.codes import establishment_id, has_valid_quarter
from jobtally.operators.cells import aggregate_county_industry
from jobtally.operators.establishments import (
    FILING_ORDER_COLUMNS,
    REPORT_KEY,
    current_reports,
    build_firm_listing,
)
from jobtally.storage.tables import MergeOnReadTable, PartitionedTable

PARTITION_COLUMNS = ("year", "state_fips")
REPORT_FIELDS = ("naics", "own_code", "cnty", "m1emp", "m2emp", "m3emp", "total_wages")


def partition_label() -> Column:
    """Build a row's partition label from its year and state."""
    return concat_ws("-", *PARTITION_COLUMNS)


class AffectedPartitions:
    """The (year, state) partitions affected by new reports. Bounded by years times states, so safe to collect."""

    def __init__(self, new_reports: DataFrame) -> None:
        rows = (
            new_reports.select(*PARTITION_COLUMNS, partition_label().alias("label"))
            .distinct()
            .collect()
        )
        self._years, self._states, self.labels = (
            {row[name] for row in rows} for name in (*PARTITION_COLUMNS, "label")
        )

    def contains(self) -> Column:
        """Return whether a row is in an affected partition. The year and state filters are pushed down to the scan."""
        pushdown_filter = col("year").isin(self._years) & col("state_fips").isin(
            self._states
        )
        return pushdown_filter & partition_label().isin(self.labels)


class ReportLog:
    """Log that stores each filing exactly once, even with duplicate or late deliveries."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = MergeOnReadTable(spark, root, order=PARTITION_COLUMNS)

    def unseen(self, reports: DataFrame) -> DataFrame:
        """Return the filings not yet in the log, deduplicated by ``report_id``.

        Duplicates are dropped map-side before the shuffle. They always share a year and state, so only the
        stored ids in the affected partitions are read.
        """
        deduped_df = reports.dropDuplicates(["report_id"])
        if not self.table.exists():
            return deduped_df
        existing_df = self.table.read().filter(AffectedPartitions(reports).contains())
        return deduped_df.join(existing_df, "report_id", "left_anti").select(
            reports.columns
        )

    def add(self, reports: DataFrame, label: str) -> DataFrame:
        """Append the new filings and return them. Replaying a batch returns the same filings."""
        return self.table.add(self.unseen(reports), label)


class CurrentReports:
    """The latest report for each establishment and quarter.

    The latest filing wins regardless of arrival order, so batches can be replayed or arrive out of order.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = MergeOnReadTable(
            spark, root, current_reports, PARTITION_COLUMNS, REPORT_KEY
        )

    def merge(self, reports: DataFrame, label: str | None = None) -> None:
        """Upsert reports, with later filings superseding stored ones. Only the incoming rows are written."""
        keyed_df = reports.filter(has_valid_quarter()).withColumn(
            "seasid", establishment_id()
        )
        self._table.add(
            keyed_df.select(*REPORT_KEY, *FILING_ORDER_COLUMNS, *REPORT_FIELDS), label
        )

    def read(self) -> DataFrame:
        """Read the table as of the last completed merge."""
        return self._table.read().drop("received_at")


class CountyIndustryTable:
    """County-by-industry table, partitioned by year and state so late reports rebuild only affected partitions."""

    def __init__(
        self, spark: SparkSession, root: str, legacy: DataFrame, tree: DataFrame
    ) -> None:
        self.table = PartitionedTable(spark, root, partition_label())
        self._legacy = legacy
        self._tree = tree

    def build(self, reports: DataFrame) -> None:
        """Compute and overwrite the full table."""
        self.table.replace(
            aggregate_county_industry(
                build_firm_listing(reports, self._legacy, self._tree)
            )
        )

    def refresh(self, reports: DataFrame, affected: AffectedPartitions) -> None:
        """Recompute the affected partitions from all of their reports, which makes the refresh idempotent."""
        listing_df = build_firm_listing(
            reports.filter(affected.contains()),
            self._legacy.filter(affected.contains()),
            self._tree,
        )
        self.table.replace_slices(
            aggregate_county_industry(listing_df), affected.labels
        )
