"""Streaming jobs over quarterly reports.

Reports can arrive years late and be redelivered at any time, so there is no watermark and late data is never
dropped. Streaming state would grow without bound, so each micro-batch is instead deduplicated against the
stored IDs for the years and states it affects.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from jobtally.functions.codes import COUNTY, has_valid_quarter
from jobtally.functions.numbers import job_months, coalesce_zero, sum_columns
from jobtally.incremental import (
    REPORT_FIELDS,
    CurrentReports,
    ReportLog,
    AffectedPartitions,
    partition_label,
)
from jobtally.operators.employers import assess_establishment_risk
from jobtally.operators.establishments import (
    FILING_ORDER_COLUMNS,
    filter_valid_reports,
    with_sector,
)
from jobtally.operators.quality import rejection_reason
from jobtally.operators.rows import union_by_name
from jobtally.sources.inputs import Inputs
from jobtally.storage.tables import MergeOnReadTable, PartitionedTable
from jobtally.streaming.base import StreamJob, format_batch_label

LATE_AFTER_DAYS = 90

_COUNTY_SECTOR_KEY = ("year", *COUNTY, "sector_code")
_STATE_MONTH_KEY = ("state_fips", "month_start")


class CountyPayroll(StreamJob):
    """Maintains running totals of reports, jobs and wages by year, county and sector, counting each filing once."""

    name = "county_payroll"
    input_table = "payroll_quarters"

    def __init__(self, inputs: Inputs, out_dir: str | None = None) -> None:
        super().__init__(inputs, out_dir)
        self._counted = ReportLog(inputs.spark, f"{self.root}/counted")
        self._totals = MergeOnReadTable(
            inputs.spark, f"{self.root}/totals", _sum_payroll
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        classified_df = with_sector(
            filter_valid_reports(stream_df), self.inputs["industry_tree"]
        )
        measure_cols = (
            coalesce_zero(job_months()).alias("job_months"),
            coalesce_zero("total_wages").alias("wages"),
        )
        return classified_df.select("report_id", *_COUNTY_SECTOR_KEY, *measure_cols)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        label = format_batch_label(batch_id)
        self._totals.add(
            self._counted.add(batch_df, label).withColumn("reports", lit(1)), label
        )

    def result(self) -> DataFrame:
        return self._totals.read().selectExpr(
            *_COUNTY_SECTOR_KEY, "reports", "job_months / 12 AS employment", "wages"
        )


class ReportIntake(StreamJob):
    """Routes each filing exactly once to ``accepted`` or ``quarantine`` and counts filings by state and month."""

    name = "report_intake"
    input_table = "payroll_quarters"

    def __init__(self, inputs: Inputs, out_dir: str | None = None) -> None:
        super().__init__(inputs, out_dir)
        self._accepted = ReportLog(inputs.spark, f"{self.root}/accepted")
        self._quarantine = ReportLog(inputs.spark, f"{self.root}/quarantine")
        self._counts = MergeOnReadTable(
            inputs.spark, f"{self.root}/counts", _sum_counts
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumn("reason", rejection_reason())

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        label = format_batch_label(batch_id)
        is_accepted = col("reason").isNull()
        new_reports_df = union_by_name(
            self._accepted.add(batch_df.filter(is_accepted).drop("reason"), label),
            self._quarantine.add(batch_df.filter(~is_accepted), label),
        )
        delay_days = when(
            is_accepted,
            expr(
                "datediff(date(received_at), last_day(make_date(year, 3 * quarter, 1)))"
            ),
        )
        derived_cols = {
            "month_start": expr("trunc(date(received_at), 'month')"),
            "accepted": is_accepted.cast("int"),
            "rejected": (~is_accepted).cast("int"),
            "late": when(delay_days > LATE_AFTER_DAYS, 1).otherwise(0),
            "max_delay_days": delay_days,
        }
        self._counts.add(new_reports_df.withColumns(derived_cols), label)

    def accepted(self) -> DataFrame:
        """Return the deduplicated accepted reports."""
        return self._accepted.table.read()

    def quarantine(self) -> DataFrame:
        """Return the deduplicated rejected reports with their rejection ``reason``."""
        return self._quarantine.table.read()

    def result(self) -> DataFrame:
        return self._counts.read()


class DisclosureWatch(StreamJob):
    """Applies the 80/3 disclosure rule to every private county and sector cell, using the current reports.

    An amendment can remove jobs from a cell, and the largest establishment cannot be updated by subtraction.
    The state and year partitions affected by a micro-batch are therefore recomputed from the stored current reports.
    """

    name = "disclosure_watch"
    input_table = "payroll_quarters"

    def __init__(self, inputs: Inputs, out_dir: str | None = None) -> None:
        super().__init__(inputs, out_dir)
        self._current = CurrentReports(inputs.spark, f"{self.root}/current_reports")
        self._cells = PartitionedTable(
            inputs.spark, f"{self.root}/cells", partition_label()
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        key_cols = ("state_fips", "ui_acct_num", "run", "year", "quarter")
        return stream_df.filter(has_valid_quarter()).select(
            *key_cols, *FILING_ORDER_COLUMNS, *REPORT_FIELDS
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        affected = AffectedPartitions(batch_df)
        self._current.merge(batch_df, format_batch_label(batch_id))
        cells_df = assess_establishment_risk(
            self._current.read().filter(affected.contains()),
            self.inputs["industry_tree"],
        )
        self._cells.replace_slices(cells_df, affected.labels)

    def result(self) -> DataFrame:
        return self._cells.read()


def _sum_payroll(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_COUNTY_SECTOR_KEY).agg(
        *sum_columns("reports", "job_months", "wages")
    )


def _sum_counts(rows: DataFrame) -> DataFrame:
    max_delay = F.max("max_delay_days").alias("max_delay_days")
    return rows.groupBy(*_STATE_MONTH_KEY).agg(
        *sum_columns("accepted", "rejected", "late"), max_delay
    )
