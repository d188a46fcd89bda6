"""Whole production runs, from raw tables or downloads to the published release and the forecast files."""

import logging
from collections.abc import Callable
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from jobtally.operators import (
    cells,
    disclosure,
    job_series,
    proprietors,
    quality,
    totals,
)
from jobtally.operators.rows import union_by_name
from jobtally.plans import demographics, downloads, forecast, stages, upkeep
from jobtally.plans.cycle import ESTIMATE_YEAR
from jobtally.plans.deliverables import (
    Masking,
    get_confidential_folder,
    read_delivered_figures,
    export_job_series,
    get_jobs_release_store,
    publish_jobs,
)
from jobtally.plans.disclosure import publish_jobs_release
from jobtally.session import run_in_parallel
from jobtally.sources.inputs import Inputs
from jobtally.storage.folders import resolve_output_folder
from jobtally.storage.manifest import Manifest
from jobtally.storage.releases import Release
from jobtally.storage.tables import StoredTable, report_findings

log = logging.getLogger(__name__)

REQUIRED_TABLES = (*stages.ESTIMATE_TABLES, "public_annual", "series_catalog")


class AnnualRun:
    """The stages that produce one release. Each stores its result, and later stages read that.

    Only ``<out_dir>/published`` may be shown to the public. Everything else, the forecast files included,
    is unmasked and goes to ``<out_dir>/confidential/<vintage>-<version>``.
    """

    def __init__(
        self,
        inputs: Inputs,
        out_dir: str,
        release: Release,
        masking: Masking = Masking(),
    ) -> None:
        self.inputs = inputs
        self.release = release
        self.masking = masking
        self.confidential = get_confidential_folder(out_dir, release)
        self.releases = get_jobs_release_store(inputs.spark, f"{out_dir}/published")
        self._progress = Manifest(inputs.spark, f"{self.confidential}/progress")
        self._stages: dict[str, Callable[[StoredTable], None]] = {
            "firm_listing_build": self._list_establishments,
            "county_industry_build": self._roll_up_industries,
            "payroll_area_cells": self._roll_up_areas,
            "proprietor_area_cells": self._roll_up_proprietors,
            "total_jobs_estimate": self._estimate_total_jobs,
            "suppressed_totals": self._audit_suppression,
            "publish_jobs_release": self._publish,
            "forecast_job_export": self._export_forecast_inputs,
        }

    def finished(self) -> list[str]:
        """The stages that are complete, in the order in which they ran."""
        return self._progress.read().get("finished", [])

    def run(self, stop_after: str | None = None) -> list[str]:
        """Run the stages that are not recorded as finished, and return their names."""
        names = list(self._stages)
        if stop_after not in (None, *names):
            raise ValueError(
                f"unknown stage {stop_after!r}; choose from {', '.join(names)}"
            )
        finished = self.finished()
        if not finished:
            self.releases.check_publishable(self.release)
        elif (started := self._progress.read()["masking"]) != asdict(self.masking):
            options = ", ".join(f"{name}={value}" for name, value in started.items())
            raise ValueError(
                f"this run was started with {options}; resume it the same way"
            )
        wanted = names[: names.index(stop_after) + 1] if stop_after else names
        pending = [name for name in wanted if name not in finished]
        if pending:
            self.inputs.check(REQUIRED_TABLES)
        for name in pending:
            log.info("running stage %s", name)
            self._stages[name](self._table(name))
            finished.append(name)
            self._progress.commit(
                {"finished": finished, "masking": asdict(self.masking)}
            )
        return pending

    def result(self, stage: str) -> DataFrame:
        """The stored result of a finished stage."""
        return (
            self.releases.read(self.release)
            if stage == "publish_jobs_release"
            else self._table(stage).read()
        )

    def summary(self) -> DataFrame:
        """The number of rows and the span of years of each finished stage."""
        figures = [
            count("*").alias("row_count"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        ]
        return union_by_name(
            *[
                self.result(name).agg(lit(name).alias("stage"), *figures)
                for name in self.finished()
            ]
        )

    def _table(self, stage: str) -> StoredTable:
        return StoredTable(self.inputs.spark, f"{self.confidential}/{stage}")

    def _suppressed_cells(self) -> DataFrame:
        chosen = disclosure.publication_cells(
            self.result("total_jobs_estimate"), self.inputs["public_annual"]
        )
        return self.masking.apply(chosen, self.inputs["area_bridge"])

    def _list_establishments(self, table: StoredTable) -> None:
        table.replace(stages.build_listing(self.inputs))

    def _roll_up_industries(self, table: StoredTable) -> None:
        table.replace(
            cells.aggregate_county_industry(self.result("firm_listing_build"))
        )

    def _roll_up_areas(self, table: StoredTable) -> None:
        industries = self.result("county_industry_build")
        table.replace(
            cells.area_cells_from_industries(industries, self.inputs["area_bridge"])
        )

    def _roll_up_proprietors(self, table: StoredTable) -> None:
        table.replace(stages.proprietor_cells(self.inputs))

    def _estimate_total_jobs(self, table: StoredTable) -> None:
        payroll = self.result("payroll_area_cells")
        self_employed = self.result("proprietor_area_cells")
        report_findings(
            quality.ambiguous_cells(payroll), self.confidential, "ambiguous_cells"
        )
        table.replace(
            totals.total_jobs(
                payroll,
                self_employed,
                proprietors.get_last_detailed_year(self_employed),
            )
        )

    def _audit_suppression(self, table: StoredTable) -> None:
        table.replace(disclosure.aggregate_suppressed_totals(self._suppressed_cells()))

    def _publish(self, _: StoredTable) -> None:
        # The release exists already if the run stopped between publishing it and recording that.
        if self.release not in self.releases.releases():
            bridge = self.inputs["area_bridge"]
            publish_jobs(
                self.releases,
                self._suppressed_cells(),
                self.release,
                bridge,
                self.confidential,
            )

    def _export_forecast_inputs(self, table: StoredTable) -> None:
        measures = job_series.compute_industry_measures(
            self.result("total_jobs_estimate"), self.inputs["series_catalog"]
        )
        table.replace(export_job_series(measures, self.confidential))


def annual_estimates_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    vintage: str = str(ESTIMATE_YEAR),
    version: str = "v1",
    strict: bool = False,
    closure: bool = False,
    payroll_only: bool = False,
) -> DataFrame:
    """Run or resume the yearly production and summarize what each stage stored.

    ``payroll_only`` stops once the payroll cells are stored, for checking; the next call picks up from there.
    ``strict`` and ``closure`` are those of ``publish_jobs_release``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    run = AnnualRun(
        Inputs(spark, data_dir),
        out_dir,
        Release(vintage, version),
        Masking(strict, closure),
    )
    run.run(stop_after="payroll_area_cells" if payroll_only else None)
    return run.summary()


def release_from_downloads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    vintage: str = str(ESTIMATE_YEAR),
    version: str = "v1",
    strict: bool = False,
    closure: bool = False,
) -> DataFrame:
    """Load new proprietor years and revised public figures, then estimate, mask and publish from them.

    The two updated tables and the lists of unreadable files are kept in ``loaded``; the inputs stay as they are.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    get_jobs_release_store(spark, out_dir).check_publishable(Release(vintage, version))
    loaded = f"{out_dir}/loaded"
    loaders = (downloads.survey_vintage_load, upkeep.public_revision_merge)
    run_in_parallel(
        spark, *[partial(loader, spark, data_dir, loaded) for loader in loaders]
    )
    updated = f"{data_dir},proprietor_survey={loaded}/proprietor_survey,public_annual={loaded}/public_annual"
    options = {
        "vintage": vintage,
        "version": version,
        "strict": strict,
        "closure": closure,
    }
    return publish_jobs_release(spark, updated, out_dir, **options).drop(
        "vintage", "version"
    )


def forecast_inputs_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deliver all six exports for the forecasting model to one folder, and read their figures back."""
    out_dir = resolve_output_folder(spark, out_dir)
    # The two national exports write to one release store, so they run in turn.
    deliveries = (
        {"forecast_jobs": forecast.forecast_job_export},
        {
            "national_jobs": forecast.national_job_export,
            "national_macro": forecast.national_macro_export,
        },
        {"macro_annual": forecast.macro_annual_export},
        {
            "demographics": demographics.demographic_export,
            "commuting": demographics.commuting_export,
        },
    )

    def deliver(exports: dict[str, Callable[..., DataFrame]]) -> DataFrame:
        received = []
        for name, export in exports.items():
            export(spark, data_dir, out_dir)
            received.append(
                read_delivered_figures(spark, out_dir, name).select(
                    lit(export.__name__).alias("source"), "*"
                )
            )
        return union_by_name(*received)

    return union_by_name(
        *run_in_parallel(spark, *[partial(deliver, exports) for exports in deliveries])
    )
