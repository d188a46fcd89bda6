"""Build the estimates in a SQL catalog so that analysts and other tools can query them with plain SQL."""

import re

from pyspark.sql import DataFrame, SparkSession

from jobtally.operators import cells, disclosure, job_series, proprietors, totals
from jobtally.plans import stages
from jobtally.plans.cycle import ESTIMATE_YEAR
from jobtally.plans.deliverables import (
    Masking,
    get_confidential_folder,
    export_job_series,
    get_jobs_release_store,
    publish_jobs,
)
from jobtally.plans.views import VIEWS
from jobtally.session import get_shuffle_task_count
from jobtally.sources.inputs import CATALOG_PREFIX, Inputs
from jobtally.storage.catalog import (
    BucketSpec,
    create_schema,
    create_view,
    register_folder,
    store_in_catalog,
)
from jobtally.storage.folders import materialize, resolve_output_folder
from jobtally.storage.releases import Release

# Catalog objects created by the estimate and delivery steps, mapped to the measure column used in the summary.
ESTIMATE_OBJECTS = {
    "clean_quarters": "avg_emp",
    "firm_listing_build": "avg_emp_annual",
    "county_industry_build": "employment",
    "county_cells": "employment",
    "payroll_area_cells": "employment",
    "proprietor_county_rows": "prop",
    "proprietor_area_cells": "prop",
    "total_jobs_estimate": "jobs",
}
RELEASE_VIEW = "publish_jobs_release"
DELIVERY_OBJECTS = {
    "suppressed_totals": "total_jobs",
    "forecast_job_export": "value",
    RELEASE_VIEW: "jobs",
}
DELIVERY_TABLES = ("public_annual", "area_bridge", "series_catalog")


class CatalogRun:
    """Estimate and delivery steps, coupled only by the total jobs table. Only the ``published`` schema is public."""

    def __init__(
        self, inputs: Inputs, out_dir: str, confidential: str, published: str
    ) -> None:
        if confidential.lower() == published.lower():
            raise ValueError("the release needs a schema of its own")
        self.spark = inputs.spark
        self.inputs = inputs
        self.out_dir = out_dir
        self.confidential = confidential
        self.published = published

    def estimate(self) -> None:
        """Create the views and tables up to total jobs. File-based inputs are first copied into the catalog."""
        self.inputs.check(stages.ESTIMATE_TABLES)
        qualified_names = {
            name: self._in_catalog(name) for name in stages.ESTIMATE_TABLES
        }
        qualified_names |= {name: self.qualified(name) for name in ESTIMATE_OBJECTS}
        listing = self._store(stages.build_listing(self.inputs), "firm_listing_build")
        num_tasks = get_shuffle_task_count(self.spark)
        self._store(
            cells.aggregate_county_industry(listing),
            "county_industry_build",
            BucketSpec(num_tasks, cells.YEAR_STATE_KEY),
        )
        queries = {
            name: template.format(**qualified_names, tasks=num_tasks)
            for name, template in VIEWS.items()
        }
        views = {
            name: create_view(self.spark, qualified_names[name], query)
            for name, query in queries.items()
        }
        payroll, proprietor_cells = (
            materialize(views[name])
            for name in ("payroll_area_cells", "proprietor_area_cells")
        )
        jobs = totals.total_jobs(
            payroll,
            proprietor_cells,
            proprietors.get_last_detailed_year(proprietor_cells),
        )
        self._store(jobs, "total_jobs_estimate")

    def deliver(self, release: Release, masking: Masking = Masking()) -> None:
        """Mask, audit, export and publish the stored total jobs, without reading the underlying microdata."""
        self.inputs.check(DELIVERY_TABLES)
        jobs = self.spark.table(self.qualified("total_jobs_estimate"))
        area_bridge = self.inputs["area_bridge"]
        release_store = get_jobs_release_store(
            self.spark, create_schema(self.spark, self.out_dir, self.published)
        )
        release_store.check_publishable(release)
        confidential_dir = get_confidential_folder(self.out_dir, release)

        masked_cells = masking.apply(
            disclosure.publication_cells(jobs, self.inputs["public_annual"]),
            area_bridge,
        )
        self._store(
            disclosure.aggregate_suppressed_totals(masked_cells), "suppressed_totals"
        )
        measures = job_series.compute_industry_measures(
            jobs, self.inputs["series_catalog"]
        )
        self._store(
            export_job_series(measures, confidential_dir), "forecast_job_export"
        )
        publish_jobs(
            release_store, masked_cells, release, area_bridge, confidential_dir
        )

        # Repoint the view to this release's table atomically, and only after the table is fully written.
        release_table = f"{self.published}.jobs_" + re.sub(
            r"\W", "_", "_".join(release)
        )
        release_dir, columns = release_store.locate(release)
        register_folder(self.spark, release_dir, release_table, columns)
        create_view(
            self.spark, self.qualified(RELEASE_VIEW), f"SELECT * FROM {release_table}"
        )

    def qualified(self, name: str) -> str:
        """Return the schema-qualified name of a table or view."""
        return f"{self.published if name == RELEASE_VIEW else self.confidential}.{name}"

    def summary(self) -> DataFrame:
        """Return row counts and measure totals by year for each existing table and view, queried from a new session."""
        reader_session = self.spark.newSession()
        queries = [
            f"""SELECT '{name}' AS name, year, '{"view" if name in (*VIEWS, RELEASE_VIEW) else "table"}' AS kind,
                       count(*) AS row_count, count({measure}) AS filled, double(sum({measure})) AS total
                FROM {self.qualified(name)} GROUP BY year"""
            for name, measure in (ESTIMATE_OBJECTS | DELIVERY_OBJECTS).items()
            if reader_session.catalog.tableExists(self.qualified(name))
        ]
        return reader_session.sql(" UNION ALL ".join(queries))

    def _in_catalog(self, name: str) -> str:
        location = self.inputs.locate(name)
        if location.startswith(CATALOG_PREFIX):
            return location.removeprefix(CATALOG_PREFIX)
        self._store(self.inputs[name], name)
        return self.qualified(name)

    def _store(
        self, df: DataFrame, name: str, bucket_spec: BucketSpec | None = None
    ) -> DataFrame:
        return store_in_catalog(df, self.out_dir, self.confidential, name, bucket_spec)


def catalog_estimates_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    confidential: str = "estimates",
    published: str = "published",
    estimate: bool = True,
    deliver: bool = True,
    vintage: str = str(ESTIMATE_YEAR),
    version: str = "v1",
    strict: bool = False,
    closure: bool = False,
) -> DataFrame:
    """Write the estimates and the release to separate catalog schemas and return a summary by year.

    ``estimate`` creates the views and tables up to total jobs; ``deliver`` publishes from that output.
    Either step can be run on its own.
    """
    inputs = Inputs(spark, data_dir)
    run = CatalogRun(
        inputs, resolve_output_folder(spark, out_dir), confidential, published
    )
    if deliver:
        inputs.check(DELIVERY_TABLES)
    if estimate:
        run.estimate()
    if deliver:
        run.deliver(Release(vintage, version), Masking(strict, closure))
    return run.summary()
