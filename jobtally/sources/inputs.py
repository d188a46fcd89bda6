"""Declare the input table schemas and read the tables from folders or a catalog."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jobtally.session import run_in_parallel
from jobtally.storage.manifest import Manifest
from jobtally.storage.tables import StoredTable

SCHEMAS = {
    # Confidential reports: one row per establishment, quarter and filing.
    "payroll_quarters": """
        report_id bigint, received_at timestamp_ntz, state_fips string, year int, quarter int,
        ein string, ui_acct_num string, run string, lglnm string, trdnm string,
        pl_add1 string, pl_add2 string, pl_city string, pl_state string, pl_zip string,
        naics string, own_code string, cnty string, latitude double, longitude double,
        m1emp int, m2emp int, m3emp int, total_wages bigint, tax_wages bigint""",
    # Legacy confidential records: one row per establishment and year.
    "payroll_legacy": """
        equisesakey string, state_fips string, year int, naics string, own_code string, cnty string,
        lglname string, trdname string, pl_add1 string, pl_city string, pl_state string, pl_zip string,
        avg_emp decimal(10,2), total_wages bigint""",
    # Sole proprietors and their receipts by year, county and industry.
    "proprietor_survey": """
        vintage int, state_fips string, county string, industry_code string,
        nestab bigint, nestab_f string, nrcptot bigint, nrcptot_f string""",
    # Payroll data already published by another agency.
    "public_annual": """
        area_fips string, year int, own_code string, industry_code string, agglvl_code string,
        disclosure_code string, annual_avg_estabs double, annual_avg_emplvl double,
        total_annual_wages double""",
    # Six-digit NAICS industries by year, with their ancestor and successor codes.
    "industry_tree": """
        naics6_code string, year int, naics_year int, naics1_code string, sector_code string,
        naics3_code string, naics4_code string, naics5_code string, title string,
        next_codes array<string>""",
    # Bridge table mapping each county to its county, region and state areas.
    "area_bridge": """
        state_fips string, county_fips string, area_type string, area_id string, area_name string""",
    # Snapshots of external time series: one row per observation and release.
    "series_points": """
        series_id string, geo string, vintage string, obs_date date, value double, provider string,
        periods_per_year int, description string""",
    # Manually maintained lookup lists that map series IDs to names.
    "series_catalog": """
        series_id string, list_name string, var string, naics string, own_code string, ind string,
        ind_sort int, description string""",
    # Farm statistics by item, geography and year.
    "farm_census": """
        short_desc string, source_desc string, sector_desc string, group_desc string,
        commodity_desc string, class_desc string, statisticcat_desc string, domain_desc string,
        domaincat_desc string, unit_desc string, agg_level_desc string, state_alpha string,
        state_fips string, county_code string, county_name string, year int, value string""",
    # Population by single year of age.
    "population_ages": "state_fips string, countyfips int, year int, age int, totalpopulation double",
    # Union of six demographic and commuting datasets, identified by the dataset column.
    "county_measures": """
        dataset string, state_fips string, countyfips int, year int, datatype string, age_group_id int,
        household_type_id int, sex string, births double, deaths double, netmigration double,
        households double, totalhousingunits double, totalpopulation double, netmig double,
        estimate double, total_households double, laborforce double, cni_pop_16pl double,
        net_commute bigint, primary_jobs bigint, all_jobs bigint""",
    # Downloaded files as raw bytes.
    "source_files": """
        path string, source string, state_fips string, year int, fetched_at timestamp_ntz,
        layout array<struct<name string, data_type string, predicate_only string>>, content binary""",
}

# A precomputed estimate that masking, audits and exports can read instead of the source records.
TOTAL_JOBS = "total_jobs"
_DECLARED_SCHEMAS = SCHEMAS | {TOTAL_JOBS: """
        year int, lvl int, area_type string, area_id string, naics string, ws bigint, incws bigint,
        largest_firm bigint, firmws bigint, prop double, incp double, jobs double, inc double, firms double,
        f_prop bigint, f_inc bigint"""}

CATALOG_PREFIX = "catalog:"

# Maps a declared type to a stored type that can be cast to it without loss.
_COMPATIBLE_TYPES = {"bigint": "int", "timestamp_ntz": "timestamp"}


class InputError(ValueError):
    """Raised when an input table is missing, lacks a declared column or has an incompatible column type."""


class Inputs:
    """Lazily loaded input tables, each validated against its declared schema on first ``inputs[name]`` access.

    ``locations`` is a comma-separated list, searched in order. Each entry is one of:

    - a folder containing tables as ``<name>.parquet`` or as a ``StoredTable`` under ``<name>``;
    - ``catalog:<schema>``, for the tables and views of a schema in the session catalog;
    - ``<name>=<folder>`` or ``<name>=catalog:<schema>.<table>``, a single-table override that takes precedence.

    A stored ``total_jobs`` table is used only when given as an override, so that a stale estimate is never
    read by accident. DataFrames passed as keyword arguments replace the corresponding stored tables.
    """

    def __init__(
        self, spark: SparkSession, locations: str, **tables: DataFrame
    ) -> None:
        self.spark = spark
        self._named, self._searched = {}, []
        for entry in locations.split(","):
            name, _, location = entry.partition("=")
            if location and name in _DECLARED_SCHEMAS:
                self._named[name] = location
            else:
                self._searched.append(entry.rstrip("/"))
        self._tables = tables

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = _cast_to_declared_schema(
                name, self._read(self.locate(name))
            )
        return self._tables[name]

    @property
    def has_total_jobs(self) -> bool:
        """Whether a location was explicitly given for ``total_jobs``."""
        return TOTAL_JOBS in self._named

    def replacing(self, **tables: DataFrame) -> Inputs:
        """Return a copy with the given tables replaced, dropping the now stale ``total_jobs`` location."""
        overrides = [
            f"{name}={location}"
            for name, location in self._named.items()
            if name != TOTAL_JOBS
        ]
        return Inputs(
            self.spark,
            ",".join([*overrides, *self._searched]),
            **{**self._tables, **tables},
        )

    def check(self, names: Iterable[str]) -> None:
        """Open and validate the given tables in parallel to fail fast on any ``InputError``."""
        run_in_parallel(
            self.spark, *[partial(self.__getitem__, name) for name in names]
        )

    def locate(self, name: str) -> str:
        """Resolve a table to its path, or to its qualified name prefixed with ``catalog:``."""
        if name in self._named:
            return self._named[name]
        for location in self._searched:
            if location.startswith(CATALOG_PREFIX):
                if self.spark.catalog.tableExists(
                    f"{location.removeprefix(CATALOG_PREFIX)}.{name}"
                ):
                    return f"{location}.{name}"
            elif Manifest(self.spark, location).holds(f"{name}.parquet"):
                return f"{location}/{name}.parquet"
            elif StoredTable(self.spark, f"{location}/{name}").exists():
                return f"{location}/{name}"
        raise InputError(f"there is no table {name} in {', '.join(self._searched)}")

    def _read(self, location: str) -> DataFrame:
        if location.startswith(CATALOG_PREFIX):
            return self.spark.table(location.removeprefix(CATALOG_PREFIX))
        if (
            not location.endswith(".parquet")
            and (stored_table := StoredTable(self.spark, location)).exists()
        ):
            return stored_table.read()
        return self.spark.read.parquet(location)


def _cast_to_declared_schema(name: str, df: DataFrame) -> DataFrame:
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(_DECLARED_SCHEMAS[name])
    }
    actual_types = {column.lower(): data_type for column, data_type in df.dtypes}
    errors = [
        f"{name}.{column} should be {data_type} but is {actual_types.get(column, 'missing')}"
        for column, data_type in expected_types.items()
        if actual_types.get(column)
        not in (data_type, _COMPATIBLE_TYPES.get(data_type, data_type))
    ]
    if errors:
        raise InputError("; ".join(errors))
    return df.selectExpr(
        *[
            f"CAST(`{column}` AS {data_type}) AS `{column}`"
            for column, data_type in expected_types.items()
        ]
    )
