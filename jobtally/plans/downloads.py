"""Jobs that ingest downloaded files into tables."""

from pyspark.sql import DataFrame, SparkSession

from jobtally.functions.codes import local_code
from jobtally.operators.partitioning import ensure_min_partitions
from jobtally.plans.cycle import ESTIMATE_YEAR
from jobtally.sources import archives, extracts, farm_answers, proprietor_answers
from jobtally.sources.csv_files import export_csv
from jobtally.sources.downloads import filter_by_source, problems
from jobtally.sources.inputs import Inputs
from jobtally.storage.folders import materialize, resolve_output_folder
from jobtally.storage.tables import StoredTable, report_findings


def public_archive_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the county and state records from all annual archives into ``public_figures``.

    The table keeps every field of each layout; only the standard fields are returned. Unreadable archives
    and records of the wrong length are reported in ``public_figures_problems``.
    """
    # Spark sizes input splits by compressed bytes, which greatly underestimates the parsing work.
    parsed = archives.parse_archives(
        ensure_min_partitions(_files(spark, data_dir, "archive"))
    )
    return archives.select_standard_fields(
        _store_parsed(parsed, out_dir, "public_figures")
    )


def archive_folder_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Like ``public_archive_load``, but read a directory of ZIPs and layouts and return all fields in long format."""
    parsed = archives.parse_archives(archives.read_archive_folder(spark, data_dir))
    return archives.explode_field_values(
        _store_parsed(parsed, out_dir, "public_figures")
    )


def public_archive_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally load new archives into ``public_archives`` and return a summary of all loaded archives."""
    table = archives.ArchiveTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/public_archives"
    )
    table.load_new(_files(spark, data_dir, "archive"))
    return table.summary()


def missing_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the states and years whose proprietor responses are downloaded but not loaded, without loading them."""
    loaded_survey = Inputs(spark, data_dir)["proprietor_survey"]
    return proprietor_answers.missing_vintages(
        _files(spark, data_dir, "survey"), loaded_survey
    )


def survey_vintage_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append downloaded responses for missing years to the ``proprietor_survey`` table and return the new rows."""
    table = proprietor_answers.ProprietorTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/proprietor_survey"
    )
    table.start_from(Inputs(spark, data_dir)["proprietor_survey"])
    return table.load_missing(_files(spark, data_dir, "survey"))


def farm_response_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the farm API's JSON and CSV responses into the typed table ``farm_answers``.

    Error responses, empty responses and unreadable files are reported in ``farm_answers_problems``.
    """
    return _store_parsed(
        farm_answers.parse_responses(_files(spark, data_dir, "farm")),
        out_dir,
        "farm_answers",
    )


def labor_extract_annual(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the annual records from the labor office extracts, with a county FIPS code, as ``labor_annual``."""
    dimension_cols = (
        "areaname",
        "periodyear",
        "ownership",
        "ownershipdesc",
        "code",
        "title",
    )
    value_cols = ("avgemp", "estab", "totwage", "avgwkwage", "timeperiod")
    annual_records = extracts.parse_annual_records(
        _files(spark, data_dir, "extract"),
        ["stfips", "area", *dimension_cols, *value_cols],
    )
    export_df = materialize(
        annual_records.select(
            "stfips",
            local_code("area").alias("county_fips"),
            *dimension_cols,
            *value_cols,
        )
    )
    export_csv(export_df, out_dir, "labor_annual")
    return export_df


def labor_industry_slice(
    spark: SparkSession,
    data_dir: str,
    *,
    area: str = extracts.STATEWIDE_AREA_CODE,
    year: int = ESTIMATE_YEAR,
    ownership: str = extracts.PRIVATE_OWNERSHIP_CODE,
) -> DataFrame:
    """Return one year's industries from the extracts in display order. Defaults to statewide private industries."""
    return extracts.rank_area_industries(
        _files(spark, data_dir, "extract"), area, year, ownership
    )


def labor_extract_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct periods, industries and areas in the extracts."""
    return extracts.extract_dimensions(_files(spark, data_dir, "extract"))


def labor_extract_preview(
    spark: SparkSession, data_dir: str, *, count: int = 6
) -> DataFrame:
    """Return the first ``count`` records of the extracts in a deterministic order."""
    return extracts.preview(_files(spark, data_dir, "extract"), count)


def _files(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    return filter_by_source(Inputs(spark, data_dir)["source_files"], source)


def _store_parsed(parsed: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    out_dir = resolve_output_folder(parsed.sparkSession, out_dir)
    table = StoredTable(parsed.sparkSession, f"{out_dir}/{name}")
    report_findings(
        problems(table.replace_with_sound(parsed, "problem")),
        out_dir,
        f"{name}_problems",
    )
    return table.read()
