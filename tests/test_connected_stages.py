"""Integration tests that downstream jobs can read upstream outputs: loaded tables, total jobs and catalog objects."""

import json

import pytest
from pyarrow import parquet

from jobtally.plans import catalog, disclosure, estimates, payroll, production, sql
from jobtally.plans.views import VIEWS
from jobtally.sources.inputs import InputError, Inputs
from jobtally.storage.catalog import BucketSpec, store_in_catalog
from tests.building import (
    make_arrow_table,
    make_bridge_rows,
    make_download,
    make_industry,
    make_report,
    values,
    write_tables,
)
from tests.comparing import assert_same_rows, run_sql
from tests.messy_tables import build_zip_archive

PUBLIC_EMPLOYMENT_ROW = {
    "area_fips": "0001001",
    "year": 2020,
    "own_code": "5",
    "industry_code": "11",
    "agglvl_code": "74",
}
INPUT_TABLES = {
    "payroll_quarters": [make_report(444)],
    "industry_tree": [make_industry("111110"), make_industry("211110")],
    "area_bridge": make_bridge_rows("001")[:1],
    "public_annual": [PUBLIC_EMPLOYMENT_ROW | {"annual_avg_emplvl": 50}],
}


def test_release_reflects_revised_archive_and_new_proprietor_vintage(spark, tmp_path):
    columns = ("area_fips", "year", "own_code", "industry_code", "annual_avg_emplvl")
    revised_archive = build_zip_archive(
        {"County": "h\n0001001,2020,5,11,111\n0001000,2020,5,111,7"}
    )
    response = json.dumps(
        [
            ["state", "county", "NAICS2017", "NESTAB", "NRCPTOT"],
            ["0001", "001", "21", "8", "90"],
        ]
    )
    files = [
        make_download(
            "archive/revised.zip",
            revised_archive,
            layout=[{"name": name} for name in columns],
        ),
        make_download(
            "archive/cut.zip", revised_archive[:20], layout=[{"name": "year"}]
        ),
        make_download(
            "survey/new.json",
            response,
            year=2020,
            layout=[{"name": n} for n in json.loads(response)[0]],
        ),
    ]
    folder = write_tables(tmp_path / "in", **INPUT_TABLES, source_files=files)
    out_dir = str(tmp_path / "out")
    assert values(
        disclosure.publish_jobs_release(spark, folder), "ind_code", "jobs"
    ) == [("10", None), ("11", None)]
    for version in ("v1", "v2"):
        release_df = production.release_from_downloads(
            spark, folder, out_dir, version=version
        )
        assert values(release_df, "ind_code", "jobs") == [
            ("10", None),
            ("11", 111),
            ("21", 8),
        ]
    loaded_df = Inputs(spark, f"{out_dir}/loaded,{folder}")["public_annual"]
    assert values(loaded_df, "industry_code", "agglvl_code") == [
        ("11", "74"),
        ("111", "55"),
    ]


def test_suppression_reads_stored_total_jobs_only_when_specified(spark, tmp_path):
    empty_payroll_folder = write_tables(
        tmp_path / "later", **INPUT_TABLES | {"payroll_quarters": []}
    )
    estimates.total_jobs_estimate(
        spark, write_tables(tmp_path / "in", **INPUT_TABLES), empty_payroll_folder
    )
    audit_df = disclosure.suppressed_totals(
        spark, f"{empty_payroll_folder},total_jobs={empty_payroll_folder}/total_jobs"
    )
    assert values(audit_df, "scope", "total_jobs") == [("all", 111), ("area", 111)]
    assert disclosure.suppressed_totals(spark, empty_payroll_folder).isEmpty()


def test_jobs_raise_on_missing_table_or_column(spark, tmp_path):
    folder = write_tables(tmp_path / "in", **INPUT_TABLES)
    renamed_table = make_arrow_table(
        "payroll_quarters", [make_report()]
    ).rename_columns({"cnty": "county"})
    parquet.write_table(renamed_table, f"{folder}/payroll_quarters.parquet")
    with pytest.raises(
        InputError, match="payroll_quarters.cnty should be string but is missing"
    ):
        payroll.payroll_area_cells(spark, folder)
    with pytest.raises(InputError, match="payroll_quarters.cnty"):
        catalog.catalog_estimates_run(spark, folder, str(tmp_path / "out"))
    with pytest.raises(InputError, match="no table payroll_quarters"):
        payroll.clean_quarters(spark, f"{tmp_path},catalog:default")
    assert not (tmp_path / "out").exists()


def test_views_and_latest_release_are_readable_from_new_session(spark, messy, tmp_path):
    schemas = {"confidential": "inside", "published": "outside"}
    reader_session = spark.newSession()
    catalog.catalog_estimates_run(spark, messy, str(tmp_path), **schemas)
    for name in VIEWS:
        assert reader_session.catalog.getTable(f"inside.{name}").tableType == "VIEW"
        assert_same_rows(
            reader_session.sql(f"SELECT * FROM inside.{name}"),
            run_sql(sql.build_statement(name), messy),
        )

    delivery_inputs = ",".join(
        f"{name}={messy}/{name}.parquet" for name in catalog.DELIVERY_TABLES
    )
    catalog.catalog_estimates_run(
        spark, delivery_inputs, str(tmp_path), **schemas, estimate=False, version="v2"
    )
    assert values(
        reader_session.sql("SELECT DISTINCT version FROM outside.publish_jobs_release")
    ) == [("v2",)]
    public_objects = {
        table.name for table in reader_session.catalog.listTables("outside")
    }
    assert public_objects == {"publish_jobs_release", "jobs_2024_v1", "jobs_2024_v2"}


@pytest.mark.parametrize(
    ("second_region", "jobs"), [("0002801", [(2,), (2,)]), ("0001801", [(4,)])]
)
def test_views_shuffle_cells_only_for_multi_state_areas(
    spark, tmp_path, capsys, second_region, jobs
):
    regions = {"0001": "0001801", "0002": second_region}
    folder = write_tables(
        tmp_path / "in",
        payroll_quarters=[make_report(8, state_fips=state) for state in regions],
        area_bridge=[
            (state, "001", "region", region, None) for state, region in regions.items()
        ],
        industry_tree=[make_industry("111110")],
    )
    catalog.catalog_estimates_run(
        spark, folder, str(tmp_path / "out put"), confidential="by_state", deliver=False
    )
    for name, expected in (
        ("county_cells", [(2,), (2,)]),
        ("payroll_area_cells", jobs),
    ):
        view_df = spark.newSession().table(f"by_state.{name}")
        assert [
            (row.employment,) for row in view_df.collect() if row.lvl == 0
        ] == expected
        view_df.explain()
        final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
        assert final_plan.count("Exchange hashpartitioning(year") == (
            len(expected) == 1
        )


@pytest.mark.parametrize("buckets", [None, BucketSpec(3, ["id"])])
def test_catalog_table_uses_zstd_and_is_unchanged_by_failed_write(
    spark, tmp_path, buckets
):
    for row_count in (0, 2):
        assert (
            store_in_catalog(
                spark.range(row_count), str(tmp_path), "packed", "ids", buckets
            ).count()
            == row_count
        )
    failing_df = spark.range(8).selectExpr(
        "if(id = 7, raise_error('executor lost'), id) AS id"
    )
    with pytest.raises(Exception, match="executor lost"):
        store_in_catalog(failing_df, str(tmp_path), "packed", "ids", buckets)
    assert values(spark.table("packed.ids")) == [(0,), (1,)]
    assert [
        table.name for table in spark.newSession().catalog.listTables("packed")
    ] == ["ids"]
    (file_path,) = spark.table("packed.ids").select("_metadata.file_path").first()
    assert (
        parquet.read_metadata(file_path.removeprefix("file:"))
        .row_group(0)
        .column(0)
        .compression
        == "ZSTD"
    )
