"""Tests for the annual run: stopping, resuming, and isolating confidential results."""

import pytest
from pyarrow import parquet

from jobtally.plans import sql
from jobtally.plans.deliverables import Masking
from jobtally.plans.production import AnnualRun
from jobtally.sources.inputs import InputError, Inputs
from jobtally.storage.releases import Release, ReleaseExistsError
from tests.building import make_arrow_table, make_df, make_report, write_tables
from tests.comparing import assert_same_rows, run_sql

RELEASE = Release("2024", "v1")


def interrupt_before_recording(run: AnnualRun, stage: str) -> None:
    """Interrupt the run after the stage writes its output but before its progress is committed."""
    original_commit = run._progress.commit

    def failing_commit(progress):
        if stage in progress["finished"]:
            raise InterruptedError
        original_commit(progress)

    run._progress.commit = failing_commit
    with pytest.raises(InterruptedError):
        run.run()


def test_interrupted_run_resumes_and_writes_expected_rows(spark, messy, tmp_path):
    def make_run():
        return AnnualRun(Inputs(spark, messy), str(tmp_path), RELEASE)

    interrupt_before_recording(make_run(), "county_industry_build")
    assert make_run().run(stop_after="payroll_area_cells") == [
        "county_industry_build",
        "payroll_area_cells",
    ]
    assert not (tmp_path / "published").exists()
    with pytest.raises(ValueError, match="started with strict=False"):
        AnnualRun(
            Inputs(spark, messy), str(tmp_path), RELEASE, Masking(strict=True)
        ).run()
    interrupt_before_recording(make_run(), "publish_jobs_release")
    assert "publish_jobs_release" in make_run().run()
    assert make_run().run() == []

    run = make_run()
    assert len(run.finished()) == 8
    for stage in run.finished():
        assert_same_rows(run.result(stage), run_sql(sql.build_statement(stage), messy))
    published_columns = [
        parquet.read_schema(path).names
        for path in (tmp_path / "published").rglob("*.parquet")
    ]
    assert published_columns and all(
        columns == run.releases.read().columns for columns in published_columns
    )


def test_input_schemas_are_validated_before_any_write(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in")
    parquet.write_table(
        make_arrow_table("state_fips int, area_id string", []),
        f"{data_dir}/area_bridge.parquet",
    )
    with pytest.raises(
        InputError,
        match="area_bridge.state_fips should be string but is int.*is missing",
    ):
        AnnualRun(Inputs(spark, data_dir), str(tmp_path / "out"), RELEASE).run()
    assert not (tmp_path / "out").exists()


def test_run_fails_if_release_was_published_by_another_run(spark, messy, tmp_path):
    run = AnnualRun(Inputs(spark, messy), str(tmp_path), RELEASE)
    run.releases.publish(spark.range(1), *RELEASE)
    with pytest.raises(ReleaseExistsError):
        run.run()


def test_accepts_narrower_numeric_types_and_timezone_aware_timestamps(spark, tmp_path):
    original_df = make_df(spark, "payroll_quarters", [make_report()])
    type_overrides = {"total_wages": "int", "received_at": "timestamp"}
    cast_df = original_df.withColumns(
        {name: original_df[name].cast(dtype) for name, dtype in type_overrides.items()}
    )
    cast_df.write.parquet(f"{tmp_path}/payroll_quarters.parquet")
    inputs = Inputs(spark, str(tmp_path))
    inputs.check(["payroll_quarters"])
    assert_same_rows(inputs["payroll_quarters"], original_df)
