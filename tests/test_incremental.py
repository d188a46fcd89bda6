"""Tests for incremental tables: updates must be idempotent and independent of batch order."""

from datetime import datetime

from jobtally.incremental import CurrentReports, ReportLog
from jobtally.plans import upkeep
from jobtally.sources.inputs import Inputs
from jobtally.storage.tables import StoredTable
from tests.building import make_df, make_industry, make_report, values, write_tables
from tests.comparing import assert_same_rows


def test_merge_result_is_independent_of_batching(spark, messy, tmp_path):
    table = CurrentReports(spark, str(tmp_path))
    for batch_filter in (
        "year = 1900",
        "received_at >= '2025'",
        "report_id % 2 = 1",
        "report_id % 2 = 0",
        "year = 2020",
    ):
        table.merge(Inputs(spark, messy)["payroll_quarters"].filter(batch_filter))
    assert_same_rows(table.read(), upkeep.current_reports_merge(spark, messy))


def test_latest_filing_replaces_entire_row(spark, tmp_path):
    late_ts = datetime(2021, 1, 1)
    filings = [
        make_report(1, received_at=late_ts),
        make_report(None, received_at=late_ts, cnty="900"),
        make_report(3),
    ]
    current_df = upkeep.current_reports_merge(
        spark, write_tables(tmp_path, payroll_quarters=filings)
    )
    assert values(current_df, "m1emp", "cnty") == [(None, "900")]


def test_refresh_rewrites_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    late_ts = datetime(2025, 3, 1)
    reports = [
        make_report(4),
        make_report(8, year=2019),
        make_report(12, state_fips="0002"),
        make_report(16, received_at=late_ts),
    ]
    industries = [make_industry("111110", year) for year in (2019, 2020)]
    data_dir = write_tables(
        tmp_path, payroll_quarters=reports, industry_tree=industries
    )
    snapshots = []
    for _ in range(2):
        df = upkeep.late_report_refresh(spark, data_dir, data_dir).filter("lvl = 1")
        assert values(df, "year", "state_fips", "employment", "refreshed") == [
            (2019, "0001", 2, False),
            (2020, "0001", 5, True),
            (2020, "0002", 3, False),
        ]
        snapshots.append(
            StoredTable(spark, f"{data_dir}/county_industry_by_year").parts()
        )
    assert [
        label for label in snapshots[0] if snapshots[0][label] != snapshots[1][label]
    ] == ["2020-0001"]


def test_single_report_merge_appends_one_row_without_rewriting_files(spark, tmp_path):
    table = CurrentReports(spark, str(tmp_path))
    storage = StoredTable(spark, str(tmp_path))
    table.merge(
        make_df(
            spark,
            "payroll_quarters",
            [
                make_report(1),
                make_report(2, run="1"),
                make_report(3, state_fips="0002"),
            ],
        )
    )
    parts_before = storage.parts()
    table.merge(make_df(spark, "payroll_quarters", [make_report(9)]))
    assert (
        parts_before.items() < storage.parts().items()
        and storage.read(storage.parts().keys() - parts_before).count() == 1
    )
    assert values(table.read(), "m1emp") == [(2,), (3,), (9,)]


def test_stored_reports_are_repartitioned_by_size_before_sorting(
    spark, tmp_path, capsys, monkeypatch
):
    table = CurrentReports(spark, str(tmp_path))
    storage = StoredTable(spark, str(tmp_path))
    for jobs in (1, 2):
        table.merge(
            make_df(
                spark,
                "payroll_quarters",
                [make_report(jobs, run=str(unit)) for unit in range(50)],
            )
        )
    table.read().filter("year = 2020").explain(mode="formatted")
    plan_tree, _, plan_details = capsys.readouterr().out.partition("\n\n")
    assert (
        "Sort" not in plan_tree.partition("Exchange")[2]
        and "EqualTo(year,2020)" in plan_details
    )

    num_tasks = 3 * spark.sparkContext.defaultParallelism
    total_bytes = sum(map(storage.manifest.size, storage.parts().values()))
    monkeypatch.setattr(
        "jobtally.storage.tables.BYTES_PER_TASK", total_bytes // num_tasks
    )
    assert table.read().rdd.getNumPartitions() >= num_tasks
    assert values(table.read(), "m1emp") == [(2,)] * 50


def test_reports_are_deduplicated_before_shuffle(spark, tmp_path, capsys):
    log = ReportLog(spark, str(tmp_path))
    duplicates_df = make_df(spark, "payroll_quarters", [make_report()] * 50)
    log.unseen(duplicates_df).explain()
    assert "partial_first" in capsys.readouterr().out.rpartition("Exchange")[2]
    assert [
        log.add(duplicates_df, label).count() for label in ("first", "first", "late")
    ] == [1, 1, 0]
