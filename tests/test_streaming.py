"""Tests for streaming jobs under mid-batch failures, restarts, and late or duplicate rows."""

from datetime import date, datetime

import pytest
from pyarrow import parquet
from pyspark.errors import StreamingQueryException

from jobtally.sources.inputs import Inputs
from jobtally.streaming import (
    CountyPayroll,
    DisclosureWatch,
    LatestSeries,
    NewestExtracts,
    ReportIntake,
    read_landing,
)
from tests.building import (
    make_arrow_table,
    make_download,
    make_industry,
    make_report,
    values,
    write_tables,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Stream two micro-batches. The second is written but fails before Spark commits it, so it is replayed."""
    inputs = Inputs(
        spark,
        write_tables(
            tmp_path / "in",
            industry_tree=[make_industry("111110"), make_industry("211110")],
        ),
    )
    landing_dir = tmp_path / "landing"
    out_dir = str(tmp_path / "out")
    landing_dir.mkdir()

    def run_with_replay(job_cls, first_batch, second_batch):
        batch_ids = []

        class InterruptedJob(job_cls):
            def absorb(self, batch, batch_id):
                super().absorb(batch, batch_id)
                batch_ids.append(batch_id)
                if batch_ids == [0, 1]:
                    raise InterruptedError

        def process_available():
            InterruptedJob(inputs, out_dir).catch_up(
                read_landing(spark, str(landing_dir), job_cls.input_table)
            )

        parquet.write_table(
            make_arrow_table(job_cls.input_table, first_batch),
            landing_dir / "first.parquet",
        )
        process_available()
        parquet.write_table(
            make_arrow_table(job_cls.input_table, second_batch),
            landing_dir / "second.parquet",
        )
        with pytest.raises(StreamingQueryException):
            process_available()
        process_available()
        assert batch_ids == [0, 1, 1]
        return job_cls(inputs, out_dir)

    return run_with_replay


def test_county_totals_count_each_filing_once(spark, deliver):
    original_conf = spark.conf.getAll
    duplicate = make_report(4, received_at=datetime(2024, 1, 1))
    job = deliver(
        CountyPayroll,
        [duplicate, make_report(8, cnty="003")],
        [duplicate, make_report(None), make_report(12)],
    )
    assert values(job.result(), "county_fips", "reports", "employment", "wages") == [
        ("001", 3, 4, 3000),
        ("003", 1, 2, 1000),
    ]
    assert spark.conf.getAll == original_conf


def test_intake_routes_each_filing_once(deliver):
    on_time, late = (
        make_report(received_at=datetime(2020, 6, day, 23)) for day in (29, 30)
    )
    invalid_reports = [make_report(quarter=9, cnty=None), make_report(cnty="900")]
    job = deliver(
        ReportIntake,
        [on_time, invalid_reports[0]],
        [on_time, late, late, *invalid_reports],
    )
    assert values(job.result()) == [
        ("0001", date(2020, 5, 1), 0, 2, 0, None),
        ("0001", date(2020, 6, 1), 2, 0, 1, 91),
    ]
    assert values(job.accepted(), "report_id") == [
        (on_time["report_id"],),
        (late["report_id"],),
    ]
    assert values(job.quarantine(), "reason") == [("bad_quarter",), ("no_county",)]


def test_amendment_retracts_superseded_report(deliver):
    other_reports = [make_report(1, run=str(unit)) for unit in (1, 2, 3)]
    amendment = make_report(12, received_at=datetime(2021, 1, 1))
    stale_report = make_report(99, run="1", received_at=datetime(2019, 1, 1))
    first_batch = [
        make_report(naics="211110"),
        make_report(state_fips="0002"),
        *other_reports,
    ]
    job = deliver(DisclosureWatch, first_batch, [amendment, stale_report])
    assert values(job.result()) == [
        (2020, "0001", "001", "11", 4, 45, 36, True),
        (2020, "0002", "001", "11", 1, 30, 30, True),
    ]


def test_older_vintage_does_not_overwrite_newer_vintage(deliver):
    def make_observation(vintage, value):
        return "S", "us", vintage, date(2020, 1, 1), value, "macro", 1, None

    duplicate = make_observation("2025-06", 2)
    job = deliver(
        LatestSeries,
        [make_observation("2025-09", None), duplicate],
        [make_observation("2025-03", 1), duplicate],
    )
    assert values(job.result()) == [
        ("S", "us", date(2020, 1, 1), "2025-09", None, "2025-03", 1, 3)
    ]


def test_keeps_latest_download_regardless_of_arrival_order(deliver):
    def make_extract(name, day, *lines):
        csv_text = "\n".join(["Period,Periodyear,Code,Avgemp", *lines])
        return make_download(
            f"extract/{name}", csv_text, fetched_at=datetime(2025, 9, day)
        )

    newer_extract = make_extract(
        "a", 9, "00,2024,10,NA", "01,2024,10,7", "00,,11,1", "00,,11,2"
    )
    job = deliver(
        NewestExtracts,
        [newer_extract],
        [make_extract("b", 1, "00,2024,10,5", "00,2024,21,3", "00,,11,9")],
    )
    assert values(job.result(), "code", "avgemp", "path") == [
        ("10", None, "extract/a"),
        ("11", 2, "extract/a"),
        ("21", 3, "extract/b"),
    ]
