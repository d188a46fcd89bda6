"""Tests for the jobs that ingest downloaded files, using reference readers and handcrafted malformed inputs."""

import csv
import io
import json
import logging
from datetime import date

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from jobtally.plans import downloads, upkeep
from jobtally.sources import archives, extracts
from jobtally.sources.csv_files import get_latest_export_path, read_csv
from jobtally.sources.downloads import CsvSplitter, read_downloads, select_records
from jobtally.sources.inputs import Inputs
from jobtally.storage.tables import StoredTable
from tests import plain_readers as plain
from tests.building import make_download, make_df, read_rows, values, write_tables
from tests.comparing import assert_same_rows
from tests.messy_tables import build_zip_archive
from tests.running import run_jobs

LAYOUT = [
    {"name": "area_fips", "data_type": "Text"},
    {"name": "annual_avg_emplvl", "data_type": "Numeric"},
]


@pytest.fixture(scope="module")
def results(spark, tables):
    load_jobs = [
        "public_archive_load",
        "public_revision_merge",
        "survey_vintage_load",
        "farm_response_load",
    ]
    extract_jobs = [
        "labor_extract_annual",
        "labor_industry_slice",
        "labor_extract_dimensions",
        "labor_extract_preview",
    ]
    return run_jobs(spark, tables, load_jobs + extract_jobs)


@pytest.mark.parametrize(
    ("job", "reader"),
    [
        ("public_archive_load", plain.archive_records),
        ("survey_vintage_load", plain.new_proprietor_records),
        ("farm_response_load", plain.farm_records),
    ],
)
def test_load_matches_reference_reader(results, tables, job, reader):
    assert_same_rows(results[job].result(), reader(tables))


def test_annual_extract_keeps_only_annual_rows(results, tables):
    annual_rows = [
        row for row in plain.read_extract_records(tables) if row["period"] == "00"
    ]
    expected = [
        row | {"county_fips": row["area"] and row["area"][-3:]} for row in annual_rows
    ]
    assert_same_rows(results["labor_extract_annual"].result(), expected)


def test_industry_slice_ranks_rows_by_sort_code(results, tables):
    filters = {"area": "000000", "periodyear": 2024, "period": "00", "ownership": "50"}
    rows = [
        row
        for row in plain.read_extract_records(tables)
        if filters.items() <= row.items()
    ]
    for row in rows:
        sort_codes = [
            other["sortindcode"] for other in rows if other["stfips"] == row["stfips"]
        ]
        preceding_codes = [
            code
            for code in sort_codes
            if code and (row["sortindcode"] is None or code < row["sortindcode"])
        ]
        row["display_order"] = 1 + len(preceding_codes)
    assert_same_rows(results["labor_industry_slice"].result(), rows)


def test_extract_dimensions_lists_distinct_values(results, tables):
    null_row = dict.fromkeys(extracts.FIELDS)
    expected = [
        null_row | dict(zip(columns, dimension_values), dimension=dimension)
        for dimension, columns in extracts.DIMENSIONS.items()
        for dimension_values in {
            tuple(row[column] for column in columns)
            for row in plain.read_extract_records(tables)
        }
    ]
    assert_same_rows(results["labor_extract_dimensions"].result(), expected)


def test_extract_preview_returns_first_rows_in_sort_order(results, tables):
    sort_columns = (
        "stfips",
        "area",
        "periodyear",
        "period",
        "ownership",
        "code",
        "avgemp",
    )
    rows = sorted(
        plain.read_extract_records(tables),
        key=lambda row: [(row[c] is None, row[c]) for c in sort_columns],
    )
    expected = [
        row | {"row_no": row_number} for row_number, row in enumerate(rows[:6], 1)
    ]
    assert_same_rows(results["labor_extract_preview"].result(), expected)


def test_revision_merge_upserts_latest_records(results, tables):
    def get_merge_key(row):
        return row["area_fips"], int(row["year"]), row["own_code"], row["industry_code"]

    existing = {
        get_merge_key(row): row | {"action": "kept"}
        for row in read_rows(tables, "public_annual")
    }
    merged = dict(existing)
    tiebreakers = (
        "annual_avg_emplvl",
        "annual_avg_estabs",
        "total_annual_wages",
        "disclosure_code",
    )
    for row in sorted(
        plain.archive_records(tables),
        key=lambda r: plain.nulls_first_sort_key(r, "fetched_at", "path", *tiebreakers),
    ):
        if (
            len(row["year"] or "") == 4
            and row["year"].isdigit()
            and None not in get_merge_key(row)
        ):
            merged[get_merge_key(row)] = row | {
                "year": int(row["year"]),
                "action": "updated" if get_merge_key(row) in existing else "inserted",
            }
    assert_same_rows(results["public_revision_merge"].result(), list(merged.values()))


def test_revision_merge_is_idempotent(spark, messy, tmp_path):
    first_df, second_df = (
        upkeep.public_revision_merge(spark, messy, str(tmp_path)) for _ in range(2)
    )
    assert_same_rows(second_df.drop("action"), first_df.drop("action"))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text(' a,"\\\n\r#é\0', max_size=4), min_size=1, max_size=4),
        max_size=5,
    ),
    st.sampled_from(["\n", "\r\n"]),
    st.sampled_from(["utf-8", "utf-8-sig"]),
)
def test_csv_splitter_round_trips_special_characters(rows, line_terminator, encoding):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator, quoting=csv.QUOTE_ALL).writerows(
        [["A", "b", "C"], *rows]
    )
    input_batch = pa.record_batch(
        {"content": [buffer.getvalue().encode(encoding)], "names": [None]}
    )
    parsed_rows = [
        row
        for batch in CsvSplitter(["c", "a"], carry=())._split_batches([input_batch])
        for row in batch.to_pylist()
    ]
    assert [(row["a"], row["c"]) for row in parsed_rows if not row["problem"]] == [
        (row[0], row[2]) for row in rows if len(row) == 3
    ]


def test_archive_parse_errors_are_reported(spark, tmp_path, caplog):
    valid_zip = build_zip_archive(
        {"x/One County.csv": "h,h\n001,5\nshort\n", "Two County.csv": "h,h\n003,7\n"}
    )
    files = [
        make_download("archive/sound.zip", valid_zip, layout=LAYOUT),
        # Deliberately corrupt the second member so that it fails its checksum.
        make_download(
            "archive/flipped.zip", valid_zip.replace(b"003,7", b"003,8"), layout=LAYOUT
        ),
        make_download("archive/bare.zip", valid_zip),
    ]
    with caplog.at_level(logging.WARNING):
        loaded_df = downloads.public_archive_load(
            spark, write_tables(tmp_path, source_files=files), str(tmp_path)
        )
    assert values(
        loaded_df, "member", "area_fips", "annual_avg_emplvl", "released"
    ) == [
        ("One County.csv", "001", 5, None),
        ("Two County.csv", "003", 7, None),
    ]
    assert values(StoredTable(spark, f"{tmp_path}/public_figures_problems").read()) == [
        ("archive/bare.zip", None, "no layout"),
        ("archive/flipped.zip", None, "unreadable file"),
        ("archive/sound.zip", "One County.csv", "records of the wrong length: 1"),
    ]
    assert "3 found" in caplog.text


def test_each_archive_uses_its_own_layout_in_batch_and_incremental_loads(
    spark, tmp_path
):
    def make_archive(name, data_type):
        layout = [
            {"name": field, "data_type": data_type}
            for field in ("year", "path", "member", "problem", "fetched_at")
        ]
        return make_download(
            f"archive/{name}",
            build_zip_archive({"County": "h\n2024,1,2,3,4\nsoon,1,2,3,4"}),
            layout=layout,
        )

    files = [make_archive("a", "Numeric"), make_archive("b", "Text")]
    batch_df = downloads.public_archive_load(
        spark, write_tables(tmp_path, source_files=files)
    )
    assert values(batch_df, "path", "member", "year") == [
        ("archive/a", "County", "2024"),
        ("archive/a", "County", None),
        ("archive/b", "County", "2024"),
        ("archive/b", "County", "soon"),
    ]
    incremental_table = archives.ArchiveTable(spark, str(tmp_path))
    for file in files:
        incremental_table.load_new(make_df(spark, "source_files", [file]))
    assert_same_rows(
        archives.select_standard_fields(incremental_table.figures()), batch_df
    )


def test_archive_folder_load_preserves_all_layout_fields(spark, tmp_path):
    layout = [
        {"name": n, "data_type": t}
        for n, t in (("Path", "Text"), ("Path", "Numeric"), ("checked.on", "Date"))
    ]
    folder = tmp_path / "in" / "2024 [1]"
    folder.mkdir(parents=True)
    for name in ("a.zip", "bare.zip"):
        (folder / name).write_bytes(
            build_zip_archive({"x/Statewide": "h\nshort\n007,1,2024-01-31\n,n/a,never"})
        )
    (folder / "a.zip.json").write_text(json.dumps({"layout": layout}))
    loaded_df = downloads.archive_folder_load(
        spark, str(tmp_path / "in"), str(tmp_path)
    )
    assert values(
        loaded_df.filter(col("path").endswith("/a.zip")).drop("path", "member")
    ) == [
        (1, 1, "Path", "007", None, None),
        (1, 2, "Path", None, 1, None),
        (1, 3, "checked.on", None, None, date(2024, 1, 31)),
        *[
            (2, position, field["name"], None, None, None)
            for position, field in enumerate(layout, 1)
        ],
    ]
    errors = values(
        StoredTable(spark, f"{tmp_path}/public_figures_problems").read(), "problem"
    )
    assert errors == [("no layout",), ("records of the wrong length: 1",)]


def test_archives_are_loaded_exactly_once_after_interrupted_load(
    spark, tmp_path, monkeypatch
):
    def make_downloads_df(**jobs_by_path):
        content_by_path = {
            path: build_zip_archive({"County": f"h,h\n001,{count}"})
            for path, count in jobs_by_path.items()
        }
        return make_df(
            spark,
            "source_files",
            [
                make_download(path, content, layout=LAYOUT)
                for path, content in content_by_path.items()
            ],
        )

    table = archives.ArchiveTable(spark, str(tmp_path))
    assert table.load_new(make_downloads_df(a=1)) == 1
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(table._ledger, "append", lambda *_: 1 / 0)
        table.load_new(make_downloads_df(a=99, b=2))
    assert table.load_new(make_downloads_df(a=99, b=2, c="1,too long")) == 2
    assert table.load_new(make_downloads_df(a=99, b=99, c=99)) == 0
    assert values(table.summary()) == [
        ("a", 1, 1, 1),
        ("b", 2, 1, 2),
        ("c", 2, 0, None),
    ]
    assert values(table.problems(), "path") == [("c",)]


def test_survey_vintage_load_is_idempotent(spark, tmp_path):
    def make_response(state):
        return json.dumps([["state", "county"], [state, "001"]])

    files = [
        make_download("survey/new.json", make_response("0001"), year=2021),
        make_download("survey/held.json", make_response("0001"), year=2020),
        make_download("survey/misfiled.json", make_response("0009"), year=2022),
        make_download("survey/cut.json", make_response("0001")[:-1], year=2023),
    ]
    existing_rows = [
        {"vintage": 2020, "state_fips": "0001", "county": "003", "industry_code": "00"}
    ]
    folder = write_tables(
        tmp_path / "in", source_files=files, proprietor_survey=existing_rows
    )
    assert values(
        downloads.survey_vintage_load(spark, folder, str(tmp_path)), "vintage"
    ) == [(2021,), (2022,)]
    assert downloads.survey_vintage_load(spark, folder, str(tmp_path)).isEmpty()

    def read_output(name):
        return StoredTable(spark, f"{tmp_path}/proprietor_survey/{name}").read()

    assert Inputs(spark, str(tmp_path))["proprietor_survey"].count() == 3
    assert values(read_output("missing_vintages")) == [("0001", 2022), ("0001", 2023)]
    assert values(read_output("unreadable_answers"), "path") == [("survey/cut.json",)]


def test_farm_errors_and_empty_responses_are_reported_without_failing(spark, tmp_path):
    # Synthetic responses that are empty, truncated or contain an error instead of data.
    responses = {
        "a.json": '{"error": ["busy"]}',
        "b.json": '{"data": []}',
        "c.csv": "YEAR\n",
        "d.json": '{"data": [{',
    }
    responses["e.csv"] = "<html>\nService unavailable\n</html>"
    folder = write_tables(
        tmp_path,
        source_files=[
            make_download(f"farm/{name}", body) for name, body in responses.items()
        ],
    )
    assert downloads.farm_response_load(spark, folder, folder).isEmpty()
    assert values(StoredTable(spark, f"{folder}/farm_answers_problems").read()) == [
        ("farm/a.json", 'error answer: ["busy"]'),
        ("farm/b.json", "no records"),
        ("farm/c.csv", "no records"),
        ("farm/d.json", "unreadable file"),
        ("farm/e.csv", "unreadable file"),
    ]


def test_annual_rows_are_exported(spark, messy, tmp_path):
    annual_df = downloads.labor_extract_annual(spark, messy, str(tmp_path))
    assert_same_rows(
        read_csv(
            spark,
            get_latest_export_path(spark, str(tmp_path), "labor_annual"),
            annual_df.schema,
            "\n",
        ),
        annual_df,
    )


def test_extracts_are_parsed_from_files_on_disk(spark, tmp_path):
    (tmp_path / "one [1].csv").write_text("Area,Avgemp\n000001,4\n")
    (tmp_path / "two.csv").write_text("Avgemp,Area\n*,000003\n")
    parsed_df = extracts.parse_extracts(
        read_downloads(spark, f"{tmp_path}/*.csv", "extract", "0001", 2024)
    )
    assert values(select_records(parsed_df), "area", "avgemp") == [
        ("000001", 4),
        ("000003", None),
    ]
    assert parsed_df.filter(col("path").endswith("two.csv")).count() == 1


def test_archives_on_disk_are_loaded_with_given_layout(spark, tmp_path):
    (tmp_path / "2024.zip").write_bytes(
        build_zip_archive({"Statewide.csv": "h,h\n000,12"})
    )
    table = archives.ArchiveTable(spark, str(tmp_path))
    table.load_new(
        read_downloads(spark, f"{tmp_path}/*.zip", "archive", "0001", 2024, LAYOUT)
    )
    assert values(table.figures(), "area_fips", "annual_avg_emplvl") == [("000", 12)]
