"""Tests for the command-line interface."""

import pytest

from jobtally.cli import JOBS, main
from jobtally.storage.tables import StoredTable


def test_list_prints_all_jobs(capsys):
    main(["list"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_run_applies_options_and_writes_output(spark, messy, tmp_path, capsys):
    main(
        [
            "run",
            "labor_extract_preview",
            "--data",
            messy,
            "--out",
            str(tmp_path),
            "--set",
            "count=2",
        ]
    )
    assert "row_no" in capsys.readouterr().out
    assert StoredTable(spark, f"{tmp_path}/labor_extract_preview").read().count() == 2


@pytest.mark.parametrize(
    ("setting", "message"),
    [("rows=2", "its options are: count"), ("count=two", "JSON")],
)
def test_invalid_options_exit_with_error_message(capsys, setting, message):
    with pytest.raises(SystemExit):
        main(["run", "labor_extract_preview", "--data", "unused", "--set", setting])
    assert message in capsys.readouterr().err
