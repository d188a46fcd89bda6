"""Tests that stored tables and releases remain readable even when a write fails."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from jobtally.storage.folders import resolve_output_folder, get_shared_folder
from jobtally.storage.releases import ReleaseExistsError, ReleaseStore
from jobtally.storage.tables import (
    MAX_PARTS,
    MergeOnReadTable,
    PartitionedTable,
    StoredTable,
    report_findings,
)
from tests.building import make_df, values


def make_failing_df(spark):
    """Return a DataFrame whose write fails after some tasks have finished."""
    return spark.range(0, 8, 1, 8).selectExpr(
        "if(id = 7, raise_error('executor lost'), id) AS id"
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    assert not table.exists()
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="executor lost"):
        table.replace(make_failing_df(spark))
    assert values(table.read()) == [(0,), (1,)]


def test_superseded_folders_are_listed_as_unused(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    original_folder = table.manifest.locate(table.parts()["all"])
    assert table.manifest.unused_folders() == []
    table.replace(spark.range(2))
    assert table.manifest.unused_folders() == [original_folder]


def test_replace_can_read_from_same_table_and_deletes_no_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("someone else's file")
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    original_df = table.read()
    table.replace(original_df.selectExpr("id + 5 AS moved"))
    assert (values(original_df), values(table.read(), "moved")) == ([(0,)], [(5,)])
    assert (tmp_path / "notes.txt").exists()


def test_append_is_idempotent_per_label(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for label, start in (("a", 0), ("b", 5), ("b", 5)):
        table.append(spark.range(start, start + 1), label)
    assert values(table.read()) == [(0,), (5,)]


def test_partition_overwrite_leaves_other_partitions_unchanged(spark, tmp_path):
    def make_jobs_df(*rows):
        return make_df(spark, "state string, jobs int", rows)

    table = PartitionedTable(spark, str(tmp_path), col("state"))
    table.replace(make_jobs_df(("a", 1), ("b/[%]", 2), ("c", 3)))
    original_parts = table.parts()
    table.replace_slices(make_jobs_df(("b/[%]", 9)), ["b/[%]", "c"])
    assert values(table.read()) == [("a", 1), ("b/[%]", 9)]
    assert [
        label
        for label, folder in table.parts().items()
        if original_parts[label] == folder
    ] == ["a"]
    table.replace_slices(make_jobs_df(), ["a", "b/[%]"])
    assert table.read().isEmpty() and table.read().columns == ["state", "jobs"]


def test_small_batches_are_compacted_without_rewriting_large_part(spark, tmp_path):
    table = MergeOnReadTable(
        spark, str(tmp_path), lambda df: df.groupBy("id").agg(F.sum("n").alias("n"))
    )
    table.add(spark.range(100_000).withColumn("n", lit(1)), "large")
    large_part = table.parts()["large"]
    for batch_id in range(MAX_PARTS + 3):
        for _ in range(2):
            table.add(spark.range(1).withColumn("n", lit(1)), f"small-{batch_id}")
        assert len(table.parts()) <= MAX_PARTS and table.parts()["large"] == large_part
    assert values(table.read().filter("id < 2")) == [(0, MAX_PARTS + 4), (1, 1)]
    table.compact()
    assert len(table.parts()) == 1 and values(table.read().filter("id < 2")) == [
        (0, MAX_PARTS + 4),
        (1, 1),
    ]


def test_report_findings_returns_row_count_and_logs_only_when_nonempty(
    spark, tmp_path, caplog
):
    assert [
        report_findings(spark.range(size), str(tmp_path), "odd_rows") for size in (0, 3)
    ] == [0, 3]
    assert caplog.text.count("odd_rows: ") == 1


def test_replacing_existing_release_requires_overwrite_flag(spark, tmp_path):
    releases = ReleaseStore(spark, str(tmp_path))
    assert releases.latest() is None
    releases.publish(spark.range(1), "2025-08")
    releases.publish(spark.range(2), "2025-09")
    releases.publish(spark.range(3), "2025-09", overwrite=True)
    with pytest.raises(ReleaseExistsError):
        releases.publish(spark.range(4), "2025-08")
    releases.publish(spark.range(0), "2025-08", "v2", latest=False)
    assert values(releases.inventory(F.count("*").alias("rows"))) == [
        ("2025-08", "v1", False, 1),
        ("2025-08", "v2", False, 0),
        ("2025-09", "v1", True, 3),
    ]


def test_partially_written_release_is_not_visible_to_readers(spark, tmp_path):
    releases = ReleaseStore(spark, str(tmp_path))
    releases.publish(spark.range(1), "2025-08")
    for vintage in ("2025-08", "2025-09"):
        with pytest.raises(Exception, match="executor lost"):
            releases.publish(make_failing_df(spark), vintage, overwrite=True)
    assert releases.releases() == [("2025-08", "v1")]
    assert values(releases.read()) == [(0,)]


@pytest.mark.parametrize(
    "vintage", ["2025-8", "2025-13", "2025", "2025-08\n", "../2025-08"]
)
def test_malformed_vintages_are_rejected(spark, tmp_path, vintage):
    with pytest.raises(ValueError, match="vintage"):
        ReleaseStore(spark, str(tmp_path)).publish(spark.range(1), vintage)


def test_each_run_gets_unique_folder_on_shared_storage(spark):
    first_dir = resolve_output_folder(spark, None)
    second_dir = resolve_output_folder(spark, None)
    assert first_dir != second_dir and second_dir.startswith(get_shared_folder(spark))


@pytest.mark.parametrize(
    ("master", "local_folder"), [("yarn", "/scratch"), ("local[2]", "")]
)
def test_get_shared_folder_raises_when_not_configured(
    monkeypatch, master, local_folder
):
    monkeypatch.setenv("JOBTALLY_LOCAL_SCRATCH", local_folder)
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


@pytest.mark.parametrize(("count", "sound"), [(4, 2), (4, 4), (4, 0), (0, 0)])
def test_overwrites_table_with_valid_rows_and_returns_invalid_rows(
    spark, tmp_path, count, sound
):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(9))
    df = spark.range(count).selectExpr("id", f"if(id < {sound}, NULL, 'bad') AS fault")
    invalid_df = table.replace_with_sound(df, "fault")
    assert sorted(table.read().collect()) == [(row_id,) for row_id in range(sound)]
    assert sorted(invalid_df.collect()) == [
        (row_id, "bad") for row_id in range(sound, count)
    ]
