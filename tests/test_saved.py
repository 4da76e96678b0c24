"""Test that table writes are atomic and that intermediate data is written to the shared folder."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from reelforge.operators.dedup import keep_highest
from reelforge.operators.lineage import stage
from reelforge.sources.files import get_shared_folder
from reelforge.sources.saved import BatchAppender, MergedTable
from reelforge.sources.snapshots import SnapshotTable
from tests.support import assert_rows_equal, make_failing_df

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


def test_table_can_be_overwritten_from_its_own_rows(spark, workspace):
    table = workspace.table("numbers")
    table.replace(spark.range(2))
    previous_df = table.read()
    assert table.replace(previous_df.selectExpr("id + 10 AS id")) == 2
    assert_rows_equal(workspace.table("numbers").read(), [(10,), (11,)])
    assert_rows_equal(previous_df, [(0,), (1,)])


@pytest.mark.parametrize("write", ["replace", "append"])
def test_failed_write_leaves_table_unchanged(spark, workspace, write):
    table = workspace.table("numbers")
    table.replace(spark.range(1))
    with pytest.raises(Exception, match="made to fail"):
        getattr(table, write)(make_failing_df(spark.range(5)))
    assert_rows_equal(table.read(), [(0,)])
    table.append(spark.range(7, 8))
    assert_rows_equal(table.read(), [(0,), (7,)])


def test_uncommitted_write_is_ignored(spark, workspace):
    spark.range(3).write.parquet(workspace.path("numbers/00000001.full"))
    Path(workspace.path("numbers/00000001.full/_SUCCESS")).unlink()
    with pytest.raises(FileNotFoundError):
        workspace.table("numbers").read()
    assert workspace.load_or_build("numbers", lambda: spark.range(1)).outcome == "built"


def test_saved_table_is_reused_even_if_empty(spark, workspace):
    build = Mock(return_value=spark.range(0))
    results = [
        workspace.load_or_build("numbers", build, force)
        for force in (False, False, True)
    ]
    assert [result.outcome for result in results] == ["built", "reused", "built"]
    assert build.call_count == 2


def test_append_allows_missing_columns(spark, workspace):
    workspace.save("numbers", spark.range(1).selectExpr("id", "'zero' AS name"))
    table = workspace.table("numbers")
    table.append(spark.range(1, 2))
    assert_rows_equal(table.read(), [(0, "zero"), (1, None)])


def test_append_is_idempotent_per_batch_id(spark, workspace):
    table = workspace.table("numbers")
    counts = [
        table.append(spark.range(1), batch_id)
        for batch_id in ("batch-11", "batch-11", "batch-1")
    ]
    assert (counts, table.read().count()) == ([1, 0, 1], 2)


def test_obsolete_folders_are_listed_but_not_deleted(spark, workspace):
    table = workspace.table("numbers")
    for write in (table.replace, table.append, table.replace, table.append):
        write(spark.range(1))
    obsolete_folders = [Path(folder) for folder in table.obsolete_folders()]
    assert [folder.name for folder in obsolete_folders] == [
        "00000001.full",
        "00000002.added",
    ]
    assert all(folder.exists() for folder in obsolete_folders)


def test_compaction_preserves_merged_rows(spark, workspace):
    table = workspace.table("latest", "key int, version int")
    merged_table = MergedTable(
        table, lambda df: keep_highest(df, ["key"], ["version"]), 2
    )
    for version in (3, 9, 9, 4, 1):
        merged_table.merge(
            spark.sql(
                f"SELECT explode(array(0, 0, {version})) AS key, {version} version"
            )
        )
        assert len(table.folders()) <= 2
    assert_rows_equal(merged_table.read(), [(0, 9), (1, 1), (3, 3), (4, 4), (9, 9)])


def test_save_date_overwrites_only_that_partition(spark, workspace):
    schema = "snapshot_date date, n int"
    snapshots = SnapshotTable(spark, workspace.path("snapshots"), schema)
    assert_rows_equal(snapshots.read_latest(), [])
    df = spark.createDataFrame([(MONDAY, 1), (TUESDAY, 2)], schema)
    snapshots.save_all(df)
    snapshots.save_date(df.withColumn("n", df.n * 10), TUESDAY)
    with pytest.raises(Exception, match="made to fail"):
        snapshots.save_all(make_failing_df(df))
    assert_rows_equal(snapshots.read(), [(MONDAY, 1), (TUESDAY, 20)])
    assert_rows_equal(snapshots.read_latest(), [(TUESDAY, 20)])
    assert all("2024-01-01" in path for path in snapshots.read(MONDAY).inputFiles())
    snapshots.save_date(df.limit(0), MONDAY)
    assert_rows_equal(snapshots.read(), [(TUESDAY, 20)])


def test_intermediate_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in stage(spark.range(1)).rows.inputFiles()
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_without_checkpoint_dir_raises():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)


def test_small_appends_are_compacted_without_rewriting_base(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr("reelforge.sources.saved._MERGE_EVERY", 2)
    table = workspace.table("numbers")
    table.replace(spark.range(1))
    base_folder = table.folders()[0]
    appender = BatchAppender(table)
    for number in range(1, 8):
        assert_rows_equal(
            appender.append(spark.range(number, number + 1, 1, 1)).rows, [(number,)]
        )
    assert len(table.folders()) == 4 and table.folders()[0] == base_folder
    assert_rows_equal(table.read(), zip(range(8)))
