"""Tests for versioned tables and workspace directories."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from ridetally.sources.versioned import (
    KEEP_VERSIONS,
    KeyedTable,
    MonthlyTable,
    VersionedTable,
)
from ridetally.sources.workspace import (
    LOCAL_FOLDER_VARIABLE,
    materialize,
    scratch_folder,
    shared_folder,
    tidy_run,
)
from tests.builders import setting, stopping_at_commit, collect_sorted


def test_interrupted_commit_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    assert collect_sorted(table.read()) == []
    table.replace(spark.range(2))
    with stopping_at_commit(table):
        table.replace(spark.range(5))

    reopened = VersionedTable(spark, str(tmp_path), "id bigint")
    assert collect_sorted(reopened.read()) == [(0,), (1,)]
    reopened.append(spark.range(7, 8))
    assert collect_sorted(reopened.read()) == [(0,), (1,), (7,)]
    (orphaned_dir,) = reopened.superseded_folders()
    assert spark.read.parquet(orphaned_dir).count() == 5


def test_stale_writer_is_rejected(spark, tmp_path):
    writer, stale_writer = (
        VersionedTable(spark, str(tmp_path), "id bigint") for _ in range(2)
    )
    writer.append(spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.append(spark.range(2))


def test_empty_overwrite_clears_month_partition(spark, tmp_path):
    table = MonthlyTable(spark, str(tmp_path), "ts timestamp_ntz", "ts")
    df = spark.createDataFrame(
        [(datetime(2024, 1, 31, 23),), (datetime(2024, 10, 1),)], table.schema
    )
    table.replace(df)
    table.replace_months(df.limit(0), [date(2024, 1, 1)])
    assert collect_sorted(table.read()) == [(datetime(2024, 10, 1),)]


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path):
    schema = "id int, value string"
    table = KeyedTable(
        spark, str(tmp_path), schema, ["id"], live="value IS NOT NULL", max_changes=2
    )
    expected = {}
    for changes in [{1: "a", 2: "b"}, {1: None}, {3: "c"}, {1: "d", 2: None}, {3: "e"}]:
        table.upsert(spark.createDataFrame(list(changes.items()), schema))
        expected |= changes
        assert dict(collect_sorted(table.read())) == {
            key: value for key, value in expected.items() if value
        }
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1


def test_writer_expires_only_its_own_old_versions(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), "id bigint").replace(spark.range(1))
    table, stale_writer = (
        VersionedTable(spark, str(tmp_path), "id bigint") for _ in range(2)
    )
    with setting(spark, KEEP_VERSIONS, "2"):
        for write in (
            table.replace,
            table.replace,
            table.append,
            table.append,
            table.append,
        ):
            write(spark.range(1))
    assert sorted(
        int(manifest.stem) for manifest in tmp_path.glob("versions/*/*.json")
    ) == [1, 5, 6]
    assert sorted(data_dir.name[0] for data_dir in tmp_path.glob("data/*")) == [
        "1",
        "3",
        "4",
        "5",
        "6",
    ]
    assert table.read().count() == 4
    with pytest.raises(FileExistsError):
        stale_writer.append(spark.range(1))


def test_temp_files_are_written_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in materialize(spark.range(3), "numbers").inputFiles()
    )
    with scratch_folder(spark, "numbers") as scratch_dir:
        spark.range(3).write.parquet(scratch_dir)
    assert scratch_dir.startswith(checkpoint_dir) and not Path(scratch_dir).exists()


def test_tidy_run_removes_only_its_own_temp_files(spark):
    existing_df = materialize(spark.range(3), "numbers")
    with tidy_run(spark):
        run_dir = Path(shared_folder(spark))
        assert all(
            str(run_dir) in file
            for file in materialize(existing_df, "numbers").inputFiles()
        )
    assert not run_dir.exists() and shared_folder(spark) == str(run_dir.parent)
    assert existing_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master, monkeypatch):
    monkeypatch.setenv(LOCAL_FOLDER_VARIABLE, "work")
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_local_session_falls_back_to_workspace_env_var(monkeypatch):
    monkeypatch.setenv(LOCAL_FOLDER_VARIABLE, "work")
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    assert (
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
        == "work/ridetally"
    )
