from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, make_failing_df, get_file_mtimes
from tillscope.sources.files import Folder
from tillscope.sources.scratch import (
    CHECKPOINT_SETTING,
    Scratch,
    materialize,
    shared_root,
)
from tillscope.sources.stored import StoredTable

MONDAY = date(2019, 11, 11)
TUESDAY = date(2019, 11, 12)


@pytest.fixture
def days(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "event_day date, units bigint"
    ).coalesce(1)


def test_upsert_replaces_rows_by_key_including_null_keys(spark, tmp_path, days):
    table = StoredTable(spark, tmp_path, key=["event_day"], partition_by="event_day")
    table.upsert(days((MONDAY, 1), (None, 1)))
    snapshot = table.read()
    table.upsert(days((None, 2), (TUESDAY, 2)))
    table.upsert(days())
    table.upsert(days((TUESDAY, None)))
    assert_rows(
        StoredTable(spark, tmp_path).read(), [(MONDAY, 1), (None, 2), (TUESDAY, None)]
    )
    assert_rows(snapshot, [(MONDAY, 1), (None, 1)])


def test_compacts_small_layers_without_rewriting_base_layer(spark, tmp_path, days):
    table = StoredTable(spark, tmp_path, key=["event_day"])
    base_rows = [(MONDAY - timedelta(days_ago), 0) for days_ago in range(50)]
    table.upsert(days(*base_rows), "delivery 0")
    (base_folder,) = table.live_folders()
    for i in range(1, 7):
        table.upsert(days((TUESDAY, i)), f"delivery {i}")
    assert table.live_folders()[0] == base_folder and len(table.live_folders()) == 4
    assert (
        table.has_applied("delivery 0")
        and table.has_applied("delivery 6")
        and not table.has_applied("delivery 7")
    )
    assert_rows(table.read(), [*base_rows, (TUESDAY, 6)])
    assert_rows(
        table.read_matching(days((TUESDAY, 0), (MONDAY, 9), (None, 9))),
        [(MONDAY, 0), (TUESDAY, 6)],
    )


def test_failed_write_or_validation_does_not_commit(spark, tmp_path, days):
    def fail_validation(df):
        raise ValueError(f"{df.count()} rows")

    table = StoredTable(spark, tmp_path)
    table.append(days((MONDAY, 1)))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(make_failing_df(days((TUESDAY, 2))), "broken")
    with pytest.raises(ValueError, match="2 rows"):
        table.replace(days((TUESDAY, 2), (TUESDAY, 3)), "broken", fail_validation)
    assert not table.has_applied("broken")
    assert_rows(table.read(), [(MONDAY, 1)])


def test_write_fails_if_concurrent_writer_commits_first(spark, tmp_path, days):
    table = StoredTable(spark, tmp_path)
    with pytest.raises(FileExistsError):
        table.replace(
            days((MONDAY, 1)),
            "slow",
            lambda _: StoredTable(spark, tmp_path).replace(days((TUESDAY, 2))),
        )
    assert not table.has_applied("slow")
    assert_rows(table.read(), [(TUESDAY, 2)])


def test_replace_preserves_existing_files(spark, tmp_path, days):
    (tmp_path / "notes.txt").write_text("someone else's file")
    table = StoredTable(spark, tmp_path)
    table.replace(days((MONDAY, 1)))
    mtimes_before = get_file_mtimes(tmp_path)
    table.replace(days((TUESDAY, 2)))
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()


def test_writer_key_must_match_stored_key(spark, tmp_path, days):
    StoredTable(spark, tmp_path, key=["event_day"]).upsert(days((MONDAY, 1)))
    with pytest.raises(ValueError, match="event_day"):
        StoredTable(spark, tmp_path).append(days((MONDAY, 2)))


def test_read_fails_if_table_does_not_exist(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, tmp_path / "absent").read()


def test_replace_partitions_overwrites_only_matching_partitions(spark, tmp_path, days):
    table = StoredTable(spark, tmp_path, partition_by="event_day")
    table.replace_partitions(days())
    assert table.read().isEmpty()
    table.replace_partitions(days((MONDAY, 1), (MONDAY, 2), (TUESDAY, 3), (None, 4)))
    table.replace_partitions(days((MONDAY, 5)))
    assert_rows(table.read(), [(MONDAY, 5), (TUESDAY, 3), (None, 4)])


def test_marker_files(spark, tmp_path):
    folder = Folder(spark, tmp_path / "odd [name]")
    assert folder.last_name(".run") is None
    for name in ("02.run", "10.run", "11.other"):
        folder.create_text(name, "山东")
    assert folder.read_text(folder.last_name(".run")) == "山东"
    assert folder.last_name(".run") == "10.run"
    with pytest.raises(FileExistsError):
        folder.create_text("10.run", "again")


def test_scratch_cleanup_deletes_files_but_preserves_materialized_data(spark):
    with Scratch(spark) as scratch:
        scratch_df, total = scratch.store_and_measure(spark.range(5), F.sum("id"))
        materialized_df = materialize(scratch_df)
        files = [Path(urlparse(uri).path) for uri in scratch_df.inputFiles()]
    assert total == 10 and materialized_df.count() == 5
    assert files and not any(path.exists() for path in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_root(session)
    session.conf[CHECKPOINT_SETTING] = "hdfs:///checkpoints"
    assert shared_root(session) == "hdfs:///checkpoints"
