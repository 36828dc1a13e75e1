"""Tests that table writes are atomic and idempotent."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from ratecraft.sources.files import Folder
from ratecraft.sources.scratch import (
    materialize,
    get_shared_folder,
    short_lived_intermediates,
)
from ratecraft.sources.stores import (
    AppendTable,
    BatchLog,
    KeyedTable,
    publish,
    read_published,
)
from tests.support import SimulatedCrash, make_df, collect_sorted_rows

SCHEMA = "id bigint, value string"


def test_publish_replaces_table_atomically(spark, tmp_path, stop_before_commit):
    path = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        read_published(spark, path)
    first_version = publish(make_df(spark, [(1, "a"), (2, "b")], SCHEMA), path)

    stop_before_commit("version")
    with pytest.raises(SimulatedCrash):
        publish(make_df(spark, [(3, "c")], SCHEMA), path)
    assert collect_sorted_rows(read_published(spark, path)) == [(1, "a"), (2, "b")]

    publish(make_df(spark, [(4, "d")], SCHEMA), path)
    assert collect_sorted_rows(read_published(spark, path)) == [(4, "d")]
    assert collect_sorted_rows(first_version) == [(1, "a"), (2, "b")]


def test_append_is_idempotent_per_batch(spark, tmp_path, stop_before_commit):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    df = make_df(spark, [(1, "a"), (1, "a")], SCHEMA)
    stop_before_commit("batch=monday")
    with pytest.raises(SimulatedCrash):
        table.write("monday", df)
    assert table.read().isEmpty()

    for batch_id in ("monday", "monday", "tuesday"):
        table.write(batch_id, df)
    assert collect_sorted_rows(table.read()) == [(1, "a")] * 4
    assert spark.read.parquet(str(tmp_path)).count() == 4


def test_batch_log_compacts_without_losing_or_duplicating_rows(
    spark, tmp_path, stop_before_commit
):
    log = BatchLog(spark, str(tmp_path), SCHEMA, fan_in=2)
    rows = [(batch_id, "a") for batch_id in range(11)]
    assert log.read().isEmpty()
    for batch_id, row in enumerate(rows):
        if batch_id == 3:
            stop_before_commit("_merged")
            with pytest.raises(SimulatedCrash):
                log.write(batch_id, make_df(spark, [row], SCHEMA))
            assert collect_sorted_rows(log.read()) == rows[:4]
        assert collect_sorted_rows(
            log.write(batch_id, make_df(spark, [row], SCHEMA))
        ) == [row]

    assert collect_sorted_rows(
        log.write(5, make_df(spark, [(5, "again")], SCHEMA))
    ) == [rows[5]]
    assert (
        collect_sorted_rows(log.read())
        == rows
        == collect_sorted_rows(spark.read.parquet(str(tmp_path)).drop("batch"))
    )
    assert len({Path(path).parent for path in log.read().inputFiles()}) == 3
    with pytest.raises(ValueError, match="before 12"):
        log.write(12, make_df(spark, [], SCHEMA))


def test_keyed_table_keeps_latest_rows_across_compactions(
    spark, tmp_path, stop_before_commit
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], compact_after=2)
    batches = [
        [(1, "a"), (2, "b")],
        [(1, None)],
        [(3, "c")],
        [(2, "d")],
        [],
        [(1, "e")],
    ]
    table.write(0, make_df(spark, batches[0], SCHEMA))
    table.write(1, make_df(spark, batches[1], SCHEMA))
    stop_before_commit("full-")
    with pytest.raises(SimulatedCrash):
        table.write(2, make_df(spark, batches[2], SCHEMA))
    for batch_id, rows in enumerate(batches):
        table.write(batch_id, make_df(spark, rows, SCHEMA))

    assert table.next_batch() == 6
    assert collect_sorted_rows(table.read()) == [(1, "e"), (2, "d"), (3, "c")]
    assert all("full-" in path for path in table.read().inputFiles())
    assert collect_sorted_rows(table.read(before=3)) == [(1, None), (2, "b"), (3, "c")]
    lookup_keys = make_df(spark, [(1,), (1,), (9,)], "id bigint")
    assert collect_sorted_rows(table.read(before=5, matching=lookup_keys)) == [
        (1, None)
    ]


def test_write_text_does_not_overwrite_directory(spark, tmp_path):
    (tmp_path / "report").mkdir()
    with pytest.raises(IsADirectoryError):
        Folder(spark, str(tmp_path)).write_text("report", "{}")


def test_write_text_overwrites_file_when_filesystem_rename_fails(
    spark, tmp_path, monkeypatch
):
    folder = Folder(spark, str(tmp_path))
    folder.write_text("report.json", "earlier")
    mock_fs = Mock(wraps=folder._fs)
    mock_fs.rename.return_value = False
    monkeypatch.setattr(folder, "_fs", mock_fs)
    folder.write_text("report.json", "später")
    assert (tmp_path / "report.json").read_text(encoding="utf-8") == "später"


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scope_deletes_only_its_own_intermediates(spark):
    outer_df = materialize(spark.range(3))
    with short_lived_intermediates(spark):
        inner_path = Path(urlparse(materialize(outer_df).inputFiles()[0]).path)
        assert inner_path.exists()
    assert not inner_path.exists()
    assert materialize(outer_df).count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_key_lookup_avoids_full_table_scan(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.write(0, spark.range(500_000).selectExpr("id", "string(id) AS value"))
    matched = table.read(matching=spark.range(0, 500_000, 25_000))
    assert sorted(row.id for row in matched.collect()) == list(
        range(0, 500_000, 25_000)
    )
    scan = matched._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 0.1 * 500_000
