"""Tests for atomic warehouse updates and scratch data in the shared checkpoint directory."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from grantloom import Warehouse
from grantloom.errors import GrantloomError, MissingInputError, WriteConflictError
from grantloom.jobs.merge import find_orphaned_folders
from grantloom.plans.people import inventor_careers
from grantloom.session import run_concurrently
from grantloom.sources.scratch import (
    Scratch,
    materialize,
    materialize_counted,
    shared_folder,
)
from tests.support import assert_same_rows, collect_tuples, write_tables


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="no table 'patents'"):
        Warehouse(spark, tmp_path / "nowhere")["patents"]


def test_interrupted_update_is_not_committed(spark, tmp_path):
    with Warehouse(spark, tmp_path).update() as update:
        update.replace_all({"a": spark.range(1), "b": spark.range(2)})
    with pytest.raises(InterruptedError), Warehouse(spark, tmp_path).update() as update:
        update.replace("a", spark.range(5))
        update.note("done", True)
        raise InterruptedError
    reopened = Warehouse(spark, tmp_path)
    assert [reopened["a"].count(), reopened["b"].count(), reopened.note("done")] == [
        1,
        2,
        None,
    ]


def test_reader_has_snapshot_isolation(spark, tmp_path):
    writer = Warehouse(spark, tmp_path)
    with writer.update() as update:
        update.replace("a", spark.range(1))
    reader = Warehouse(spark, tmp_path)
    with writer.update() as update:
        update.replace("a", spark.range(3))
    assert [reader["a"].count(), writer["a"].count()] == [1, 3]


def test_second_concurrent_writer_raises_write_conflict(spark, tmp_path):
    first = Warehouse(spark, tmp_path)
    second = Warehouse(spark, tmp_path)
    with first.update() as update:
        update.note("writer", 1)
    with pytest.raises(WriteConflictError), second.update() as update:
        update.note("writer", 2)
    assert Warehouse(spark, tmp_path).note("writer") == 1


def test_working_copy_does_not_modify_base_warehouse(spark, tmp_path):
    base = Warehouse(
        spark, write_tables(tmp_path / "base", companies=[("c", "Old")], inventors=[])
    )
    copy = base.working_copy(tmp_path / "copy")
    with copy.update() as update:
        update.replace("companies", copy["companies"].withColumn("name", lit("New")))
    assert collect_tuples(base["companies"]) == [("c", "Old")]
    assert collect_tuples(copy["companies"]) == [("c", "New")]
    assert "inventors" in copy and "patents" not in copy
    assert len(list((tmp_path / "base").iterdir())) == 2


def test_upserts_rewrite_affected_partitions_and_reads_need_no_join_or_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr("grantloom.sources.warehouse.PARTITION_ROWS", 10)
    warehouse, expected = Warehouse(spark, tmp_path), []
    bulk_keys = [f"{n}-000" for n in range(60)]
    for step, keys in enumerate(
        [[None, ""], bulk_keys, ["7-000", "7-001", "7-001"], [None], []]
    ):
        batch_df = spark.createDataFrame(
            [(key, step) for key in keys], "key string, step int"
        )
        with warehouse.update() as update:
            update.upsert("t", materialize(batch_df), "key")
        expected = [row for row in expected if row[0] not in keys] + [
            (key, step) for key in keys
        ]
    reopened = Warehouse(spark, tmp_path)
    assert_same_rows(reopened["t"], expected)
    bulk_dir, *incremental_dirs = reopened.folders_in_use()["t"]
    assert len(list(Path(bulk_dir).glob("*=*"))) > 4
    assert all(
        len(list(Path(directory).glob("*=*"))) <= 1 for directory in incremental_dirs
    )

    matched_df = reopened.matching("t", spark.sql("SELECT '7-001' AS key"), "key")
    assert collect_tuples(matched_df) == [("7-001", 2)] * 2
    matched_df.explain("formatted")
    assert re.search("PartitionFilters: .*key_part", capsys.readouterr().out)
    reopened["t"].explain()
    assert not re.search("Join|Exchange", capsys.readouterr().out)


def test_expires_only_snapshots_written_by_current_run(spark, tmp_path):
    previous_run_dir = tmp_path / "t" / "grantloom-of-an-earlier-run"
    previous_run_dir.mkdir(parents=True)
    stale_writer = Warehouse(spark, tmp_path)
    for size in range(1, 5):
        with Warehouse(spark, tmp_path).update() as update:
            update.replace("t", spark.range(size))
    assert [
        len(list(tmp_path.glob(pattern))) for pattern in ("t/*", "_manifests/*.json")
    ] == [3, 2]
    with pytest.raises(WriteConflictError), stale_writer.update() as update:
        update.replace("t", spark.range(9))
    with Warehouse(spark, tmp_path).update(keep_previous=False) as update:
        update.replace("t", spark.range(5))
    assert spark.read.parquet(f"{tmp_path}/t/*").count() == 5
    assert collect_tuples(find_orphaned_folders(spark, tmp_path)) == [
        ("t", str(previous_run_dir))
    ]


def test_cluster_requires_shared_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(GrantloomError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=sc, conf={}))
    session = SimpleNamespace(
        sparkContext=sc, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert shared_folder(session) == "hdfs:///shared"


def test_scratch_cleanup_removes_only_its_own_directory(spark, configure, tmp_path):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({"spark.checkpoint.dir": str(tmp_path)})
    with Scratch(spark) as scratch:
        with Scratch(spark) as inner:
            df = inner.keep(materialize(spark.range(5)))
        results = run_concurrently(
            spark, lambda n: materialize_counted(df.limit(n)), [2, 3]
        )
        assert [count for _, count in results.values()] == [2, 3]
        retained_df = scratch.keep(results[3][0])
    (remaining_dir,) = tmp_path.iterdir()
    assert Path(retained_df.inputFiles()[0]).parent.name == remaining_dir.name
    assert retained_df.count() == 3


def test_query_cleans_up_intermediate_data(spark, configure, awkward, tmp_path):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({"spark.checkpoint.dir": str(tmp_path)})
    careers = inventor_careers(spark, awkward)
    assert [path.name for path in tmp_path.iterdir()] == [
        Path(careers.inputFiles()[0]).parent.name
    ]
