"""Warehouse writes are atomic and loads are idempotent."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from betaline.operators.changes import DELETED_COL
from betaline.session import (
    CHECKPOINT_DIR_KEY,
    materialize,
    get_shared_folder,
    run_writes_concurrently,
)
from betaline.sources import warehouse as storage
from betaline.sources.warehouse import (
    CheckpointMismatchError,
    Load,
    Period,
    Table,
    Warehouse,
)
from tests.support import day, make_df, collect_sorted_rows, stopped_at

TABLE = Table("raw", "things", "id int, name string", key=("id",))
PARTITIONED_TABLE = Table(
    "raw",
    "dated",
    "date date, name string",
    ("date",),
    partition=("date", Period.MONTH),
)


def things(*rows):
    return make_df(TABLE.schema, rows)


def dated(name, *day_offsets):
    return make_df(
        PARTITIONED_TABLE.schema,
        [(offset if offset is None else day(offset), name) for offset in day_offsets],
    )


def files_by_month(df):
    return {Path(file).parent.name[-7:]: file for file in df.inputFiles()}


def changes(*rows):
    return make_df(f"{TABLE.schema}, {DELETED_COL} boolean", rows)


def test_new_table_is_empty_with_declared_schema(spark, warehouse):
    warehouse.create(TABLE)
    for df in (warehouse.read(TABLE), spark.table(warehouse.catalog_name(TABLE))):
        assert (df.dtypes, df.collect()) == ([("id", "int"), ("name", "string")], [])


def test_reading_unwritten_table_preserves_active_session(spark, warehouse):
    Warehouse(spark.newSession(), warehouse.root.path).read(TABLE)
    assert SparkSession.active() is spark


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, warehouse):
    snapshot_df = warehouse.publish(TABLE, things((1, "a"), (2, "b")))
    assert len(collect_sorted_rows(spark.table(warehouse.catalog_name(TABLE)))) == 2
    warehouse.replace(TABLE, snapshot_df.filter("id = 2"))
    assert collect_sorted_rows(spark.table(warehouse.catalog_name(TABLE))) == [(2, "b")]
    assert collect_sorted_rows(snapshot_df) == [(1, "a"), (2, "b")]


@pytest.mark.parametrize("method", ["replace", "append", "merge"])
def test_interrupted_write_leaves_table_unchanged(warehouse, method):
    warehouse.replace(TABLE, things((1, "a")))
    with stopped_at(TABLE):
        getattr(warehouse, method)(TABLE, things((2, "b")))
    assert collect_sorted_rows(warehouse.read(TABLE)) == [(1, "a")]


def test_merge_keeps_latest_change_per_key(warehouse):
    warehouse.merge(TABLE, changes((1, "a", False), (2, "b", False), (9, None, True)))
    warehouse.merge(TABLE, changes((1, None, True), (3, "c", False)))
    warehouse.merge(TABLE, changes((1, "back", False), (3, None, True)))
    warehouse.merge(TABLE, things((2, None)))
    assert collect_sorted_rows(warehouse.read(TABLE)) == [(1, "back"), (2, None)]


def test_load_is_idempotent_until_table_is_replaced(warehouse):
    for load_id in ("2024-01-01", "2024-01-02", "2024-01-01"):
        warehouse.append(TABLE, things((1, load_id)), Load(load_id))
    assert collect_sorted_rows(warehouse.read(TABLE)) == [
        (1, "2024-01-01"),
        (1, "2024-01-02"),
    ]
    warehouse.replace(TABLE, things())
    warehouse.append(TABLE, things((2, "again")), Load("2024-01-01"))
    assert collect_sorted_rows(warehouse.read(TABLE)) == [(2, "again")]


def test_append_skips_replayed_batches_and_rejects_other_streams(warehouse):
    for batch_id in (0, 1, 1, 0):
        warehouse.append(TABLE, things((batch_id, "a")), Load("first", batch_id))
    with pytest.raises(CheckpointMismatchError, match="fed by first"):
        warehouse.append(TABLE, things((0, "b")), Load("second", 0))
    assert collect_sorted_rows(warehouse.read(TABLE)) == [(0, "a"), (1, "a")]


def test_writes_are_immediately_visible_through_catalog(spark, warehouse):
    warehouse.create(PARTITIONED_TABLE)
    writes = [
        (warehouse.append, dated("a", 0, 40), 2),
        (warehouse.append, dated("b", 1, None), 4),
        (warehouse.merge, dated("c", 40, 70), 5),
        (warehouse.merge, dated("c", 70).selectExpr("*", f"true AS {DELETED_COL}"), 4),
        (warehouse.replace_partitions, dated("d", 2), 3),
        (warehouse.replace, dated("e"), 0),
    ]
    for write, df, expected_count in writes:
        write(PARTITIONED_TABLE, df)
        stored_rows = collect_sorted_rows(warehouse.read(PARTITIONED_TABLE))
        assert (
            collect_sorted_rows(spark.table(warehouse.catalog_name(PARTITIONED_TABLE)))
            == stored_rows
        )
        assert len(stored_rows) == expected_count


def test_merge_reads_and_writes_only_affected_partitions(warehouse):
    files_before = files_by_month(
        warehouse.replace(PARTITIONED_TABLE, dated("a", 0, 40, 41, 70))
    )
    for month in ("2024-01", "2024-03"):
        Path(files_before[month].removeprefix("file://")).write_text(
            "made unreadable for the test"
        )
    warehouse.merge(PARTITIONED_TABLE, dated("b", 41))
    files_after = files_by_month(warehouse.read(PARTITIONED_TABLE))
    assert [
        month for month in files_before if files_before[month] != files_after[month]
    ] == ["2024-02"]
    assert collect_sorted_rows(
        warehouse.read(PARTITIONED_TABLE, periods_of=dated("", 45)), "name"
    ) == [("a",), ("b",)]
    assert [
        path[-7:] for path in warehouse.superseded(PARTITIONED_TABLE) if "=" in path
    ] == ["2024-02"]


def test_superseded_folders_are_listed_but_never_removed(warehouse):
    snapshot_df = warehouse.replace(TABLE, things((1, "a")))
    with stopped_at(TABLE):
        warehouse.replace(TABLE, things((2, "b")))
    warehouse.replace(TABLE, things((3, "c")))
    warehouse.append(TABLE, things((4, "d")))
    superseded = warehouse.superseded(TABLE)
    active_folders = {
        Path(file).parent.name for file in warehouse.read(TABLE).inputFiles()
    }
    assert len(superseded) == 2 and active_folders.isdisjoint(
        Path(path).name for path in superseded
    )
    assert collect_sorted_rows(snapshot_df) == [(1, "a")]


def test_file_count_and_commit_size_stay_bounded_across_batches(warehouse, monkeypatch):
    monkeypatch.setattr(storage, "MAX_FOLDERS_PER_PARTITION", 2)
    commits = []
    for batch_id in range(6):
        warehouse.append(
            PARTITIONED_TABLE, dated("a", batch_id), Load("stream", batch_id)
        )
        commits.append(
            (
                warehouse.root / PARTITIONED_TABLE.layer / PARTITIONED_TABLE.name
            ).read_note("_current")
        )
    stored_df = warehouse.read(PARTITIONED_TABLE)
    assert (stored_df.count(), len(stored_df.inputFiles()), len(commits[-1])) == (
        6,
        2,
        len(commits[1]),
    )


def test_write_with_missing_column_raises(warehouse):
    with pytest.raises(AnalysisException, match="name"):
        warehouse.replace(TABLE, things((1, "a")).drop("name"))


def test_replace_partitions_overwrites_only_partitions_in_input(warehouse):
    warehouse.replace_partitions(PARTITIONED_TABLE, dated("old", 0, 40, 41))
    warehouse.replace_partitions(PARTITIONED_TABLE, dated("new", 42, 70))
    assert collect_sorted_rows(warehouse.read(PARTITIONED_TABLE)) == [
        (day(0), "old"),
        (day(42), "new"),
        (day(70), "new"),
    ]


def test_concurrent_write_failure_is_raised_after_other_writes_finish(spark, warehouse):
    with pytest.raises(AnalysisException, match="name"):
        run_writes_concurrently(
            spark,
            lambda: warehouse.append(TABLE, things().drop("name")),
            lambda: warehouse.replace(TABLE, things((1, "a"))),
        )
    assert collect_sorted_rows(warehouse.read(TABLE)) == [(1, "a")]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(things((1, "a"))).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_DIR_KEY) in file for file in files)


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(cluster_session)
