"""Tests for table storage, catalog registration, upserts and the shared scratch directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    physical_plan,
    collect_rows,
    stopping_at_commit,
    collect_column,
)
from tripmart.scratch import materialize, new_scratch_path
from tripmart.session import run_concurrently
from tripmart.sources import tables
from tripmart.sources.merging import find_changed_partitions, upsert_rows
from tripmart.sources.tables import ParquetTable
from tripmart.sources.warehouse import Warehouse


def test_failed_rebuild_preserves_existing_rows(spark, frame, warehouse):
    layer = warehouse.final
    layer.publish("t", frame("n bigint", 1))
    with pytest.raises(PySparkException):
        layer.publish(
            "t",
            spark.range(100).select(
                F.expr("IF(id < 99, id, raise_error('made up'))").alias("n")
            ),
        )
    assert (
        collect_rows(layer.table("t").read())
        == collect_rows(spark.table(layer.qualified("t")))
        == [(1,)]
    )


def test_reader_keeps_snapshot_when_table_is_replaced_with_new_schema(
    spark, frame, warehouse
):
    layer = warehouse.final
    snapshot_df = layer.publish("t", frame("n int", 1))
    layer.publish("t", frame("n int", 2))
    assert collect_rows(spark.table(layer.qualified("t"))) == [(2,)]
    layer.publish("t", frame("word string", "three"))
    assert collect_rows(spark.table(layer.qualified("t"))) == [("three",)]
    assert collect_rows(snapshot_df) == [(1,)]


def test_partition_overwrite_is_selective_and_handles_special_values(
    spark, frame, warehouse
):
    table = warehouse.raw.table("t", partition_by="part")
    table.replace(frame("n int, part string", (1, "007"), (2, "a/b c'"), (3, "c")))
    warehouse.raw.register("t")
    table.replace(
        frame("n int, part string", (4, "a/b c'")), partitions=["a/b c'", "c"]
    )
    expected = [(1, "007"), (4, "a/b c'")]
    assert_same_rows(table.read(), expected)
    assert_same_rows(
        spark.table(warehouse.raw.register("t")).drop("write_id"), expected
    )
    assert collect_rows(table.read(["c"])) == []


def test_superseded_and_uncommitted_folders_are_listed_but_not_deleted(
    spark, frame, tmp_path
):
    table = ParquetTable(spark, str(tmp_path), "part")
    table.replace(frame("n int, part string", (1, "a"), (2, "b")))
    superseded = table.pieces(["a"])[0]
    table.replace(frame("n int, part string", (3, "a")), ["a"])
    (uncommitted,) = table.write(frame("n int, part string", (9, "z")))

    unused = {
        folder.removeprefix(f"{table.data_path}/") for folder in table.unused_folders()
    }
    assert unused == {superseded.folder, f"write_id={uncommitted.write_id}"}
    assert all((tmp_path / "data" / folder).is_dir() for folder in unused)
    assert sorted(collect_column(table.read(), "n")) == [2, 3]


def test_second_writer_cannot_overwrite_commit(spark, frame, tmp_path):
    first_writer, second_writer = (ParquetTable(spark, str(tmp_path)) for _ in range(2))
    first_writer.create_if_missing(frame("n int").schema)
    with pytest.raises(FileExistsError):
        second_writer.commit([], schema=frame("n int").schema)


def test_new_table_instance_finds_latest_commit(spark, frame, tmp_path):
    table = ParquetTable(spark, str(tmp_path))
    for version in range(1, 14):
        table.commit([], schema=frame("n int").schema, notes={"last": version})
        assert ParquetTable(spark, str(tmp_path)).latest().notes == {"last": version}


def test_catalog_can_be_restored_from_storage(spark, frame, tmp_path):
    Warehouse.at(spark, str(tmp_path), "before_").final.publish("t", frame("n int", 1))
    Warehouse.at(spark, str(tmp_path), "after_").attach()
    assert collect_rows(spark.table("after_final.t")) == [(1,)]


def test_declare_does_not_replace_managed_table_with_same_name(spark, frame, warehouse):
    warehouse.final.publish("other", frame("n int", 1))
    frame("n int", 7).write.saveAsTable(warehouse.final.qualified("managed"))
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.final.declare("managed", warehouse.raw.path, "n int")
    assert collect_rows(spark.table(warehouse.final.qualified("managed"))) == [(7,)]


MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
FRIDAY = date(2024, 1, 5)


@pytest.fixture
def merge(spark, frame, tmp_path):
    """Return a function that upserts (key, rank, note, day) rows into a new table, exposed as its `table` attribute."""
    schema = "key int, rank int, note string, day date"
    table = ParquetTable(spark, str(tmp_path), "day")
    table.create_if_missing(frame(schema).schema)

    def upsert(*rows):
        return upsert_rows(table, frame(schema, *rows), ["key"], F.col("rank"))

    upsert.table = table
    return upsert


@pytest.mark.parametrize("most_broadcast", [0, 100])
def test_upsert_keeps_higher_ranked_row_and_rewrites_only_changed_partitions(
    merge, monkeypatch, most_broadcast
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_KEYS", most_broadcast)
    merge(
        (1, 5, "old", MONDAY),
        (2, 5, "old", MONDAY),
        (3, 5, "old", TUESDAY),
        (4, 5, "old", TUESDAY),
    )
    (tuesday_piece,) = merge.table.pieces([str(TUESDAY)])

    batch = [
        (1, 6, "new", MONDAY),
        (3, 5, "new", TUESDAY),
        (4, 4, "new", TUESDAY),
        (5, 0, "new", FRIDAY),
    ]
    assert merge(*batch) == {str(MONDAY), str(TUESDAY), str(FRIDAY)}
    assert_same_rows(
        merge.table.read().select("key", "note"),
        enumerate(["new", "old", "old", "old", "new"], 1),
    )
    assert merge.table.pieces([str(TUESDAY)]) == [tuesday_piece]


def test_interrupted_upsert_leaves_table_unchanged(merge):
    merge((1, 5, "old", MONDAY))
    with stopping_at_commit(1):
        merge((1, 6, "new", MONDAY), (2, 6, "new", TUESDAY))
    assert collect_rows(merge.table.read()) == [(1, 5, "old", MONDAY)]


def test_upsert_appends_new_keys_and_rewrites_partition_on_update(merge):
    merge(*((key, 0, "old", day) for key in range(3) for day in (MONDAY, TUESDAY)))
    initial_pieces = merge.table.pieces()
    merge((3, 0, "new", MONDAY), (3, 0, "new", TUESDAY))
    assert merge.table.pieces()[:2] == initial_pieces and len(merge.table.pieces()) == 4

    tuesday_pieces = merge.table.pieces([str(TUESDAY)])
    merge((0, 1, "new", MONDAY))
    (monday_piece,) = merge.table.pieces([str(MONDAY)])
    assert_same_rows(
        merge.table.read_pieces([monday_piece]).select("key", "rank"),
        enumerate([1, 0, 0, 0]),
    )
    assert merge.table.pieces([str(TUESDAY)]) == tuesday_pieces
    assert "Join" not in physical_plan(merge.table.read())


def test_catalog_update_is_atomic_for_sql_readers(spark, frame, warehouse, monkeypatch):
    layer = warehouse.final
    schema = "key int, rank int, day date"
    table = layer.table("t", "day")
    original_sql = spark.sql
    table.create_if_missing(frame(schema).schema)
    table_name, state = layer.register("t"), {}

    def run_and_snapshot(statement):
        result = original_sql(statement)
        snapshots.append(
            sorted(collect_rows(spark.table(table_name).select("key", "rank")))
        )
        return result

    monkeypatch.setattr(spark, "sql", run_and_snapshot)
    for batch in (dict.fromkeys(range(8), 0), {0: 1}, {0: 2, 2: 2}, {1: 3, 3: 3, 8: 3}):
        batch_df = frame(
            schema,
            *(
                (key, rank, TUESDAY if key % 2 else MONDAY)
                for key, rank in batch.items()
            ),
        )
        upsert_rows(table, batch_df, ["key"], F.col("rank"))
        snapshots, before, state = [], sorted(state.items()), state | batch
        layer.register("t")
        assert snapshots[-1] == sorted(state.items()) and all(
            rows in (before, snapshots[-1]) for rows in snapshots
        )


def test_finds_partitions_changed_since_derived_table_refresh(frame, merge, warehouse):
    derived_table = warehouse.final.table("derived")
    merge((1, 0, "", MONDAY), (2, 0, "", TUESDAY))
    changed_partitions, commit_metadata = find_changed_partitions(
        merge.table, derived_table
    )
    assert changed_partitions == {str(MONDAY), str(TUESDAY)}
    derived_table.replace(frame("n int"), notes=commit_metadata)
    merge((1, 0, "", MONDAY), (2, 1, "", TUESDAY))
    merge((3, 0, "", FRIDAY))
    assert find_changed_partitions(merge.table, derived_table)[0] == {
        str(TUESDAY),
        str(FRIDAY),
    }


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark, frame):
    materialized_df = materialize(frame("n int", 1), "test")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert all(
        Path(file.removeprefix("file://")).is_relative_to(checkpoint_dir)
        for file in materialized_df.inputFiles()
    )
    assert new_scratch_path(spark, "test") != new_scratch_path(spark, "test")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "test")


def test_run_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert list(
        run_concurrently(
            spark, lambda size: spark.range(size).count(), [30, 1, 2], at_once=2
        )
    ) == [30, 1, 2]
    with pytest.raises(ZeroDivisionError):
        list(run_concurrently(spark, lambda x: 1 / x, [1, 0]))
