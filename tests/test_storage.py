"""Tests for table, model and relational storage under replays and failures."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import coalesce, lit, raise_error

from spokecast.operators.frames import create_small_dataframe
from spokecast.operators.latest import keep_latest
from spokecast.schema import SchemaError, to_ddl
from spokecast.storage import relational, tables, workspace
from spokecast.storage.database import Database
from spokecast.storage.models import ModelStore
from spokecast.storage.relational import JdbcTable, KeyedParquetTable
from spokecast.storage.tables import TimePartitionedTable, VersionedTable
from tests.helpers import collect_column, collect_rows

JANUARY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 1)
MARCH = date(2024, 3, 9)
BATCH_SCHEMA = {"batch_id": "bigint", "name": "string", "datetime": "timestamp_ntz"}


def days(spark, *rows):
    return create_small_dataframe(spark, rows, "day date, value int")


def batches(spark, *rows):
    return create_small_dataframe(spark, rows, "batch_id bigint, name string")


def with_injected_failure(rows, column):
    return rows.repartition(2).withColumn(
        column, coalesce(raise_error("broken"), column)
    )


def highest_per_day(rows):
    return keep_latest(rows, ["day"], ["value"])


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table"):
        VersionedTable(spark, tmp_path / "absent").read()


def test_reader_keeps_snapshot_after_table_is_replaced(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    before_df = table.replace(days(spark, (JANUARY, 1)))
    after_df = table.replace(days(spark, (JANUARY, 2), (None, 3)), partition_by=["day"])
    assert collect_rows(before_df) == [(JANUARY, 1)]
    assert collect_rows(after_df) == [(None, 3), (JANUARY, 2)]


def test_append_batch_is_idempotent_and_compacts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "APPENDS_PER_FOLD", 2)
    batch_keys = [(7, 0), (7, 1), (7, 1), (8, 0), (7, 3), (7, 3), (8, 0), (8, 1)]
    for stream_id, batch_id in batch_keys:
        batch_df = days(spark, *[(JANUARY, 10 * stream_id + batch_id)] * 2)
        VersionedTable(spark, tmp_path).append_batch(batch_df, stream_id, batch_id)
    table = VersionedTable(spark, tmp_path)
    assert collect_column(table.read(), "value") == sorted([70, 71, 73, 80, 81] * 2)
    assert len(table.tags()) == 2


def test_compaction_preserves_key_ranges(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "APPENDS_PER_FOLD", 2)
    schema = {"run_id": "bigint", "message_id": "bigint"}
    by_message, by_run = (
        KeyedParquetTable(spark, tmp_path, schema, [key])
        for key in ("message_id", "run_id")
    )
    for message_ids in ([1, 2], [5], [2, 3], [9], [1], [9]):
        by_message.insert_missing(
            create_small_dataframe(spark, [(0, n) for n in message_ids], to_ddl(schema))
        )
    (tag,) = VersionedTable(spark, tmp_path).tags()
    assert tag.endswith('{"message_id": [1, 9]}')

    for table, row in [(by_run, (4, 20)), (by_message, (0, 10))] * 2:
        table.insert_missing(create_small_dataframe(spark, [row], to_ddl(schema)))
    assert collect_column(by_message.read("run_id"), "message_id") == [
        1,
        2,
        3,
        5,
        9,
        10,
        20,
    ]
    assert collect_rows(by_run.read("run_id", run_id=4)) == [(4, 20)]


def test_append_with_existing_tag_overwrites_previous_append(spark, tmp_path):
    for value, tag in [(1, "a"), (2, "b"), (3, "a"), (4, None), (4, None)]:
        VersionedTable(spark, tmp_path).append(days(spark, (JANUARY, value)), tag)
    assert collect_column(VersionedTable(spark, tmp_path).read(), "value") == [
        2,
        3,
        4,
        4,
    ]


def test_upsert_overwrites_matching_rows_regardless_of_value(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.upsert(days(spark, (JANUARY, 5), (FEBRUARY, 5)), ["day"])
    table.upsert(days(spark, (FEBRUARY, 1), (MARCH, None)), ["day"])
    assert collect_rows(table.read()) == [(JANUARY, 5), (FEBRUARY, 1), (MARCH, None)]


def test_small_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "APPENDS_PER_FOLD", 2)
    unpartitioned = VersionedTable(spark, tmp_path / "whole")
    partitioned = TimePartitionedTable(spark, tmp_path / "divided", "day")
    for value in (3, 9, 4, 1, 2):
        unpartitioned.upsert(days(spark, (JANUARY, value)), ["day"], order=["value"])
        partitioned.append(days(spark, (JANUARY, value)), highest_per_day)

    assert len(unpartitioned.tags()) == 2 and collect_rows(unpartitioned.read()) == [
        (JANUARY, 9)
    ]
    assert collect_rows(partitioned.read_periods([str(JANUARY)])) == [
        (JANUARY, 2),
        (JANUARY, 9),
    ]


def test_append_rejects_schema_mismatch(spark, tmp_path):
    table = VersionedTable(spark, tmp_path)
    table.append(days(spark, (JANUARY, 1)))
    with pytest.raises(SchemaError, match="value should be int but is string"):
        table.append(days(spark).withColumn("value", lit("many")))


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = TimePartitionedTable(spark, tmp_path, "day", "month")
    table.merge(days(spark, (JANUARY, 1), (FEBRUARY, 1)), highest_per_day)
    january_files = table.read_periods(["2024-01-01"]).inputFiles()

    affected = table.merge(
        days(spark, (FEBRUARY, 5), (MARCH, 2), (MARCH, 0)), highest_per_day
    )

    assert sorted(affected) == ["2024-02-01", "2024-03-01"]
    assert collect_rows(table.read()) == [(JANUARY, 1), (FEBRUARY, 5), (MARCH, 2)]
    assert table.read_periods(["2024-01-01"]).inputFiles() == january_files


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    table = TimePartitionedTable(spark, tmp_path, "day")
    table.replace(days(spark, (JANUARY, 1)))
    with pytest.raises((Py4JJavaError, SparkRuntimeException), match="broken"):
        table.merge(
            days(spark, (JANUARY, 2), (MARCH, 2)),
            lambda rows: with_injected_failure(rows, "value"),
        )
    assert collect_rows(TimePartitionedTable(spark, tmp_path, "day").read()) == [
        (JANUARY, 1)
    ]


def test_replace_periods_can_empty_partitions_but_rejects_rows_outside_them(
    spark, tmp_path
):
    table = TimePartitionedTable(spark, tmp_path, "day")
    table.replace(days(spark, (JANUARY, 1), (MARCH, 1)))
    table.replace_periods(days(spark), [str(MARCH)], reached="the end")
    with pytest.raises(ValueError, match="outside the periods"):
        table.replace_periods(days(spark, (JANUARY, 9)), [str(MARCH)])
    assert collect_rows(table.read()) == [(JANUARY, 1)]
    assert table.note("reached") == "the end"


def test_partition_granularity_cannot_change(spark, tmp_path):
    TimePartitionedTable(spark, tmp_path, "day", "week").replace(
        days(spark, (JANUARY, 1))
    )
    with pytest.raises(ValueError, match="divided by week"):
        TimePartitionedTable(spark, tmp_path, "day", "month")


def test_partially_saved_model_is_not_loaded(spark, tmp_path, linear_model_path):
    pipeline = ModelStore(spark, linear_model_path).load().pipeline
    store = ModelStore(spark, tmp_path)

    def fail_during_save(path):
        pipeline.stages[0].save(f"{path}/stages/0")
        raise OSError("disk full")

    store.publish("older", pipeline)
    store.publish("newer", pipeline, depth=3)
    with pytest.raises(OSError, match="disk full"):
        store.publish("broken", SimpleNamespace(save=fail_during_save))

    saved = ModelStore(spark, tmp_path).load()
    assert (saved.name, saved.version, saved.settings) == ("newer", 2, {"depth": 3})


def test_materialise_writes_to_configured_checkpoint_dir(spark):
    path, *_ = workspace.materialise(spark.range(3)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.fixture(params=["database", "folder"])
def open_table(request, spark, tmp_path, database):
    if request.param == "database":
        return lambda: JdbcTable(spark, database, "batches", BATCH_SCHEMA, ["batch_id"])
    return lambda: KeyedParquetTable(
        spark, tmp_path / "batches", BATCH_SCHEMA, ["batch_id"]
    )


def test_insert_missing_skips_existing_keys_and_keeps_duplicate_rows(spark, open_table):
    assert collect_rows(open_table().read("batch_id")) == []
    open_table().insert_missing(batches(spark, (1, "a"), (1, "a")))
    open_table().insert_missing(batches(spark, (1, "again"), (2, "b")))
    stored_df = open_table().read("batch_id")
    assert collect_rows(stored_df) == [(1, "a", None), (1, "a", None), (2, "b", None)]


def test_replace_matching_overwrites_all_rows_for_matching_keys_only(spark, open_table):
    table = open_table()
    table.replace_matching(batches(spark, (1, "a"), (1, "b"), (2, "c")))
    table.replace_matching(batches(spark, (1, "d"), (3, "e")))
    assert collect_column(table.read("batch_id"), "name") == ["c", "d", "e"]


def test_parquet_replace_matching_does_not_rewrite_unaffected_appends(spark, tmp_path):
    table = KeyedParquetTable(spark, tmp_path, BATCH_SCHEMA, ["batch_id"])
    table.insert_missing(batches(spark, (1, "a")))
    unaffected_files = set(table.read("batch_id").inputFiles())
    table.insert_missing(batches(spark, (2, "b"), (3, "c")))
    table.replace_matching(batches(spark, (2, "d")))

    assert collect_column(table.read("batch_id"), "name") == ["a", "c", "d"]
    assert unaffected_files < set(table.read("batch_id").inputFiles())


def test_edge_case_values_round_trip(spark, open_table):
    rows = [
        (-(2**63), "", datetime(1, 1, 1)),
        (0, 'it\'s "forêt" ', datetime(1582, 10, 10)),
        (1, "x" * 3000, datetime(2024, 3, 10, 2, 30, 0, 1)),
        (2**63 - 1, " ", datetime(9999, 12, 31, 23, 59, 59)),
    ]
    table = open_table()
    table.insert_missing(create_small_dataframe(spark, rows, to_ddl(BATCH_SCHEMA)))
    assert collect_rows(table.read("batch_id")) == rows


def test_failed_write_leaves_table_unchanged(spark, open_table):
    table = open_table()
    table.replace_matching(batches(spark, (1, "a")))
    with pytest.raises((Py4JJavaError, SparkRuntimeException), match="broken"):
        table.replace_matching(with_injected_failure(batches(spark, (1, "b")), "name"))
    assert collect_column(table.read("batch_id"), "name") == ["a"]


@pytest.mark.parametrize(
    "write", [JdbcTable.insert_missing, JdbcTable.replace_matching]
)
def test_repeated_task_commits_do_not_duplicate_rows(spark, database, write):
    class DoubleCommitTable(JdbcTable):
        def _write(self, rows, table, mode):
            for _ in range(2 if mode == "append" else 1):
                super()._write(rows, table, mode)

    table = DoubleCommitTable(spark, database, "batches", BATCH_SCHEMA, ["batch_id"])
    for _ in range(2):
        write(table, batches(spark, *[(1, "same")] * 5, (1, "other")))
    user_tables_df = spark.read.jdbc(database.url, "sys.systables").filter(
        "tabletype = 'T'"
    )

    assert collect_column(table.read("batch_id"), "name") == ["other", *["same"] * 5]
    assert collect_column(user_tables_df, "tablename") == ["BATCHES"]


RUN_SCHEMA = {"run_id": "bigint", "batch_id": "bigint", "name": "string"}


def test_insert_run_uses_bounded_transactions_and_marks_completion_last(
    spark, database, monkeypatch
):
    monkeypatch.setattr(relational, "ROWS_PER_RUN_BATCH", 2)
    monkeypatch.setattr(relational, "ROWS_PER_TRANSACTION", 100)
    move_calls = []

    class FailOnceTable(JdbcTable):
        def _move_share(self, *args):
            move_calls.append(args)
            if len(move_calls) == 2:
                raise ConnectionError
            super()._move_share(*args)

    table = FailOnceTable(spark, database, "kept", RUN_SCHEMA, ["run_id", "batch_id"])
    duplicates_df = spark.range(500).select(lit("same").alias("name"))
    with pytest.raises(ConnectionError):
        table.insert_run(duplicates_df, 7)
    assert 0 < table.read("batch_id", 7).count() < 150
    assert collect_rows(database.read(spark, "kept_runs")) == []

    for retry_df in (duplicates_df.repartition(2), duplicates_df.limit(1)):
        table.insert_run(retry_df, 7)
    assert table.read("batch_id", 7).count() == 500
    assert collect_rows(database.read(spark, "kept_runs")) == [(7,)]


def test_micro_batch_writes_do_not_create_tables(spark, database, monkeypatch):
    table = JdbcTable(
        spark, database, "batches", BATCH_SCHEMA, ["batch_id"], stream_id=1
    )
    catalog_before = collect_rows(
        database.read(spark, "(SELECT conglomerateid FROM sys.sysconglomerates) c")
    )
    monkeypatch.delattr(JdbcTable, "_create")
    for batch in [(1, "a"), (2, "b"), (2, "b")]:
        table.insert_missing(batches(spark, batch))

    assert collect_column(table.read("batch_id"), "name") == ["a", "b"]
    assert catalog_before == collect_rows(
        database.read(spark, "(SELECT conglomerateid FROM sys.sysconglomerates) c")
    )


def test_inserting_new_batch_id_does_not_read_existing_parquet_files(spark, tmp_path):
    table = KeyedParquetTable(spark, tmp_path, BATCH_SCHEMA, ["batch_id"])
    table.insert_missing(batches(spark, (1, "a")))
    original_contents = {
        file: file.read_bytes() for file in tmp_path.rglob("*.parquet")
    }
    for file in original_contents:
        file.write_bytes(b"made unreadable for the test")
    table.insert_missing(batches(spark, (2, "b")))

    for file, content in original_contents.items():
        file.write_bytes(content)
    assert collect_column(table.read("batch_id"), "name") == ["a", "b"]


def test_credentials_are_read_from_environment_and_omitted_from_repr(monkeypatch):
    # Dummy connection details; no connection is opened.
    monkeypatch.delenv("SPOKECAST_JDBC_URL", raising=False)
    assert Database.from_environment() is None
    monkeypatch.setenv("SPOKECAST_JDBC_URL", "jdbc:postgresql://db.example/hire")
    monkeypatch.setenv("SPOKECAST_JDBC_PASSWORD", "not-a-real-password")

    database = Database.from_environment(options={"user": "scorer"})

    assert database.options == {"user": "scorer", "password": "not-a-real-password"}
    assert "password" not in repr(database) and "example" not in repr(database)


def test_compaction_merges_untagged_appends_and_skips_tagged_ones(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("spokecast.storage.tables.APPENDS_PER_FOLD", 3)
    table = VersionedTable(spark, str(tmp_path / "log"))
    table.append(spark.range(-1, 0, numPartitions=1), "named")
    for row_id in range(10):
        table.append(spark.range(row_id, row_id + 1, numPartitions=1))
    assert sorted(row.id for row in table.read().collect()) == list(range(-1, 10))
    assert len(table.tags()) == 3
    assert table.read_tagged(["named"]).collect() == [(-1,)]
