"""Relational output tables with writes that are idempotent across task and batch retries."""

import json
import logging
import secrets
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from math import ceil
from typing import NamedTuple, Protocol

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
)
from pyspark.sql.types import StructType

from spokecast.operators.frames import all_of, cached, create_small_dataframe
from spokecast.operators.skew import salted_join
from spokecast.schema import to_ddl
from spokecast.storage.database import Database
from spokecast.storage.tables import VersionedTable
from spokecast.storage.workspace import materialise

log = logging.getLogger(__name__)

ROWS_PER_TRANSACTION = 250_000
ROWS_PER_RUN_BATCH = 10_000

# Staged rows are hashed by key into this many buckets. Each transaction merges a bucket range.
NUM_BUCKETS = 1 << 30
STAGING_COLUMNS = {"write_id": "bigint", "row_no": "bigint", "bucket": "int"}

# The min and max value of each key column. Omitted columns are unbounded.
KeyRanges = Mapping[str, Sequence[int]]


class RelationalTable(Protocol):
    """A table written in key groups: sets of rows with the same values for its integer `keys`."""

    def insert_missing(self, rows: DataFrame) -> None:
        """Insert rows whose key is not in the table yet. Existing rows are unchanged."""

    def replace_matching(self, rows: DataFrame) -> None:
        """Upsert key groups, replacing all existing rows with a matching key."""

    def insert_run(self, rows: DataFrame, run_id: int) -> None:
        """Insert a run's rows in numbered batches, unless the run is already complete."""

    def read(self, split_by: str, run_id: int | None = None) -> DataFrame:
        """Read the table or a single run. JDBC reads are range-partitioned on `split_by`."""


def _align_to_schema(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select and cast `columns`, filling any that are missing from `rows` with nulls."""
    exprs = {name: col(name) if name in rows.columns else lit(None) for name in columns}
    return rows.select(
        *(exprs[name].cast(dtype).alias(name) for name, dtype in columns.items())
    )


def _with_run_and_batch_ids(rows: DataFrame, run_id: int) -> DataFrame:
    # Batch by position rather than content, so batch size stays bounded even with duplicate rows.
    batch_id = expr(f"monotonically_increasing_id() div {ROWS_PER_RUN_BATCH}")
    return rows.withColumns({"run_id": lit(run_id), "batch_id": batch_id})


def _query_int_aggregates(stmt: JavaObject, source: str, *aggregates: str) -> list[int]:
    """Query integer aggregates over `source`, returning 0 in place of null."""
    result = stmt.executeQuery(f"SELECT {', '.join(aggregates)} FROM {source}")
    result.next()
    return [result.getLong(index) for index, _ in enumerate(aggregates, start=1)]


class _StagedWrite(NamedTuple):
    """Identifies one write's staged rows, as zombie tasks from earlier writes may add others."""

    table: str
    write_id: int


class JdbcTable:
    """A JDBC-backed `RelationalTable`, created with an index on `keys` if it does not exist.

    Spark's JDBC writer commits per task, so a failed job leaves partial output and a retried task
    writes duplicates. Executors therefore write numbered rows to a staging table. The database then
    deduplicates and merges them in whole key groups, about `ROWS_PER_TRANSACTION` rows at a time.

    A stream, identified by `stream_id`, reuses one staging table so that its micro-batches create
    no tables. Completed runs are recorded in `<name>_runs`.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        name: str,
        columns: Mapping[str, str],
        keys: Sequence[str],
        stream_id: int | None = None,
    ):
        self._spark, self._database = spark, database
        self._name = name
        self._columns = columns
        self._keys = keys
        with database.transaction(spark) as stmt:
            self._quote = (
                stmt.getConnection().getMetaData().getIdentifierQuoteString().strip()
            )
        self._create(name, columns)
        self._ensure_index(name, keys)
        self._stream_staging = None if stream_id is None else f"{name}_{stream_id:x}"
        if self._stream_staging:
            self._create(self._stream_staging, {**columns, **STAGING_COLUMNS})

    def insert_missing(self, rows: DataFrame) -> None:
        with self._staged(self._dealt_out(rows)) as staged:
            self._move(staged)

    def replace_matching(self, rows: DataFrame) -> None:
        with self._staged(self._dealt_out(rows)) as staged:
            self._ensure_index(staged.table, self._keys)
            self._move(staged, replacing=True)

    def insert_run(self, rows: DataFrame, run_id: int) -> None:
        runs_table = f"{self._name}_runs"
        run_filter = self._of_run(run_id)
        self._create(runs_table, {"run_id": "bigint"})
        if self._ask(f"{runs_table} WHERE {run_filter}", "COUNT(*)") != [0]:
            return
        # Materialising keeps row order stable across retries without a shuffle or sort.
        batched_df = materialise(
            _align_to_schema(_with_run_and_batch_ids(rows, run_id), self._columns)
        )
        with self._staged(batched_df.coalesce(self._database.connections)) as staged:
            self._take_back(run_id)
            self._move(staged)
        self._execute(f"INSERT INTO {runs_table} VALUES ({run_id:d})")

    def read(self, split_by: str, run_id: int | None = None) -> DataFrame:
        column = self._listed([split_by])
        source = (
            self._name
            if run_id is None
            else f"{self._name} WHERE {self._of_run(run_id)}"
        )
        bounds = self._ask(source, f"MIN({column})", f"MAX({column})")
        df = self._database.read(self._spark, self._name, split_by, *bounds)
        return df if run_id is None else df.filter(col("run_id") == run_id)

    def _dealt_out(self, rows: DataFrame) -> DataFrame:
        # Repartitioning preserves upstream parallelism regardless of the connection limit.
        # Sorting ensures that a retried task assigns the same row numbers.
        repartitioned_df = _align_to_schema(rows, self._columns).repartition(
            self._database.connections
        )
        return repartitioned_df.sortWithinPartitions(*self._columns)

    @contextmanager
    def _staged(self, rows: DataFrame) -> Iterator[_StagedWrite]:
        write_id = secrets.randbits(63)
        bucket = pmod(F.hash(*self._keys), lit(NUM_BUCKETS))
        staging_exprs = lit(write_id), monotonically_increasing_id(), bucket
        numbered_df = rows.withColumns(
            dict(zip(STAGING_COLUMNS, staging_exprs, strict=True))
        )
        if staging := self._stream_staging:
            self._execute(f"DELETE FROM {staging}")
        else:
            staging = f"{self._name}_{write_id:x}"
            self._create(staging, {**self._columns, **STAGING_COLUMNS})
        try:
            self._write(numbered_df, staging, "append")
            yield _StagedWrite(staging, write_id)
        finally:
            if not self._stream_staging:
                self._execute(f"DROP TABLE {staging}")

    def _move(self, staged: _StagedWrite, replacing: bool = False) -> None:
        staging = staged.table
        write_filter = f"{self._listed(['write_id'])} = {staged.write_id}"
        (n_rows,) = self._ask(staging, "COUNT(*)")
        n_transactions = ceil(n_rows / ROWS_PER_TRANSACTION)
        if n_transactions > 1 and not self._stream_staging:
            self._ensure_index(staging, ["bucket"])
        for chunk in range(n_transactions):
            start, stop = (
                NUM_BUCKETS * i // n_transactions for i in (chunk, chunk + 1)
            )
            predicate = f"{write_filter} AND {self._listed(['bucket'])} BETWEEN {start} AND {stop - 1}"
            self._move_share(staging, predicate, replacing)

    def _move_share(self, staging: str, predicate: str, replacing: bool) -> None:
        """Insert each staged row matching `predicate` once, in a single transaction."""
        table = self._name
        columns = self._listed(self._columns)
        row_no = self._listed(["row_no"])

        def insert_from(source: str, stmt: JavaObject) -> None:
            query = f"SELECT {columns} FROM {source} fresh WHERE {predicate}"
            if replacing:
                incoming = f"{staging} fresh WHERE {predicate} AND {self._same_key('fresh', table)}"
                stmt.execute(
                    f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {incoming})"
                )
            else:
                existing = f"{table} kept WHERE {self._same_key('kept', 'fresh')}"
                query += f" AND NOT EXISTS (SELECT 1 FROM {existing})"
            stmt.execute(f"INSERT INTO {table} ({columns}) {query}")

        with self._database.transaction(self._spark) as stmt:
            insert_from(staging, stmt)
            # DISTINCT doubles the cost and is only needed after a retry. Checking for duplicates
            # afterwards also catches a zombie task that commits just as the insert starts.
            staged = f"{staging} WHERE {predicate}"
            n_rows, n_distinct = _query_int_aggregates(
                stmt, staged, "COUNT(*)", f"COUNT(DISTINCT {row_no})"
            )
            if n_rows > n_distinct:
                stmt.getConnection().rollback()
                insert_from(f"(SELECT DISTINCT * FROM {staged})", stmt)

    def _take_back(self, run_id: int) -> None:
        """Delete the partial output of an incomplete run, one batch per transaction."""
        batch_id = self._listed(["batch_id"])
        run_source = f"{self._name} WHERE {self._of_run(run_id)}"
        while (
            max_batch_id := self._ask(run_source, f"COALESCE(MAX({batch_id}), -1)")[0]
        ) >= 0:
            self._execute(f"DELETE FROM {run_source} AND {batch_id} = {max_batch_id}")

    def _create(self, table: str, columns: Mapping[str, str]) -> None:
        self._write(
            create_small_dataframe(self._spark, [], to_ddl(columns)), table, "ignore"
        )

    def _ensure_index(self, table: str, columns: Sequence[str]) -> None:
        index = f"{table.rpartition('.')[2]}_{columns[-1]}"
        try:
            self._execute(f"CREATE INDEX {index} ON {table} ({self._listed(columns)})")
        except Py4JJavaError as error:
            # SQL has no portable IF NOT EXISTS. A missing index does not affect correctness.
            log.info("no new index on %s: %s", table, error.java_exception.getMessage())

    def _listed(self, columns: Sequence[str]) -> str:
        return ", ".join(f"{self._quote}{name}{self._quote}" for name in columns)

    def _of_run(self, run_id: int) -> str:
        return f"{self._listed(['run_id'])} = {run_id:d}"

    def _same_key(self, left: str, right: str) -> str:
        keys = [self._listed([key]) for key in self._keys]
        return " AND ".join(f"{left}.{key} = {right}.{key}" for key in keys)

    def _write(self, rows: DataFrame, table: str, mode: str) -> None:
        self._database.write(rows, table, mode)

    def _ask(self, source: str, *aggregates: str) -> list[int]:
        with self._database.transaction(self._spark) as stmt:
            return _query_int_aggregates(stmt, source, *aggregates)

    def _execute(self, statement: str) -> None:
        with self._database.transaction(self._spark) as stmt:
            stmt.execute(statement)


def _parse_key_ranges(tag: str) -> KeyRanges:
    return json.loads(tag.partition(" ")[2] or "{}")


def _merge_key_ranges(tags: Sequence[str]) -> KeyRanges:
    """Return the smallest key ranges that cover the ranges of all `tags`."""
    ranges = [_parse_key_ranges(tag) for tag in tags]
    return {
        key: [
            min(bounds[key][0] for bounds in ranges),
            max(bounds[key][1] for bounds in ranges),
        ]
        for key in ranges[0]
        if all(key in bounds for bounds in ranges)
    }


class KeyedParquetTable:
    """A Parquet-backed `RelationalTable` in a shared folder, for clusters without a database.

    Each append is tagged with its key ranges for data skipping. IDs are mostly increasing, so new
    keys are checked against few earlier appends, if any. Compaction merges appends along with their
    ranges, which keeps the list of tags that each batch scans short.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        keys: Sequence[str],
    ):
        self._table = VersionedTable(spark, path)
        self._columns, self._keys = columns, keys
        self._table.create_if_absent(StructType.fromDDL(to_ddl(columns)))

    def insert_missing(self, rows: DataFrame) -> None:
        rows = _align_to_schema(rows, self._columns)
        range_exprs = [array(F.min(key), F.max(key)).alias(key) for key in self._keys]
        key_ranges = rows.agg(*range_exprs).first().asDict()
        if [None, None] in key_ranges.values():
            return
        if not (tags := self._tags_near(key_ranges)):
            self._append(rows, key_ranges)
            return

        in_range = all_of(col(key).between(*key_ranges[key]) for key in self._keys)
        candidate_keys = self._groups(self._table.read_tagged(tags).filter(in_range))
        incoming_keys = self._groups(rows)
        with cached(
            candidate_keys.join(incoming_keys, list(self._keys), "left_semi")
        ) as matched_keys:
            # Usually the keys are either all new or all replayed, so no data rows need shuffling.
            if not (n_matched := matched_keys.count()):
                self._append(rows, key_ranges)
            elif n_matched < incoming_keys.count():
                self._append(self._without(rows, matched_keys), key_ranges)

    def replace_matching(self, rows: DataFrame) -> None:
        rows = _align_to_schema(rows, self._columns)
        with cached(self._groups(rows)) as incoming_keys:
            self._table.rewrite_appends(
                incoming_keys,
                lambda df: self._without(df, incoming_keys).unionByName(rows),
            )

    def insert_run(self, rows: DataFrame, run_id: int) -> None:
        tag = f"run {json.dumps({'run_id': [run_id, run_id]})}"
        if tag not in self._table.tags():
            self._table.append(
                _align_to_schema(_with_run_and_batch_ids(rows, run_id), self._columns),
                tag,
            )

    def read(self, split_by: str, run_id: int | None = None) -> DataFrame:
        if run_id is None:
            return self._table.read()
        candidate_df = self._table.read_tagged(
            self._tags_near({"run_id": [run_id, run_id]})
        )
        return candidate_df.filter(col("run_id") == run_id)

    def _append(self, rows: DataFrame, key_ranges: KeyRanges) -> None:
        self._table.append(
            rows, f"groups/0/{uuid.uuid4().hex[:12]} {json.dumps(key_ranges)}"
        )
        self._table.fold(
            "groups", label=lambda tags: f" {json.dumps(_merge_key_ranges(tags))}"
        )

    def _tags_near(self, key_ranges: KeyRanges) -> list[str]:
        """Return the tags of appends that may contain keys within `key_ranges`."""

        def overlaps(tag: str) -> bool:
            tag_ranges = _parse_key_ranges(tag)
            common_keys = tag_ranges.keys() & key_ranges.keys()
            return all(
                tag_ranges[k][0] <= key_ranges[k][1]
                and key_ranges[k][0] <= tag_ranges[k][1]
                for k in common_keys
            )

        return list(filter(overlaps, self._table.tags()))

    def _groups(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self._keys).distinct()

    def _without(self, rows: DataFrame, keys_df: DataFrame) -> DataFrame:
        unmatched_df = salted_join(
            rows, keys_df, self._keys, spread_by=rows.columns, how="left_anti"
        )
        return unmatched_df.select(*rows.columns)
