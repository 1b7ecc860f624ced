"""Parquet tables that remain readable during overwrites, appends and merges."""

from collections.abc import Callable, Collection, Iterable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, element_at, lit, split, trunc
from pyspark.sql.types import StructType

from spokecast.operators.latest import keep_latest
from spokecast.schema import quoted, require_columns, get_column_types
from spokecast.storage.commits import CommitLog, State

# Takes the union of existing and new rows and returns the rows to keep.
MergeRule = Callable[[DataFrame], DataFrame]

PERIODS = ("day", "week", "month", "quarter", "year")

# Tiered compaction: this many appends at one level are rewritten as one at the next. Readers list
# few folders regardless of table size, and each row is rewritten only a few times.
APPENDS_PER_FOLD = 50

_REVISION_COLUMN = "revision_no"


def _deduplicate_by_key(rows: DataFrame, state: State) -> DataFrame:
    return keep_latest(
        rows, state.notes["keys"], [*state.notes["order"], _REVISION_COLUMN]
    )


class _StoredTable:
    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._log = CommitLog(spark, path)

    def exists(self) -> bool:
        return self._log.current().version > 0

    def create_if_absent(self, schema: StructType) -> None:
        """Create an empty table if none exists, so that it is readable before the first write."""
        state = self._log.current()
        if not state.version:
            self._log.commit(state, {}, schema=schema.jsonValue())

    def note(self, name: str) -> object:
        """Return the latest commit metadata value for `name`, or None if it is not set."""
        return self._log.current().notes.get(name)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        state = self._log.current()
        df = self._read(state, state.parts)
        return (
            _deduplicate_by_key(df, state).drop(_REVISION_COLUMN)
            if _REVISION_COLUMN in df.columns
            else df
        )

    def _state_for(self, rows: DataFrame) -> State:
        """Validate `rows` against the table schema and return the current state."""
        self.create_if_absent(rows.schema)
        state = self._log.current()
        types = get_column_types(StructType.fromJson(state.notes["schema"]))
        require_columns(
            rows,
            {name: dtype for name, dtype in types.items() if name != _REVISION_COLUMN},
        )
        return state

    def _read(self, state: State, parts: Iterable[str]) -> DataFrame:
        if not state.version:
            raise FileNotFoundError(
                f"no table has been written to {self._log.folder.path}"
            )
        schema = StructType.fromJson(state.notes["schema"])
        subfolders = [state.parts[name] for name in parts if name in state.parts]
        df = self._spark.read.schema(schema).parquet(
            *map(self._log.folder.path_of, subfolders)
        )
        return df.select(*map(quoted, schema.names))

    def _write(
        self, state: State, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        subfolder = self._log.new_subfolder(state)
        rows.write.partitionBy(*partition_by).parquet(
            self._log.folder.path_of(subfolder)
        )
        return subfolder

    def fold(
        self,
        prefix: str,
        merge_rule: MergeRule = lambda rows: rows,
        label: Callable[[list[str]], str] = lambda names: "",
    ) -> None:
        """Compact appends named `<prefix>/<level>/...` once a level reaches `APPENDS_PER_FOLD`.

        `label` takes the names of the replaced appends and returns a suffix for the new name.
        """
        for level in count():
            state = self._log.current()
            parts = [
                name for name in state.parts if name.startswith(f"{prefix}/{level}/")
            ]
            if len(parts) < APPENDS_PER_FOLD:
                return
            subfolder = self._write(state, merge_rule(self._read(state, parts)))
            name = f"{prefix}/{level + 1}/{subfolder}{label(parts)}"
            self._log.commit(state, {**dict.fromkeys(parts), name: subfolder})


class VersionedTable(_StoredTable):
    """A versioned table that supports full overwrites, appends and upserts."""

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table with `rows` and return the new snapshot."""
        self._replace(self._log.current(), rows, partition_by)
        return self.read()

    def append(self, rows: DataFrame, tag: str | None = None) -> None:
        """Append `rows`. Reusing a `tag` overwrites the earlier append with that tag.

        Untagged appends are never read individually, so they are compacted.
        """
        self.fold("append")
        state = self._state_for(rows)
        subfolder = self._write(state, rows)
        self._log.commit(state, {tag or f"append/0/{subfolder}": subfolder})

    def append_batch(self, rows: DataFrame, stream_id: int, batch_id: int) -> None:
        """Append a streaming micro-batch idempotently, skipping replayed batches.

        Batches arrive in order, so the table records only the last batch ID and can compact them.
        """
        state = self._state_for(rows)
        last_batch_key = f"last batch of {stream_id}"
        if batch_id > state.notes.get(last_batch_key, -1):
            subfolder = self._write(state, rows)
            self._log.commit(
                state, {f"batch/0/{subfolder}": subfolder}, **{last_batch_key: batch_id}
            )
        self.fold("batch")

    def tags(self) -> Collection[str]:
        return self._log.current().parts.keys()

    def read_tagged(self, tags: Iterable[str]) -> DataFrame:
        """Read the appends with the given `tags` without listing the files of other appends."""
        return self._read(self._log.current(), tags)

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = (),
        **metadata: object,
    ) -> None:
        """Upsert `rows` by `keys`, keeping the existing row if it is newer.

        Newer rows have higher values in the `order` columns. This is merge-on-read: rows are only
        appended and `read` picks the latest, so write cost depends on input size, not table size.
        """
        state = self._state_for(rows)
        versioned_df = rows.withColumn(
            _REVISION_COLUMN, lit(state.version).cast("bigint")
        )
        subfolder = self._write(state, versioned_df)
        merge_spec = {
            "schema": versioned_df.schema.jsonValue(),
            "keys": list(keys),
            "order": list(order),
        }
        self._log.commit(
            state, {f"upsert/0/{subfolder}": subfolder}, **merge_spec, **metadata
        )
        self.fold("upsert", lambda df: _deduplicate_by_key(df, self._log.current()))

    def rewrite_appends(
        self, keys: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the appends containing any of the distinct `keys` by applying `transform`."""
        state = self._log.current()
        subfolder_col = element_at(split("_metadata.file_path", "/"), -2).alias(
            "_subfolder"
        )
        key_locations = (
            self._read(state, state.parts)
            .select(subfolder_col, *keys.columns)
            .distinct()
        )
        matched_df = key_locations.join(keys, keys.columns, "left_semi")
        affected_folders = set(matched_df.agg(collect_set("_subfolder")).first()[0])
        parts = [
            name
            for name, subfolder in state.parts.items()
            if subfolder in affected_folders
        ]
        new_subfolder = self._write(state, transform(self._read(state, parts)))
        self._log.commit(state, {**dict.fromkeys(parts), new_subfolder: new_subfolder})

    def _replace(
        self, state: State, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        subfolder = self._write(state, rows, partition_by)
        changes = {**dict.fromkeys(state.parts), subfolder: subfolder}
        self._log.commit(state, changes, schema=rows.schema.jsonValue())


class TimePartitionedTable(_StoredTable):
    """A table partitioned by time period. Changes rewrite only the affected partitions.

    Each period is identified by its start date. `period` must stay fixed for the life of the table.
    Shorter periods rewrite less data for small changes but produce more files.
    """

    def __init__(
        self, spark: SparkSession, path: str, time_column: str, period: str = "day"
    ):
        if period not in PERIODS:
            raise ValueError(f"period must be one of {', '.join(PERIODS)}")
        super().__init__(spark, path)
        if self.note("period") not in (None, period):
            raise ValueError(
                f"{path} is divided by {self.note('period')}, not by {period}"
            )
        self._time_column = time_column
        self._period = period

    def read_periods(self, periods: Collection[str]) -> DataFrame:
        """Read the partitions for `periods` without listing the files of other partitions."""
        state = self._log.current()
        return self._read(state, _get_period_parts(state, periods))

    def periods_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct periods in `rows`."""
        return rows.agg(collect_set(self._period_of_row())).first()[0]

    def append(self, rows: DataFrame, merge_rule: MergeRule) -> None:
        """Append `rows` without reading their partitions. Readers must apply `merge_rule`."""
        state = self._state_for(rows)
        paths = self._write_periods(state, merge_rule(rows))
        self._commit(
            state, rows, {f"{period}/0/{path}": path for period, path in paths.items()}
        )
        for period in paths:
            self.fold(period, merge_rule)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`."""
        state = self._log.current()
        paths = self._write_periods(state, rows)
        self._commit(state, rows, {**dict.fromkeys(state.parts), **paths})

    def replace_periods(
        self, rows: DataFrame, periods: Collection[str], **metadata: object
    ) -> None:
        """Overwrite the partitions for `periods`, clearing any that have no data in `rows`."""
        self._replace_periods(self._log.current(), rows, periods, **metadata)

    def merge(self, rows: DataFrame, merge_rule: MergeRule) -> list[str]:
        """Merge `rows` into their partitions and return the affected periods.

        The time column must be non-null, and rows that conflict under `merge_rule` must be in the
        same period. `rows` is scanned twice; the first scan reads only the time column.
        """
        state = self._state_for(rows)
        periods = self.periods_of(rows)
        if periods:
            merged_df = merge_rule(
                self._read(state, _get_period_parts(state, periods)).unionByName(rows)
            )
            self._replace_periods(state, merged_df, periods)
        return periods

    def _period_of_row(self) -> Column:
        day = col(self._time_column).cast("date")
        return (day if self._period == "day" else trunc(day, self._period)).cast(
            "string"
        )

    def _replace_periods(
        self,
        state: State,
        rows: DataFrame,
        periods: Collection[str],
        **metadata: object,
    ) -> None:
        paths = self._write_periods(state, rows)
        if unexpected := sorted(paths.keys() - set(periods)):
            raise ValueError(
                f"rows lie outside the periods that they are to replace: {unexpected}"
            )
        self._commit(
            state,
            rows,
            {**dict.fromkeys(_get_period_parts(state, periods)), **paths},
            **metadata,
        )

    def _write_periods(self, state: State, rows: DataFrame) -> dict[str, str]:
        # Rebalance to write few files per partition while still splitting large ones across tasks.
        rebalanced_df = rows.withColumn("period", self._period_of_row()).hint(
            "rebalance", "period"
        )
        subfolder = self._write(state, rebalanced_df, ["period"])
        return {
            name.removeprefix("period="): f"{subfolder}/{name}"
            for name in self._log.folder.subfolders(subfolder)
        }

    def _commit(
        self, state: State, rows: DataFrame, changes: dict, **metadata: object
    ) -> None:
        schema = rows.schema.jsonValue()
        self._log.commit(state, changes, schema=schema, period=self._period, **metadata)


def _get_period_parts(state: State, periods: Collection[str]) -> list[str]:
    periods = set(periods)
    return [name for name in state.parts if name.partition("/")[0] in periods]
