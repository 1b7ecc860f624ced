"""Settings shared by training, batch scoring and streaming jobs to keep them consistent."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from spokecast.operators.splits import SEED, TRAIN_FRACTION
from spokecast.schema import CONDITIONS, PREDICTIONS_SCHEMA, RECORD_SCHEMA
from spokecast.storage.database import Database
from spokecast.storage.models import ModelStore
from spokecast.storage.plain import ExternalTable
from spokecast.storage.relational import JdbcTable, KeyedParquetTable, RelationalTable
from spokecast.storage.tables import TimePartitionedTable, VersionedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Settings:
    """Job configuration: output locations, train/test split and random seed.

    Outputs are stored under `home` unless given an explicit location. Without a `database`,
    relational tables are also stored under `home`, as Parquet. `period` is the time granularity at
    which large, mutable tables are partitioned and rewritten.

    With `insert_only`, forecasts are only appended to a user-managed predictions table. With
    `store_conditions`, the library-managed table also stores each forecast's condition columns.
    """

    spark: SparkSession
    home: str
    model_path: str | None = None
    report_path: str | None = None
    quarantine_path: str | None = None
    database: Database | None = None
    predictions_name: str = "predictions"
    insert_only: bool = False
    store_conditions: bool = False
    period: str = "day"
    seed: int = SEED
    train_share: float = TRAIN_FRACTION

    def path(self, name: str) -> str:
        return f"{self.home}/{name}"

    def checkpoint(self, consumer: str) -> str:
        """Return the checkpoint location for the stream named `consumer`."""
        return self.path(f"checkpoints/{consumer}")

    def models(self) -> ModelStore:
        return ModelStore(self.spark, self.model_path or self.path("model"))

    def report(self, name: str) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.report_path or self.path('reports')}/{name}"
        )

    def quarantine(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, self._quarantine_path(name))

    def period_quarantine(self, name: str, time_column: str) -> TimePartitionedTable:
        return TimePartitionedTable(
            self.spark, self._quarantine_path(name), time_column, self.period
        )

    def keyed_quarantine(
        self, name: str, schema: Mapping[str, str], keys: Sequence[str]
    ) -> KeyedParquetTable:
        return KeyedParquetTable(self.spark, self._quarantine_path(name), schema, keys)

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, self.path(name))

    def period_table(self, name: str, time_column: str) -> TimePartitionedTable:
        return TimePartitionedTable(
            self.spark, self.path(name), time_column, self.period
        )

    def relational_table(
        self,
        name: str,
        schema: Mapping[str, str],
        keys: Sequence[str],
        stream_id: int | None = None,
    ) -> RelationalTable:
        if self.database:
            log.info("the table %s is in the database", name)
            return JdbcTable(self.spark, self.database, name, schema, keys, stream_id)
        log.warning(
            "no database is set, so the table %s is Parquet in %s",
            name,
            self.path(name),
        )
        return KeyedParquetTable(self.spark, self.path(name), schema, keys)

    def predictions(
        self, idempotency_key: str = "batch_id", stream_id: int | None = None
    ) -> RelationalTable:
        """Return the predictions table, which writes each `idempotency_key` value once per run."""
        conditions = {
            name: RECORD_SCHEMA[name] for name in CONDITIONS if self.store_conditions
        }
        schema = PREDICTIONS_SCHEMA | conditions
        keys = ["run_id", idempotency_key]
        return self.relational_table(self.predictions_name, schema, keys, stream_id)

    def existing_predictions(self) -> ExternalTable:
        """Return the predictions table for `insert_only` mode, failing fast if it is missing."""
        name = self.predictions_name
        return ExternalTable(self.spark, self.database, name, self.path(name))

    def _quarantine_path(self, name: str) -> str:
        return f"{self.quarantine_path or self.path('quarantine')}/{name}"
