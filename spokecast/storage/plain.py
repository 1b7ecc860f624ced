"""Append-only writes to externally managed tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spokecast.schema import SchemaError
from spokecast.storage.database import Database


class ExternalTable:
    """An existing database table or, if no database is given, an existing Parquet folder at `path`.

    Nothing is created, updated or deleted, and the table needs no key. As a result, writes are not
    idempotent: retrying a task or batch that has already committed produces duplicate rows.
    """

    def __init__(
        self, spark: SparkSession, database: Database | None, name: str, path: str
    ):
        self._spark = spark
        self._database = database
        self._name = name
        self._path = path
        self.columns: Sequence[str] = self.read().columns

    def append(self, df: DataFrame) -> None:
        """Append `df`, selecting only the columns of the target table."""
        if missing := [name for name in self.columns if name.lower() not in df.columns]:
            raise SchemaError(
                f"there are no values for {', '.join(missing)} of {self._name}"
            )
        df = df.select(*self.columns)
        if self._database:
            self._database.write(
                df.repartition(self._database.connections), self._name, "append"
            )
        else:
            df.write.parquet(self._path, mode="append")

    def read(self, *partitioning: str | int) -> DataFrame:
        """Read the full table. `partitioning` is passed to `Database.read`."""
        if self._database:
            return self._database.read(self._spark, self._name, *partitioning)
        return self._spark.read.parquet(self._path)
