"""JDBC database access: bulk reads and writes on executors, and individual SQL statements."""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

URL_ENV_VAR = "SPOKECAST_JDBC_URL"
OPTION_ENV_VARS = {"user": "SPOKECAST_JDBC_USER", "password": "SPOKECAST_JDBC_PASSWORD"}
MAX_CONNECTIONS = 8
JDBC_BATCH_SIZE = 10_000

# By default Spark maps strings to a LOB type, which many databases cannot compare.
TEXT_TYPE = "VARCHAR(4000)"


@dataclass(frozen=True)
class Database:
    """JDBC connection settings, including the maximum number of concurrent connections.

    `options` holds Spark JDBC options and connection properties, including credentials.
    Both `options` and the URL are excluded from the repr.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = MAX_CONNECTIONS

    @classmethod
    def from_environment(
        cls,
        url: str | None = None,
        options: Mapping[str, str] | None = None,
        connections: int = MAX_CONNECTIONS,
    ) -> Database | None:
        """Build from `url`, falling back to the environment. Return None if no URL is set."""
        url = url or os.environ.get(URL_ENV_VAR)
        credentials = {
            option: os.environ[env_var]
            for option, env_var in OPTION_ENV_VARS.items()
            if env_var in os.environ
        }
        return (
            cls(url, {**credentials, **(options or {})}, connections) if url else None
        )

    @classmethod
    def embedded(cls, spark: SparkSession, folder: str) -> Database:
        """Return a local embedded Derby database. It opens no port and is private to this JVM."""
        properties = spark._jvm.java.lang.System.getProperties()
        properties.putIfAbsent(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        properties.putIfAbsent("derby.storage.pageCacheSize", "4000")
        return cls(f"jdbc:derby:{folder};create=true", connections=4)

    def read(
        self, spark: SparkSession, table: str, *partitioning: str | int
    ) -> DataFrame:
        """Read a table, in parallel if given a numeric partition column and two integer bounds."""
        options = {
            "fetchsize": JDBC_BATCH_SIZE,
            **self.options,
            "preferTimestampNTZ": True,
        }
        partition_args = (*partitioning, self.connections) if partitioning else ()
        return spark.read.options(**options).jdbc(self.url, table, *partition_args)

    def write(self, df: DataFrame, table: str, mode: str) -> None:
        """Write `df` with Spark's JDBC writer, which uses one transaction per partition."""
        options = {"batchsize": JDBC_BATCH_SIZE, **self.options}
        if text_types := [
            f"{name} {TEXT_TYPE}" for name, dtype in df.dtypes if dtype == "string"
        ]:
            options["createTableColumnTypes"] = ", ".join(text_types)
        df.write.save(format="jdbc", mode=mode, url=self.url, dbtable=table, **options)

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator[JavaObject]:
        """Yield a JDBC statement, committing on success and rolling back on error."""
        java = spark._jvm.java
        properties = java.util.Properties()
        for option, value in self.options.items():
            properties.setProperty(option, str(value))
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as stmt:
                    yield stmt
                connection.commit()
            except BaseException:
                connection.rollback()
                raise
