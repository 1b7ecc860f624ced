"""Spark session setup for the CLI, and isolated sessions for config overrides."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "spokecast",
    log_level: str = "ERROR",
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Master and resources come from `spark-submit` or from `conf`."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_CONF, **(conf or {})}
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel(log_level)
    return spark


def with_session_conf(df: DataFrame, overrides: Mapping[str, str]) -> DataFrame:
    """Return `df` in a copy of its session with `overrides`, leaving the original unchanged."""
    spark = df.sparkSession
    new_session = spark.newSession()
    inherited = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if inherited.get(key) != value and (
            key not in inherited or spark.conf.isModifiable(key)
        ):
            new_session.conf.set(key, value)

    view_name = f"spokecast_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return new_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
