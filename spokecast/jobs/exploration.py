"""Exploratory analysis of training data: schema, statistics and distribution by calendar part."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from spokecast.concurrency import run_concurrently
from spokecast.operators.demand import by_calendar_part
from spokecast.operators.encoding import FittedOneHotEncoder, largest_code
from spokecast.operators.profiling import describe_columns, describe_schema
from spokecast.schema import CODED_COLUMNS, RECORD_SCHEMA
from spokecast.settings import Settings

PREVIEW_ROWS = 10


def explore(history: DataFrame, settings: Settings) -> dict[str, DataFrame]:
    """Write the exploration reports and return the stored results, keyed by report name.

    The two reports that scan the full history run concurrently. Nothing is cached.
    """

    def write_report(name: str, df: DataFrame) -> dict[str, DataFrame]:
        return {name: settings.report(name).replace(df)}

    def collect_column_stats() -> pa.Table:
        # One row per record column.
        return describe_columns(
            history.select(*RECORD_SCHEMA), largest_code=largest_code
        ).toArrow()

    column_stats, calendar_report, schema_report, preview_report = run_concurrently(
        settings.spark,
        [
            collect_column_stats,
            partial(write_report, "calendar", by_calendar_part(history)),
            partial(write_report, "schema", describe_schema(history)),
            partial(write_report, "preview", _preview_rows(history)),
        ],
    )
    max_codes = {
        row["column_name"]: row["largest_code"] for row in column_stats.to_pylist()
    }
    encoder = FittedOneHotEncoder({name: max_codes[name] for name in CODED_COLUMNS})
    stats_df = settings.spark.createDataFrame(column_stats.drop_columns("largest_code"))
    encoded_report, profile_report = run_concurrently(
        settings.spark,
        [
            partial(
                write_report,
                "encoded_preview",
                encoder.transform(preview_report["preview"]),
            ),
            partial(write_report, "profile", stats_df.coalesce(1)),
        ],
    )
    return (
        schema_report
        | preview_report
        | encoded_report
        | profile_report
        | calendar_report
    )


def _preview_rows(history: DataFrame) -> DataFrame:
    # Writing a plain limit would launch a task per input split. After coalesce(1), a single task
    # can stop after the first split.
    return history.coalesce(1).limit(PREVIEW_ROWS)
