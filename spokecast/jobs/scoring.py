"""Scoring jobs that apply the serving model to expected conditions. No training happens here."""

import logging
import secrets
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    localtimestamp,
    monotonically_increasing_id,
    when,
)

from spokecast.concurrency import run_concurrently
from spokecast.functions.datetimes import wall_clock
from spokecast.ml.regressors import with_forecast
from spokecast.operators.frames import cached
from spokecast.operators.latest import (
    latest_forecasts,
    get_latest_requests,
    filter_valid_forecasts,
)
from spokecast.operators.records import unusable_records, usable_records
from spokecast.schema import LABEL, SLOT_KEYS
from spokecast.settings import Settings
from spokecast.storage.models import SavedModel

log = logging.getLogger(__name__)

FORECAST_LOG_TABLE = "forecast_log"
SERVED_FORECASTS_TABLE = "served_forecasts"


def new_run_id() -> int:
    """Generate a random ID that identifies a run's rows in a shared output table."""
    return secrets.randbits(63)


def build_predictions(model: SavedModel, records: DataFrame) -> DataFrame:
    """Add the forecast and model name columns to already validated records."""
    return with_forecast(model.pipeline, records).withColumn(
        "model_name", lit(model.name)
    )


def predict(
    requests: DataFrame, settings: Settings, run_id: int | None = None
) -> DataFrame:
    """Append a forecast per valid request to the predictions table and return the stored rows.

    The run is written in bounded batches, then marked complete. Writes are idempotent for a given
    `run_id`, so a scheduler can safely retry. Invalid requests go to the run's quarantine. With
    `settings.insert_only`, the table does not track runs: a retry appends duplicates, and the
    forecasts are returned without being read back.
    """
    run_id = new_run_id() if run_id is None else run_id
    model = settings.models().load()
    requests = requests.drop(LABEL)
    forecasts = build_predictions(model, usable_records(requests))

    def write_predictions() -> DataFrame:
        if settings.insert_only:
            settings.existing_predictions().append(forecasts)
            return forecasts
        predictions_table = settings.predictions()
        predictions_table.insert_run(forecasts, run_id)
        return predictions_table.read("batch_id", run_id)

    quarantine = settings.quarantine(f"scoring/{run_id}")
    write_quarantine = partial(quarantine.replace, unusable_records(requests))
    stored_predictions, _ = run_concurrently(
        settings.spark, [write_predictions, write_quarantine]
    )
    log.info("stored run %d, scored by model version %d", run_id, model.version)
    return stored_predictions


def init_forecast_log(forecasts: DataFrame, settings: Settings) -> None:
    """Initialize the table that `score_new` appends to with a copy of an existing forecast log."""
    initial_log = forecasts.withColumn("request_id", lit(None).cast("bigint"))
    settings.table(FORECAST_LOG_TABLE).replace(initial_log)


def score_new(requests: DataFrame, settings: Settings) -> DataFrame:
    """Score requested slots with no valid forecast, append them to the log, and return the log.

    New rows form one batch, get IDs above the log's maximum, and keep their source `request_id`.
    """
    log_table = settings.table(FORECAST_LOG_TABLE)
    # The log holds years of history, so filter to the requested time range to reduce the shuffle.
    time_range = (
        usable_records(requests).agg(F.min("datetime"), F.max("datetime")).first()
    )
    log_in_range = log_table.read().filter(
        col("datetime").between(*map(wall_clock, time_range))
    )
    scored_slots = filter_valid_forecasts(log_in_range).select(*SLOT_KEYS).distinct()
    with cached(
        get_latest_requests(requests).join(scored_slots, list(SLOT_KEYS), "left_anti")
    ) as unscored:
        if n_unscored := unscored.count():
            log_table.append(
                _score_next_batch(settings.models().load(), unscored, log_table.read())
            )
    log.info("scored %d slots that had no forecast", n_unscored)
    return log_table.read()


def _score_next_batch(
    model: SavedModel, requests: DataFrame, forecast_log: DataFrame
) -> DataFrame:
    max_forecast_id, max_batch_id = forecast_log.agg(
        F.max("forecast_id"), F.max("batch_id")
    ).first()
    return with_forecast(model.pipeline, requests).select(
        (monotonically_increasing_id() + (max_forecast_id or 0) + 1).alias(
            "forecast_id"
        ),
        lit((max_batch_id or 0) + 1).cast("bigint").alias("batch_id"),
        lit(model.name).alias("model_name"),
        *SLOT_KEYS,
        LABEL,
        localtimestamp().alias("written_at"),
        "request_id",
    )


def init_serving_table(forecasts: DataFrame, settings: Settings) -> None:
    """Initialize the serving table for `rescore` with a log's latest valid forecast per slot."""
    count = col(LABEL)
    outcome = lit("kept").alias("outcome")
    latest = latest_forecasts(forecasts).select(
        *SLOT_KEYS, outcome, count.alias("old_count"), count
    )
    settings.period_table(SERVED_FORECASTS_TABLE, "datetime").replace(latest)


def rescore(requests: DataFrame, settings: Settings) -> DataFrame:
    """Rescore all requested slots, upsert them into the serving table, and return the full table.

    `outcome` records whether a slot was updated, inserted or kept when its period was last
    rescored, and `old_count` holds its previous value. Periods without requests are not rewritten.
    """
    serving_table = settings.period_table(SERVED_FORECASTS_TABLE, "datetime")
    scored = with_forecast(
        settings.models().load().pipeline, get_latest_requests(requests)
    )
    null_audit_cols = {
        "outcome": lit(None).cast("string"),
        "old_count": lit(None).cast("double"),
    }
    with cached(
        scored.select(*SLOT_KEYS, LABEL).withColumns(null_audit_cols)
    ) as updates:
        serving_table.merge(updates, _upsert_forecasts)
    return serving_table.read()


def _upsert_forecasts(rows: DataFrame) -> DataFrame:
    is_incoming = col("outcome").isNull()
    new, old = (
        F.max(when(condition, col(LABEL))) for condition in (is_incoming, ~is_incoming)
    )
    outcome = (
        when(new.isNull(), "kept").when(old.isNull(), "inserted").otherwise("updated")
    )
    return rows.groupBy(*SLOT_KEYS).agg(
        outcome.alias("outcome"),
        old.alias("old_count"),
        coalesce(new, old).alias(LABEL),
    )
