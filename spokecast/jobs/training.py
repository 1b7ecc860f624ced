"""Jobs that train models and select the serving model."""

import logging
from dataclasses import replace
from functools import partial
from math import isclose

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, zeroifnull

from spokecast.concurrency import run_concurrently
from spokecast.ml import selection
from spokecast.ml.evaluation import (
    METRICS_SCHEMA,
    Holdout,
    Trial,
    best_trial,
    build_training_table,
)
from spokecast.ml.regressors import NoTrainingRows, fit_model, with_forecasts
from spokecast.operators.frames import create_small_dataframe, spread
from spokecast.operators.latest import REPORT_ORDER
from spokecast.operators.recent import with_recent_demand
from spokecast.operators.records import unusable_records, usable_records
from spokecast.operators.splits import SplitFunction, with_random_side, with_stable_side
from spokecast.schema import RECORD_SCHEMA
from spokecast.settings import Settings
from spokecast.storage.workspace import materialise

log = logging.getLogger(__name__)


def prepare_holdout(
    history: DataFrame, settings: Settings, split: SplitFunction
) -> Holdout:
    """Quarantine the unusable records in `history` and split the rest into training and test sets.

    The split is materialised with the rows, so retries and later passes cannot reassign them.
    """
    split_df = split(history, settings.train_share, settings.seed)
    write_tasks = [
        partial(materialise, usable_records(spread(split_df))),
        partial(settings.quarantine("training").replace, unusable_records(history)),
    ]
    records, _ = run_concurrently(settings.spark, write_tasks)
    return Holdout.by_side(records)


def evaluate(
    history: DataFrame, settings: Settings, name: str, split: SplitFunction
) -> Trial:
    """Fit one model on the training set and write its test metrics to the `training` report."""
    trial = prepare_holdout(history, settings, split).try_model(name, settings.seed)
    rows = [(name, *trial.metrics())]
    schema = f"model_name string, {METRICS_SCHEMA}"
    settings.report("training").replace(
        create_small_dataframe(settings.spark, rows, schema)
    )
    log.info(
        "%s, fitted on %d rows, tested on %d: RMSE %s against %s for the mean", *rows[0]
    )
    return trial


def train(
    history: DataFrame,
    settings: Settings,
    name: str = "boosted",
    split: SplitFunction = with_random_side,
) -> Trial:
    """Clean and split the data, fit and evaluate a model, and publish it as the serving model."""
    trial = evaluate(history, settings, name, split)
    _publish_model(trial, settings)
    return trial


def train_on_all(history: DataFrame, settings: Settings, name: str = "boosted") -> None:
    """Fit a model on all usable rows, with no holdout, and publish it as the serving model."""
    model = fit_model(name, build_training_table(history), settings.seed)
    settings.models().publish(name, model, seed=settings.seed)


def compare(
    history: DataFrame, settings: Settings, split: SplitFunction = with_stable_side
) -> DataFrame:
    """Evaluate all four regressors on one split, publish the best, and return the saved metrics."""
    (trials,) = selection.try_models(
        [prepare_holdout(history, settings, split)], seed=settings.seed
    )
    _publish_model(best_trial(trials), settings)
    return settings.report("comparison").replace(selection.leaderboard(trials))


def tune(
    history: DataFrame, settings: Settings, split: SplitFunction = with_stable_side
) -> DataFrame:
    """Grid-search boosted tree depth and count, publish the best model, and return the saved metrics."""
    grid_metrics, best = selection.tune_boosted(
        prepare_holdout(history, settings, split), seed=settings.seed
    )
    _publish_model(best, settings)
    return settings.report("tuning").replace(grid_metrics)


def promote(history: DataFrame, settings: Settings) -> DataFrame:
    """Replace the serving model only if a challenger trained on newer data has a lower RMSE.

    The challenger is trained on all rows before the latest quarter, and both models are tested on
    that quarter; a tie keeps the incumbent. If there is no serving model yet, one is first trained
    on the earlier years and published, so a model is available even if a later step fails. The
    comparison is biased towards a serving model whose training data includes the latest quarter.
    Returns the saved metrics with the promotion decision.
    """
    incumbent_holdout, challenger_holdout = selection.challenge(
        build_training_table(history)
    )
    if not challenger_holdout.n_train:
        raise NoTrainingRows("there are no usable rows before the latest quarter")
    candidates = {}
    if settings.models().serving_version():
        serving = settings.models().load()
        serving_holdout = replace(
            challenger_holdout,
            n_train=serving.settings.get("n_train"),
            baseline_rmse=None,
        )
        (candidates["incumbent"],) = serving_holdout.measure(
            {"incumbent": serving.pipeline}
        )
    elif incumbent_holdout.n_train:
        candidates["incumbent"] = incumbent_holdout.try_model("boosted", settings.seed)
        _publish_model(candidates["incumbent"], settings, candidate="incumbent")

    winner = candidates["challenger"] = challenger_holdout.try_model(
        "boosted", settings.seed
    )
    incumbent = candidates.get("incumbent")
    if incumbent and (
        incumbent.rmse < winner.rmse or isclose(incumbent.rmse, winner.rmse)
    ):
        winner = incumbent
    else:
        _publish_model(winner, settings, candidate="challenger")
    rows = [
        (name, *trial.metrics(), trial is winner) for name, trial in candidates.items()
    ]
    schema = f"candidate string, {METRICS_SCHEMA}, is_serving boolean"
    return settings.report("promotion").replace(
        create_small_dataframe(settings.spark, rows, schema)
    )


def compare_day_ahead(history: DataFrame, settings: Settings) -> DataFrame:
    """Fit boosted trees with and without per-station recent demand features, and forecast with both.

    The latest quarter is the test set (see `side`), and both models' test metrics are written to the
    `day_ahead` report. If there are no earlier records to train on, the forecasts are null.
    """
    usable_df = usable_records(
        history.select("station_id", *REPORT_ORDER, *RECORD_SCHEMA)
    )
    reports = materialise(usable_df.distinct())
    # The fill value for the mean does not matter: trees can detect missing history from `n_known`.
    features_df = with_recent_demand(reports).withColumn(
        "recent", zeroifnull("recent_mean")
    )
    split_df = features_df.withColumn("side", selection.by_quarter(reports))
    holdout = Holdout.by_side(materialise(split_df))
    extra_features = {"plain": (), "recent": ("n_known", "recent")}
    if not holdout.n_train:
        log.warning(
            "no usable rows lie before the latest quarter, so nothing is forecast"
        )
        null_forecast = lit(None).cast("double")
        return holdout.records.withColumns(
            {f"{name}_forecast": null_forecast for name in extra_features}
        )

    fit_tasks = [
        partial(holdout.fit, "boosted", settings.seed, extra=columns)
        for columns in extra_features.values()
    ]
    models = dict(
        zip(extra_features, run_concurrently(settings.spark, fit_tasks), strict=True)
    )
    settings.report("day_ahead").replace(
        selection.leaderboard(trials := holdout.measure(models))
    )
    log.info(
        "RMSE on the latest quarter: %s", {trial.name: trial.rmse for trial in trials}
    )
    return with_forecasts(models, holdout.records)


def _publish_model(trial: Trial, settings: Settings, **extra_metadata: object) -> None:
    metadata = {
        "seed": settings.seed,
        "n_train": trial.holdout.n_train,
        "rmse": trial.rmse,
    }
    settings.models().publish(
        trial.name, trial.model, **metadata, **trial.params, **extra_metadata
    )
