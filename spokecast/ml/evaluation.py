"""Model evaluation on held-out data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from math import inf, sqrt

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, var_pop, when

from spokecast.functions.numbers import root_mean_square
from spokecast.ml.features import build_labelled_vectors
from spokecast.ml.regressors import fit_model, with_forecasts
from spokecast.operators.frames import spread
from spokecast.operators.records import usable_records
from spokecast.operators.splits import SEED, TEST, TRAIN
from spokecast.schema import LABEL, RECORD_SCHEMA
from spokecast.storage.workspace import materialise

METRICS_SCHEMA = "n_train bigint, n_test bigint, rmse double, baseline_rmse double"


def build_training_table(history: DataFrame, *extra_cols: str) -> DataFrame:
    """Materialise the valid records in `history`, including `extra_cols`, for repeated passes."""
    return materialise(
        usable_records(spread(history.select(*extra_cols, *RECORD_SCHEMA)))
    )


@dataclass(frozen=True)
class Holdout:
    """A train/test split; `baseline_rmse` is the test RMSE of predicting the training mean."""

    records: DataFrame
    train: DataFrame
    test: DataFrame
    n_train: int
    n_test: int
    baseline_rmse: float | None

    @classmethod
    def of(cls, records: DataFrame, is_train: Column, is_test: Column) -> Holdout:
        """Split `records`, computing the row counts and baseline RMSE in one pass."""
        train_label = when(is_train, col(LABEL))
        test_label = when(is_test, col(LABEL))
        bias = avg(test_label) - avg(train_label)
        baseline_rmse = F.sqrt(var_pop(test_label) + bias * bias)
        stats = records.agg(
            count(train_label), count(test_label), baseline_rmse
        ).first()
        return cls(records, records.filter(is_train), records.filter(is_test), *stats)

    @classmethod
    def by_side(cls, records: DataFrame) -> Holdout:
        """Split `records` into training and test sets using the `side` column."""
        return cls.of(records, col("side") == TRAIN, col("side") == TEST)

    def fit(self, name: str, seed: int = SEED, **params: object) -> PipelineModel:
        """Fit a regressor on the training set."""
        return fit_model(name, self.train, seed, n_rows=self.n_train, **params)

    def measure(self, models: Mapping[str, PipelineModel]) -> list[Trial]:
        """Compute each model's RMSE in a single pass over the test set."""
        scored = with_forecasts(models, self.test)
        rmse_exprs = [
            root_mean_square(col(f"{name}_forecast") - col(LABEL)) for name in models
        ]
        results = zip(models.items(), scored.agg(*rmse_exprs).first(), strict=True)
        return [Trial(name, {}, model, self, rmse) for (name, model), rmse in results]

    def try_model(self, name: str, seed: int = SEED, **params: object) -> Trial:
        """Fit on the training set and evaluate on the test set."""
        (trial,) = self.measure({name: self.fit(name, seed, **params)})
        return replace(trial, params=params)


@dataclass(frozen=True)
class Trial:
    """A fitted model and its holdout RMSE, which is None if the test set is empty."""

    name: str
    params: Mapping[str, object]
    model: PipelineModel
    holdout: Holdout
    rmse: float | None

    def metrics(self) -> tuple:
        """Return the metric values in `METRICS_SCHEMA` order."""
        return (
            self.holdout.n_train,
            self.holdout.n_test,
            self.rmse,
            self.holdout.baseline_rmse,
        )


def best_trial(trials: Iterable[Trial]) -> Trial:
    """Return the trial with the lowest RMSE, choosing the first on ties."""
    return min(trials, key=lambda trial: inf if trial.rmse is None else trial.rmse)


def rmse_by_tree_count(
    gbt_model: PipelineModel, records: DataFrame
) -> list[float | None]:
    """Return the RMSE after each boosting iteration, computed in a single pass."""
    ensemble = gbt_model.stages[-1]
    if records.isEmpty():
        return [None] * ensemble.getNumTrees
    mse_by_iteration = ensemble.evaluateEachIteration(
        build_labelled_vectors(records), "squared"
    )
    return [sqrt(mse) for mse in mse_by_iteration]
