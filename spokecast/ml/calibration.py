"""Forecast calibration: prediction intervals and per-station scaling factors."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    greatest,
    lit,
    percentile_approx,
    sqrt,
    when,
)

from spokecast.ml.regressors import with_forecast
from spokecast.operators.profiling import QUANTILE_ACCURACY
from spokecast.operators.splits import TEST, TRAIN
from spokecast.schema import LABEL

log = logging.getLogger(__name__)

COVERAGE = 0.9

# Errors scale with the forecast, but level off below this many rentals.
MIN_ERROR_SCALE = 5.0

# Pseudo-count added to actual and forecast rentals, shrinking a new station's factor towards 1.
PRIOR_RENTALS = 50.0


@dataclass(frozen=True)
class ErrorInterval:
    """Relative error bounds covering a given fraction of held-out rows; None if there are none."""

    low: float | None = None
    high: float | None = None

    @classmethod
    def measure(
        cls, model: PipelineModel, held_out: DataFrame, coverage: float = COVERAGE
    ) -> ErrorInterval:
        """Estimate an equal-tailed interval from valid records that `model` was not fitted on."""
        forecast = col("prediction")
        tail = (1 - coverage) / 2
        error = (col(LABEL) - forecast) / _error_scale(forecast)
        quantiles = percentile_approx(error, [tail, 1 - tail], QUANTILE_ACCURACY)
        bounds = with_forecast(model, held_out, "prediction").agg(quantiles).first()[0]
        if bounds is None:
            log.warning(
                "no held-out rows to measure errors on, so forecasts get no bounds"
            )
        return cls(*bounds or ())

    def with_bounds(self, forecasts: DataFrame, column: str = LABEL) -> DataFrame:
        """Add `lower_bound` and `upper_bound` for the forecast in `column`; null if unavailable.

        Rentals are never negative, so the forecast and both bounds are clipped at 0.
        """
        forecast = col(column)

        def shift_forecast(error: float | None) -> Column:
            if error is None:
                return lit(None).cast("double")
            return greatest(forecast + error * _error_scale(forecast), lit(0.0))

        errors = {column: 0.0, "lower_bound": self.low, "upper_bound": self.high}
        return forecasts.withColumns(
            {name: shift_forecast(error) for name, error in errors.items()}
        )


def _error_scale(forecast: Column) -> Column:
    return greatest(forecast, lit(MIN_ERROR_SCALE))


def station_factors(model: PipelineModel, records: DataFrame) -> DataFrame:
    """Compute each station's forecast scaling factor, with the RMSE before and after scaling.

    The shared model uses calendar and weather features, but not station demand. `factor` is the
    ratio of actual to forecast rentals on the training split of the valid `records`. Both RMSEs use
    the test split. They are derived from aggregates to avoid joining factors back to the rows.
    """
    forecast = col("prediction")
    actual = col(LABEL).cast("double")
    is_train = col("side") == TRAIN
    is_test = col("side") == TEST

    def smoothed_total(value: Column) -> Column:
        return F.sum(when(is_train & (value > 0), value).otherwise(0.0)) + PRIOR_RENTALS

    def test_rmse(factor: Column) -> Column:
        mean_forecast_sq, mean_cross, mean_actual_sq = (
            avg(when(is_test, product))
            for product in (forecast * forecast, forecast * actual, actual * actual)
        )
        return sqrt(
            F.abs(
                factor * factor * mean_forecast_sq
                - 2 * factor * mean_cross
                + mean_actual_sq
            )
        )

    factor = smoothed_total(actual) / smoothed_total(forecast)
    return (
        with_forecast(model, records, "prediction")
        .groupBy("station_id")
        .agg(
            count_if(is_train).alias("n_train"),
            count_if(is_test).alias("n_test"),
            factor.alias("factor"),
            test_rmse(lit(1.0)).alias("shared_rmse"),
            test_rmse(factor).alias("scaled_rmse"),
        )
    )
