"""Test that tree-fitting queries limit rows per task regardless of the history's storage layout."""

import pytest

from spokecast.plans import live_scoring, modelling
from tests.fit_probe import measure_max_fit_task_rows


@pytest.mark.parametrize(
    "query",
    [
        modelling.promote_better_model,
        modelling.backtest_by_quarter,
        modelling.feature_importance,
        live_scoring.stream_latest_forecast,
        live_scoring.stream_model_rollover,
        modelling.boosting_error_curve,
        modelling.station_demand_factors,
        modelling.tune_boosted_trees,
        live_scoring.predict_demand_stream,
        modelling.train_day_ahead_model,
    ],
)
def test_tree_fit_respects_max_rows_per_task(spark, tmp_path, query):
    assert measure_max_fit_task_rows(query, spark, tmp_path, max_rows=50) <= 50
