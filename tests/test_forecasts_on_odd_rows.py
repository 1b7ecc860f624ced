"""Test every query that requires a model against tables with many edge-case rows.

Tree predictions cannot be computed in advance, but the set of scored rows, the row counts and
the baselines can, so their expected values are computed here in pandas.
"""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from spokecast.ml.regressors import MODEL_NAMES
from spokecast.plans import live_scoring, modelling
from spokecast.schema import CODES, SLOT_KEYS
from tests.helpers import (
    assert_same_rows,
    rmse,
    collect_rows,
    load_valid_feed,
    load_valid_history,
    load_valid_requests,
)


class Expected:
    """Expected values for the columns of each query that do not depend on the fitted model."""

    def __init__(self, folder):
        history = load_valid_history(folder)
        self.history = history.assign(
            side=np.where(history.digest % 10 < 7, "train", "test")
        )
        self.quarters = history.datetime.map(lambda ts: (ts.year, ts.quarter))
        self.requests = load_valid_requests(folder)
        self.feed = load_valid_feed(folder)
        self.slots = latest(self.requests, SLOT_KEYS, ["request_id"])
        log = pd.read_parquet(f"{folder}/forecast_log.parquet")
        valid_forecasts = log[log.datetime.notna() & np.isfinite(log["count"])]
        self.stored = latest(valid_forecasts, SLOT_KEYS, ["written_at", "forecast_id"])

    def measured(self, train_mask, test_mask, **labels):
        train = self.history["count"][train_mask]
        test = self.history["count"][test_mask]
        sizes = {"n_train": len(train), "n_test": len(test)}
        return {**labels, **sizes, "baseline_rmse": rmse(train.mean(), test)}

    def held_out(self, **labels):
        train_mask = self.history.side == "train"
        return self.measured(train_mask, ~train_mask, **labels)

    def train_demand_model(self):
        return self.history[["record_id", "count"]]

    def decision_tree_holdout(self):
        return self.history[["record_id", "side", "count"]]

    def random_forest_holdout(self):
        return self.history.loc[self.history.side == "test", ["record_id", "count"]]

    def compare_models(self):
        return [self.held_out(model_name=name) for name in MODEL_NAMES]

    def boosting_error_curve(self):
        return [self.held_out(n_trees=n_trees) for n_trees in range(1, 21)]

    def tune_boosted_trees(self):
        return [
            self.held_out(max_depth=depth, n_trees=n)
            for depth in (3, 5, 7)
            for n in (10, 20)
        ]

    def cross_validate_models(self):
        folds = self.history.digest % 3
        return [
            self.measured(folds != fold, folds == fold, model_name=name, fold=fold)
            for name in MODEL_NAMES
            for fold in range(3)
        ]

    def backtest_by_quarter(self):
        # The earliest rows are dated year 1, so every later quarter has enough training history.
        return [
            self.measured(
                self.quarters < quarter, self.quarters == quarter, model_name=name
            )
            for quarter in sorted(set(self.quarters))[1:]
            for name in ("boosted", "linear")
        ]

    def promote_better_model(self):
        last_quarter = max(self.quarters)
        return [
            self.measured(
                self.quarters < cutoff, self.quarters == last_quarter, candidate=name
            )
            for name, cutoff in {
                "incumbent": (last_quarter[0], 1),
                "challenger": last_quarter,
            }.items()
        ]

    def train_day_ahead_model(self):
        reports = self.history.drop_duplicates("record_id").sort_values(
            ["loaded_at", "record_id"]
        )
        by_slot, rows = defaultdict(list), []
        for report in reports.itertuples():
            ts = report.datetime
            by_slot[report.station_id, ts.time(), ts.toordinal()].append(report)
        for (*series_key, day), slot_reports in by_slot.items():
            lagged = (by_slot.get((*series_key, day - lag), []) for lag in range(1, 8))
            known = [
                [r.count for r in slot if r.loaded_at.toordinal() < day]
                for slot in lagged
            ]
            counts = [slot[-1] for slot in known if slot]
            recent = {
                "n_known": len(counts),
                "recent_mean": np.mean(counts) if counts else np.nan,
            }
            rows += [
                {"record_id": report.record_id, **recent} for report in slot_reports
            ]
        return rows

    def predict_demand_batch(self):
        return self.requests[["request_id", *SLOT_KEYS]]

    def save_and_reload_model(self):
        ids = self.requests[["request_id"]].drop_duplicates()
        return pd.concat(ids.assign(model_name=name) for name in MODEL_NAMES)

    def forecast_intervals(self):
        return self.slots[["request_id", *SLOT_KEYS]]

    def weather_scenarios(self):
        dated = self.slots.assign(forecast_date=self.slots.datetime.dt.date)
        counts = (
            dated.groupby(["city_id", "forecast_date"])
            .size()
            .reset_index(name="n_requests")
        )
        return pd.concat(counts.assign(scenario_weather=code) for code in CODES)

    def score_new_requests(self):
        merged = self.slots.merge(
            self.stored, "left", list(SLOT_KEYS), indicator="found"
        )
        return merged.loc[merged.found == "left_only", ["request_id", *SLOT_KEYS]]

    def rescore_stored_forecasts(self):
        merged = self.slots.merge(
            self.stored, "outer", list(SLOT_KEYS), indicator="found"
        )
        outcomes = {"both": "updated", "left_only": "inserted", "right_only": "kept"}
        return merged[list(SLOT_KEYS)].assign(
            outcome=merged.found.map(outcomes), old_count=merged["count"]
        )

    def predict_demand_stream(self):
        return self.feed[["message_id", "datetime"]]

    def resume_demand_stream(self):
        return self.predict_demand_stream().drop_duplicates()

    def stream_model_rollover(self):
        return self.predict_demand_stream()

    def stream_latest_forecast(self):
        latest_messages = latest(self.feed, ["station_id"], ["datetime", "message_id"])
        return latest_messages[["message_id", *SLOT_KEYS, "weather", "temp"]].dropna()

    def stream_daily_forecast_totals(self):
        slots = self.feed[list(SLOT_KEYS)].drop_duplicates()
        dated = slots.assign(forecast_date=slots.datetime.dt.date)
        return (
            dated.groupby(["station_id", "forecast_date"])
            .size()
            .reset_index(name="n_slots")
        )


QUERIES = [
    modelling.backtest_by_quarter,
    modelling.cross_validate_models,
    modelling.tune_boosted_trees,
    modelling.promote_better_model,
    modelling.train_day_ahead_model,
    modelling.compare_models,
    modelling.boosting_error_curve,
    modelling.train_demand_model,
    modelling.decision_tree_holdout,
    modelling.random_forest_holdout,
    live_scoring.predict_demand_stream,
    live_scoring.resume_demand_stream,
    live_scoring.stream_model_rollover,
    live_scoring.stream_latest_forecast,
    live_scoring.stream_daily_forecast_totals,
]


def latest(df, keys, order):
    return df.sort_values(order).drop_duplicates(list(keys), keep="last")


@pytest.fixture(scope="module")
def expected(awkward_tables):
    return Expected(awkward_tables)


@pytest.fixture(scope="module")
def result_of(run_ahead, awkward_tables):
    return run_ahead(QUERIES, awkward_tables)


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_expected_rows_with_finite_values(result_of, expected, query):
    result = result_of(query).toArrow().to_pandas()
    expected_df = pd.DataFrame(getattr(expected, query.__name__)())
    rows = (
        df[expected_df.columns].itertuples(index=False) for df in (result, expected_df)
    )
    model_outputs = result.drop(
        columns=[*expected_df.columns, "station_id"], errors="ignore"
    )

    assert len(result)
    assert_same_rows(*rows)
    assert np.isfinite(model_outputs.select_dtypes(float)).all(axis=None)


@pytest.mark.parametrize(
    "query", [modelling.compare_models, modelling.cross_validate_models]
)
def test_every_model_beats_mean_baseline_on_holdout(result_of, query):
    assert all(row.rmse < row.baseline_rmse for row in result_of(query).collect())
