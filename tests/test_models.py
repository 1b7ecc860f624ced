"""Test models against a NumPy reference for exact fits, and by holdout accuracy otherwise."""

import random
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, least, lit

from spokecast.jobs import training
from spokecast.ml import calibration, least_squares
from spokecast.ml.evaluation import Holdout, rmse_by_tree_count, build_training_table
from spokecast.ml.features import (
    FEATURE_NAMES,
    INPUT_COLUMNS,
    fit_encoding_stages,
    build_labelled_vectors,
    prepare_model_inputs,
    with_feature_array,
)
from spokecast.ml.regressors import MODEL_NAMES, fit_model, with_forecast
from spokecast.operators.records import usable_records
from spokecast.operators.splits import with_stable_side
from spokecast.plans import modelling
from spokecast.schema import HISTORY_SCHEMA
from spokecast.sources.tables import rental_history
from tests import awkward
from tests.helpers import (
    collect_column,
    fit_reference_linear_model,
    make_dataframe,
    report,
    rmse,
    collect_rows,
    load_valid_history,
)


@pytest.fixture(scope="module")
def history(medium_tables):
    return load_valid_history(medium_tables)


@pytest.fixture(scope="module")
def result_of(run_ahead, medium_tables):
    queries = [
        modelling.train_day_ahead_model,
        modelling.train_demand_model,
        modelling.compare_models,
        modelling.linear_coefficients,
        modelling.decision_tree_holdout,
        modelling.random_forest_holdout,
        modelling.boosting_error_curve,
        modelling.feature_importance,
        modelling.cross_validate_models,
        modelling.tune_boosted_trees,
        modelling.backtest_by_quarter,
        modelling.station_demand_factors,
    ]
    return run_ahead(queries, medium_tables)


def stable_train_test_split(df):
    train_mask = df.digest % 10 < 7
    return df[train_mask], df[~train_mask]


def assert_measured_on(metrics, train, test):
    assert (metrics.n_train, metrics.n_test) == (len(train), len(test))
    assert metrics.baseline_rmse == pytest.approx(
        rmse(train["count"].mean(), test["count"])
    )


def reference_linear_rmse(train, test):
    return rmse(fit_reference_linear_model(train)(test), test["count"])


def make_seasonal_reports(months, first_id=0):
    rng = random.Random(first_id)
    hours = [(year, month, hour) for year, month in months for hour in range(24)]
    return [
        report(
            first_id + offset,
            f"{rng.randint(2, 28)}-{month}-{year} {hour}:00",
            temp=rng.uniform(0, 30),
            count=3 * hour + rng.randint(0, 5),
        )
        for offset, (year, month, hour) in enumerate(hours)
    ]


def test_training_job_beats_mean_baseline_on_holdout(result_of, history):
    result = result_of(modelling.train_demand_model).toPandas()
    train = result[result.side == "train"]
    test = result[result.side == "test"]

    assert sorted(result.record_id) == sorted(history.record_id)
    assert abs(len(train) - 0.7 * len(result)) < 5 * np.sqrt(0.21 * len(result))
    assert result.groupby("record_id").prediction.nunique().max() == 1
    assert result.test_rmse.unique() == pytest.approx(
        [rmse(test.prediction, test["count"])]
    )
    assert result.test_rmse[0] <= 0.7 * rmse(train["count"].mean(), test["count"])


def test_comparison_ranks_four_models_on_stable_split(result_of, history):
    rows = result_of(modelling.compare_models).collect()
    metrics_by_model = {row.model_name: row for row in rows}
    train, test = stable_train_test_split(history)

    assert sorted(metrics_by_model) == list(MODEL_NAMES)
    assert metrics_by_model["linear"].rmse == pytest.approx(
        reference_linear_rmse(train, test)
    )
    for name, max_ratio in {"tree": 0.8, "forest": 0.8, "boosted": 0.7}.items():
        assert_measured_on(metrics_by_model[name], train, test)
        assert (
            metrics_by_model[name].rmse
            <= max_ratio * metrics_by_model[name].baseline_rmse
        )
    assert [name for name, row in metrics_by_model.items() if row.is_best] == [
        "boosted"
    ]


@pytest.mark.parametrize("tables", ["awkward_tables", "medium_tables"])
def test_linear_holdout_matches_reference_fit(spark, request, tables):
    folder = request.getfixturevalue(tables)
    train, test = stable_train_test_split(
        load_valid_history(folder).sort_values("record_id")
    )
    result = (
        modelling.linear_regression_holdout(spark, folder).sort("record_id").toPandas()
    )

    assert list(result.record_id) == list(test.record_id)
    assert list(result.prediction) == pytest.approx(
        list(fit_reference_linear_model(train)(test)), abs=1e-4
    )
    assert result.test_rmse.unique() == pytest.approx(
        [reference_linear_rmse(train, test)]
    )


def test_linear_fits_handle_constant_and_collinear_features(spark, tmp_path):
    rows = make_seasonal_reports([(2023, 1), (2023, 7), (2024, 7)])
    for row in rows:
        row.update(
            atemp=2 * row["temp"] - 1, season=3 if "-7-" in row["datetime"] else 1
        )
    folder = awkward.write_tables(tmp_path, {"rental_history": rows})
    history_df = load_valid_history(folder).sort_values("record_id")
    expected = list(fit_reference_linear_model(history_df)(history_df))
    records = build_training_table(rental_history(spark, folder), "record_id")

    scored = with_forecast(fit_model("linear", records), records, "prediction")
    coefs = least_squares.fit_coefficients(records)

    assert [
        value for _, value in collect_rows(scored, "record_id", "prediction")
    ] == pytest.approx(expected, abs=1e-4)
    slopes = [coefs.get(name, 0) for name in FEATURE_NAMES]
    assert list(
        np.stack(history_df.features) @ slopes + coefs["intercept"]
    ) == pytest.approx(expected)
    assert coefs["holiday"] == coefs["windspeed"] == coefs["minute"] == 0


def test_linear_coefficients_reproduce_reference_fit(result_of, history):
    coefs = dict(result_of(modelling.linear_coefficients).collect())
    slopes = [coefs.get(name, 0) for name in FEATURE_NAMES]
    forecasts = np.stack(history.features) @ slopes + coefs["intercept"]
    assert len(coefs) == 18
    assert np.abs(forecasts - fit_reference_linear_model(history)(history)).max() < 1e-7


@pytest.mark.parametrize("tables", ["awkward_tables", "medium_tables"])
def test_city_models_match_per_city_numpy_fits(spark, request, tables):
    folder = request.getfixturevalue(tables)
    history_df = load_valid_history(folder)
    global_model = fit_reference_linear_model(history_df)
    cities = {
        city: group for city, group in history_df.groupby("city_id") if len(group) >= 50
    }

    result = modelling.city_linear_models(spark, folder).collect()

    assert sorted(row.city_id for row in result) == sorted(cities)
    for row in result:
        group, label = cities[row.city_id], cities[row.city_id]["count"]
        errors = (
            reference_linear_rmse(group, group),
            rmse(global_model(group), label),
            rmse(label.mean(), label),
        )
        assert row[1:] == pytest.approx((len(group), *errors))


def test_city_fit_raises_on_inconsistent_rmse(spark, monkeypatch):
    solve = least_squares.Moments.solve
    monkeypatch.setattr(
        least_squares.Moments, "solve", lambda moments: 2 * solve(moments)
    )
    records = usable_records(
        make_dataframe(
            spark, HISTORY_SCHEMA, make_seasonal_reports([(2023, 5), (2024, 2)])
        )
    )
    with pytest.raises(PythonException, match="city 1 fits with RMSE"):
        least_squares.fit_by_city(records, min_rows=1).collect()


def test_each_leaf_predicts_mean_of_its_training_rows(result_of, history):
    result = result_of(modelling.decision_tree_holdout).toPandas()
    train = result[result.side == "train"]
    test = result[result.side == "test"]
    leaf_means = train.groupby("prediction")["count"].mean()

    assert sorted(test.record_id) == sorted(
        stable_train_test_split(history)[1].record_id
    )
    assert len(result) == len(history) and result.prediction.nunique() <= 32
    assert list(leaf_means) == pytest.approx(list(leaf_means.index))
    assert rmse(test.prediction, test["count"]) <= 0.8 * rmse(
        train["count"].mean(), test["count"]
    )


@pytest.mark.parametrize("tables", ["awkward_tables", "medium_tables"])
def test_tree_rules_reproduce_node_counts_and_means(spark, request, tables):
    folder = request.getfixturevalue(tables)
    nodes = sorted(modelling.decision_tree_rules(spark, folder).collect())
    rows_by_node = {1: load_valid_history(folder)}

    assert any(
        (node.feature or "").startswith(("season_", "weather_")) for node in nodes
    )
    for node in nodes:
        rows = rows_by_node.pop(node.node_no)
        assert (node.n_rows, node.mean_count) == (
            len(rows),
            pytest.approx(rows["count"].mean()),
        )
        if node.feature:
            left_mask = (
                np.stack(rows.features)[:, FEATURE_NAMES.index(node.feature)]
                <= node.threshold
            )
            rows_by_node.update(
                {
                    2 * node.node_no: rows[left_mask],
                    2 * node.node_no + 1: rows[~left_mask],
                }
            )
    assert not rows_by_node


def test_forest_beats_mean_baseline_and_predicts_within_label_range(result_of, history):
    result = result_of(modelling.random_forest_holdout).toPandas()
    train, test = stable_train_test_split(history)

    assert sorted(result.record_id) == sorted(test.record_id)
    assert result.prediction.nunique() > 32
    assert result.prediction.between(train["count"].min(), train["count"].max()).all()
    baseline = rmse(train["count"].mean(), test["count"])
    assert rmse(result.prediction, result["count"]) <= 0.8 * baseline


def test_boosting_rmse_decreases_with_tree_count(result_of, history):
    curve = result_of(modelling.boosting_error_curve).sort("n_trees").toPandas()
    first, last = curve.iloc[0], curve.iloc[-1]

    assert list(curve.n_trees) == list(range(1, 21))
    assert curve.train_rmse.is_monotonic_decreasing
    assert_measured_on(last, *stable_train_test_split(history))
    assert (
        last.test_rmse < first.test_rmse and last.test_rmse <= 0.7 * last.baseline_rmse
    )


def test_hour_has_highest_feature_importance(result_of):
    ranking = result_of(modelling.feature_importance).sort("place").toPandas()
    assert ranking.model_name.nunique() == 3
    for _, group in ranking.groupby("model_name"):
        assert (
            sorted(group.feature) == sorted(INPUT_COLUMNS)
            and group.feature.iloc[0] == "hour"
        )
        assert group.importance.is_monotonic_decreasing
        assert group.importance.sum() == pytest.approx(1)


def test_cross_validation_holds_out_each_fold(result_of, history):
    result = result_of(modelling.cross_validate_models).toPandas()

    assert len(result) == len(result.groupby(["model_name", "fold"])) == 12
    assert np.allclose(
        result.mean_rmse, result.groupby("model_name").rmse.transform("mean")
    )
    for row in result.itertuples():
        test_mask = history.digest % 3 == row.fold
        train = history[~test_mask]
        test = history[test_mask]
        assert_measured_on(row, train, test)
        if row.model_name == "linear":
            assert row.rmse == pytest.approx(reference_linear_rmse(train, test))
        else:
            assert row.rmse <= 0.8 * row.baseline_rmse


def test_tuning_selects_hyperparameters_with_lowest_rmse(result_of, history):
    grid = result_of(modelling.tune_boosted_trees).sort("rmse").collect()

    assert {row[:2] for row in grid} == {
        (depth, n) for depth in (3, 5, 7) for n in (10, 20)
    }
    assert [row.is_best for row in grid] == [True] + [False] * 5
    assert_measured_on(grid[0], *stable_train_test_split(history))
    assert (
        grid[0].rmse <= 0.7 * grid[0].baseline_rmse
        and grid[-1].rmse < grid[-1].baseline_rmse
    )


def test_smaller_boosted_model_is_prefix_of_larger_model(spark, small_tables):
    split_df = with_stable_side(rental_history(spark, small_tables))
    holdout = Holdout.by_side(build_training_table(split_df, "side"))
    small, large = (holdout.try_model("boosted", maxIter=n_trees) for n_trees in (2, 4))
    evaluator_rmse = RegressionEvaluator(labelCol="count").evaluate(
        with_forecast(large.model, holdout.test, "prediction")
    )

    curve = rmse_by_tree_count(large.model, holdout.test)
    assert curve[1::2] == pytest.approx([small.rmse, large.rmse])
    assert large.rmse == pytest.approx(evaluator_rmse)


def test_backtest_trains_on_all_history_before_each_quarter(result_of, history):
    result = result_of(modelling.backtest_by_quarter).toPandas()
    quarters = history.datetime.dt.to_period("Q").dt.start_time
    eligible = quarters[(quarters - history.datetime.min().normalize()).dt.days >= 300]

    assert sorted(result.quarter_start) == sorted(2 * list(eligible.dt.date.unique()))
    for row in result.itertuples():
        start = pd.Timestamp(row.quarter_start)
        train = history[quarters < start]
        test = history[quarters == start]
        assert_measured_on(row, train, test)
        if row.model_name == "linear":
            assert row.rmse == pytest.approx(reference_linear_rmse(train, test))
    boosted = result[result.model_name == "boosted"]
    assert boosted.rmse.mean() < boosted.baseline_rmse.mean()


def test_recent_demand_improves_latest_quarter_forecast(result_of, history):
    result = result_of(modelling.train_day_ahead_model).toPandas()
    train = result[result.side == "train"]
    test = result[result.side == "test"]
    errors = [
        rmse(pred, test["count"])
        for pred in (test.recent_forecast, test.plain_forecast)
    ]

    assert sorted(result.record_id) == sorted(set(history.record_id))
    assert errors[0] < errors[1] < rmse(train["count"].mean(), test["count"])


def test_single_quarter_has_recent_demand_but_no_forecasts(spark, settings):
    reports = [report(1, loaded_at=datetime(2024, 1, 5, 9)), report(2, "6-1-2024 8:00")]
    result = training.compare_day_ahead(
        make_dataframe(spark, HISTORY_SCHEMA, reports), settings
    )
    assert collect_rows(
        result, "side", "n_known", "recent_mean", "recent_forecast"
    ) == [
        ("test", 0, None, None),
        ("test", 1, 20.0, None),
    ]


def test_promotion_serves_candidate_with_lower_rmse(
    spark, settings, medium_tables, history
):
    result = training.promote(rental_history(spark, medium_tables), settings)
    decision = result.sort("rmse").collect()
    last_quarter_start = history.datetime.max().to_period("Q").start_time
    cutoffs = {
        "incumbent": last_quarter_start.replace(month=1),
        "challenger": last_quarter_start,
    }

    assert [row.is_serving for row in decision] == [True, False]
    assert settings.models().load().settings["candidate"] == decision[0].candidate
    for row in decision:
        train = history[history.datetime < cutoffs[row.candidate]]
        assert_measured_on(row, train, history[history.datetime >= last_quarter_start])
        assert row.rmse < row.baseline_rmse


@pytest.mark.parametrize(
    ("months", "expected"),
    [
        ([(2023, 5), (2024, 2)], [("challenger", False), ("incumbent", True)]),
        ([(2024, 2), (2024, 5)], [("challenger", True)]),
    ],
    ids=["a tie keeps the incumbent", "no earlier year"],
)
def test_promotion_with_limited_history(spark, settings, months, expected):
    decision = training.promote(
        make_dataframe(spark, HISTORY_SCHEMA, make_seasonal_reports(months)), settings
    )
    assert collect_rows(decision, "candidate", "is_serving") == expected
    assert settings.models().serving_version() == 1


@pytest.mark.parametrize("served_on", [slice(24), slice(24, 48)], ids=["tie", "loss"])
def test_serving_version_is_unchanged_when_challenger_ties_or_loses(
    spark, settings, served_on
):
    reports = make_seasonal_reports([(2023, 5), (2024, 2)])
    training.train_on_all(
        make_dataframe(spark, HISTORY_SCHEMA, reports[served_on]), settings
    )
    decision = training.promote(
        make_dataframe(spark, HISTORY_SCHEMA, reports), settings
    )
    assert collect_column(decision.where("is_serving"), "candidate") == ["incumbent"]
    assert settings.models().serving_version() == 1


def test_incumbent_is_served_when_challenger_fit_fails(spark, settings, monkeypatch):
    original_fit = Holdout.fit

    def fit_first_year_only(holdout, *args):
        if holdout.n_train > 24:
            raise MemoryError
        return original_fit(holdout, *args, maxIter=2)

    monkeypatch.setattr(Holdout, "fit", fit_first_year_only)
    history = make_dataframe(
        spark, HISTORY_SCHEMA, make_seasonal_reports([(2023, 5), (2024, 2), (2024, 5)])
    )
    with pytest.raises(MemoryError):
        training.promote(history, settings)
    assert settings.models().load().settings["candidate"] == "incumbent"


@pytest.mark.parametrize("name", MODEL_NAMES)
def test_model_fitted_on_one_row_scores_unseen_categories(spark, name):
    model = fit_model(
        name,
        usable_records(
            make_dataframe(spark, HISTORY_SCHEMA, [report(1, season=1, weather=1)])
        ),
    )
    unseen = usable_records(
        make_dataframe(spark, HISTORY_SCHEMA, [report(2, season=4, weather=3)])
    )
    assert collect_column(with_forecast(model, unseen, "prediction"), "prediction") == [
        20
    ]


def test_forest_params_are_independent_of_training_set_size(spark):
    def get_fitted_params(n_rows):
        records = usable_records(
            make_dataframe(spark, HISTORY_SCHEMA, map(report, range(n_rows)))
        )
        forest = fit_model("forest", records).stages[-2]
        return {param.name: value for param, value in forest.extractParamMap().items()}

    assert (params := get_fitted_params(10)) == get_fitted_params(10_000) and params[
        "bootstrap"
    ]


def test_feature_array_metadata_contains_feature_names(spark):
    vectors = with_feature_array(
        usable_records(make_dataframe(spark, HISTORY_SCHEMA, [report(1, season=4)]))
    )
    features = dict(
        zip(vectors.schema["features"].metadata["slot_names"], vectors.first().features)
    )
    assert [name for name, value in features.items() if "_" in name and value] == [
        "weather_2"
    ]
    assert (len(features), features["temp"], features["hour"]) == (19, 9.5, 8)


def test_feature_vectors_match_across_training_feature_table_and_scoring(
    spark, awkward_tables
):
    records = usable_records(rental_history(spark, awkward_tables))
    scoring_vectors = PipelineModel(fit_encoding_stages(records)).transform(
        prepare_model_inputs(records)
    )
    expected = collect_rows(with_feature_array(records), "count", "features")
    for vectors in (build_labelled_vectors(records), scoring_vectors):
        assert (
            collect_rows(vectors.select("count", vector_to_array(col("features"))))
            == expected
        )


def test_moments_are_independent_of_partition_and_batch_boundaries(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    id_col = col("id")
    variables = {
        "constant": lit(0.1),
        "far": id_col % 11 + 1e9,
        "wide": id_col * id_col,
    }
    df = session.range(200, numPartitions=5).withColumn(
        "own", least(id_col % 9, lit(2))
    )
    groups = df.withColumns(variables).toPandas().groupby("own")[list(variables)]

    summaries = least_squares.summarise_groups(df, variables, col("own")).collect()

    assert sorted(summary.group for summary in summaries) == [0, 1, 2]
    for summary in summaries:
        group = groups.get_group(summary.group)
        scatter = np.cov(group.T, ddof=0).ravel() * len(group)
        assert (summary.n_rows, summary.means) == (
            len(group),
            pytest.approx(list(group.mean())),
        )
        assert summary.scatter == pytest.approx(scatter, rel=1e-5, abs=1e-9)
        assert summary.scatter[:3] == [0, 0, 0]


@pytest.mark.parametrize("name", ["tree", "boosted"])
def test_prediction_intervals_achieve_target_coverage_on_holdout(
    spark, medium_tables, name
):
    records = build_training_table(
        with_stable_side(rental_history(spark, medium_tables)), "bucket_no"
    )
    train_df, calibration_df, test_df = (
        records.where(f"bucket_no % 3 = {k}") for k in range(3)
    )
    model = fit_model(name, train_df)
    forecasts = with_forecast(model, test_df, "prediction")

    for coverage in (0.5, 0.8, 0.9):
        interval = calibration.ErrorInterval.measure(model, calibration_df, coverage)
        result = interval.with_bounds(forecasts, "prediction").toPandas()
        in_bounds = result["count"].between(result.lower_bound, result.upper_bound)
        assert in_bounds.mean() == pytest.approx(coverage, abs=0.03)


def test_station_factors_match_row_by_row_scaling(spark, awkward_tables):
    split_df = with_stable_side(rental_history(spark, awkward_tables))
    records = build_training_table(split_df, "station_id", "side").where(
        "station_id <> 2 OR side = 'test'"
    )
    model = fit_model("linear", records)
    scored = with_forecast(model, records, "prediction").drop("datetime")
    stations = scored.toPandas().groupby("station_id")

    result = {
        row.station_id: row
        for row in calibration.station_factors(model, records).collect()
    }

    assert result.keys() == stations.groups.keys() and result[2].factor == 1
    for station_id, rows in stations:
        train, test = rows[rows.side == "train"], rows[rows.side == "test"]
        totals = (
            train[["count", "prediction"]].clip(lower=0).sum()
            + calibration.PRIOR_RENTALS
        )
        factor = totals["count"] / totals["prediction"]
        errors = [rmse(scale * test.prediction, test["count"]) for scale in (1, factor)]
        assert result[station_id][1:] == pytest.approx(
            (len(train), len(test), factor, *errors)
        )


def test_station_scaling_reduces_holdout_error(result_of, history):
    result = result_of(modelling.station_demand_factors).toPandas()
    sse = result[["shared_rmse", "scaled_rmse"]].pow(2).mul(result.n_test, axis=0).sum()
    assert [result.n_train.sum(), result.n_test.sum()] == list(
        map(len, stable_train_test_split(history))
    )
    assert sse.scaled_rmse < 0.9 * sse.shared_rmse
