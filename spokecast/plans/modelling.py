"""Queries that fit, compare and explain models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spokecast.concurrency import run_concurrently
from spokecast.jobs import training
from spokecast.ml import calibration, explain, least_squares, selection
from spokecast.ml.evaluation import Holdout, Trial, build_training_table
from spokecast.ml.regressors import TREE_MODELS, fit_model, with_forecast
from spokecast.operators.frames import create_small_dataframe, spread
from spokecast.operators.records import usable_records
from spokecast.operators.splits import stable_bucket, with_stable_side
from spokecast.plans.catalog import returns
from spokecast.plans.rehearsal import create_isolated_settings, round_trip_csv
from spokecast.schema import HISTORY_SCHEMA
from spokecast.sources.tables import rental_history

NUM_FOLDS = 3


@returns(
    "record_id bigint, count int, side string, prediction double, test_rmse double"
)
def train_demand_model(spark: SparkSession, tables: str) -> DataFrame:
    """Run the training job on the history as CSV and score both splits with the saved model."""
    settings = create_isolated_settings(spark, "train")
    trial = training.train(
        round_trip_csv(rental_history(spark, tables), HISTORY_SCHEMA), settings
    )
    saved_model = settings.models().load().pipeline
    return _with_test_rmse(
        with_forecast(saved_model, trial.holdout.records, "prediction"), trial
    )


@returns(
    "model_name string, n_train bigint, n_test bigint, rmse double, baseline_rmse double",
    "is_best boolean",
)
def compare_models(spark: SparkSession, tables: str) -> DataFrame:
    """Compare four regressors on the same split of the history, read as CSV, and save the best."""
    history = round_trip_csv(rental_history(spark, tables), HISTORY_SCHEMA)
    return training.compare(history, create_isolated_settings(spark, "compare"))


def _evaluate_on_stable_split(
    model_name: str, spark: SparkSession, tables: str
) -> Trial:
    settings = create_isolated_settings(spark, f"{model_name}-holdout")
    return training.evaluate(
        rental_history(spark, tables), settings, model_name, with_stable_side
    )


def _with_test_rmse(forecasts: DataFrame, trial: Trial) -> DataFrame:
    return forecasts.withColumn("test_rmse", lit(trial.rmse).cast("double"))


@returns("record_id bigint, count int, prediction double, test_rmse double")
def linear_regression_holdout(spark: SparkSession, tables: str) -> DataFrame:
    """Fit the linear model on the stable 70% training split and score the test set."""
    trial = _evaluate_on_stable_split("linear", spark, tables)
    return _with_test_rmse(
        with_forecast(trial.model, trial.holdout.test, "prediction"), trial
    )


@returns("record_id bigint, side string, count int, prediction double")
def decision_tree_holdout(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a regression tree on the stable 70% training split and score the train and test sets."""
    trial = _evaluate_on_stable_split("tree", spark, tables)
    return with_forecast(trial.model, trial.holdout.records, "prediction")


@returns("record_id bigint, count int, prediction double")
def random_forest_holdout(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a random forest on the stable 70% training split and score the test set."""
    trial = _evaluate_on_stable_split("forest", spark, tables)
    return with_forecast(trial.model, trial.holdout.test, "prediction")


@returns(
    "n_trees int, n_train bigint, n_test bigint",
    "train_rmse double, test_rmse double, baseline_rmse double",
)
def boosting_error_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Compute train and test RMSE per boosting iteration to help choose the number of trees."""
    records = build_training_table(
        with_stable_side(rental_history(spark, tables)), "side"
    )
    return selection.error_curve(Holdout.by_side(records))


@returns(
    "model_name string, fold int, n_train bigint, n_test bigint",
    "rmse double, baseline_rmse double, mean_rmse double",
)
def cross_validate_models(spark: SparkSession, tables: str) -> DataFrame:
    """Cross-validate the four regressors over three folds to avoid relying on a single split."""
    fold = stable_bucket(col("record_id"), NUM_FOLDS)
    records = build_training_table(
        rental_history(spark, tables).withColumn("fold", fold), "fold"
    )
    return selection.cross_validate(records, NUM_FOLDS)


@returns(
    "max_depth int, n_trees int, n_train bigint, n_test bigint",
    "rmse double, baseline_rmse double, is_best boolean",
)
def tune_boosted_trees(spark: SparkSession, tables: str) -> DataFrame:
    """Tune the boosted model's depth and tree count around the defaults and save the best model."""
    return training.tune(
        rental_history(spark, tables), create_isolated_settings(spark, "tune")
    )


@returns(
    "quarter_start date, model_name string, n_train bigint, n_test bigint",
    "rmse double, baseline_rmse double",
)
def backtest_by_quarter(spark: SparkSession, tables: str) -> DataFrame:
    """Run a walk-forward backtest, forecasting each quarter with models trained on earlier data."""
    return selection.backtest(build_training_table(rental_history(spark, tables)))


@returns(
    "candidate string, n_train bigint, n_test bigint, rmse double, baseline_rmse double",
    "is_serving boolean",
)
def promote_better_model(spark: SparkSession, tables: str) -> DataFrame:
    """Retrain on newer history and promote the model only if it lowers latest-quarter error."""
    return training.promote(
        rental_history(spark, tables), create_isolated_settings(spark, "promote")
    )


@returns(
    "record_id bigint, side string, count int, n_known int, recent_mean double",
    "plain_forecast double, recent_forecast double",
)
def train_day_ahead_model(spark: SparkSession, tables: str) -> DataFrame:
    """Compare forecasts with and without each station's recent demand as of the start of day."""
    settings = create_isolated_settings(spark, "day-ahead")
    return training.compare_day_ahead(rental_history(spark, tables), settings)


@returns("term string, coefficient double")
def linear_coefficients(spark: SparkSession, tables: str) -> DataFrame:
    """Return linear coefficients for hourly rentals, with code 4 as the reference category."""
    records = usable_records(spread(rental_history(spark, tables)))
    coefficients = least_squares.fit_coefficients(records)
    return create_small_dataframe(
        spark, coefficients.items(), "term string, coefficient double"
    )


@returns(
    "city_id bigint, n_rows bigint, own_rmse double, shared_rmse double, baseline_rmse double"
)
def city_linear_models(spark: SparkSession, tables: str) -> DataFrame:
    """Fit and store one linear model per city, and compare its RMSE with the shared model's."""
    city_models = least_squares.fit_by_city(
        usable_records(spread(rental_history(spark, tables)))
    )
    return (
        create_isolated_settings(spark, "city-models")
        .table("city_models")
        .replace(city_models)
    )


@returns(
    "station_id bigint, n_train bigint, n_test bigint",
    "factor double, shared_rmse double, scaled_rmse double",
)
def station_demand_factors(spark: SparkSession, tables: str) -> DataFrame:
    """Calibrate the shared boosted model per station; store factors and RMSE before and after."""
    split_history = with_stable_side(rental_history(spark, tables))
    holdout = Holdout.by_side(build_training_table(split_history, "station_id", "side"))
    factors = calibration.station_factors(
        fit_model("boosted", holdout.train), holdout.records
    )
    return (
        create_isolated_settings(spark, "station-factors")
        .table("station_factors")
        .replace(factors)
    )


@returns(
    "node_no int, feature string, threshold double, n_rows bigint, mean_count double"
)
def decision_tree_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a regression tree and return its nodes as decision rules that explain demand."""
    tree = fit_model("tree", build_training_table(rental_history(spark, tables)))
    return explain.tree_rules(spark, tree)


@returns("model_name string, feature string, importance double, place int")
def feature_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the thirteen input features by importance for each of the three tree models."""
    records = build_training_table(rental_history(spark, tables))
    models = run_concurrently(
        spark, (partial(fit_model, name, records) for name in TREE_MODELS)
    )
    return explain.input_importance(spark, dict(zip(TREE_MODELS, models, strict=True)))
