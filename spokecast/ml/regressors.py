"""The four regressors, each fitted as a pipeline that includes its feature encoding."""

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorSlicer
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from spokecast.ml.features import (
    FEATURE_NAMES,
    fit_encoding_stages,
    build_labelled_vectors,
    linear_terms,
)
from spokecast.operators.records import with_calendar_parts
from spokecast.operators.splits import SEED
from spokecast.schema import LABEL, RECORD_SCHEMA

MODEL_NAMES = ("boosted", "forest", "linear", "tree")

# Tree-based estimators and their default hyperparameters.
TREE_PARAMS = {"maxDepth": 5, "maxBins": 32}
TREE_MODELS = {
    "boosted": (GBTRegressor, {"maxIter": 20, "stepSize": 0.1, "lossType": "squared"}),
    "forest": (
        RandomForestRegressor,
        {"numTrees": 20, "featureSubsetStrategy": "onethird"},
    ),
    "tree": (DecisionTreeRegressor, {}),
}

# Boosting runs every task a hundred times. With far fewer rows, task launch overhead dominates.
TASK_ROWS_SETTING = "spark.spokecast.rowsPerFitTask"
TASK_ROWS = 40_000

# Tree training caches rows deserialised and reads about 400 bytes per row on every pass. On disk a
# row takes about ten bytes, so file split size does not bound a training task's memory use.
MAX_TASK_ROWS_SETTING = "spark.spokecast.maxRowsPerFitTask"
MAX_TASK_ROWS = 500_000

# Round-robin repartitioning is not exactly even, so target only this fraction of the row limit.
TASK_FILL_RATIO = 0.9


class NoTrainingRows(ValueError):
    """Raised when there are no rows to train a model on."""


def fit_model(
    name: str,
    records: DataFrame,
    seed: int = SEED,
    *,
    n_rows: int | None = None,
    extra: Sequence[str] = (),
    **params: object,
) -> PipelineModel:
    """Fit the regressor `name` on usable, labelled records. `params` override its defaults.

    Training scans `records` several times, so pass a materialised table rather than a long plan.
    Passing the row count as `n_rows` saves one scan. Tree models also train on the `extra` columns.
    """
    if name not in MODEL_NAMES:
        raise ValueError(
            f"unknown model {name!r}; choose from {', '.join(MODEL_NAMES)}"
        )
    n_rows = records.count() if n_rows is None else n_rows
    if not n_rows:
        raise NoTrainingRows(f"no usable rows to fit the {name} model on")
    rows_per_task = int(
        records.sparkSession.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS))
    )
    records = records.coalesce(ceil(n_rows / rows_per_task))
    if name == "linear":
        stages = _linear_stages(records, params)
    else:
        records = _repartition_if_oversized(records, n_rows, [*RECORD_SCHEMA, *extra])
        estimator, defaults = TREE_MODELS[name]
        stages = [
            estimator(
                labelCol=LABEL, seed=seed, **{**TREE_PARAMS, **defaults, **params}
            )
        ]
    if name == "forest":
        stages = _clip_to_label_range(*stages, records)
    fitted = Pipeline(stages=stages).fit(build_labelled_vectors(records, extra))
    return PipelineModel([*fit_encoding_stages(records, extra), *fitted.stages])


def _repartition_if_oversized(
    records: DataFrame, n_rows: int, columns: Sequence[str]
) -> DataFrame:
    """Repartition `records` evenly if any partition exceeds the per-task row limit."""
    spark = records.sparkSession
    max_rows = int(spark.conf.get(MAX_TASK_ROWS_SETTING, str(MAX_TASK_ROWS)))
    # Use the maximum, not the mean: a date filter leaves some partitions full and others empty.
    max_partition_size = (
        records.groupBy(spark_partition_id()).count().agg(F.max("count"))
    )
    if n_rows <= max_rows or max_partition_size.first()[0] <= max_rows:
        return records
    cores = spark.sparkContext.defaultParallelism
    n_partitions = cores * ceil(n_rows / (cores * max_rows * TASK_FILL_RATIO))
    # Sort for reproducibility: seeded sampling depends on row order, which varies after a shuffle.
    return (
        records.select(*columns)
        .repartition(n_partitions)
        .sortWithinPartitions(*columns)
    )


def _clip_to_label_range(forest: RandomForestRegressor, records: DataFrame) -> list:
    # A tree with an empty bootstrap sample predicts 0, the only cause of out-of-range predictions.
    low, high = records.agg(F.min(LABEL), F.max(LABEL)).first()
    clip_sql = f"SELECT *, least(greatest(tree_mean, {low}D), {high}D) AS prediction FROM __THIS__"
    return [forest.setPredictionCol("tree_mean"), SQLTransformer(statement=clip_sql)]


def _linear_stages(records: DataFrame, params: dict) -> list:
    # Constant features make the normal equations singular. Dropping them lets Spark solve exactly;
    # the tight tolerance is for its fallback solver when the remaining features are collinear.
    terms = linear_terms()
    varies = records.agg(
        *(F.min(term) < F.max(term) for term in terms.values())
    ).first()
    indices = [
        FEATURE_NAMES.index(term)
        for term, keep in zip(terms, varies, strict=True)
        if keep
    ]
    defaults = {"solver": "normal", "regParam": 0.0, "tol": 1e-12, "maxIter": 1000}
    return [
        VectorSlicer(inputCol="features", outputCol="varying", indices=indices or [0]),
        LinearRegression(
            featuresCol="varying", labelCol=LABEL, **{**defaults, **params}
        ),
    ]


def with_forecast(
    model: PipelineModel, records: DataFrame, output_col: str = LABEL
) -> DataFrame:
    """Add the model's forecast to batch or streaming records, without rounding or clipping."""
    scored = model.transform(with_calendar_parts(records))
    return scored.select(*records.columns, col("prediction").alias(output_col))


def with_forecasts(
    models: Mapping[str, PipelineModel], records: DataFrame
) -> DataFrame:
    """Add `<name>_forecast` for each of the named models."""
    for name, model in models.items():
        records = with_forecast(model, records, f"{name}_forecast")
    return records
