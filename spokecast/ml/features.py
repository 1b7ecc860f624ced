"""The feature vector used by all regressors for training and scoring.

The same vector is built in two ways. Saved models include Spark ML's built-in encoder and
assembler, so any Spark program can load them. Training and feature tables use column expressions,
which are cheaper per row; a tree model evaluates its input three times.
"""

from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spokecast.functions.datetimes import calendar_parts
from spokecast.operators.frames import create_small_dataframe
from spokecast.operators.records import usable_records, with_calendar_parts
from spokecast.schema import CODED_COLUMNS, CODES, LABEL, RECORD_SCHEMA, to_ddl

# The thirteen model inputs, in feature vector order.
INPUT_COLUMNS = (
    "holiday",
    "workingday",
    "temp",
    "atemp",
    "humidity",
    "windspeed",
    "season",
    "weather",
    "year",
    "month",
    "day",
    "hour",
    "minute",
)

# Each vector element as (input, code). Coded inputs are one-hot encoded starting from code 0. The
# last category is dropped, so the largest code is encoded as all zeros.
FEATURE_ELEMENTS = tuple(
    (name, code)
    for name in INPUT_COLUMNS
    for code in (range(max(CODES)) if name in CODED_COLUMNS else [None])
)
FEATURE_NAMES = tuple(
    name if code is None else f"{name}_{code}" for name, code in FEATURE_ELEMENTS
)


def prepare_model_inputs(records: DataFrame) -> DataFrame:
    """Add calendar parts to usable records and attach nominal metadata to the coded columns.

    The encoder reads its category sizes from this metadata, so it needs no pass over the data and
    the vector layout does not depend on which codes occur in the training rows.
    """
    metadata = {"ml_attr": {"type": "nominal", "num_vals": max(CODES) + 1}}
    annotated = {
        name: col(name).alias(name, metadata=metadata) for name in CODED_COLUMNS
    }
    return with_calendar_parts(
        records.select(*(annotated.get(c, c) for c in records.columns))
    )


def fit_encoding_stages(
    records: DataFrame, extra: Sequence[str] = ()
) -> list[Transformer]:
    """Fit the stages that build `features` from `prepare_model_inputs` and `extra` columns."""
    vector_cols = {name: f"{name}_vec" for name in CODED_COLUMNS}
    columns = [vector_cols.get(name, name) for name in (*INPUT_COLUMNS, *extra)]
    return [
        _fit_encoder(records, vector_cols),
        VectorAssembler(inputCols=columns, outputCol="features"),
    ]


def with_encoding(spark: SparkSession, pipeline: PipelineModel) -> PipelineModel:
    """Prepend an encoder for any `<code>_vec` column that `pipeline` reads but does not produce."""

    def get_columns(stage: Transformer, kind: str) -> set[str]:
        if isinstance(stage, PipelineModel):
            return {name for inner in stage.stages for name in get_columns(inner, kind)}
        params = {param.name: value for param, value in stage.extractParamMap().items()}
        return {*params.get(f"{kind}Cols", ()), params.get(f"{kind}Col", "")}

    required_inputs = get_columns(pipeline, "input") - get_columns(pipeline, "output")
    name_map = {name.lower(): name for name in required_inputs}
    vector_cols = {
        code: name_map[f"{code}_vec"]
        for code in CODED_COLUMNS
        if f"{code}_vec" in name_map
    }
    if not vector_cols:
        return pipeline
    empty_df = usable_records(create_small_dataframe(spark, [], to_ddl(RECORD_SCHEMA)))
    return PipelineModel([_fit_encoder(empty_df, vector_cols), *pipeline.stages])


def _fit_encoder(records: DataFrame, vector_cols: dict[str, str]) -> Transformer:
    encoder = OneHotEncoder(
        inputCols=list(vector_cols), outputCols=list(vector_cols.values())
    )
    return encoder.fit(prepare_model_inputs(records))


def feature_expressions() -> dict[str, Column]:
    """Map each feature name to its column expression over usable records."""
    parts = calendar_parts(col("datetime"))
    return {
        term: (parts.get(name, col(name)) if code is None else col(name) == code).cast(
            "double"
        )
        for term, (name, code) in zip(FEATURE_NAMES, FEATURE_ELEMENTS, strict=True)
    }


def linear_terms() -> dict[str, Column]:
    """Return the feature expressions except those for code 0, which no usable record has."""
    unused = {f"{name}_0" for name in CODED_COLUMNS}
    return {
        term: expr for term, expr in feature_expressions().items() if term not in unused
    }


def with_feature_array(records: DataFrame) -> DataFrame:
    """Add `features` as a plain array to a batch or streaming DataFrame of usable records.

    The feature names are stored in the column metadata.
    """
    array = F.array(*feature_expressions().values())
    return records.select(
        "*", array.alias("features", metadata={"slot_names": FEATURE_NAMES})
    )


def build_labelled_vectors(records: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Build the `features` vector and label from usable records for training a regressor."""
    vector = array_to_vector(F.array(*feature_expressions().values(), *extra))
    return records.select(vector.alias("features"), col(LABEL).cast("double"))
