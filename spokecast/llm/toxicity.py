"""Toxicity classifier using gradient-boosted trees on dense features, with isotonic calibration.

Features use a built-in word list and a learned lexicon of words and stems associated with toxic
labels. Labelled rows are split into folds, and each row's features use only the out-of-fold
lexicon. This prevents target leakage, so the trees learn how reliable the lexicon is on unseen
text. One fold is held out from tree training for calibration.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    crc32,
    desc,
    explode,
    get,
    length,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from spokecast.llm import frames
from spokecast.llm.arrays import Columns
from spokecast.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    count_terms,
    compute_dense_features,
)
from spokecast.operators.frames import cached, create_small_dataframe

FOLDS = 5
CALIBRATION_FOLD = 0
MAX_TERMS = 20_000
MAX_TERM_LENGTH = 40
# Lexicon inclusion thresholds: a term's G-test statistic against the label, and its weight.
MIN_EVIDENCE = 6.0
MIN_WEIGHT = 2.5
_BLOCK_BYTES = 1 << 22
_ROWS_PER_FIT_TASK = 20_000


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and a calibrated tree pipeline. If `stages` is None, every text scores `prior`."""

    lexicon: dict[str, float]
    stages: PipelineModel | None
    prior: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `toxicity` score in [0, 1] from each row's full `text`, treating null as empty."""
        if self.stages is None:
            return docs.withColumn("toxicity", lit(self.prior))
        row_struct = struct(*frames.columns_except(docs, ["toxicity"])).alias("row")
        features_df = _with_features(
            docs.select(row_struct, "text"), lit(0), [self.lexicon]
        )
        return self.stages.transform(features_df).select("row.*", "toxicity")

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below `threshold`, unchanged."""
        scored = self.score(docs.select(struct("*").alias("original"), "text"))
        return scored.filter(col("toxicity") < threshold).select("original.*")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        row = (list(self.lexicon.items()), self.stages is not None, self.prior)
        schema = "lexicon map<string, double>, has_stages boolean, prior double"
        create_small_dataframe(spark, [row], schema).write.parquet(f"{path}/lexicon")
        if self.stages is not None:
            self.stages.save(f"{path}/stages")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        lexicon, has_stages, prior = spark.read.parquet(f"{path}/lexicon").first()
        return cls(
            lexicon, PipelineModel.load(f"{path}/stages") if has_stages else None, prior
        )


def is_holdout() -> Column:
    """Return a predicate for the 20% of `doc_id` values held out for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    n_trees: int = 20,
    max_depth: int = 3,
    seed: int = 7,
) -> ToxicityModel:
    """Fit a model on the documents whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

    Up to `max_training_rows` documents are sampled by ID hash. Other labels and null IDs are
    ignored. Rows are deduplicated by ID, keeping the lexicographically smallest text, and then by
    text; a row is toxic if any of its duplicates is. Unless the training folds contain both
    classes, the model always predicts the fraction of toxic labels, or 0 if there are no labels.
    """
    sample = frames.stored(_sample_labelled_docs(docs, labels, max_training_rows, seed))
    class_counts = np.zeros((FOLDS, 2), int)
    for fold, label, count in sample.groupBy("fold", "label").count().collect():
        class_counts[fold, label] = count
    prior = float(class_counts[:, 1].sum() / max(class_counts.sum(), 1))
    if not np.delete(class_counts, CALIBRATION_FOLD, axis=0).sum(axis=0).all():
        return ToxicityModel({}, None, prior)

    *out_of_fold_lexicons, lexicon = _learn_lexicons(sample, class_counts)
    features_df = _with_features(sample, col("fold"), out_of_fold_lexicons).drop("text")
    n_partitions = 1 + int(class_counts.sum()) // _ROWS_PER_FIT_TASK
    gbt = GBTClassifier(
        maxIter=n_trees,
        maxDepth=max_depth,
        maxBins=128,
        stepSize=0.2,
        minInstancesPerNode=8,
        seed=seed,
    )
    with cached(
        frames.stored(features_df).coalesce(n_partitions).sortWithinPartitions("doc_id")
    ) as df:
        gbt_model = gbt.fit(df.filter(col("fold") != CALIBRATION_FOLD))
        calibration_df = gbt_model.transform(df.filter(col("fold") == CALIBRATION_FOLD))
        return ToxicityModel(
            lexicon, PipelineModel([gbt_model, _fit_calibrator(calibration_df)]), prior
        )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    label = col("toxic").try_cast("int")
    valid_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )
    matched_labels = valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
    id_hash = xxhash64("doc_id", lit(seed))
    sampled_labels = broadcast(
        matched_labels.orderBy(id_hash, "doc_id").limit(max_rows)
    )
    texts = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    by_id = texts.groupBy("doc_id", "label").agg(
        F.min(frames.valid_text()).alias("text")
    )
    # Deduplicate by text so that duplicates cannot leak labels across folds.
    deduped = by_id.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), F.max("label").alias("label")
    )
    return deduped.withColumn("fold", pmod(id_hash, lit(FOLDS)).cast("int"))


def _learn_lexicons(
    sample: DataFrame, class_counts: np.ndarray
) -> list[dict[str, float]]:
    """Return each fold's out-of-fold lexicon, then the full one, each capped at `MAX_TERMS`.

    A term's weight is the log ratio of its smoothed rates in toxic and clean texts.
    """
    partial_counts = frames.map_blocks(
        sample, _count_terms_by_fold, "term string, counts array<float>", _BLOCK_BYTES
    )
    totals = array(*(F.sum(col("counts")[i]) for i in range(2 * FOLDS))).alias("counts")
    terms = (
        partial_counts.filter(length("term") <= MAX_TERM_LENGTH)
        .groupBy("term")
        .agg(totals)
    )

    def count_out_of_fold(counts: Column, label: int, excluded_fold: Column) -> Column:
        excluded_count = coalesce(get(counts, 2 * excluded_fold + label), lit(0))
        return sum(counts[2 * fold + label] for fold in range(FOLDS)) - excluded_count

    candidates = terms.filter(count_out_of_fold(col("counts"), 1, lit(FOLDS)) > 1)
    by_fold = candidates.withColumn("left_out", explode(sequence(lit(0), lit(FOLDS))))
    by_fold = by_fold.withColumn(
        "sizes", lit(class_counts.ravel().tolist())
    ).withColumns(
        {
            f"{prefix}{class_name}": count_out_of_fold(
                col(column), label, col("left_out")
            ).cast("double")
            for prefix, column in (("", "counts"), ("all_", "sizes"))
            for label, class_name in enumerate(("clean", "toxic"))
        }
    )
    toxic, clean, all_toxic, all_clean = map(
        col, ("toxic", "clean", "all_toxic", "all_clean")
    )
    weight = log((toxic + 0.5) / (all_toxic + 1)) - log((clean + 0.5) / (all_clean + 1))
    per_class_ll = _log_likelihood(toxic, all_toxic) + _log_likelihood(clean, all_clean)
    g_stat = 2 * (per_class_ll - _log_likelihood(toxic + clean, all_toxic + all_clean))
    scored = by_fold.select(
        "left_out", "term", weight.alias("weight"), g_stat.alias("evidence")
    )
    selected = scored.filter(
        (col("evidence") > MIN_EVIDENCE) & (col("weight") >= MIN_WEIGHT)
    )
    rank = row_number().over(
        Window.partitionBy("left_out").orderBy(desc("evidence"), "term")
    )

    lexicons = [{} for _ in range(FOLDS + 1)]
    for row in (
        selected.withColumn("rank", rank).filter(col("rank") <= MAX_TERMS).collect()
    ):
        lexicons[row.left_out][row.term] = row.weight
    return lexicons


def _log_likelihood(successes: Column, trials: Column) -> Column:
    """Return the log-likelihood of `successes` in `trials` at the maximum-likelihood rate."""
    return sum(
        when(n > 0, n * log(n / trials)).otherwise(0.0)
        for n in (successes, trials - successes)
    )


def _count_terms_by_fold(rows: pa.RecordBatch) -> Iterator[Columns]:
    group_ids = 2 * rows["fold"].to_numpy() + rows["label"].to_numpy()
    for terms, counts in count_terms(rows["text"], group_ids, 2 * FOLDS):
        yield {"term": terms, "counts": _to_list_array(counts)}


def _with_features(
    rows: DataFrame, lexicon_idx: Column, lexicons: list[dict[str, float]]
) -> DataFrame:
    """Add a `features` vector column, using the lexicon at `lexicon_idx` for each row."""
    broadcast_lexicons = frames.share(rows, [Lexicon.of(terms) for terms in lexicons])
    inputs = {"text": frames.valid_text(), "choice": lexicon_idx}
    extract = partial(_extract_features, lexicons=broadcast_lexicons)
    features_df = frames.with_arrow_columns(
        rows, inputs, extract, "features array<double>", _BLOCK_BYTES
    )
    vector = array_to_vector("features")
    metadata = {"ml_attr": {"num_attrs": len(FEATURES)}}
    return features_df.withColumn("features", vector).withMetadata("features", metadata)


def _extract_features(
    texts: pa.Array, choices: pa.Array, lexicons: Broadcast
) -> Columns:
    features = np.empty((len(texts), len(FEATURES)))
    for lexicon_idx in np.unique(choices):
        mask = choices.to_numpy() == lexicon_idx
        features[mask] = compute_dense_features(
            texts.filter(mask), lexicons.value[lexicon_idx]
        )
    return {"features": _to_list_array(features)}


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _fit_calibrator(scored: DataFrame):
    """Fit an isotonic regression from the predicted probability to the observed toxic rate.

    Low-weight points at (0, 0) and (1, 1) stabilise the fit on small or single-class samples.
    """
    observed = scored.select(vector_to_array("probability"), "label", lit(1.0))
    endpoints = [([1.0, 0.0], 0, 0.01), ([0.0, 1.0], 1, 0.01)]
    schema = "probability array<double>, label int, weight double"
    points = create_small_dataframe(scored.sparkSession, endpoints, schema).union(
        observed
    )
    isotonic = IsotonicRegression(
        featuresCol="probability",
        featureIndex=1,
        weightCol="weight",
        predictionCol="toxicity",
    )
    return isotonic.fit(
        points.withColumn("probability", array_to_vector("probability"))
    )
