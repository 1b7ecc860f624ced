"""Quality filters with adaptive thresholds per language and source, implemented in Spark SQL.

German words are longer than English ones, and a code forum has more symbols than a newspaper, so no
fixed threshold suits them all. Each signal is summarised per language and source in a KLL quantile
sketch, and a document fails if it is an outlier relative to the quartiles of its own group.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    broadcast,
    col,
    concat_ws,
    count,
    flatten,
    get,
    greatest,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    length,
    lit,
    md5,
    regexp_count,
    regexp_extract_all,
    rlike,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from spokecast.llm import frames
from spokecast.llm.arrays import KEY_COLUMNS
from spokecast.operators.frames import with_columns_evaluated_once


class QualitySignal(NamedTuple):
    """A ratio of two `COUNT_COLUMNS` with an upper threshold, plus a lower one if `two_sided`.

    `least_spread` is a floor on the interquartile range, for groups where most values are equal.
    """

    name: str
    numerator: str
    denominator: str
    least_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        return col(self.numerator) / greatest(self.denominator, lit(1))


QUALITY_SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.4, two_sided=True),
    QualitySignal("symbol_rate", "n_symbols", "n_words", 0.03),
    QualitySignal("dup_line_share", "n_dup_lines", "n_lines", 0.1),
    QualitySignal("repeat_word_share", "n_repeat_words", "n_words", 0.1),
)
COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
]
GROUP = ["lang", "source"]
SKETCH_SIZE = 1_000
MAX_BROADCAST_GROUPS = 100_000

_WHITESPACE_CHARS = r"\x20\x09-\x0D"


def evaluate_quality(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    tolerance: float = 3.0,
    signals: Sequence[QualitySignal] = QUALITY_SIGNALS,
) -> DataFrame:
    """Add `COUNT_COLUMNS` (see `measure`), `base_failed`, `failed_signals` (names) and `kept`.

    The base rule rejects texts that are too short or repetitive to evaluate, including null and
    empty ones. All other rows, duplicates included, feed into `compute_adaptive_thresholds`. A null
    `lang` or `source` is grouped like any other value, and thresholds are inclusive.
    """
    keyed_docs = docs.select(*frames.document_key(), *GROUP, "text")
    metrics = frames.stored(measure(keyed_docs).drop("text"))
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    base_failed = (col("n_words") < min_words) | is_repetitive
    sketches = frames.stored(sketch_signals(metrics.filter(~base_failed), signals))
    thresholds = compute_adaptive_thresholds(sketches, tolerance, signals=signals)

    counts = frames.stored(
        metrics.select(*KEY_COLUMNS, *COUNT_COLUMNS).dropDuplicates(KEY_COLUMNS)
    )
    evaluated = apply_thresholds(frames.join_results(docs, counts), thresholds, signals)
    passes_checks = ~base_failed & (size("failed_signals") == 0)
    return evaluated.withColumns({"base_failed": base_failed, "kept": passes_checks})


def filter_quality(docs: DataFrame, **rules) -> DataFrame:
    """Return the rows that pass `evaluate_quality` under `rules`, with only the input columns."""
    row_col = frames.temp_column_name()
    evaluated = evaluate_quality(
        docs.select("doc_id", "text", *GROUP, struct("*").alias(row_col)), **rules
    )
    return evaluated.filter("kept").select(f"{row_col}.*")


def measure(docs: DataFrame) -> DataFrame:
    """Add `COUNT_COLUMNS`, all 0 for null or blank text. Words are split on ASCII whitespace.

    `word_chars` counts code points in words, `n_symbols` the characters `#*$%&|<>`, `n_lines` the
    non-blank lines, `n_dup_lines` those that duplicate an earlier line, and `n_repeat_words` the
    words in three-word windows that occur more than once.
    """
    words_col, lines_col, keys_col, windows_col = (
        frames.temp_column_name() for _ in range(4)
    )
    text = frames.valid_text()
    non_blank_pattern = lit(f"[^{_WHITESPACE_CHARS}]")
    token_exprs = {
        words_col: regexp_extract_all(text, lit(f"[^{_WHITESPACE_CHARS}]+"), 0),
        lines_col: F.filter(
            split(text, "\n"), lambda line: rlike(line, non_blank_pattern)
        ),
    }
    tokenized = with_columns_evaluated_once(docs, token_exprs)
    tokenized = with_columns_evaluated_once(
        tokenized, {keys_col: _window_keys(col(words_col))}
    )
    tokenized = with_columns_evaluated_once(
        tokenized, {windows_col: _candidate_windows(col(words_col), col(keys_col))}
    )
    count_exprs = {
        "n_words": size(words_col),
        "word_chars": length(concat_ws("", words_col)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_lines": size(lines_col),
        "n_dup_lines": size(lines_col) - size(array_distinct(lines_col)),
        "n_repeat_words": _count_repeated_words(col(windows_col)),
    }
    metrics = tokenized.withColumns(
        {name: expr.cast("long") for name, expr in count_exprs.items()}
    )
    return metrics.drop(words_col, lines_col, keys_col, windows_col)


def _window_keys(words: Column) -> Column:
    """Return sorted keys, one per three-word window: hash in the high 32 bits, start in the low."""

    def pack_key(word: Column, start: Column) -> Column:
        return shiftleft(xxhash64(word, words[start + 1], words[start + 2]), 32) + start

    first_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    return sort_array(transform(first_words, pack_key))


def _candidate_windows(words: Column, keys: Column) -> Column:
    """Return the windows with a duplicate hash as (`phrase`, `at`) structs, sorted by phrase."""

    def pair_if_same_hash(a: Column, b: Column) -> Column:
        return when(shiftright(a.bitwiseXOR(b), 32) == 0, array(a, b))

    def key_to_window(key: Column) -> Column:
        start = key.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", F.slice(words, start + 1, 3)).alias("phrase"),
            start.alias("at"),
        )

    matching_pairs = array_compact(
        zip_with(keys, F.slice(keys, 2, size(keys)), pair_if_same_hash)
    )
    return sort_array(transform(array_distinct(flatten(matching_pairs)), key_to_window))


def _count_repeated_words(windows: Column) -> Column:
    def is_repeated(window: Column, i: Column) -> Column:
        prev_phrase, next_phrase = (
            get(windows, i + offset)["phrase"] for offset in (-1, 1)
        )
        return (window["phrase"] == prev_phrase) | (window["phrase"] == next_phrase)

    positions = transform(
        F.filter(windows, is_repeated)["at"], lambda start: sequence(start, start + 2)
    )
    return size(array_distinct(flatten(positions)))


def sketch_signals(
    metrics: DataFrame, signals: Sequence[QualitySignal] = QUALITY_SIGNALS
) -> DataFrame:
    """Compute `n_docs` and a bounded-size sketch of each signal per `lang` and `source`.

    Each task pre-aggregates its rows before the shuffle, so a large source does not cause skew.
    """
    sketches = [
        kll_sketch_agg_double(s.value(), SKETCH_SIZE).alias(s.name) for s in signals
    ]
    return metrics.groupBy(*GROUP).agg(count("*").alias("n_docs"), *sketches)


def merge_sketches(
    sketches: DataFrame,
    by: Sequence[str] = GROUP,
    signals: Sequence[QualitySignal] = QUALITY_SIGNALS,
) -> DataFrame:
    """Merge `sketch_signals` rows, for example across crawls or across a language's sources."""
    merged = [kll_merge_agg_double(s.name, SKETCH_SIZE).alias(s.name) for s in signals]
    return sketches.groupBy(*by).agg(F.sum("n_docs").alias("n_docs"), *merged)


def compute_adaptive_thresholds(
    sketches: DataFrame,
    tolerance: float = 3.0,
    prior_docs: int = 200,
    signals: Sequence[QualitySignal] = QUALITY_SIGNALS,
) -> DataFrame:
    """Compute each signal's `low` and `high` thresholds per `lang` and `source`.

    Thresholds lie `tolerance` interquartile ranges beyond the quartiles. The upper quartile is
    estimated by reflecting the lower one about the median, since low-quality text inflates most
    signals and may contaminate the observed value. Language-level quantiles act as a prior with the
    weight of `prior_docs` documents, which stabilises the estimates for small sources.
    """

    def quantile_columns(prefix: str) -> list[Column]:
        ranks = array(lit(0.25), lit(0.5))
        get_quantile = kll_sketch_get_quantile_double
        return [
            get_quantile(signal.name, ranks).alias(prefix + signal.name)
            for signal in signals
        ]

    def compute_bounds(signal: QualitySignal) -> Column:
        weight = col("n_docs") / (col("n_docs") + prior_docs)
        observed = col(f"own_{signal.name}")
        prior = col(f"wider_{signal.name}")
        q1, median = (weight * observed[i] + (1 - weight) * prior[i] for i in (0, 1))
        margin = (tolerance + 0.5) * greatest(
            2 * (median - q1), lit(signal.least_spread)
        )
        low = median - margin if signal.two_sided else lit(0.0)
        return struct(low.alias("low"), (median + margin).alias("high")).alias(
            signal.name
        )

    lang_key = _hash_join_key("lang").alias("language")
    lang_quantiles = merge_sketches(sketches, ["lang"], signals).select(
        lang_key, *quantile_columns("wider_")
    )
    group_quantiles = sketches.select(
        *GROUP, lang_key, "n_docs", *quantile_columns("own_")
    )
    joined = frames.join_lookup(
        group_quantiles, frames.stored(lang_quantiles), ["language"]
    )
    return joined.select(*GROUP, *map(compute_bounds, signals))


def apply_thresholds(
    metrics: DataFrame,
    thresholds: DataFrame,
    signals: Sequence[QualitySignal] = QUALITY_SIGNALS,
) -> DataFrame:
    """Add `failed_signals` using the per-group output of `compute_adaptive_thresholds`.

    The array is empty for rows whose group has no thresholds.
    """
    key_col = frames.temp_column_name()
    bounds_col = frames.temp_column_name()
    bounds_struct = struct(*(signal.name for signal in signals)).alias(bounds_col)
    lookup = frames.stored(
        thresholds.select(_hash_join_key(*GROUP).alias(key_col), bounds_struct)
    )
    keyed_metrics = metrics.withColumn(key_col, _hash_join_key(*GROUP))
    if lookup.count() <= MAX_BROADCAST_GROUPS:
        joined = keyed_metrics.join(broadcast(lookup), key_col, "left")
    else:
        joined = frames.join_lookup(keyed_metrics, lookup, [key_col], "left")

    def name_if_failed(signal: QualitySignal) -> Column:
        bounds = col(bounds_col)[signal.name]
        return when(~signal.value().between(bounds["low"], bounds["high"]), signal.name)

    failed_signals = array_compact(array(*map(name_if_failed, signals)))
    return joined.withColumn("failed_signals", failed_signals).drop(key_col, bounds_col)


def _hash_join_key(*columns: str) -> Column:
    """Hash `columns` into a fixed-size, null-safe join key."""
    return md5(to_json(array(*(col(name).cast("string") for name in columns))))
