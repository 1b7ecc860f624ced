"""Detect benchmark contamination in documents using a set similarity join with prefix filtering.

Each window of a benchmark item is a set of (shingle, offset) pairs. A document span missing at most
m of them must contain at least one of any m + 1. Only that prefix is joined, using the shingles
that are rarest in the corpus; for exact containment, the prefix is the single rarest shingle.

Neither side is collected to the driver. A bounded-size bitmap filter drops most document shingles
before the shuffle. A larger benchmark lets more of them through but does not affect correctness.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    lit,
    row_number,
    shiftright,
    sort_array,
    split,
    when,
    zeroifnull,
    zip_with,
)

from spokecast.llm import arrays, frames, spans
from spokecast.llm.arrays import (
    LOWERCASE_PUNCTUATION_TO_SPACE,
    KEY_COLUMNS,
    KEY_SCHEMA,
    Columns,
    Words,
)

SHINGLE_WORDS = 3
FILTER_BITS_PER_TOKEN = 4096
MAX_FILTER_BITS = 1 << 27


def flag_contamination(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = 10,
    min_containment: float = 1.0,
) -> DataFrame:
    """Add `n_words`, `hit_spans` (word offsets), the sorted matching `item_ids`, and `contaminated`.

    `items` has `item_id` and `text`. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased. A window is `window_words` consecutive words of an item, or the
    whole item if it is shorter. It matches a document span of the same length that contains at least
    `min_containment` of its shingles at the same offsets; a value of 1 requires an exact match.

    Null and blank texts have no words in either input. Items with a null id still match but are
    omitted from `item_ids`, and duplicate items are listed once.
    """
    counted = frames.with_arrow_columns(
        docs, {"text": frames.text_bytes()}, _count_words, "n_words long"
    )
    joined = frames.join_results(
        counted, _find_contamination(docs, items, window_words, min_containment)
    )
    return joined.withColumns(
        {
            "contaminated": col("hit_spans").isNotNull(),
            "hit_spans": spans.spans_or_empty("hit_spans"),
            "item_ids": coalesce("item_ids", array()),
        }
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = 10,
    min_containment: float = 1.0,
) -> DataFrame:
    """Return the rows of `docs` that `flag_contamination` would not flag, unchanged."""
    contaminated = _find_contamination(docs, items, window_words, min_containment)
    return frames.join_results(docs, contaminated.select(*KEY_COLUMNS), "left_anti")


def _find_contamination(
    docs: DataFrame, items: DataFrame, length: int, min_containment: float
) -> DataFrame:
    """Materialise one row per contaminated document: `KEY_COLUMNS`, `hit_spans` and `item_ids`."""
    if length < 1 or not 0 < min_containment <= 1:
        raise ValueError("window_words must be positive, and min_containment in (0, 1]")
    item_windows = frames.stored(_item_windows(items, length))
    windows = item_windows.select("text").distinct()
    hits = frames.stored(
        _find_window_matches(
            frames.select_keyed_texts(docs), windows, length, min_containment
        )
    )

    bounds = (
        hits.select(*KEY_COLUMNS, "start", "end")
        .distinct()
        .groupBy(*KEY_COLUMNS)
        .agg(*spans.collect_span_bounds())
    )
    matched_items = (
        hits.select(*KEY_COLUMNS, "text").distinct().join(item_windows, "text")
    )
    item_ids = matched_items.groupBy(*KEY_COLUMNS).agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    return frames.stored(
        bounds.select(*KEY_COLUMNS, spans.merged_spans().alias("hit_spans")).join(
            item_ids, KEY_COLUMNS
        )
    )


def _item_windows(items: DataFrame, length: int) -> DataFrame:
    inputs = {"text": frames.text_bytes()}
    extract = partial(_extract_windows, length=length)
    windowed = frames.with_arrow_columns(
        items.select("item_id", "text"), inputs, extract, "windows array<binary>"
    )
    return windowed.select("item_id", explode("windows").alias("text")).distinct()


def _find_window_matches(
    texts: DataFrame, windows: DataFrame, length: int, min_containment: float
) -> DataFrame:
    """Return the window matches as `KEY_COLUMNS`, `start`, `end` and the window's `text`."""
    fields = "text binary, size int, width int, offset int, token long"
    shingles = frames.stored(frames.map_blocks(windows, _generate_shingles, fields))
    n_shingles = col("size") - col("width") + 1
    min_overlap = greatest(ceil(F.round(n_shingles * min_containment, 9)), lit(1))

    count_tokens = partial(_count_tokens, wanted=_broadcast_token_filter(shingles))
    counts = frames.map_blocks(texts, count_tokens, "token long, n long")
    frequencies = frames.stored(
        counts.groupBy("token").agg(F.sum("n").alias("frequency"))
    )
    by_frequency = Window.partitionBy("text").orderBy(
        zeroifnull("frequency"), "token", "offset"
    )
    rank = row_number().over(by_frequency)
    ranked = frames.join_lookup(shingles, frequencies, ["token"], "left").withColumn(
        "rank", rank
    )
    in_prefix = col("rank") <= n_shingles - min_overlap + 1
    prefixes = frames.stored(ranked.filter(in_prefix & col("frequency").isNotNull()))

    generate_probes = partial(
        _generate_probes, wanted=_broadcast_token_filter(prefixes), reach=length
    )
    fields = f"{KEY_SCHEMA}, token long, at int, n_words int, context_start int, context binary"
    start = col("at") - col("offset")
    long_enough = col("n_words") >= col("size")
    in_bounds = (start >= 0) & (start + col("size") <= col("n_words"))
    candidates = frames.map_blocks(texts, generate_probes, fields).join(
        prefixes, "token"
    )
    verified = candidates.filter(
        when(long_enough & in_bounds, _shingle_overlap(start) >= min_overlap)
    )
    return verified.select(
        *KEY_COLUMNS, start.alias("start"), (start + col("size")).alias("end"), "text"
    )


def _shingle_overlap(start: Column) -> Column:
    """Count the window's shingles that match the document when aligned at word offset `start`."""

    def split_words(column: str) -> Column:
        return split(col(column).cast("string"), " ")

    def update_overlap(acc: Column, is_match: Column) -> Column:
        run_length = when(is_match, acc[0] + 1).otherwise(0)
        return array(run_length, acc[1] + (run_length >= col("width")).cast("int"))

    doc_words = F.slice(
        split_words("context"), start - col("context_start") + 1, col("size")
    )
    word_matches = zip_with(
        doc_words,
        split_words("text"),
        lambda doc_word, item_word: doc_word == item_word,
    )
    return aggregate(word_matches, array(lit(0), lit(0)), update_overlap)[1]


class _TokenFilter(NamedTuple):
    """A bitmap membership filter for tokens, with no false negatives and few false positives."""

    bits: np.ndarray
    widths: list[int]

    def search(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each width, yield the start offsets and tokens of the shingles that pass the filter."""
        hasher = arrays.RollingHashes(words.joined, words.starts)
        for width in self.widths:
            tokens = hasher.of_width(width).view(np.int64)
            slots = self.bits[(tokens >> 38) & (len(self.bits) - 1)]
            starts = np.flatnonzero((slots >> ((tokens >> 32) & 63)) & 1)
            starts = starts[starts + width <= words.bounds[words.owners(starts) + 1]]
            yield starts, tokens[starts]


def _broadcast_token_filter(shingles: DataFrame) -> Broadcast:
    """Build and broadcast a `_TokenFilter`, capped at `MAX_FILTER_BITS` regardless of shingle count."""
    n_tokens, widths = shingles.agg(count("*"), collect_set("width")).first()
    n_slots = (
        min(
            1 << (max(n_tokens, 1) * FILTER_BITS_PER_TOKEN).bit_length(),
            MAX_FILTER_BITS,
        )
        // 64
    )
    slot = shiftright("token", 38).bitwiseAND(n_slots - 1).alias("slot")
    bit = expr("shiftleft(1L, int(shiftright(token, 32) & 63))")
    slot_masks = shingles.groupBy(slot).agg(bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(n_slots, np.int64)
    bits[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    return frames.share(shingles, _TokenFilter(bits, widths))


def _words(texts: pa.Array) -> Words:
    return Words.of(texts, LOWERCASE_PUNCTUATION_TO_SPACE)


def _count_words(texts: pa.Array) -> Columns:
    return {"n_words": _words(texts).counts()}


def _extract_windows(texts: pa.Array, length: int) -> Columns:
    words = _words(texts)
    sizes = np.minimum(words.counts(), length)
    window_counts = np.where(sizes > 0, words.counts() - sizes + 1, 0)
    starts = arrays.concat_ranges(words.bounds[:-1], window_counts)
    phrases = pa.array(
        words.phrases(starts, starts + np.repeat(sizes, window_counts)), pa.binary()
    )
    return {
        "windows": pa.ListArray.from_arrays(
            arrays.lengths_to_offsets(window_counts), phrases
        )
    }


def _generate_shingles(windows: pa.RecordBatch) -> Iterator[Columns]:
    words = _words(windows["text"])
    hasher = arrays.RollingHashes(words.joined, words.starts)
    sizes = words.counts()
    for width in range(1, SHINGLE_WORDS + 1):
        shingle_counts = np.where(
            np.minimum(sizes, SHINGLE_WORDS) == width, sizes - width + 1, 0
        )
        starts = arrays.concat_ranges(words.bounds[:-1], shingle_counts)
        window_indices = words.owners(starts)
        yield {
            "text": windows["text"].take(window_indices),
            "size": sizes[window_indices],
            "width": np.full(len(starts), width),
            "offset": starts - words.bounds[window_indices],
            "token": hasher.of_width(width).view(np.int64)[starts],
        }


def _count_tokens(rows: pa.RecordBatch, wanted: Broadcast) -> Iterator[Columns]:
    for _, tokens in wanted.value.search(_words(rows["text"])):
        yield dict(zip(("token", "n"), np.unique(tokens, return_counts=True)))


def _generate_probes(
    rows: pa.RecordBatch, wanted: Broadcast, reach: int
) -> Iterator[Columns]:
    words = _words(rows["text"])
    for starts, tokens in wanted.value.search(words):
        doc_indices = words.owners(starts)
        doc_start = words.bounds[doc_indices]
        doc_end = words.bounds[doc_indices + 1]
        context_start = np.maximum(starts - reach + 1, doc_start)
        yield {
            **arrays.take_keys(rows, doc_indices),
            "token": tokens,
            "at": starts - doc_start,
            "n_words": doc_end - doc_start,
            "context_start": context_start - doc_start,
            "context": words.phrases(
                context_start, np.minimum(starts + reach, doc_end)
            ),
        }
