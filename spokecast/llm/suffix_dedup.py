"""Exact substring deduplication of a corpus using sparse suffix arrays.

A window is a substring of `min_bytes` bytes. Identical windows select the same short anchor, so
they can be compared after partitioning by the anchor's hash:

1. Count anchors across the corpus. An anchor that occurs only once has no duplicate windows.
2. Extract a piece for each remaining anchor: the bytes of the consecutive windows that selected it.
3. Sort pieces with the same anchor by the suffix starting at it, and by the reversed text before it
   (`suffix_sort`). Two windows are equal if their common prefix is long enough in both orders.

Step 3 first runs map-side to reduce duplicates before the shuffle. Hot anchors that remain, such as
boilerplate in many different contexts, are salted to avoid skew. Their pieces are compared within
each salt bucket, and the novel windows (first occurrences) of each bucket go through the steps
again, using the whole window as the anchor.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from spokecast.llm import arrays, frames, spans
from spokecast.llm.arrays import KEY_COLUMNS, KEY_SCHEMA, Columns
from spokecast.llm.suffix_sort import sort_suffixes

ANCHOR_BYTES = 32
SEGMENT_BYTES = 1 << 18
PIECES_PER_SORT = 10_000

_SEGMENT_KEY = [*KEY_COLUMNS, "start"]
_SPAN_SCHEMA = f"{KEY_SCHEMA}, start int, end int"
_PIECE_COLUMNS = ["anchor", *KEY_COLUMNS, "start", "lead", "text"]
# A comparison row with a non-null `end` is a repeated span. Otherwise it is a piece with novel
# windows, and these columns hold the start offsets of the first and last one within its text.
_NOVEL_COLUMNS = ["first_novel", "last_novel"]
_COMPARISON_SCHEMA = f"{_SPAN_SCHEMA}, anchor long, lead int, text binary, first_novel int, last_novel int"


def find_repeats(
    docs: DataFrame, min_bytes: int = 100, max_pieces: int = 1_000
) -> DataFrame:
    """Add `repeated_spans`: the maximal UTF-8 byte ranges that duplicate earlier text.

    A byte is repeated if it is in a substring of `min_bytes` bytes that also starts in an earlier
    document, or earlier in the same one; the occurrences may overlap. Null, empty and short texts
    have no spans. Duplicate input rows are not matched against each other. `max_pieces` limits the
    pieces per anchor sent to a single task and does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    segments = _split_into_segments(frames.select_keyed_texts(docs), min_bytes)
    spans_df = _find_repeated_spans(
        segments, min(ANCHOR_BYTES, min_bytes), min_bytes, max_pieces
    )
    by_document = spans_df.groupBy(*KEY_COLUMNS).agg(*spans.collect_span_bounds())
    merged = frames.stored(
        by_document.select(*KEY_COLUMNS, spans.merged_spans().alias("repeated_spans"))
    )
    joined = frames.join_results(docs, merged)
    return joined.withColumn("repeated_spans", spans.spans_or_empty("repeated_spans"))


def with_kept_bytes(df: DataFrame, whole_characters: bool = False) -> DataFrame:
    """Add `kept_bytes` to the result of `find_repeats`: the bytes outside `repeated_spans`.

    A span can split a multi-byte character. Set `whole_characters` to remove the entire character.
    """
    inputs = {"text": frames.text_bytes(), "spans": col("repeated_spans")}
    remove_spans = partial(_remove_spans, whole_characters=whole_characters)
    return frames.with_arrow_columns(df, inputs, remove_spans, "kept_bytes binary")


def remove_repeats(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove the spans found by `find_repeats` from `text`, expanded to character boundaries.

    All rows are retained, even if their text becomes empty. Null text stays null.
    """
    row_col = frames.temp_column_name()
    row_struct = struct("*").withField("text", lit(""))
    packed = docs.select("doc_id", "text", row_struct.alias(row_col))
    deduped = with_kept_bytes(find_repeats(packed, min_bytes), whole_characters=True)
    text = when(col("text").isNotNull(), col("kept_bytes").cast("string"))
    return deduped.select(col(row_col).withField("text", text).alias(row_col)).select(
        f"{row_col}.*"
    )


def _split_into_segments(texts: DataFrame, window: int) -> DataFrame:
    """Split texts into overlapping segments of bounded size, so each window is in one segment."""
    last_start = length("text") - window
    starts = explode(sequence(lit(0), last_start, lit(SEGMENT_BYTES)))
    segment = substring("text", col("start") + 1, lit(SEGMENT_BYTES + window - 1))
    eligible = texts.where(last_start >= 0)
    return eligible.withColumn("start", starts).select(
        *_SEGMENT_KEY, segment.alias("text")
    )


def _find_repeated_spans(
    segments: DataFrame, gram: int, window: int, max_pieces: int
) -> DataFrame:
    """Return spans whose union covers exactly the repeated windows in `segments`."""
    unique_runs = _find_unique_anchor_runs(segments, gram, window)
    joined = frames.join_lookup(segments, unique_runs, _SEGMENT_KEY, "left")
    extract = partial(_extract_pieces, gram=gram, window=window)
    spans_df, pieces = _materialise_comparisons(
        frames.map_blocks(joined, extract, _COMPARISON_SCHEMA)
    )

    if gram < window:
        bucket_counts = pieces.groupBy("anchor").agg(
            ceil(F.count("*") / max_pieces).alias("shares")
        )
        hot_anchors = frames.stored(bucket_counts.where("shares > 1"))
        if not hot_anchors.isEmpty():
            spans_df = spans_df.union(
                _find_hot_anchor_spans(
                    pieces.join(hot_anchors, "anchor"), window, max_pieces
                )
            )
            pieces = pieces.join(hot_anchors, "anchor", "left_anti")
    return spans_df.union(_compare_by_anchor(pieces, window, keep_novel=False))


def _find_hot_anchor_spans(
    pieces: DataFrame, window: int, max_pieces: int
) -> DataFrame:
    salted_key = xxhash64("anchor", pmod(xxhash64(*_SEGMENT_KEY), "shares"))
    compared = _compare_by_anchor(
        pieces.withColumn("anchor", salted_key), window, keep_novel=True
    )
    spans_df, novel = _materialise_comparisons(compared)
    first, last = map(col, _NOVEL_COLUMNS)
    text = substring("text", first + 1, last - first + window)
    trimmed = novel.select(
        *KEY_COLUMNS, (col("start") + first).alias("start"), text.alias("text")
    )
    return spans_df.union(_find_repeated_spans(trimmed, window, window, max_pieces))


def _materialise_comparisons(results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialise comparison results and split them into repeated spans and novel pieces."""
    results = frames.stored(results)
    is_span = col("end").isNotNull()
    return results.where(is_span).select(*KEY_COLUMNS, "start", "end"), results.where(
        ~is_span
    )


def _compare_by_anchor(pieces: DataFrame, window: int, keep_novel: bool) -> DataFrame:
    by_anchor = (
        pieces.select(*_PIECE_COLUMNS)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    compare = partial(_compare_stream, window=window, keep_novel=keep_novel)
    return frames.map_batches(
        by_anchor, compare, _COMPARISON_SCHEMA if keep_novel else _SPAN_SCHEMA
    )


def _find_unique_anchor_runs(segments: DataFrame, gram: int, window: int) -> DataFrame:
    """Return, per segment, the indices of the runs whose anchor is unique in the corpus.

    Selecting unique rather than repeated anchors avoids a join on the anchor: aggregating a
    single-row group preserves that row's source keys.
    """
    schema = f"anchor long, {KEY_SCHEMA}, start int, run int"
    anchors = frames.map_blocks(
        segments, partial(_generate_anchors, gram=gram, window=window), schema
    )
    source_keys = [F.min(name).alias(name) for name in (*_SEGMENT_KEY, "run")]
    unique = (
        anchors.groupBy("anchor")
        .agg(F.count("*").alias("n"), *source_keys)
        .where("n = 1")
    )
    by_segment = (
        unique.select(*_SEGMENT_KEY, "run")
        .repartition(*_SEGMENT_KEY)
        .groupBy(*_SEGMENT_KEY)
    )
    return frames.stored(by_segment.agg(collect_list("run").alias("lone_runs")))


def _runs(
    block: pa.RecordBatch, gram: int, window: int
) -> tuple[arrays.AnchorRuns, np.ndarray]:
    data, offsets = arrays.flatten_to_bytes(block["text"])
    hashes = arrays.RollingHashes(data).of_width(gram)
    runs = arrays.find_anchor_runs(hashes, offsets, gram, window)
    return runs, hashes[runs.anchor].view(np.int64)


def _generate_anchors(
    block: pa.RecordBatch, gram: int, window: int
) -> Iterator[Columns]:
    runs, anchors = _runs(block, gram, window)
    first_runs = np.searchsorted(runs.owner, np.arange(len(block)))
    yield {
        **arrays.take_keys(block, runs.owner),
        "anchor": anchors,
        "start": block["start"].take(runs.owner),
        "run": np.arange(len(anchors)) - first_runs[runs.owner],
    }


def _extract_pieces(block: pa.RecordBatch, gram: int, window: int) -> Iterator[Columns]:
    data, offsets = arrays.flatten_to_bytes(block["text"])
    runs, anchors = _runs(block, gram, window)
    unique_runs = block["lone_runs"]
    first_runs = np.searchsorted(runs.owner, np.arange(len(block)))
    unique_idx = (
        np.repeat(first_runs, unique_runs.value_lengths().fill_null(0))
        + unique_runs.flatten().to_numpy()
    )
    candidate_idx = np.delete(np.arange(len(anchors)), unique_idx)

    for chunk_start in range(0, len(candidate_idx), PIECES_PER_SORT):
        chunk_idx = candidate_idx[chunk_start : chunk_start + PIECES_PER_SORT]
        row_idx, first, count, anchor = (column[chunk_idx] for column in runs)
        pieces = {
            **arrays.take_keys(block, row_idx),
            "anchor": anchors[chunk_idx],
            "start": block["start"].to_numpy()[row_idx] + first - offsets[row_idx],
            "lead": anchor - first,
            "text": arrays.substrings(data, first, first + count + window - 1),
        }
        repeated, novel = _compare_pieces(pa.record_batch(pieces), window)
        yield from (repeated, _to_comparison_columns(novel))


def _compare_stream(
    batches: Iterator[pa.RecordBatch], window: int, keep_novel: bool
) -> Iterator[Columns]:
    """Compare anchor-sorted pieces in chunks, carrying over the last anchor's novel pieces."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for chunk_start in range(0, len(batch), PIECES_PER_SORT):
            parts = [*pending, batch.slice(chunk_start, PIECES_PER_SORT)]
            pieces = pa.concat_batches([part.select(_PIECE_COLUMNS) for part in parts])
            repeated, novel = _compare_pieces(pieces, window)
            is_finished = novel["anchor"].to_numpy() != novel["anchor"][-1].as_py()
            pending = [novel.filter(~is_finished)]
            yield repeated
            if keep_novel:
                yield _to_comparison_columns(novel.filter(is_finished))
    if keep_novel:
        yield from map(_to_comparison_columns, pending)


def _to_comparison_columns(novel: pa.RecordBatch) -> Columns:
    return {**dict(zip(novel.column_names, novel.columns)), "end": pa.nulls(len(novel))}


def _compare_pieces(
    pieces: pa.RecordBatch, window: int
) -> tuple[Columns, pa.RecordBatch]:
    """Return the repeated spans in `pieces` and the pieces with at least one novel window."""
    key_cols = ["anchor", *_SEGMENT_KEY]
    pieces = pieces.sort_by([(name, "ascending") for name in key_cols])
    pieces = pieces.filter(
        arrays.group_start_mask(*(pieces[name].to_numpy() for name in key_cols))
    )
    is_group_start = arrays.group_start_mask(pieces["anchor"].to_numpy())
    is_candidate = ~(is_group_start & np.append(is_group_start[1:], True))
    candidates = pieces.filter(is_candidate)

    novel_bounds = np.zeros((2, len(pieces)), np.int64)
    novel_bounds[1] = pc.binary_length(pieces["text"]).to_numpy() - window
    (first, last), novel_bounds[:, is_candidate] = _classify_windows(
        candidates, is_group_start[is_candidate], window
    )
    for name, starts in zip(_NOVEL_COLUMNS, novel_bounds):
        pieces = pieces.append_column(name, pa.array(starts))

    dup_idx = np.flatnonzero(last >= 0)
    ids, tags, starts = (candidates[name].to_numpy()[dup_idx] for name in _SEGMENT_KEY)
    # Use one representative row per document so that its spans can be merged.
    rows = (
        pd.Series(dup_idx)
        .groupby([ids, tags], sort=False)
        .transform("first")
        .to_numpy()
    )
    rows, start, end = arrays.merge_spans(
        rows, starts + first[dup_idx], starts + last[dup_idx] + window
    )
    repeated = dict.fromkeys(
        pieces.column_names, pa.nulls(len(rows))
    ) | arrays.take_keys(candidates, rows)
    return repeated | {"start": start, "end": end}, pieces.filter(novel_bounds[1] >= 0)


def _classify_windows(
    pieces: pa.RecordBatch, is_group_start: np.ndarray, window: int
) -> np.ndarray:
    """Return each piece's first and last start offsets of repeated and of novel windows, or -1.

    Pieces must be grouped by anchor, in corpus order. All windows of a piece overlap at its
    anchor, so the first and last also cover every window between them.
    """
    data, offsets = arrays.flatten_to_bytes(pieces["text"])
    prefix_lengths = pieces["lead"].to_numpy().astype(np.int64)
    suffix_lengths = np.diff(offsets) - prefix_lengths
    anchors = offsets[:-1] + prefix_lengths
    forward = sort_suffixes(data, anchors, suffix_lengths, is_group_start)
    backward = sort_suffixes(
        data[::-1], len(data) - anchors, prefix_lengths, is_group_start
    )

    bounds = np.full((2, 2, len(pieces)), -1)
    for lead in range(prefix_lengths.max(initial=-1) + 1):
        piece_idx = np.flatnonzero(
            (prefix_lengths >= lead) & (suffix_lengths >= window - lead)
        )
        window_keys = backward.classes(lead, piece_idx) * (len(pieces) + 1)
        window_keys += forward.classes(window - lead, piece_idx)
        is_duplicate = pd.Index(window_keys).duplicated()
        for (first, last), rows in zip(
            bounds, (piece_idx[is_duplicate], piece_idx[~is_duplicate])
        ):
            first[rows] = starts = prefix_lengths[rows] - lead
            last[rows] = np.maximum(last[rows], starts)
    return bounds


def _remove_spans(
    texts: pa.Array, repeats: pa.Array, whole_characters: bool
) -> Columns:
    def should_expand_span(text: bytes, offset: int) -> bool:
        return (
            whole_characters and 0 < offset < len(text) and text[offset] & 0xC0 == 0x80
        )

    kept_bytes = []
    for text, repeated_spans in zip(texts.to_pylist(), repeats.to_pylist()):
        parts, cursor = [], 0
        for span in repeated_spans:
            start = span["start"]
            while should_expand_span(text, start):
                start -= 1
            parts.append(text[cursor:start])
            cursor = span["end"]
            while should_expand_span(text, cursor):
                cursor += 1
        kept_bytes.append(b"".join([*parts, text[cursor:]]))
    return {"kept_bytes": kept_bytes}
