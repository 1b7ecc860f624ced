"""Remove long word sequences duplicated from earlier documents, using fixed-block anchors.

Each document is split into blocks of half of `min_words`, so any repeat of `min_words` words
contains a whole block of its source document.

1. Every block-length rolling window probes the block index. Consecutive windows are shuffled as one
   bundle under a routing key, a short phrase that identical windows share. Each routing key has a
   bitmask of its blocks' hashes, which filters out most windows after the shuffle.
2. Each hit is extended in both directions, word by word, against the block's first occurrence in
   the corpus. A block shared by a million documents costs a million extensions.
3. A block can also occur in later contexts that differ from the first. The `min_words` windows
   around such a block that step 2 left unresolved are matched with each other by SHA-256.
"""

import hashlib
import operator
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    floor,
    inline,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from spokecast.llm import arrays, frames, spans
from spokecast.llm.arrays import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    WHITESPACE_TO_SPACE,
    Columns,
    Words,
)

ROUTING_KEY_WORDS = 6
# Reference text is fetched in tiles of this many words, plus the margins needed to extend a hit.
TILE_WORDS = 128

_REFERENCE_KEY = ["ref_id", "ref_tag"]
# Position `start` in the document aligns with position `start + shift` in the reference.
_DIAGONAL_KEY = [*KEY_COLUMNS, *_REFERENCE_KEY, "shift"]
_REPEAT_SCHEMA = "ref_id long, ref_tag int, shift int, start int, end int"
_WORD_WITH_WHITESPACE = re.compile(rb"\S+\s*")


def find_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Return one row per repeat: `doc_id`, `start`, `end`, `source_doc_id` and `source_start`.

    Offsets are in words, split on ASCII whitespace. Each range [`start`, `end`) has at least
    `min_words` words and occurs verbatim in the earlier document. The rows cover every repeated
    window but do not list every source that contains it. Null, empty and short texts produce no
    rows. Repeats within a document and duplicate input rows are ignored.
    """
    by_diagonal = (
        _find_exact_repeats(docs, min_words)
        .groupBy(*_DIAGONAL_KEY)
        .agg(*spans.collect_span_bounds())
    )
    return by_diagonal.select(
        "id", "ref_id", "shift", inline(spans.merged_spans())
    ).select(
        frames.key_to_doc_id("id").alias("doc_id"),
        "start",
        "end",
        frames.key_to_doc_id("ref_id").alias("source_doc_id"),
        (col("start") + col("shift")).alias("source_start"),
    )


def remove_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Add `removed_spans` (the word ranges covered by `find_repeats`), `n_words` and `kept_text`.

    Words are removed with their trailing whitespace; other whitespace is preserved. No rows are
    dropped, and null text yields an empty `kept_text`.
    """
    by_document = (
        _find_exact_repeats(docs, min_words)
        .groupBy(*KEY_COLUMNS)
        .agg(*spans.collect_span_bounds())
    )
    merged = frames.stored(
        by_document.select(*KEY_COLUMNS, spans.merged_spans().alias("removed_spans"))
    )
    with_spans = frames.join_results(docs, merged)
    with_spans = with_spans.withColumn(
        "removed_spans", spans.spans_or_empty("removed_spans")
    )
    inputs = {"text": frames.text_bytes(), "spans": col("removed_spans")}
    deduplicated = frames.with_arrow_columns(
        with_spans, inputs, _remove_word_spans, "n_words long, kept_text binary"
    )
    return deduplicated.withColumn("kept_text", col("kept_text").cast("string"))


def _find_exact_repeats(docs: DataFrame, window: int) -> DataFrame:
    """Return exact repeats as `_DIAGONAL_KEY`, `start` and `end`; they may overlap on a diagonal."""
    if window < 1:
        raise ValueError("min_words must be positive")
    block = (window + 1) // 2
    texts = frames.select_keyed_texts(docs)
    chains = frames.stored(
        _build_hit_chains(_find_candidate_windows(texts, block), block)
    )
    excerpts = frames.stored(_build_excerpts(texts, chains, block, window))

    chain = struct(*_REFERENCE_KEY, "shift", "hits", "ref_start", "excerpt")
    with_excerpts = frames.join_lookup(
        chains, excerpts, [*_REFERENCE_KEY, "tile"], "left"
    )
    by_document = with_excerpts.groupBy(*KEY_COLUMNS).agg(
        collect_list(when(col("tile").isNotNull(), chain)).alias("chains"),
        flatten(collect_list("contested")).alias("contested"),
    )
    extend_fn = partial(_extend_hits, block=block, window=window)
    schema = (
        f"{KEY_SCHEMA}, repeats array<struct<{_REPEAT_SCHEMA}>>,"
        " open array<struct<start int, high long, low long>>"
    )
    hit_texts = frames.join_lookup(texts, frames.stored(by_document), KEY_COLUMNS)
    extended = frames.stored(frames.map_blocks(hit_texts, extend_fn, schema))
    digest_matches = _match_unresolved_windows(
        extended.select(*KEY_COLUMNS, inline("open")), window
    )
    return extended.select(*KEY_COLUMNS, inline("repeats")).unionByName(digest_matches)


def _find_candidate_windows(texts: DataFrame, block: int) -> DataFrame:
    """Return rolling windows that may match a block: `KEY_COLUMNS`, `start` and a `probe` hash."""
    bundle_fn = partial(_bundle_windows, block=block)
    by_route = frames.map_blocks(
        texts, bundle_fn, "route long, block_bit long"
    ).groupBy("route")
    masks = by_route.agg(when(count("*") > 1, bit_or("block_bit")).alias("mask"))
    nonzero_masks = frames.stored(masks.filter("mask != 0"))

    schema = f"{KEY_SCHEMA}, route long, first int, hashes array<int>"
    bundles = frames.join_lookup(
        frames.map_blocks(texts, bundle_fn, schema), nonzero_masks, ["route"]
    )
    windows = bundles.select("*", posexplode("hashes").alias("step", "hash"))
    windows = windows.filter(bit_get("mask", col("hash").bitwiseAND(63)) == 1)
    start = col("first") + col("step")
    probe = xxhash64("route", "hash")
    return frames.stored(
        windows.select(*KEY_COLUMNS, start.alias("start"), probe.alias("probe"))
    )


def _bundle_windows(rows: pa.RecordBatch, block: int) -> Iterator[Columns]:
    words = Words.of(rows["text"], WHITESPACE_TO_SPACE)
    rolling_hashes = arrays.RollingHashes(words.joined, words.starts)
    key_width = min(ROUTING_KEY_WORDS, block)
    routing_keys = rolling_hashes.of_width(key_width)
    runs = arrays.find_anchor_runs(routing_keys, words.bounds, key_width, block)
    hashes = (
        rolling_hashes.of_width(block)[
            arrays.concat_ranges(runs.first, runs.count)
        ].view(np.int64)
        >> 32
    )
    run_starts = runs.first - words.bounds[runs.owner]
    offsets = arrays.lengths_to_offsets(runs.count)
    # A run is no longer than a block, so at most one block starts in it.
    block_offsets = -run_starts % block
    block_hashes = hashes.take(offsets[:-1] + block_offsets, mode="clip")
    yield {
        **arrays.take_keys(rows, runs.owner),
        "route": routing_keys[runs.anchor].view(np.int64),
        "block_bit": np.where(block_offsets < runs.count, 1 << (block_hashes & 63), 0),
        "first": run_starts,
        "hashes": pa.ListArray.from_arrays(offsets, hashes),
    }


def _first_occurrence() -> Column:
    aliases = [*_REFERENCE_KEY, "ref_start"]
    occurrence = struct(
        *(
            col(name).alias(alias)
            for name, alias in zip([*KEY_COLUMNS, "start"], aliases)
        )
    )
    return F.min(occurrence).alias("first")


def _is_cross_document() -> Column:
    return (col("id") != col("ref_id")) | (col("tag") != col("ref_tag"))


def _build_hit_chains(probes: DataFrame, block: int) -> DataFrame:
    """Group each document's hit start positions into chains by diagonal and reference tile.

    A hit is `contested` if its block occurs three or more times, since two occurrences may then
    share a context that the first lacks. `tile` is null for chains not worth extending. That
    includes a single contested hit, since periodic text produces one per word, each on its own
    diagonal.
    """
    probe_stats = probes.groupBy("probe").agg(
        _first_occurrence(),
        F.max(struct(*KEY_COLUMNS)).alias("last"),
        bool_or(col("start") % block == 0).alias("is_block"),
        (count("*") > 2).alias("is_contested"),
    )
    shared_blocks = probe_stats.select("*", "first.*", "last.*").filter(
        col("is_block") & _is_cross_document()
    )
    block_index = frames.stored(
        shared_blocks.select("probe", *_REFERENCE_KEY, "ref_start", "is_contested")
    )

    # Hits in the same document as the first occurrence form a single chain with no diagonal.
    shift = when(_is_cross_document(), col("ref_start") - col("start"))
    tile = when(_is_cross_document(), floor(col("ref_start") / TILE_WORDS).cast("int"))
    should_extend = (size("hits") > 1) | (size("contested") == 0)
    return (
        frames.join_lookup(probes, block_index, ["probe"])
        .withColumns({"shift": shift, "tile": tile})
        .select(*_DIAGONAL_KEY, "tile", "start", "is_contested")
        .repartition(*_DIAGONAL_KEY, "tile")
        .groupBy(*_DIAGONAL_KEY, "tile")
        .agg(
            collect_set("start").alias("hits"),
            collect_set(when(col("is_contested"), col("start"))).alias("contested"),
        )
        .withColumn("tile", when(should_extend, col("tile")))
    )


def _build_excerpts(
    texts: DataFrame, chains: DataFrame, block: int, window: int
) -> DataFrame:
    """Extract the text of each reference tile needed to extend a chain, once per tile."""
    required_tiles = (
        chains.dropna(subset="tile").groupBy(*_REFERENCE_KEY).agg(collect_set("tile"))
    )
    references = frames.join_lookup(
        texts, frames.stored(required_tiles.toDF(*KEY_COLUMNS, "tiles")), KEY_COLUMNS
    )
    extract_fn = partial(_extract_tiles, block=block, window=window)
    schema = f"{KEY_SCHEMA}, tile int, ref_start int, excerpt binary"
    return frames.map_blocks(references, extract_fn, schema).withColumnsRenamed(
        dict(zip(KEY_COLUMNS, _REFERENCE_KEY))
    )


def _extract_tiles(rows: pa.RecordBatch, block: int, window: int) -> Iterator[Columns]:
    words = Words.of(rows["text"], WHITESPACE_TO_SPACE)
    tiles = rows["tiles"].flatten().to_numpy()
    row_indices = np.repeat(np.arange(len(rows)), rows["tiles"].value_lengths())
    starts = np.maximum(tiles * TILE_WORDS - (window - block), 0)
    ends = np.minimum(
        (tiles + 1) * TILE_WORDS + window - 1, words.counts()[row_indices]
    )
    excerpts = words.phrases(
        words.bounds[row_indices] + starts, words.bounds[row_indices] + ends
    )
    yield {
        **arrays.take_keys(rows, row_indices),
        "tile": tiles,
        "ref_start": starts,
        "excerpt": excerpts,
    }


def _extend_hits(rows: pa.RecordBatch, block: int, window: int) -> Iterator[Columns]:
    """Yield each document's repeats and the digests of contested windows they do not cover."""
    words = Words.of(rows["text"], WHITESPACE_TO_SPACE)
    is_unresolved = np.zeros(words.bounds[-1], bool)
    all_repeats = []
    for row, text in enumerate(rows["text"].to_pylist()):
        doc_words, repeats, contested = (
            text.split(),
            [],
            rows["contested"][row].values.to_numpy(),
        )
        for chain in rows["chains"][row].as_py():
            diagonal = chain["ref_id"], chain["ref_tag"], chain["shift"]
            repeats += [
                (*diagonal, *span) for span in _extend_chain(doc_words, chain, window)
            ]
        all_repeats.append(repeats)

        # The window at `start` contains the blocks starting from `start` to `start + window - block`.
        prefix_counts = arrays.lengths_to_offsets(
            np.bincount(contested, minlength=len(doc_words))
        )
        starts = np.arange(len(doc_words) - window + 1)
        doc_unresolved = is_unresolved[words.bounds[row] :][: len(starts)]
        doc_unresolved[:] = (
            prefix_counts[starts + window - block + 1] > prefix_counts[starts]
        )
        for *_, start, end in repeats:
            doc_unresolved[start : end - window + 1] = False

    batch_positions = np.flatnonzero(is_unresolved)
    digests = _hash_windows(words, batch_positions, window)
    starts = batch_positions - words.bounds[words.owners(batch_positions)]
    windows = pa.StructArray.from_arrays([starts, *digests.T], ["start", "high", "low"])
    yield {
        **arrays.take_keys(rows, np.arange(len(rows))),
        "repeats": all_repeats,
        "open": pa.ListArray.from_arrays(
            np.searchsorted(batch_positions, words.bounds), windows
        ),
    }


def _extend_chain(
    words: list[bytes], chain: dict, window: int
) -> Iterator[tuple[int, int]]:
    """Extend each hit in a chain to the first mismatch on either side, within the excerpt."""
    offset = max(chain["ref_start"] - chain["shift"], 0)
    ref_words = chain["excerpt"].split()[offset + chain["shift"] - chain["ref_start"] :]
    match_mask = (
        bytes(map(operator.eq, words[offset : offset + len(ref_words)], ref_words))
        + b"\0"
    )
    end = -1
    for hit in sorted(chain["hits"]):
        if hit - offset > end:
            start = match_mask.rfind(0, 0, hit - offset) + 1
            end = match_mask.find(0, hit - offset)
            if end - start >= window:
                yield offset + start, offset + end


def _hash_windows(words: Words, window_starts: np.ndarray, window: int) -> np.ndarray:
    """Return the first 128 bits of each window's SHA-256 as two int64 values."""
    buffer = memoryview(words.joined)
    digests = bytearray()
    for start, end in zip(
        words.starts[window_starts].tolist(),
        words.starts[window_starts + window].tolist(),
    ):
        digests += hashlib.sha256(buffer[start:end]).digest()[:16]
    return np.frombuffer(digests, np.int64).reshape(-1, 2)


def _match_unresolved_windows(windows: DataFrame, window: int) -> DataFrame:
    digest_cols = ["high", "low"]
    digest_stats = windows.groupBy(*digest_cols).agg(
        _first_occurrence(), count("*").alias("places")
    )
    first_occurrences = frames.stored(
        digest_stats.filter("places > 1").select(*digest_cols, "first.*")
    )
    shift = col("ref_start") - col("start")
    end = col("start") + window
    duplicates = frames.join_lookup(windows, first_occurrences, digest_cols).filter(
        _is_cross_document()
    )
    return duplicates.select(
        *KEY_COLUMNS, *_REFERENCE_KEY, shift.alias("shift"), "start", end.alias("end")
    )


def _remove_word_spans(texts: pa.Array, removed_spans: pa.Array) -> Columns:
    cleaned_texts = texts.to_pylist()
    for row, doc_spans in enumerate(removed_spans.to_pylist()):
        if doc_spans:
            text = cleaned_texts[row]
            words = _WORD_WITH_WHITESPACE.findall(text)
            for span in doc_spans:
                words[span["start"] : span["end"]] = [b""] * (
                    span["end"] - span["start"]
                )
            cleaned_texts[row] = text[: len(text) - len(text.lstrip())] + b"".join(
                words
            )
    return {
        "n_words": Words.of(texts, WHITESPACE_TO_SPACE).counts(),
        "kept_text": cleaned_texts,
    }
