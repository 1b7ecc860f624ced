"""SimHash near-duplicate detection, using the bit counts of fingerprint segments as join keys.

Each fingerprint is embedded as a point with one coordinate per segment: its number of set bits.
Flipping a bit moves the point by one, so the Manhattan distance between two points is a lower bound
on the Hamming distance between their fingerprints.

A single grid over all coordinates would give each cell thousands of neighbours to search. Instead,
the coordinates are split into bands. Points within distance d differ in at most d bands, so they
share a cell in one of the grids that omit d bands. Pairs within a cell are filtered by Manhattan
distance and then by Hamming distance, and each task emits only a spanning forest of its edges.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from spokecast.llm import arrays, frames
from spokecast.llm.arrays import (
    LOWERCASE_WHITESPACE_TO_SPACE,
    KEY_COLUMNS,
    KEY_SCHEMA,
    Columns,
    Words,
)
from spokecast.llm.components import connected_components, union_components

FINGERPRINT_BITS = 64
HASH_SEED = 42
# Grids are refined until a cell is expected to hold at most this many unrelated points, or until
# further refinement would exceed MAX_GRIDS.
POINTS_PER_CELL = 16
MAX_GRIDS = 500
# Up to this many buckets, comparing all pairs of a cell in one task is cheaper than salting it.
MAX_ALL_PAIRS_BUCKETS = 4
EDGES_PER_UNION = 50_000
SHINGLES_PER_BATCH = 1 << 17


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Add `fingerprint`, a signed 64-bit integer, and `component_id`, the group's minimum `doc_id`.

    Fingerprints that differ in at most `max_distance` bits share an edge, and each connected
    component is a group. A text with fewer than `shingle_words` words is a single shingle. Null or
    blank text has fingerprint 0, which is matched like any other. A group without ids has a null
    `component_id`.
    """
    members = _assign_duplicate_groups(docs, shingle_words, max_distance)
    groups = members.select(
        *KEY_COLUMNS,
        "fingerprint",
        frames.key_to_doc_id("first.id").alias("component_id"),
    )
    return frames.join_results(docs, frames.stored(groups))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the first document of each `group_near_duplicates` group, dropping duplicate rows."""
    members = _assign_duplicate_groups(docs, shingle_words, max_distance)
    canonical_keys = frames.stored(
        members.filter(struct(*KEY_COLUMNS) == col("first")).select(*KEY_COLUMNS)
    )
    return frames.join_results(docs, canonical_keys, "left_semi", once=True)


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each document's `KEY_COLUMNS`, `fingerprint` and `first`, its group's minimum key."""
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    fingerprints = frames.map_blocks(
        frames.select_keyed_texts(docs),
        fingerprint_fn,
        f"{KEY_SCHEMA}, fingerprint long",
    )
    fingerprints = frames.stored(fingerprints.distinct())
    # Deduplicate by fingerprint so that any number of copies is processed as one row.
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min(struct(*KEY_COLUMNS)).alias("first")
    )
    distinct = frames.stored(distinct)
    components = connected_components(find_spanning_edges(distinct, max_distance))
    with_component = partial(_with_component, components=components)
    canonical_keys = (
        with_component(distinct).groupBy("component").agg(F.min("first").alias("first"))
    )
    return frames.join_lookup(
        with_component(fingerprints), frames.stored(canonical_keys), ["component"]
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add `component`, defaulting to the fingerprint itself when it has no edges."""
    lookup = components.withColumnRenamed("node", "fingerprint")
    joined = frames.join_lookup(rows, lookup, ["fingerprint"], "left")
    return joined.withColumn("component", coalesce("component", "fingerprint"))


def _compute_fingerprints(
    rows: pa.RecordBatch, shingle_words: int
) -> Iterator[Columns]:
    words = Words.of(rows["text"], LOWERCASE_WHITESPACE_TO_SPACE)
    widths = np.minimum(words.counts(), shingle_words)
    shingle_counts = np.where(widths > 0, words.counts() - widths + 1, 0)
    shingle_starts = arrays.concat_ranges(words.bounds[:-1], shingle_counts)
    shingle_rows = np.repeat(np.arange(len(rows)), shingle_counts)

    votes = np.zeros((FINGERPRINT_BITS, len(rows)), np.int64)
    for offset in range(0, len(shingle_starts), SHINGLES_PER_BATCH):
        starts, row_indices = (
            column[offset : offset + SHINGLES_PER_BATCH]
            for column in (shingle_starts, shingle_rows)
        )
        shingles = words.phrases(starts, starts + widths[row_indices])
        hashes = np.array(
            [xxhash.xxh64_intdigest(shingle, HASH_SEED) for shingle in shingles], "<u8"
        )
        hash_bytes = hashes.view(np.uint8).reshape(-1, 8).T.copy()
        doc_starts = np.flatnonzero(arrays.group_start_mask(row_indices))
        for bit in range(FINGERPRINT_BITS):
            is_set = (hash_bytes[bit // 8] >> bit % 8) & 1
            votes[bit, row_indices[doc_starts]] += np.add.reduceat(
                is_set, doc_starts, dtype=np.int32
            )
    majority_bits = np.packbits(
        (2 * votes > shingle_counts).T, axis=1, bitorder="little"
    )
    fingerprints = np.ascontiguousarray(majority_bits).view("<i8").ravel()
    yield {**arrays.take_keys(rows, np.arange(len(rows))), "fingerprint": fingerprints}


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = 4,
    segment_bits: int = 2,
    tile_points: int = 1_000,
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the full near-duplicate graph.

    `fingerprints` must be a materialised table of distinct `fingerprint` values. Skewed cells are
    salted into buckets of about `tile_points` points to spread them across tasks. Points are
    compared within each bucket first, then across buckets where that could still merge components.
    Neither `tile_points` nor `segment_bits` affects the resulting components.
    """
    if not 0 < segment_bits <= 32 or FINGERPRINT_BITS % segment_bits:
        raise ValueError("segment_bits must be 1, 2, 4, 8, 16 or 32")
    if not 0 <= max_distance < FINGERPRINT_BITS // segment_bits:
        raise ValueError("max_distance must be less than the number of segments")
    masks = _grid_masks(fingerprints.count(), max_distance, segment_bits)
    points = fingerprints.select("fingerprint", _embedding(segment_bits).alias("point"))
    grid_points = points.select("*", posexplode(lit(masks)).alias("grid", "mask"))
    cell_key = xxhash64("grid", col("point").bitwiseAND(col("mask"))).alias("cell")
    cells = grid_points.select("fingerprint", "point", cell_key)

    bucket_counts = cells.groupBy("cell").agg(
        ceil(count("*") / tile_points).alias("shares")
    )
    skewed_cells = frames.stored(
        bucket_counts.filter(col("shares") > MAX_ALL_PAIRS_BUCKETS)
    )
    if skewed_cells.isEmpty():
        return _find_edges_by_tile(cells, col("cell"), max_distance)
    tile_key = xxhash64("cell", _salt_bucket(col("shares")))
    local_edges = frames.stored(
        _find_edges_by_tile(
            cells.join(skewed_cells, "cell", "left"), tile_key, max_distance
        )
    )
    skewed_points = _with_component(
        cells.join(skewed_cells, "cell", "left_semi"), connected_components(local_edges)
    )
    return local_edges.union(
        _find_non_core_edges(frames.stored(skewed_points), tile_points, max_distance)
    )


def _find_non_core_edges(
    skewed_points: DataFrame, tile_points: int, max_distance: int
) -> DataFrame:
    """Compare the points outside each cell's largest `component` (its core) with the whole cell.

    In a skewed cell of near duplicates most points are in the core, where further edges would be
    redundant. Core and non-core points are bucketed separately, and each tile pairs a non-core
    bucket with any bucket of the cell.
    """
    size = col("count")
    cores = skewed_points.groupBy("cell", "component").count().groupBy("cell")
    cores = cores.agg(
        max_by("component", size).alias("core"),
        ceil(F.max(size) / tile_points).alias("core_shares"),
        ceil((F.sum(size) - F.max(size)) / tile_points).alias("stray_shares"),
    )
    core_buckets = col("core_shares")
    non_core_buckets = col("stray_shares")
    is_non_core = col("component") != col("core")
    bucket = when(is_non_core, _salt_bucket(non_core_buckets)).otherwise(
        non_core_buckets + _salt_bucket(core_buckets)
    )
    n_paired_buckets = non_core_buckets + when(is_non_core, core_buckets).otherwise(0)
    candidates = frames.join_lookup(
        skewed_points, frames.stored(cores.filter(non_core_buckets > 0)), ["cell"]
    )
    paired_bucket = explode(sequence(lit(0), n_paired_buckets - 1))
    replicated = candidates.select(
        "*", bucket.alias("own"), paired_bucket.alias("other")
    )
    tile_key = xxhash64("cell", least("own", "other"), greatest("own", "other"))
    return _find_edges_by_tile(replicated, tile_key, max_distance)


def _salt_bucket(n_buckets: Column) -> Column:
    # Each cell buckets its points differently, so edges from one cell connect another's buckets.
    return pmod(xxhash64("cell", "fingerprint"), n_buckets)


def _find_edges_by_tile(
    points: DataFrame, tile_key: Column, max_distance: int
) -> DataFrame:
    by_tile = points.select(tile_key.alias("tile"), "point", "fingerprint").repartition(
        "tile"
    )
    edges_fn = partial(_generate_tile_edges, max_distance=max_distance)
    return frames.map_batches(
        by_tile.sortWithinPartitions("tile"), edges_fn, "a long, b long"
    )


def _embedding(segment_bits: int) -> Column:
    """Encode each segment's bit count in unary within that segment's bits.

    The Manhattan distance between two points then equals the Hamming distance of their encodings.
    """

    def encode_segment(shift: int) -> Column:
        segment = (
            f"shiftrightunsigned(fingerprint, {shift}) & {(1 << segment_bits) - 1}L"
        )
        return expr(f"shiftleft(shiftleft(1L, bit_count({segment})) - 1, {shift})")

    return reduce(
        lambda a, b: a.bitwiseOR(b),
        map(encode_segment, range(0, FINGERPRINT_BITS, segment_bits)),
    )


def _grid_masks(n_points: int, max_distance: int, segment_bits: int) -> np.ndarray:
    """Return a bitmask per grid that selects its coordinates. Larger inputs get finer grids."""
    n_segments = FINGERPRINT_BITS // segment_bits
    collision_prob = comb(2 * segment_bits, segment_bits) / 4**segment_bits
    n_bands = max_distance + 1
    while (
        n_points * collision_prob ** (n_segments * (1 - max_distance / n_bands))
        > POINTS_PER_CELL
        and n_bands < n_segments
        and comb(n_bands + 1, max_distance) <= MAX_GRIDS
    ):
        n_bands += 1
    segment_mask = (1 << segment_bits) - 1
    masks = [
        sum(
            segment_mask << i * segment_bits
            for i in range(n_segments)
            if i % n_bands in selected_bands
        )
        for selected_bands in combinations(range(n_bands), n_bands - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _generate_tile_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[Columns]:
    """Yield edges from batches sorted by tile, buffering the last tile as it may span batches."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack((buffer, [column.to_numpy() for column in batch.columns]))
        last_tile_start = np.searchsorted(buffer[0], buffer[0, -1])
        yield _spanning_forest(*buffer[:, :last_tile_start], max_distance)
        buffer = buffer[:, last_tile_start:]
    yield _spanning_forest(*buffer, max_distance)


def _spanning_forest(
    tiles: np.ndarray, points: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Columns:
    def filter_by_distance(codes: np.ndarray, rows: np.ndarray, lag: int) -> np.ndarray:
        diff_bits = (codes[rows] ^ codes[rows + lag]).view(np.uint64)
        return rows[np.bitwise_count(diff_bits) <= max_distance]

    values, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(values))
    remaining_in_tile = (
        np.searchsorted(tiles, tiles, "right") - np.arange(len(tiles)) - 1
    )
    rows, lag, pending_edges, n_pending = np.flatnonzero(remaining_in_tile), 1, [], 0
    while len(rows):
        matches = filter_by_distance(
            fingerprints, filter_by_distance(points, rows, lag), lag
        )
        pending_edges.append(nodes[[matches, matches + lag]])
        n_pending += len(matches)
        rows, lag = rows[remaining_in_tile[rows] > lag], lag + 1
        if n_pending > EDGES_PER_UNION or not len(rows):
            union_components(roots, *np.hstack(pending_edges))
            pending_edges, n_pending = [], 0
    is_non_root = roots != np.arange(len(values))
    return {"a": values[roots[is_non_root]], "b": values[is_non_root]}
