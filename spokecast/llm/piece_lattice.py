"""Segment a batch of strings into pieces using a suffix array of their concatenation.

Each vocabulary piece is looked up once by binary search to find all its occurrences. These form the
edges of a lattice, which are relaxed in position order to find each string's Viterbi path.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from spokecast.llm import arrays
from spokecast.llm.piece_model import NO_PIECE, PieceModel

# Relaxation is vectorised for this many bytes per sublattice. The rare longer ones finish in a loop.
MAX_VECTORISED_BYTES = 64
_EDGES_PER_LOOP = 1 << 16
# This byte never occurs in valid UTF-8, so no piece can match across it.
_SEPARATOR = 0xFF


class Edges(NamedTuple):
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray

    def take(self, indices) -> "Edges":
        return Edges(*(column[indices] for column in self))


def segment(strings: pa.Array, model: PieceModel) -> pa.ListArray:
    """Return the piece ids for each value in `strings`, a binary array of valid UTF-8."""
    data, byte_offsets = arrays.flatten_to_bytes(strings)
    text = np.insert(data, byte_offsets[1:], _SEPARATOR)
    edges = _with_unknown_characters(_find_piece_edges(text, model), text)
    path = _viterbi_path(edges, len(text), model)

    is_unknown = path.piece == NO_PIECE
    if len(model.byte_ids):
        counts = np.where(is_unknown, path.end - path.start, 1)
        fallback_ids = model.byte_ids
    else:
        # Without byte fallback, consecutive unknown characters collapse into one unknown piece.
        counts = np.where(is_unknown & np.isin(path.start, path.end[is_unknown]), 0, 1)
        fallback_ids = np.full(256, model.unknown_id)
    positions = arrays.concat_ranges(path.start, counts)
    ids = np.repeat(path.piece, counts)
    needs_fallback = np.repeat(is_unknown, counts)
    ids[needs_fallback] = fallback_ids[text[positions[needs_fallback]]]
    id_offsets = np.searchsorted(positions, byte_offsets + np.arange(len(byte_offsets)))
    return pa.ListArray.from_arrays(id_offsets, ids)


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix positions sorted by their first `depth` bytes, using prefix doubling."""
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    keys = np.ndarray(len(text), ">u8", padded, strides=1).astype(np.uint64)
    order, prefix_length = np.argsort(keys), 8
    is_group_start = arrays.group_start_mask(keys[order])
    while prefix_length < depth:
        ranks = np.zeros(len(text) + prefix_length, np.int64)
        ranks[order] = np.cumsum(is_group_start)
        # Only the suffixes that still tie with a neighbour are sorted again.
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        keys = ranks[order[tied]] << 32 | ranks[order[tied] + prefix_length]
        tie_order = np.argsort(keys, kind="stable")
        order[tied], is_group_start[tied] = order[
            tied[tie_order]
        ], arrays.group_start_mask(keys[tie_order])
        prefix_length *= 2
    return order.astype(np.int32)


def _find_piece_edges(text: np.ndarray, model: PieceModel) -> Edges:
    depth = model.spellings.itemsize
    suffixes = build_suffix_array(text, depth)
    padded = np.concatenate((text, np.zeros(depth, np.uint8)))
    prefixes = np.ndarray(len(text), model.spellings.dtype, padded, strides=1)[suffixes]
    # Suffixes that start with a piece sort between that piece and the piece padded with 0xFF.
    upper_bounds = model.spellings.copy()
    upper_bounds.view(np.uint8).reshape(-1, depth)[
        np.arange(depth) >= model.lengths[:, None]
    ] = 0xFF
    low = np.searchsorted(prefixes, model.spellings)
    counts = np.searchsorted(prefixes, upper_bounds, "right") - low
    start = suffixes[arrays.concat_ranges(low, counts)]
    return Edges(
        start, start + np.repeat(model.lengths, counts), np.repeat(model.ids, counts)
    )


def _with_unknown_characters(edges: Edges, text: np.ndarray) -> Edges:
    """Add a `NO_PIECE` edge for each out-of-vocabulary character."""
    character_starts = np.flatnonzero(text & 0xC0 != 0x80)
    character_ends = np.zeros(len(text), np.int32)
    character_ends[character_starts[:-1]] = character_starts[1:]
    is_unknown = (character_ends > 0) & (text != _SEPARATOR)
    is_unknown[edges.start[edges.end == character_ends[edges.start]]] = False
    start = np.flatnonzero(is_unknown).astype(np.int32)
    unknown_edges = Edges(start, character_ends[start], np.full_like(start, NO_PIECE))
    return Edges(*map(np.concatenate, zip(edges, unknown_edges)))


def _viterbi_path(edges: Edges, size: int, model: PieceModel) -> Edges:
    """Return the edges of the highest-scoring path, in order.

    Positions that no edge spans lie on every path, so they split the lattice into independent
    sublattices. This lets one vectorised operation advance every sublattice in the batch by a byte.
    """
    positions = np.arange(size + 1, dtype=np.int32)
    max_ends = np.zeros(size + 1, np.int32)
    np.maximum.at(max_ends, edges.start + 1, edges.end)
    is_boundary = np.maximum.accumulate(max_ends) <= positions
    relative_positions = positions - np.maximum.accumulate(
        np.where(is_boundary, positions, 0)
    )
    steps = np.minimum(relative_positions, MAX_VECTORISED_BYTES).astype(np.uint8)[
        edges.start
    ]
    edges = edges.take(np.argsort(steps, kind="stable"))
    offsets = arrays.lengths_to_offsets(
        np.bincount(steps, minlength=MAX_VECTORISED_BYTES + 1)
    )

    state = _ViterbiState(size, model)
    for step in np.flatnonzero(np.diff(offsets[:-1])):
        state.relax_together(
            edges.take(slice(offsets[step], offsets[step + 1])), is_first=step == 0
        )
    remaining = edges.take(slice(offsets[-2], None))
    remaining = remaining.take(np.argsort(remaining.start, kind="stable"))
    for chunk_start in range(0, len(remaining.start), _EDGES_PER_LOOP):
        state.relax_in_turn(
            remaining.take(slice(chunk_start, chunk_start + _EDGES_PER_LOOP))
        )
    return state.trace_back(np.flatnonzero(is_boundary))


class _ViterbiState:
    """The score and last edge of the best path to each position from the start of its sublattice."""

    def __init__(self, size: int, model: PieceModel):
        self._model = model
        self._score = np.full(size + 1, -np.inf)
        self._piece = np.full(size + 1, NO_PIECE, np.int32)
        self._origin = np.arange(size + 1, dtype=np.int32)
        self._known_gains: dict[tuple[int, int], float] = {}

    def relax_together(self, edges: Edges, is_first: bool) -> None:
        """Relax edges that start at the same offset in their sublattices, so no two share an end."""
        if is_first:
            score = self._model.gains(np.full_like(edges.piece, NO_PIECE), edges.piece)
        else:
            transition_scores = self._model.gains(self._piece[edges.start], edges.piece)
            score = self._score[edges.start] + transition_scores
        improved = np.flatnonzero(score > self._score[edges.end])
        start, end, piece = edges.take(improved)
        self._score[end], self._origin[end], self._piece[end] = (
            score[improved],
            start,
            piece,
        )

    def relax_in_turn(self, edges: Edges) -> None:
        scores, pieces, backpointers = map(
            memoryview, (self._score, self._piece, self._origin)
        )
        for start, end, piece in zip(*(column.tolist() for column in edges)):
            pair = pieces[start], piece
            if pair not in self._known_gains:
                self._known_gains[pair] = self._model.gains(
                    *np.array(pair)[:, None]
                ).item()
            if (score := scores[start] + self._known_gains[pair]) > scores[end]:
                scores[end], backpointers[end], pieces[end] = score, start, piece

    def trace_back(self, positions: np.ndarray) -> Edges:
        on_path = np.zeros(len(self._origin), bool)
        while len(positions):
            on_path[positions] = True
            positions = self._origin[positions]
            positions = positions[~on_path[positions]]
        ends = np.flatnonzero(on_path & np.isfinite(self._score))
        return Edges(self._origin[ends], ends, self._piece[ends])
