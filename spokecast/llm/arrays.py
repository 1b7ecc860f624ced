"""Vectorised tokenisation, hashing, winnowing and span merging for a block of texts within a task."""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A document's key is its id plus a text hash, which distinguishes texts that share an id.
KEY_COLUMNS = ["id", "tag"]
KEY_SCHEMA = "id long, tag int"

# A task's output for one block: Arrow arrays, numpy arrays or lists, keyed by column name.
Columns = Mapping[str, object]

BLOCK_BYTES = 1 << 19
SPACE = ord(" ")

# Byte translation tables for tokenisation: any byte mapped to a space is a word delimiter.
WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWERCASE_WHITESPACE_TO_SPACE = WHITESPACE_TO_SPACE.lower()
LOWERCASE_PUNCTUATION_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalnum() else SPACE for code in range(256)
).lower()

_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


def iter_block_slices(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most `max_bytes`; an oversized text gets its own block.

    List values are measured by element count. Integer values are treated as precomputed sizes.
    """
    if pa.types.is_integer(texts.type):
        sizes = texts
    else:
        sizes = (
            texts.value_lengths()
            if pa.types.is_list(texts.type)
            else pc.binary_length(texts)
        )
    ends = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(ends):
        limit = max_bytes + (ends[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(ends, limit, "right")))
        yield slice(start, stop)
        start = stop


def take_keys(block: pa.RecordBatch, row_indices) -> dict[str, pa.Array]:
    """Return the `KEY_COLUMNS` values at `row_indices`."""
    return {
        name: block[name].take(pa.array(row_indices, pa.int64()))
        for name in KEY_COLUMNS
    }


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous one in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return changed


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array; the inverse of `flatten_to_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def substrings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """Return copies of the given byte ranges of `data`. The ranges may overlap."""
    raw_bytes = data.tobytes()
    return [raw_bytes[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


class Words(NamedTuple):
    """A tokenised block of texts, with words indexed across the whole block."""

    joined: np.ndarray  # concatenated bytes of all words, each followed by one space
    starts: (
        np.ndarray
    )  # byte offsets in `joined` delimiting each word and its trailing space
    bounds: np.ndarray  # word offsets delimiting each text

    @classmethod
    def of(cls, texts: pa.Array, translation: bytes) -> "Words":
        padded = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b" ", b""
        )
        data, text_offsets = flatten_to_bytes(padded)
        data = np.frombuffer(data.tobytes().translate(translation), np.uint8)
        in_word = data != SPACE
        is_word_end = np.zeros(len(data), bool)
        np.greater(in_word[:-1], in_word[1:], out=is_word_end[1:])
        joined = data[in_word | is_word_end]
        starts = np.concatenate(([0], np.flatnonzero(joined == SPACE) + 1))
        return cls(
            joined, starts, np.searchsorted(np.flatnonzero(is_word_end), text_offsets)
        )

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each of the given words."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the words in each range, joined by single spaces. Ranges must be non-empty."""
        return substrings(self.joined, self.starts[starts], self.starts[ends] - 1)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    return np.cumprod(powers, out=powers)


class RollingHashes:
    """64-bit rolling hashes of every n-gram of units (bytes or words) in a byte array.

    Equal n-grams have equal hashes, but collisions are possible, so a match is only a candidate.
    """

    def __init__(
        self, data: np.ndarray, unit_offsets: np.ndarray | slice = slice(None)
    ):
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_powers(_HASH_BASE, len(data)) * data, out=prefix_sums[1:])
        self._sums = prefix_sums[unit_offsets]
        self._shifts = _powers(pow(_HASH_BASE, -1, 1 << 64), len(prefix_sums))[
            unit_offsets
        ]

    def of_width(self, width: int) -> np.ndarray:
        """Return the hash of every sliding window of `width` units."""
        hashes = self._sums[width:] - self._sums[:-width]
        hashes *= self._shifts[:-width]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(_HASH_BASE)
        return hashes


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows within a text that share the same anchor."""

    owner: np.ndarray
    first: np.ndarray
    count: np.ndarray
    anchor: np.ndarray


def find_anchor_runs(
    hashes: np.ndarray, offsets: np.ndarray, gram: int, window: int
) -> AnchorRuns:
    """Group each text's windows into runs with the same anchor, given the hash of every n-gram.

    A window's anchor is its leftmost n-gram with the minimum hash (winnowing). This depends only on
    the window's content, so identical windows always have the same anchor at the same relative offset.
    """
    min_hashes = (hashes & ~_LOW_32_MASK) | np.arange(len(hashes), dtype=np.uint64)
    covered, grams_per_window = 1, window - gram + 1
    while covered < grams_per_window:
        step = min(covered, grams_per_window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered += step

    start_limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    is_boundary = np.zeros(offsets[-1] + 1, bool)
    is_boundary[: len(min_hashes)] = group_start_mask(min_hashes)
    is_boundary[offsets] = is_boundary[start_limits] = True
    boundaries = np.flatnonzero(is_boundary)
    text_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < start_limits[text_indices]
    run_starts = boundaries[:-1][in_bounds]
    anchors = (min_hashes[run_starts] & _LOW_32_MASK).astype(np.int64)
    return AnchorRuns(
        text_indices[in_bounds], run_starts, np.diff(boundaries)[in_bounds], anchors
    )


def merge_spans(
    text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each text and return them in sorted order."""
    high_bits = text_indices.astype(np.int64) << 32
    starts = np.sort(high_bits + starts)
    ends = np.sort(high_bits + ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF
