"""Encode texts as SentencePiece ids and decode them again, without a shuffle."""

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spokecast.llm import arrays, frames
from spokecast.llm.arrays import Columns
from spokecast.llm.piece_lattice import segment
from spokecast.llm.piece_model import PieceModel
from spokecast.llm.vocabularies import read_vocabulary

DEFAULT_MODEL = "piece_bpe_32k.model"
_BLOCK_BYTES = 1 << 22
_LATTICE_BYTES = 1 << 18
_REMEMBERED_BYTES = 1 << 23
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")

_parse_model = lru_cache(maxsize=2)(PieceModel)


def encode_pieces(
    docs: DataFrame, model_file: str = DEFAULT_MODEL, verify: bool = False
) -> DataFrame:
    """Add `piece_ids`, matching the SentencePiece library's encoding of `text` without control ids.

    A null or empty text yields no ids. Out-of-vocabulary characters use byte fallback if the model
    supports it, and the unknown piece otherwise. Rows are encoded independently. See `PieceModel`
    for the supported models.

    `verify` adds `round_trip`: whether decoding the ids reproduces the text. Unlike chaining
    `decode_pieces`, it does not need a second Python worker per task.
    """
    model = _broadcast_model(docs, model_file)
    encoder = BatchEncoder()

    # Each task unpickles its own copy of the encoder.
    def encode(texts: pa.Array) -> Columns:
        ids = encoder.encode(texts, model.value)
        if not verify:
            return {"piece_ids": ids}
        decoded = pa.array(decode_ids(ids, model.value), texts.type)
        return {"piece_ids": ids, "round_trip": pc.equal(decoded, texts)}

    output_schema = (
        "piece_ids array<int>, round_trip boolean" if verify else "piece_ids array<int>"
    )
    return frames.with_arrow_columns(
        docs, {"text": frames.valid_text()}, encode, output_schema, _BLOCK_BYTES
    )


def decode_pieces(encoded: DataFrame, model_file: str = DEFAULT_MODEL) -> DataFrame:
    """Decode `piece_ids` into a new `decoded_text` column.

    The result is the original text as normalised by the model, with U+2581 replaced by a space. A
    null array decodes to an empty string. Control ids are skipped, null or out-of-range ids decode
    as the unknown piece, and each invalid UTF-8 byte becomes U+FFFD.
    """
    model = _broadcast_model(encoded, model_file)

    def decode(ids: pa.Array) -> Columns:
        return {"decoded_text": decode_ids(ids, model.value)}

    return frames.with_arrow_columns(
        encoded, {"ids": col("piece_ids")}, decode, "decoded_text string"
    )


def _broadcast_model(df: DataFrame, model_file: str) -> Broadcast:
    return frames.share(df, _parse_model(read_vocabulary(model_file)))


class BatchEncoder:
    """Encodes successive batches of texts, caching word segmentations between batches.

    The cache is cleared when the cached words exceed a fixed size.
    """

    def __init__(self):
        self._forget()

    def encode(self, texts: pa.Array, model: PieceModel) -> pa.ListArray:
        """Return the piece ids of each text. Every call must use the same `model`."""
        data, text_offsets = arrays.flatten_to_bytes(model.normalised(texts))
        is_boundary = np.zeros(len(data) + 1, bool)
        if model.splits_at_spaces:
            is_space = data == arrays.SPACE
            np.greater(is_space[1:], is_space[:-1], out=is_boundary[1:-1])
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = arrays.binary_array(data, word_offsets).dictionary_encode()

        ids_by_word = self._segmented(words.dictionary, model).take(words.indices)
        id_offsets = ids_by_word.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return pa.ListArray.from_arrays(id_offsets, ids_by_word.values)

    def _segmented(self, distinct_words: pa.Array, model: PieceModel) -> pa.ListArray:
        if self._words.nbytes > _REMEMBERED_BYTES:
            self._forget()
        cache_indices = (
            pc.index_in(distinct_words, self._words).fill_null(-1).to_numpy().copy()
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = (
            segment(new_words[rows], model)
            for rows in arrays.iter_block_slices(new_words, _LATTICE_BYTES)
        )
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_binary()), pa.array(
            [], pa.list_(pa.int32())
        )


def decode_ids(id_lists: pa.Array, model: PieceModel) -> list[str]:
    """Decode a batch of piece id lists into strings."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown_id)
    data, piece_offsets = arrays.flatten_to_bytes(model.surfaces.take(ids))
    row_offsets = arrays.lengths_to_offsets(
        id_lists.value_lengths().fill_null(0).to_numpy()
    )

    # Strip the dummy prefix space added by encoding from the first piece that produces output.
    has_output = (np.diff(piece_offsets) > 0) & ~(
        (ids == model.space_id) & model.squeezes_spaces
    )
    output_indices = np.flatnonzero(np.append(has_output, True))
    first_output = np.minimum(
        output_indices[np.searchsorted(output_indices, row_offsets[:-1])],
        row_offsets[1:],
    )
    starts = piece_offsets[first_output]
    rows = np.flatnonzero(first_output < row_offsets[1:])
    has_prefix = (data[starts[rows]] == arrays.SPACE) & np.isin(
        ids[first_output[rows]], model.ids
    )
    starts[rows[has_prefix]] += bool(model.prefix or model.squeezes_spaces)
    return [
        _decode_utf8_lossy(text)
        for text in arrays.substrings(data, starts, piece_offsets[row_offsets[1:]])
    ]


def _decode_utf8_lossy(text: bytes) -> str:
    try:
        return text.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("\ufffd", text.decode(errors="surrogateescape"))
