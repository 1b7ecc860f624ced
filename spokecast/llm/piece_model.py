"""An array-backed SentencePiece model: its vocabulary and the transition scores between pieces."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

WORD_BOUNDARY_MARKER = "▁"
NO_PIECE = -1
UNKNOWN_PENALTY = 10.0

# Field numbers and enum values from the model file's protobuf schema.
_PIECES, _TRAINER, _NORMALISER, _DENORMALISER = 1, 2, 3, 5
_PIECE_TYPE, _NORMAL, _USER_DEFINED, _UNUSED = 3, 1, 4, 5
_MODEL_TYPE, _UNIGRAM, _BPE = 3, 1, 2
_SPACE_AS_SUFFIX, _BYTE_FALLBACK = 24, 35
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5


class PieceModel:
    """A BPE or unigram model with a leading word boundary marker and optional byte fallback.

    Raises `ValueError` for other models, and for those with user-defined pieces, unused pieces or
    denormalisation rules. Pieces are stored as UTF-8, with a plain space in place of the marker.
    """

    def __init__(self, model_proto: bytes):
        fields = list(_iter_protobuf_fields(model_proto))
        piece_types = [
            dict(_iter_protobuf_fields(v)).get(_PIECE_TYPE, _NORMAL)
            for n, v in fields
            if n == _PIECES
        ]
        trainer_spec, normaliser_spec, denormaliser_spec = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALISER, _DENORMALISER)
        )
        model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
        if (
            model_type not in (_UNIGRAM, _BPE)
            or {_USER_DEFINED, _UNUSED} & set(piece_types)
            or trainer_spec.get(_SPACE_AS_SUFFIX)
            or denormaliser_spec.get(_CHARACTER_MAP)
            or not normaliser_spec.get(_ESCAPE_SPACES, True)
        ):
            raise ValueError(
                "only plain BPE and unigram models without custom pieces can be used"
            )
        self.prefix = b" " * normaliser_spec.get(_DUMMY_PREFIX, 1)
        self.squeezes_spaces = bool(normaliser_spec.get(_SQUEEZE_SPACES, True))

        processor = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        needs_normalisation = self.squeezes_spaces or normaliser_spec.get(
            _CHARACTER_MAP
        )
        self._normaliser = processor if needs_normalisation else None
        ids = range(len(piece_types))
        pieces = [
            processor.id_to_piece(i).replace(WORD_BOUNDARY_MARKER, " ") for i in ids
        ]
        vocab = {pieces[i]: i for i in ids if piece_types[i] == _NORMAL}
        if " " not in vocab:
            raise ValueError("the model has no piece for a space")
        byte_values = range(256 if trainer_spec.get(_BYTE_FALLBACK) else 0)
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in byte_values]
        )
        self.unknown_id = processor.unk_id()
        self.space_id = vocab[" "]
        self.surfaces = _build_decode_table(processor, vocab, self.byte_ids)
        # Words can be segmented independently if no piece has a space after a non-space character.
        self.splits_at_spaces = not any(" " in piece.lstrip(" ") for piece in vocab)

        self.ids = np.array(list(vocab.values()), np.int32)
        self.spellings = np.array([piece.encode() for piece in vocab])
        self.lengths = np.array([len(piece.encode()) for piece in vocab], np.int32)
        scores = np.array([*map(processor.get_score, ids), -np.inf])
        self._merges = _MergeOrder(vocab, scores) if model_type == _BPE else None
        self._scores = np.append(scores[:-1], scores[self.ids].min() - UNKNOWN_PENALTY)

    def normalised(self, texts: pa.Array) -> pa.Array:
        """Apply the model's normalisation rules and dummy prefix, and return the bytes to segment."""
        texts, prefix = texts.fill_null(""), self.prefix
        if self._normaliser is not None:
            texts = pa.array(map(self._normaliser.normalize, texts.to_pylist()), "str")
            prefix = b""
        text_bytes = pc.replace_substring(texts, WORD_BOUNDARY_MARKER, " ").cast(
            pa.binary()
        )
        prefixes = pc.if_else(pc.equal(text_bytes, b""), b"", prefix)
        return pc.binary_join_element_wise(prefixes, text_bytes, b"")

    def gains(self, prev_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        """Return transition scores from `prev_ids` to `piece_ids`; `NO_PIECE` marks unknown text.

        A unigram model uses the piece's own score. For BPE, the only valid path is the one where no
        merge crosses the boundary between adjacent pieces, so the score is 0 or negative infinity.
        """
        if self._merges is None:
            return self._scores[piece_ids]
        n_ids = len(self._scores)
        pair_indices, pair_keys = pd.factorize(
            (prev_ids.astype(np.int64) + 1) * n_ids + piece_ids + 1
        )
        is_valid_pair = self._merges.stay_apart(
            pair_keys // n_ids - 1, pair_keys % n_ids - 1
        )
        return np.where(is_valid_pair, 0.0, -np.inf)[pair_indices]


class _MergeOrder:
    """The BPE merge sequence of each piece: highest score first, with ties going to the leftmost.

    Row i holds the first part, last part and next merge score at each step of building piece i.
    The last row represents `NO_PIECE`, which never merges.
    """

    def __init__(self, vocab: dict[str, int], scores: np.ndarray):
        if not set("".join(vocab)) <= vocab.keys():
            raise ValueError("every character of a BPE piece must be a piece itself")
        shape = (len(scores), max(map(len, vocab)))
        self._first, self._last = np.full((2, *shape), len(scores) - 1, np.int32)
        self._next_score = np.full(shape, -np.inf, np.float32)
        self._can_form = np.ones(len(scores), bool)
        piece_scores = {
            piece: float(scores[piece_id]) for piece, piece_id in vocab.items()
        }
        pair_scores = {}
        for piece, piece_id in vocab.items():
            for step, (parts, score) in enumerate(_merge_steps(piece, piece_scores)):
                self._first[piece_id, step] = vocab[parts[0]]
                self._last[piece_id, step] = vocab[parts[-1]]
                self._next_score[piece_id, step] = score
            self._can_form[piece_id] = len(parts) == 1
            for split in range(1, len(piece)):
                if piece[:split] in vocab and piece[split:] in vocab:
                    pair_scores[vocab[piece[:split]] << 32 | vocab[piece[split:]]] = (
                        piece_scores[piece]
                    )
        self._pairs = pd.Index(list(pair_scores), dtype=np.int64)
        self._pair_scores = np.array([*pair_scores.values(), -np.inf], np.float32)

    def stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return whether BPE encodes each pair's concatenated text as exactly those two pieces.

        Replays both pieces' merges in order and checks whether a cross-boundary merge comes first.
        """
        is_valid_pair = self._can_form[right_ids]
        active_pairs = np.arange(len(left_ids))
        left_step, right_step = np.zeros((2, len(left_ids)), np.int64)
        while len(active_pairs):
            left_index = (left_ids[active_pairs], left_step)
            right_index = (right_ids[active_pairs], right_step)
            boundary_keys = (
                self._last[left_index].astype(np.int64) << 32 | self._first[right_index]
            )
            boundary_scores = self._pair_scores[self._pairs.get_indexer(boundary_keys)]
            left_scores = self._next_score[left_index]
            right_scores = self._next_score[right_index]
            crosses_boundary = (boundary_scores > left_scores) & (
                boundary_scores >= right_scores
            )
            is_valid_pair[active_pairs[crosses_boundary]] = False
            is_active = ~crosses_boundary & np.isfinite(
                np.maximum(left_scores, right_scores)
            )
            merge_left = left_scores >= right_scores
            left_step = (left_step + merge_left)[is_active]
            right_step = (right_step + ~merge_left)[is_active]
            active_pairs = active_pairs[is_active]
        return is_valid_pair


def _merge_steps(
    text: str, piece_scores: dict[str, float]
) -> Iterator[tuple[list[str], float]]:
    """Yield (parts, merge score) before each BPE merge of `text`, then the final parts with -inf."""
    parts, score = list(text), 0.0
    while score > -np.inf:
        scores = [piece_scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
        score = max(scores, default=-np.inf)
        yield parts, score
        if score > -np.inf:
            pos = scores.index(score)
            parts = [*parts[:pos], parts[pos] + parts[pos + 1], *parts[pos + 2 :]]


def _build_decode_table(
    processor, vocab: dict[str, int], byte_ids: np.ndarray
) -> pa.Array:
    """Build a lookup table from piece id to decoded bytes. Control pieces map to empty bytes."""
    table = [b""] * processor.get_piece_size()
    table[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
    for piece, piece_id in vocab.items():
        table[piece_id] = piece.encode()
    for byte, piece_id in enumerate(byte_ids):
        table[piece_id] = bytes([byte])
    return pa.array(table, pa.binary())


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield each field of a protobuf message as (field number, integer or bytes value)."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            byte, pos = message[pos], pos + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else 8 if wire_type == 1 else 4
            pos += size
            yield field_number, message[pos - size : pos]
