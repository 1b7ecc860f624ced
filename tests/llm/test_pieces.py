import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from spokecast.llm import pieces, queries
from spokecast.llm.piece_lattice import build_suffix_array
from spokecast.llm.piece_model import PieceModel
from spokecast.llm.vocabularies import read_vocabulary
from tests.llm import corpus

hypothesis_settings = settings(deadline=None, database=None, max_examples=60)
UNIGRAM, BPE, WHOLE_WORDS = 1, 2, 3
SPACE_ID = 28_705


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_vocabulary(pieces.DEFAULT_MODEL))


@pytest.fixture(scope="module")
def model():
    return PieceModel(read_vocabulary(pieces.DEFAULT_MODEL))


def encode_texts(texts: list[str], model: PieceModel) -> list[list[int]]:
    return pieces.BatchEncoder().encode(pa.array(texts), model).to_pylist()


def build_model_proto(
    scores: dict[str, float],
    model_type: int,
    remove_extra_whitespaces: bool = False,
    has_bytes: bool = True,
) -> bytes:
    """Build a synthetic SentencePiece model as a serialized protobuf."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    entries = [
        ("<unk>", 0, 2),
        *((f"<0x{byte:02X}>", 0, 6) for byte in range(256 * has_bytes)),
    ]
    entries += [(piece, score, 1) for piece, score in scores.items()]
    serialized_pieces = [
        encode_field(1, piece.encode())
        + struct.pack("<BfBB", 21, score, 24, piece_type)
        for piece, score, piece_type in entries
    ]
    trainer_spec = bytes([24, model_type, 0x98, 2, has_bytes])
    normalizer_spec = bytes([32, remove_extra_whitespaces])
    return (
        b"".join(encode_field(1, entry) for entry in serialized_pieces)
        + encode_field(2, trainer_spec)
        + encode_field(3, normalizer_spec)
    )


@hypothesis_settings
@given(st.text("ab", min_size=1, max_size=80))
def test_suffix_array_is_sorted_up_to_max_depth(text):
    actual = [
        text[pos : pos + 20]
        for pos in build_suffix_array(np.frombuffer(text.encode(), np.uint8), 20)
    ]
    assert actual == sorted(text[pos : pos + 20] for pos in range(len(text)))


@hypothesis_settings
@given(
    st.lists(st.text(max_size=40) | st.text(" \t▁=-ethинå梦", max_size=90), min_size=1)
)
def test_encoding_matches_sentencepiece(model, library, texts):
    assert encode_texts(texts, model) == library.encode(texts)


def test_encodes_full_vocabulary_and_random_piece_sequences(model, library):
    rng = random.Random(17)
    vocab = [library.id_to_piece(i) for i in range(library.get_piece_size())]
    texts = vocab + [
        "".join(rng.choices(vocab, k=5)).replace("▁", "") for _ in range(5_000)
    ]
    texts += [
        unit * n for unit in (" ", "=", "a", "ha", " a") for n in (*range(40), 20_001)
    ]
    assert encode_texts(texts, model) == library.encode(texts)


@pytest.mark.parametrize("seed", range(6))
@pytest.mark.parametrize("model_type", [UNIGRAM, BPE])
def test_encoding_handles_tied_scores_and_cross_word_pieces(model_type, seed):
    rng = random.Random(seed)
    vocab = [
        *"ab▁",
        *("".join(rng.choices("ab▁", k=rng.randint(2, 4))) for _ in range(40)),
    ]
    model_proto = build_model_proto(
        {piece: -rng.randint(1, 9) for piece in vocab}, model_type
    )
    texts = [
        "".join(rng.choices("ab é", [9, 9, 4, 0.2], k=rng.randrange(200)))
        for _ in range(100)
    ]
    expected = SentencePieceProcessor(model_proto=model_proto).encode(texts)
    assert encode_texts(texts, PieceModel(model_proto)) == expected


def test_word_caching_and_eviction_do_not_change_ids(model, library, monkeypatch):
    monkeypatch.setattr(pieces, "_REMEMBERED_BYTES", 2_000)
    rng = random.Random(20)
    encoder = pieces.BatchEncoder()
    for _ in range(12):
        texts = [corpus.generate_text(rng, rng.randrange(60), 300) for _ in range(2)]
        assert encoder.encode(pa.array(texts), model).to_pylist() == library.encode(
            texts
        )


@pytest.mark.parametrize("has_bytes", [True, False])
@pytest.mark.parametrize("squeezes_spaces", [True, False])
@pytest.mark.parametrize("rule", ["identity", "nmt_nfkc_cf"])
@pytest.mark.parametrize("model_type", [UNIGRAM, BPE])
def test_normalization_and_byte_fallback_options_match_sentencepiece(
    model_type, rule, squeezes_spaces, has_bytes
):
    rng = random.Random(21)
    vocab = [
        *"ab▁",
        *("".join(rng.choices("ab▁", k=rng.randint(2, 4))) for _ in range(30)),
    ]
    scores = {piece: -rng.randint(1, 9) for piece in vocab}
    # Concatenated protobuf messages are merged when parsed.
    model_proto = SentencePieceNormalizer(rule_name=rule).serialized_model_proto()
    model_proto += build_model_proto(scores, model_type, squeezes_spaces, has_bytes)
    library = SentencePieceProcessor(model_proto=model_proto)
    model = PieceModel(library.serialized_model_proto())

    texts = [
        "".join(rng.choices("aabb  Ａ\tB▁é漢\u0301", k=rng.randrange(30)))
        for _ in range(300)
    ]
    assert encode_texts(texts, model) == library.encode(texts)
    candidate_ids = [
        *range(library.get_piece_size()),
        *[model.space_id] * library.get_piece_size(),
    ]
    id_sequences = library.encode(texts) + [
        rng.choices(candidate_ids, k=rng.randrange(6)) for _ in range(300)
    ]
    decoded = pieces.decode_ids(pa.array(id_sequences, pa.list_(pa.int32())), model)
    assert decoded == [library.decode(ids) if ids else "" for ids in id_sequences]


def test_custom_normalizing_model_is_used_on_executors(spark, tmp_path):
    path = tmp_path / "pieces.model"
    path.write_bytes(
        build_model_proto({"▁": -1, "a": -2, "▁a": -1}, UNIGRAM, True, has_bytes=False)
    )
    docs = corpus.documents(spark, [(1, "  a   漢字a ")], partitions=1)
    [row] = pieces.decode_pieces(
        pieces.encode_pieces(docs, str(path)), str(path)
    ).collect()
    assert (row.piece_ids, row.decoded_text) == ([3, 1, 0, 2], "a  ⁇ a")


def test_rejects_unsupported_model_type():
    with pytest.raises(ValueError, match="BPE and unigram"):
        PieceModel(build_model_proto({"▁": -1}, WHOLE_WORDS))


@hypothesis_settings
@given(
    st.lists(st.lists(st.integers(0, 300) | st.integers(0, 31_999) | st.just(SPACE_ID)))
)
def test_decoding_matches_sentencepiece(model, library, id_sequences):
    decoded = pieces.decode_ids(pa.array(id_sequences, pa.list_(pa.int32())), model)
    assert decoded == [library.decode(ids) if ids else "" for ids in id_sequences]


def test_null_and_out_of_range_ids_decode_as_unknown(model, library):
    id_sequences = pa.array([None, [None, -5, 32_000]], pa.list_(pa.int32()))
    assert pieces.decode_ids(id_sequences, model) == ["", library.decode([0, 0, 0])]


def test_handles_edge_case_rows_and_empty_input(spark, library):
    long_text = corpus.generate_text(random.Random(18), 200_000, 10**6)
    rows = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        (None, "<s>"),
        (9, "twice"),
        (9, "twice"),
        (10, long_text),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, rows), "piece_ids", "decoded_text"
    )
    result = corpus.records(pieces.decode_pieces(pieces.encode_pieces(docs)))
    assert len(result) == len(rows)
    assert [row["piece_ids"] for row in result] == library.encode(
        [r["text"] or "" for r in result]
    )
    assert all(row["decoded_text"] == (row["text"] or "") for row in result)
    corpus.assert_conflicting_columns_preserved(result)
    assert pieces.encode_pieces(docs.limit(0)).collect() == []


def test_verify_flags_only_round_trip_mismatches(spark):
    docs = corpus.documents(spark, [*enumerate(corpus.EDGE_CASE_TEXTS), (None, "a▁b")])
    verified_df = pieces.encode_pieces(
        corpus.with_conflicting_columns(docs, "round_trip"), verify=True
    )
    assert [
        row["text"] for row in corpus.records(verified_df) if not row["round_trip"]
    ] == ["a▁b"]


def test_document_pieces_match_sentencepiece(spark, small_tables, library):
    rows = corpus.read_table_rows(small_tables, "documents")
    encoded_docs = [(row["doc_id"], library.encode(row["text"])) for row in rows]
    expected = sorted((doc_id, ids, len(ids), True) for doc_id, ids in encoded_docs)
    assert sorted(queries.document_pieces(spark, small_tables).collect()) == expected
