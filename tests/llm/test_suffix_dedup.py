import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokecast.llm import queries, suffix_dedup, suffix_sort
from tests.llm import corpus


def find_repeated_byte_positions(rows, window: int) -> dict[tuple, set[int]]:
    """Find each row's repeated byte positions by brute force. Rows must be in corpus order."""
    seen, positions_by_row = set(), {}
    for row in dict.fromkeys(rows):
        data, positions_by_row[row] = (row[1] or "").encode(), set()
        last_end = 0
        for pos in range(len(data) - window + 1):
            if data[pos : pos + window] in seen:
                positions_by_row[row].update(
                    range(max(pos, last_end), last_end := pos + window)
                )
            seen.add(data[pos : pos + window])
    return positions_by_row


def assert_matches_brute_force(result: list[dict], rows, window: int) -> None:
    expected = find_repeated_byte_positions(rows, window)
    assert len(result) == len(rows)
    for row in result:
        expected_spans = corpus.positions_to_spans(expected[row["doc_id"], row["text"]])
        assert corpus.span_pairs(row["repeated_spans"]) == expected_spans


def assert_suffixes_sorted(
    text: bytes, is_group_start: list[bool], modulus: int
) -> None:
    starts = np.arange(len(text))
    lengths = np.minimum(len(text) - starts, 12)
    data = np.frombuffer(text, np.uint8)
    group_ids = np.cumsum(is_group_start)
    result = suffix_sort.sort_suffixes(
        data, starts, lengths, np.array(is_group_start, bool), modulus
    )
    suffixes = [
        (group_ids[pos], text[pos : pos + 12]) for pos in np.argsort(result.places)
    ]
    assert suffixes == sorted(suffixes)
    assert result.common.tolist() == [
        (
            -1
            if is_group_start[i]
            else len(os.path.commonprefix([suffixes[i - 1][1], suffixes[i][1]]))
        )
        for i in range(len(text))
    ]


@settings(deadline=None, database=None)
@given(st.text("ab\0", max_size=70), st.sets(st.integers(0, 70), max_size=4))
def test_suffixes_are_sorted_within_groups(text, boundaries):
    is_group_start = [pos == 0 or pos in boundaries for pos in range(len(text))]
    assert_suffixes_sorted(text.encode(), is_group_start, suffix_sort.MODULUS)


def test_hash_collisions_are_detected_and_sort_is_retried(monkeypatch):
    verify_results = []
    original_verify = suffix_sort.HashedSuffixes.verify
    monkeypatch.setattr(
        suffix_sort.HashedSuffixes,
        "verify",
        lambda *args: verify_results.append(original_verify(*args))
        or verify_results[-1],
    )
    rng = random.Random(1)
    for _ in range(20):
        assert_suffixes_sorted(
            bytes(rng.choices(b"abc", k=20)), [True] + [False] * 19, modulus=101
        )
    assert False in verify_results


@pytest.mark.parametrize(
    "window, vocabulary, crowd", [(100, 5_000, 1_000), (40, 2, 2), (9, 30, 5)]
)
def test_spans_match_brute_force(spark, monkeypatch, window, vocabulary, crowd):
    monkeypatch.setattr(suffix_dedup, "SEGMENT_BYTES", 150)
    monkeypatch.setattr(suffix_dedup, "PIECES_PER_SORT", 300)
    rows = sorted(corpus.generate_overlapping_docs(window, 80, 90, vocabulary))
    repeats_df = suffix_dedup.find_repeats(corpus.documents(spark, rows), window, crowd)
    assert_matches_brute_force(corpus.records(repeats_df), rows, window)


def test_edge_case_rows(spark):
    rng = random.Random(2)
    passage, duplicate_text, long_text = (
        corpus.generate_text(rng, n_words) for n_words in (40, 40, 60_000)
    )
    rows = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        *[
            (20, duplicate_text),
            (20, duplicate_text),
            (21, passage),
            (21, passage[::-1]),
        ],
        *[
            (22, passage[:99]),
            (23, passage[:100]),
            (24, "z" * 30_000),
            (25, f"{long_text} {long_text[9:]}"),
        ],
        (None, f"new {passage}"),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, rows), "repeated_spans"
    )
    result = corpus.records(suffix_dedup.find_repeats(docs))
    assert_matches_brute_force(result, rows, 100)
    corpus.assert_conflicting_columns_preserved(result)


def test_removal_preserves_columns_nulls_and_character_boundaries(spark):
    # The repeat starts in the last byte of one character and ends in the first byte of another.
    rows = [(1, "é0123456789é"), (2, "<ĩ0123456789è>"), (3, None), (4, "é0123456789é")]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows), "kept_bytes")
    deduplicated_df = suffix_dedup.remove_repeats(docs, min_bytes=8)
    assert deduplicated_df.columns == docs.columns
    result = corpus.records(deduplicated_df.orderBy("doc_id"))
    assert [row["text"] for row in result] == ["é0123456789é", "<>", None, ""]
    corpus.assert_conflicting_columns_preserved(result)


def test_empty_table(spark):
    assert suffix_dedup.remove_repeats(corpus.documents(spark, [])).count() == 0


def test_report_matches_brute_force(spark, small_tables):
    rows = sorted(
        (r["doc_id"], r["text"])
        for r in corpus.read_table_rows(small_tables, "documents")
    )
    expected = []
    for (doc_id, text), removed in find_repeated_byte_positions(rows, 100).items():
        remaining_bytes = bytes(
            byte for pos, byte in enumerate(text.encode()) if pos not in removed
        )
        counts = (
            len(text.encode()),
            len(removed),
            len(corpus.positions_to_spans(removed)),
        )
        expected.append((doc_id, *counts, hashlib.sha256(remaining_bytes).hexdigest()))
    assert (
        sorted(queries.repeated_bytes_report(spark, small_tables).collect()) == expected
    )
