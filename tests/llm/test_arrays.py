import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from spokecast.llm import arrays
from tests.llm.corpus import (
    WHITESPACE_TOKEN_PATTERN,
    PLAIN_WORD_PATTERN,
    lower_ascii,
    positions_to_spans,
)

hypothesis_settings = settings(deadline=None, database=None)
texts = st.lists(
    st.none() | st.text("aB1é_.\0 \n\t\x85", max_size=20), min_size=1, max_size=6
)


def words_by_text(words: arrays.Words) -> list[list[str]]:
    word_indices = np.arange(words.bounds[-1])
    flat_words = [
        word.decode() for word in words.phrases(word_indices, word_indices + 1)
    ]
    return [
        flat_words[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])
    ]


@hypothesis_settings
@given(texts)
def test_tokenization_matches_reference_regexes(values):
    sliced = pa.array(["before", *values], pa.string())[1:]
    assert words_by_text(arrays.Words.of(sliced, arrays.WHITESPACE_TO_SPACE)) == [
        WHITESPACE_TOKEN_PATTERN.findall(text or "") for text in values
    ]
    assert words_by_text(
        arrays.Words.of(sliced, arrays.LOWERCASE_PUNCTUATION_TO_SPACE)
    ) == [PLAIN_WORD_PATTERN.findall(lower_ascii(text)) for text in values]


@hypothesis_settings
@given(
    st.lists(st.text("ab", max_size=30), min_size=1),
    st.integers(1, 4),
    st.integers(0, 6),
)
def test_anchor_runs_cover_each_window_once_with_consistent_anchors(
    values, ngram_size, extra_width
):
    window_size = ngram_size + extra_width
    data, bounds = arrays.flatten_to_bytes(pa.array(values))
    runs = arrays.find_anchor_runs(
        arrays.RollingHashes(data).of_width(ngram_size), bounds, ngram_size, window_size
    )
    seen_windows, anchor_offsets = [], {}
    for text_index, start, count, anchor in zip(*runs):
        for pos in range(start, start + count):
            seen_windows.append((text_index, pos - bounds[text_index]))
            assert 0 <= anchor - pos <= extra_width
            assert (
                anchor_offsets.setdefault(
                    data[pos : pos + window_size].tobytes(), anchor - pos
                )
                == anchor - pos
            )
    assert seen_windows == [
        (i, pos)
        for i, text in enumerate(values)
        for pos in range(len(text) - window_size + 1)
    ]


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 20), st.integers(1, 6))))
def test_merge_spans_returns_maximal_contiguous_spans(spans):
    text_indices, starts, lengths = np.array(spans, np.int64).reshape(-1, 3).T
    expected = [
        (text_index, *span)
        for text_index in range(3)
        for span in positions_to_spans(
            {
                start + i
                for index, start, n in spans
                if index == text_index
                for i in range(n)
            }
        )
    ]
    assert (
        list(zip(*arrays.merge_spans(text_indices, starts, starts + lengths)))
        == expected
    )


def test_blocks_respect_size_limit_and_isolate_oversized_text():
    values = pa.array(["aa", None, "bb", "c" * 9, "d", "", "eeee"])
    assert list(arrays.iter_block_slices(values, 4)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
        slice(6, 7),
    ]
