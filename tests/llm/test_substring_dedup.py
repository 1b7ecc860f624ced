import hashlib
import random

import pytest

from spokecast.llm import queries, substring_dedup
from tests.llm import corpus


def find_repeated_word_positions(rows, window: int) -> dict[tuple, set[int]]:
    """Find each row's repeated word positions by brute force. Rows must be in corpus order."""
    seen, positions_by_row = set(), {}
    for row in dict.fromkeys(rows):
        words = corpus.WHITESPACE_TOKEN_PATTERN.findall(row[1] or "")
        ngrams = [
            tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)
        ]
        starts = [pos for pos, ngram in enumerate(ngrams) if ngram in seen]
        positions_by_row[row] = {
            pos + offset for pos in starts for offset in range(window)
        }
        seen.update(ngrams)
    return positions_by_row


def get_remaining_words(text: str | None, removed: set[int]) -> list[str]:
    return [
        w
        for pos, w in enumerate(corpus.WHITESPACE_TOKEN_PATTERN.findall(text or ""))
        if pos not in removed
    ]


def assert_matches_brute_force(result: list[dict], rows, window: int) -> None:
    expected = find_repeated_word_positions(rows, window)
    assert len(result) == len(rows)
    for row in result:
        removed = expected[row["doc_id"], row["text"]]
        assert corpus.span_pairs(row["removed_spans"]) == corpus.positions_to_spans(
            removed
        )
        assert corpus.WHITESPACE_TOKEN_PATTERN.findall(
            row["kept_text"]
        ) == get_remaining_words(row["text"], removed)
        assert row["n_words"] == len(get_remaining_words(row["text"], set()))


@pytest.mark.parametrize(
    "window, passage_words, vocabulary", [(50, 400, 5_000), (13, 40, 2)]
)
def test_removal_matches_brute_force(spark, window, passage_words, vocabulary):
    rows = sorted(
        corpus.generate_overlapping_docs(window, 120, passage_words, vocabulary)
    )
    deduplicated_df = substring_dedup.remove_repeats(
        corpus.documents(spark, rows), window
    )
    assert_matches_brute_force(corpus.records(deduplicated_df), rows, window)


def test_repeats_are_maximal_and_reference_their_source(spark):
    rng = random.Random(3)
    long_text = corpus.generate_text(rng, 700)
    shared_words = corpus.generate_text(rng, 50).split()
    # Document 0 contains every block of `shared_words` before documents 3 and 4, but not the full 50-word run.
    partial_match = " ".join([*shared_words[:49], "gap", *shared_words[1:]])
    texts = [
        partial_match,
        f"a b {long_text} c",
        f"d {long_text} e",
        f"f {' '.join(shared_words)}",
        " ".join(shared_words),
    ]
    repeats_df = substring_dedup.find_repeats(corpus.documents(spark, enumerate(texts)))
    assert sorted(repeats_df.collect()) == [(2, 1, 701, 1, 2), (4, 0, 50, 3, 1)]


def test_edge_case_rows(spark):
    rng = random.Random(4)
    passage, duplicate_text, intra_doc_repeat, long_text = (
        corpus.generate_text(rng, n_words) for n_words in (50, 60, 60, 40_000)
    )
    rows = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        *[
            (20, duplicate_text),
            (20, duplicate_text),
            (21, passage),
            (21, passage.upper()),
        ],
        (22, f" keep\n{passage.replace(' ', ' \t\n')}  this\n\ntoo "),
        (23, passage.rpartition(" ")[0]),
        *[
            (24, f"{intra_doc_repeat} {intra_doc_repeat}"),
            (25, "z " * 700),
            (26, "z " * 900),
        ],
        *[(27, long_text), (28, f"x {long_text} y"), (None, f"new {passage}")],
    ]
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, rows), "n_words", "removed_spans"
    )
    result = corpus.records(substring_dedup.remove_repeats(docs))
    assert_matches_brute_force(result, rows, 50)
    assert [row["kept_text"] for row in result if row["doc_id"] == 22] == [
        " keep\nthis\n\ntoo "
    ]
    corpus.assert_conflicting_columns_preserved(result)


def test_empty_table(spark):
    assert substring_dedup.remove_repeats(corpus.documents(spark, [])).count() == 0


def test_report_matches_brute_force(spark, small_tables, tmp_path):
    table_rows = corpus.read_table_rows(small_tables, "documents")
    table_rows += [
        {"doc_id": -1 - i, "text": text}
        for i, text in enumerate(corpus.EDGE_CASE_TEXTS)
    ]
    corpus.write_table(tmp_path, "documents", table_rows, like=small_tables)
    expected = []
    rows = sorted((row["doc_id"], row["text"]) for row in table_rows)
    for (doc_id, text), removed in find_repeated_word_positions(rows, 50).items():
        remaining_words = get_remaining_words(text, removed)
        digest = hashlib.sha256(" ".join(remaining_words).encode()).hexdigest()
        expected.append(
            (doc_id, len(remaining_words) + len(removed), len(removed), digest)
        )
    report_df = queries.repeated_words_report(spark, str(tmp_path))
    assert sorted(report_df.drop("n_spans").collect()) == expected
