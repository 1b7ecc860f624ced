import random

import pytest

from spokecast.llm import licenses, queries
from spokecast.llm.licenses import LicenseNotice
from tests.llm import corpus

BASE_LABELS = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def run_license_scan(spark, texts, **options) -> list[dict]:
    docs = corpus.documents(spark, enumerate(texts))
    return corpus.records(licenses.scan_licenses(docs, **options).orderBy("doc_id"))


def test_min_edit_distance_matches_brute_force(spark):
    rng = random.Random(10)
    phrase = "all rights reserved"
    texts = []
    for _ in range(400):
        chars = list(phrase)
        for _ in range(rng.randrange(5)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randrange(2)] = rng.choice(["", " ", "x", "é", "s"])
        texts.append(
            f"{rng.choice(['', 'é ', 'a '])}{''.join(chars)}{rng.choice(['', '. z'])}"
        )

    for row in run_license_scan(
        spark, texts, notices=[LicenseNotice("reserved", "All rights, reserved", 2)]
    ):
        words = corpus.PLAIN_WORD_PATTERN.findall(row["text"])
        ngrams = [
            words[start:end]
            for start in range(len(words))
            for end in range(start + 1, len(words) + 1)
        ]
        min_edits = min(edit_distance(" ".join(ngram), phrase) for ngram in ngrams)
        assert [notice["edits"] for notice in row["notices"]] == [min_edits] * (
            min_edits <= 2
        ), row
        assert row["license_score"] == pytest.approx(
            (1 - min_edits / len(phrase)) * (min_edits <= 2)
        )
        for notice in row["notices"]:
            matched_words = corpus.PLAIN_WORD_PATTERN.findall(
                row["text"][notice["start"] : notice["end"]]
            )
            assert edit_distance(" ".join(matched_words), phrase) == min_edits
            assert matched_words == words[notice["word"] :][: len(matched_words)]


def test_detects_built_in_notices(spark):
    # The misspellings are synthetic test data.
    cases = {
        "😀 under the GNU Genera1 Public\nLicence v3": ["gpl"],
        "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc"],
        "Released under the MIT Licence; tous droits réservés": ["mit", "reserved"],
        "Please submit license plates to acc by noon. Small fights deserved it.": [],
    }
    assert [row["licenses"] for row in run_license_scan(spark, cases)] == list(
        cases.values()
    )


def test_notice_must_be_longer_than_max_edits(spark):
    with pytest.raises(ValueError, match="max_edits"):
        licenses.scan_licenses(
            corpus.documents(spark, []), [LicenseNotice("x", "a!", 1)]
        )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        (None, "cc by"),
        (9, "cc by"),
        (9, "cc by"),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, rows), "notices", "N_WORDS"
    )
    result = corpus.records(licenses.scan_licenses(docs))
    assert sorted(row["license_score"] for row in result) == [0.0] * 8 + [1.0] * 3
    corpus.assert_conflicting_columns_preserved(result)
    assert licenses.scan_licenses(docs.limit(0)).collect() == []


def test_license_report_matches_brute_force(spark, small_tables, tmp_path):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "cc by cc by CC_BY cc cc by",
        "a all rights reserved all right reserved all rights reserved s",
        "general public licenses, general public general public license",
        corpus.generate_text(random.Random(11), 200_000)
        + " All rights reserved." * 3_000,
    ]
    input_rows = corpus.read_table_rows(small_tables, "documents")
    input_rows += [{"doc_id": -1 - i, "text": text} for i, text in enumerate(texts)]
    corpus.write_table(tmp_path, "documents", input_rows, like=small_tables)
    report = {
        row.doc_id: row
        for row in queries.license_report(spark, str(tmp_path)).collect()
    }
    assert len(report) == len(input_rows)
    for row in input_rows:
        words = corpus.PLAIN_WORD_PATTERN.findall(corpus.lower_ascii(row["text"]))
        labels_by_pos = {
            pos: label
            for phrase, label in BASE_LABELS.items()
            for pos in range(len(words))
            if words[pos : pos + phrase.count(" ") + 1] == phrase.split()
        }
        match_bounds = min(labels_by_pos, default=None), max(
            labels_by_pos, default=None
        )
        actual = report[row["doc_id"]]
        assert actual[1:6] == (
            len(words),
            len(labels_by_pos),
            *match_bounds,
            ",".join(sorted({*labels_by_pos.values()})),
        )
        assert set(labels_by_pos.values()) <= set(actual.labels.split(","))
