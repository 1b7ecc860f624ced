import random
import re
from collections import Counter

import pytest

from spokecast.llm import quality, queries
from spokecast.operators.frames import create_small_dataframe
from tests.llm import corpus

DOCS_SCHEMA = "doc_id long, text string, lang string, source string"


def compute_expected_counts(text: str | None) -> dict[str, int]:
    text = text or ""
    words = corpus.WHITESPACE_TOKEN_PATTERN.findall(text)
    lines = [
        line
        for line in text.split("\n")
        if corpus.WHITESPACE_TOKEN_PATTERN.search(line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        pos + i
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_counts_match_brute_force(spark):
    rng = random.Random(12)
    texts = [
        "".join(rng.choices("ab😀#<  \n\n\r\v\xa0", k=rng.randrange(80)))
        for _ in range(300)
    ]
    texts += [
        *corpus.EDGE_CASE_TEXTS,
        "a a a a",
        "z " * 50_000,
        corpus.generate_text(rng, 100_000, 60),
    ]
    for row in corpus.records(
        quality.measure(corpus.documents(spark, enumerate(texts)))
    ):
        assert row.items() >= compute_expected_counts(row["text"]).items()


@pytest.fixture(scope="module")
def two_sources(spark):
    """Return documents from a symbol-heavy source and a null source where only id 0 has symbols."""
    rng = random.Random(13)

    def make_text(with_symbols: bool) -> str:
        return corpus.generate_text(rng, 80).replace(
            " w", " #", rng.randint(38, 42) * with_symbols
        )

    rows = [(i, make_text(i == 0), "en", None) for i in range(1_500)]
    rows += [(i, make_text(True), "en", "code") for i in range(1_500, 2_800)]
    return create_small_dataframe(spark, rows, DOCS_SCHEMA)


@pytest.mark.parametrize("broadcast_limit", [100, 0])
def test_thresholds_adapt_to_each_source(two_sources, monkeypatch, broadcast_limit):
    monkeypatch.setattr(quality, "MAX_BROADCAST_GROUPS", broadcast_limit)
    dropped_df = quality.evaluate_quality(two_sources).where("NOT kept")
    assert dropped_df.select("doc_id", "failed_signals").collect() == [
        (0, ["symbol_rate"])
    ]


def test_merged_sketches_give_same_thresholds_as_full_sketch(two_sources):
    signals_df = quality.measure(two_sources.where("doc_id % 4 = 0"))
    sketches = [
        quality.sketch_signals(signals_df.where(f"doc_id % 8 = {remainder}"))
        for remainder in (0, 4)
    ]
    merged_thresholds = quality.compute_adaptive_thresholds(
        quality.merge_sketches(sketches[0].union(sketches[1]))
    )
    full_thresholds = quality.compute_adaptive_thresholds(
        quality.sketch_signals(signals_df)
    )
    assert set(merged_thresholds.collect()) == set(full_thresholds.collect())


def test_edge_case_rows(spark):
    clean_text = corpus.generate_text(random.Random(14), 50)
    rows = [(i, text, None, None) for i, text in enumerate(corpus.EDGE_CASE_TEXTS)]
    rows += [(20, clean_text, None, "s")] * 2 + [
        (None, clean_text, "de", None),
        (20, "a b " * 40, "de", None),
    ]
    docs = corpus.with_conflicting_columns(
        create_small_dataframe(spark, rows, DOCS_SCHEMA), "kept", "n_words"
    )
    filtered_df = quality.filter_quality(docs)
    assert filtered_df.columns == docs.columns
    assert Counter(row["doc_id"] for row in corpus.records(filtered_df)) == {
        20: 2,
        None: 1,
    }
    evaluated_rows = corpus.records(quality.evaluate_quality(docs))
    assert [row["kept"] for row in evaluated_rows] == [
        row["text"] == clean_text for row in evaluated_rows
    ]
    corpus.assert_conflicting_columns_preserved(evaluated_rows)


def test_empty_table(spark):
    assert (
        quality.evaluate_quality(
            create_small_dataframe(spark, [], DOCS_SCHEMA)
        ).collect()
        == []
    )


def test_query_plan_has_no_python_udfs(spark, two_sources, monkeypatch, capsys):
    monkeypatch.setattr(quality.frames, "stored", lambda df: df)
    quality.evaluate_quality(two_sources).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_report_keeps_clean_and_drops_low_quality_documents(spark, medium_tables):
    report = {
        r["doc_id"]: r
        for r in corpus.records(queries.quality_report(spark, medium_tables))
    }
    for row in corpus.read_table_rows(medium_tables, "documents"):
        counts = compute_expected_counts(row["text"])
        actual = report[row["doc_id"]]
        base_failed = (
            counts["n_words"] < 50 or 2 * counts["n_repeat_words"] > counts["n_words"]
        )
        assert actual.items() >= {**counts, "base_failed": base_failed}.items()
        assert not (base_failed and actual["kept"])
    labels = corpus.read_table_rows(medium_tables, "labels")
    labelled_rows = [(row["quality"], report[row["doc_id"]]) for row in labels]
    confusion_matrix = Counter(
        (label, row["kept"]) for label, row in labelled_rows if not row["base_failed"]
    )
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.2 * confusion_matrix[0, False]
