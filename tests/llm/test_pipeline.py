"""All injected documents, including the toxic one, are synthetic test data."""

import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from spokecast.llm import pieces
from spokecast.llm.frames import stored
from spokecast.llm.vocabularies import read_vocabulary
from tests.llm import corpus


def test_each_stage_handles_its_injected_documents(spark, medium_tables, tmp_path):
    rng = random.Random(19)
    base_rows = corpus.read_table_rows(medium_tables, "documents")
    clean_ids = {
        r["doc_id"]
        for r in corpus.read_table_rows(medium_tables, "labels")
        if not r["toxic"]
    }
    english_texts = [
        row["text"]
        for row in base_rows
        if row["doc_id"] in clean_ids and row["lang"] == "en"
    ]
    words = " ".join(english_texts).split()

    def random_text(n_words: int) -> str:
        return " ".join(rng.choices(words, k=n_words))

    original = random_text(3_000)
    passage = random_text(80)
    prefix = random_text(300)
    long_text = random_text(30_000)
    benchmark_text = corpus.read_table_rows(medium_tables, "benchmark")[0]["text"]
    injected_docs = [
        *[
            (-9, f"{random_text(40)} idiot stupid moron scum loser"),
            (-8, original),
            (-8, original),
        ],
        *[
            (-7, original),
            (-6, f"{original} more"),
            (-5, f"{random_text(300)} {passage}"),
        ],
        *[(-4, f"{prefix}~{passage}"), (-3, f"{random_text(300)} {benchmark_text}")],
        *[(-2, None), (-1, ""), (None, long_text)],
    ]
    rows = base_rows + [
        {"doc_id": doc_id, "text": text} for doc_id, text in injected_docs
    ]
    corpus.write_table(tmp_path, "documents", rows, like=medium_tables)
    docs = corpus.with_conflicting_columns(
        spark.read.parquet(f"{tmp_path}/documents.parquet")
    )

    input_dtypes = docs.dtypes
    id_counts = Counter(doc_id for doc_id, _ in injected_docs)
    dropped_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stored(stage(spark, docs, medium_tables))
        result = corpus.records(docs.filter("doc_id < 0 OR doc_id IS NULL"))
        previous_counts = id_counts
        id_counts = Counter(row["doc_id"] for row in result)
        dropped_by_stage.append(set(previous_counts - id_counts))
    assert dropped_by_stage == [{-9}, {-8, -7, -6, -1}, set(), {-3}, set()]

    rows_by_id = {row["doc_id"]: row for row in result}
    assert [rows_by_id[i]["text"] for i in (-8, -4, -2, None)] == [
        original,
        f"{prefix}~",
        None,
        long_text,
    ]
    assert rows_by_id[-5]["text"].endswith(passage)
    assert rows_by_id[-4]["n_chars"] == len(prefix) + 1
    reference_tokenizer = SentencePieceProcessor(
        model_proto=read_vocabulary(pieces.DEFAULT_MODEL)
    )
    assert all(
        row["piece_ids"] == reference_tokenizer.encode(row["text"] or "")
        for row in result
    )
    corpus.assert_conflicting_columns_preserved(result)


@pytest.fixture
def empty_tables(small_tables, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        corpus.write_table(tmp_path, name, [], like=small_tables)
    return str(tmp_path)


def test_empty_tables(spark, empty_tables):
    result = corpus_pipeline.run(spark, empty_tables)
    assert (result.columns[-2:], result.count()) == (["piece_ids", "n_pieces"], 0)
