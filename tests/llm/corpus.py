"""Small corpora for testing the corpus operators. All text here is synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from spokecast.operators.frames import create_small_dataframe

WHITESPACE_TOKEN_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
NON_ASCII = "ÄÖÜ İ ß 漢字 😀\xa0\u2028\x85 end"
EDGE_CASE_TEXTS = [None, "", " \t\n\v\f\r", "x", "a\0b", NON_ASCII, "?!", "a  b\r\nc"]
# Names that could collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "id tag start end count anchor tile cell row original features label probability prediction"
    " rawPrediction weight fold token first component spans text_ a.b"
).split()


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5_000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def documents(spark, rows, partitions: int = 3) -> DataFrame:
    """Create a DataFrame from (`doc_id`, `text`) rows."""
    return create_small_dataframe(spark, rows, "doc_id long, text string").repartition(
        partitions
    )


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(
            lit(f"my {name}").alias(name)
            for name in (*CONFLICTING_COLUMNS, *extra_columns)
        ),
    )


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_conflicting_columns_preserved(rows: list[dict]) -> None:
    assert rows
    assert all(
        row[name] == f"my {name}" for row in rows for name in CONFLICTING_COLUMNS
    )


def span_pairs(spans: list[dict]) -> list[tuple[int, int]]:
    return [(span["start"], span["end"]) for span in spans]


def positions_to_spans(positions: set[int]) -> list[tuple[int, int]]:
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    ends = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
    return list(zip(starts, ends))


def generate_overlapping_docs(
    seed: int, num_docs: int, words_per_passage: int, vocab_size: int
) -> list[tuple[int, str]]:
    """Generate documents that mix random words with slices of shared passages and earlier texts."""
    rng = random.Random(seed)
    passages = [
        generate_text(rng, words_per_passage, vocab_size).split() for _ in range(4)
    ]
    texts = []
    for _ in range(num_docs):
        words = []
        for _ in range(rng.randrange(5)):
            source = rng.choice(passages + [text.split() for text in texts[-3:]])
            start, end = sorted(rng.choices(range(len(source) + 1), k=2))
            words += [
                *source[start:end],
                *generate_text(rng, rng.randrange(4), vocab_size).split(),
            ]
        texts.append(" ".join(words))
    return list(zip(rng.sample(range(100, 10 * num_docs + 100), num_docs), texts))


def read_table_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def write_table(folder, name: str, rows: list[dict], like: str) -> None:
    """Write `rows` as Parquet, using the schema of the same table in the `like` folder."""
    schema = pq.read_schema(f"{like}/{name}.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema), f"{folder}/{name}.parquet")
