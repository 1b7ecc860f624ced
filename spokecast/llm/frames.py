"""DataFrame idioms that the corpus operators share."""

import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    nullif,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokecast.llm.arrays import BLOCK_BYTES, KEY_COLUMNS, Columns, iter_block_slices
from spokecast.schema import quoted
from spokecast.storage.workspace import materialise

MAX_ID = (1 << 63) - 1


def text_bytes(column: str = "text") -> Column:
    """The UTF-8 bytes of a text column; none for null."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def valid_text(column: str = "text") -> Column:
    """A text column with null as the empty text and invalid bytes as U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def document_key() -> list[Column]:
    """The `KEY` columns of a documents table."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(MAX_ID))
    return [doc_id.alias("id"), F.hash(text_bytes()).alias("tag")]


def key_to_doc_id(key_id: str) -> Column:
    """The `doc_id` that a key's id stands for."""
    return nullif(col(key_id), lit(MAX_ID))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """`KEY` and the bytes of `text`, and nothing else that a name could clash with."""
    return docs.select(*document_key(), text_bytes().alias("text"))


def temp_column_name() -> str:
    """A name for a working column that stands beside the caller's columns."""
    return f"_{uuid.uuid4().int}"


def columns_except(frame: DataFrame, names: Iterable[str]) -> list[str]:
    """The columns that results called `names` do not replace."""
    taken = {name.lower() for name in names}
    return [quoted(name) for name in frame.columns if name.lower() not in taken]


def join_results(
    docs: DataFrame, results: DataFrame, how: str = "left", once: bool = False
) -> DataFrame:
    """Join to `docs` a stored table with at most one row per `KEY`; `once` drops repeated rows.

    The results are the hashed side, so the texts are not sorted for the join.
    """
    on = [temp_column_name() for _ in KEY_COLUMNS]
    added = [name for name in results.columns if name not in KEY_COLUMNS]
    keys = [key.alias(name) for key, name in zip(document_key(), on)]
    rows = docs.select(*columns_except(docs, added), *keys)
    lookup = results.withColumnsRenamed(dict(zip(KEY_COLUMNS, on)))
    return join_lookup(rows.dropDuplicates(on) if once else rows, lookup, on, how).drop(
        *on
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Hash-join `rows` to a `stored` table with few rows per key.

    Adaptive execution splits the hot keys of `rows` over many tasks. It would not if the lookup
    came straight from an aggregation, which is why it must be stored first.
    """
    return rows.join(lookup.hint("shuffle_hash"), on, how)


def stored(frame: DataFrame) -> DataFrame:
    """`frame` as a table in the shared folder. The shuffle files that led to it are released."""
    return materialise(frame, release_shuffles=True)


class _PickleByValue:
    """Unpickles as the object that it wraps, along with any class of this package that it needs."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def share(frame: DataFrame, value: object) -> Broadcast:
    """Broadcast an object of bounded size to the tasks of `frame`'s session."""
    return frame.sparkSession.sparkContext.broadcast(_PickleByValue(value))


def _arrow_schema(fields: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(fields))


def _record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def typed(values, kind: pa.DataType) -> pa.Array:
        return (
            values.cast(kind)
            if isinstance(values, pa.Array)
            else pa.array(values, kind)
        )

    return pa.record_batch(
        [typed(columns[field.name], field.type) for field in schema], schema
    )


def map_batches(
    frame: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    fields: str,
) -> DataFrame:
    """`mapInArrow` for work that yields its columns by name, as Arrow or numpy arrays or lists."""
    schema = _arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            yield _record_batch(columns, schema)

    run.__name__ = getattr(work, "func", work).__name__
    return frame.mapInArrow(run, fields)


def map_blocks(
    frame: DataFrame,
    work: Callable[[pa.RecordBatch], Iterable[Columns]],
    fields: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Like `map_batches`, but `work` gets one block at a time, bounded by the size of `text`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for rows in iter_block_slices(batch["text"], block_bytes):
                yield from work(batch[rows])

    run.__name__ = getattr(work, "func", work).__name__
    return map_batches(frame, run, fields)


def with_arrow_columns(
    frame: DataFrame,
    inputs: Mapping[str, Column],
    work: Callable[..., Columns],
    fields: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns `fields`, which `work` computes from one block of `inputs` at a time.

    Only the inputs travel to Python. The first bounds a block: it is a text, or a size in bytes.
    """
    schema = _arrow_schema(fields)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in iter_block_slices(batch.field(0), block_bytes):
                yield _record_batch(
                    work(*batch[rows].flatten()), schema
                ).to_struct_array()

    run.__name__ = getattr(work, "func", work).__name__
    arguments = struct(*(column.alias(name) for name, column in inputs.items()))
    results = arrow_udf(run, StructType.fromDDL(fields))(arguments)
    # A filter on a result cannot be pushed through a generator, and so cannot repeat the work.
    return frame.select(*columns_except(frame, schema.names), inline(array(results)))
