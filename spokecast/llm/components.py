"""Connected components, computed locally within a task or distributed over a DataFrame of edges."""

from collections.abc import Iterator
from functools import partial
from itertools import batched, count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from spokecast.llm.arrays import Columns
from spokecast.llm.frames import map_batches, stored

# Number of Arrow batches (10,000 edges each by default) that a task holds in memory at once.
BATCHES_PER_UNION = 50


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union nodes `a` and `b` in place in `roots`, which maps each node to its component's smallest node."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def connected_components(edges: DataFrame) -> DataFrame:
    """Return every `node` in the edges (`a`, `b`) with its `component`, labelled by a member node.

    Each round ranks the nodes in a new random order. Tasks run union-find on bounded chunks of
    edges, and every node is contracted into the lowest-ranked node that any task connects it to.
    This removes a constant fraction of the nodes regardless of graph shape, so even a long chain
    takes a logarithmic number of rounds. Every round is materialised, and no rows are collected to
    the driver.
    """
    edges = stored(edges.select("a", "b").distinct())
    mappings = []
    for round_number in count():
        rank = partial(xxhash64, lit(round_number))
        ranked = edges.select(
            "a", "b", rank("a").alias("a_rank"), rank("b").alias("b_rank")
        )
        local_roots = map_batches(ranked, _find_local_roots, "node long, leader long")
        min_root = min_by("leader", rank("leader")).alias("component")
        mappings.append(stored(local_roots.groupBy("node").agg(min_root)))
        contracted = _relabel(
            _relabel(edges, "a", mappings[-1]), "b", mappings[-1]
        ).where("a != b")
        canonical = contracted.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges = stored(canonical.distinct())
        if edges.isEmpty():
            break

    components = mappings.pop()
    while mappings:
        components = stored(_relabel(mappings.pop(), "component", components))
    return components


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for chunk in batched(batches, BATCHES_PER_UNION):
        edges = pa.Table.from_batches(chunk)
        endpoints, ranks = (
            np.concatenate([edges[f"a{suffix}"], edges[f"b{suffix}"]])
            for suffix in ("", "_rank")
        )
        nodes = pd.Index(endpoints[np.lexsort((endpoints, ranks))]).unique()
        roots = np.arange(len(nodes))
        union_components(roots, *nodes.get_indexer(endpoints).reshape(2, -1))
        yield {"node": nodes.to_numpy(), "leader": nodes.to_numpy()[roots]}


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    lookup = mapping.select(col("node").alias(column), col("component").alias("merged"))
    joined = df.join(lookup, column, "left")
    return joined.withColumn(column, coalesce("merged", column)).select(*df.columns)
