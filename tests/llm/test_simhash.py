import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from spokecast.llm import queries, simhash
from spokecast.llm.components import connected_components
from spokecast.operators.frames import create_small_dataframe
from tests.llm import corpus

UINT64_MASK = (1 << 64) - 1


def fingerprint(text: str | None) -> int:
    words = corpus.WHITESPACE_TOKEN_PATTERN.findall(corpus.lower_ascii(text))
    shingles = [words[pos : pos + 4] for pos in range(max(len(words) - 3, 1)) if words]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return set(components.values())


def find_hamming_pairs(values, max_distance: int):
    pairs = combinations(values, 2)
    return [
        (a, b) for a, b in pairs if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    ]


def expected_rows(rows) -> list[tuple]:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    values = {value for _, value in fingerprints}
    component_ids = {}
    for component in find_connected_components(values, find_hamming_pairs(values, 4)):
        ids = [
            doc_id
            for doc_id, value in fingerprints
            if value in component and doc_id is not None
        ]
        component_ids |= dict.fromkeys(component, min(ids, default=None))
    return [(doc_id, value, component_ids[value]) for doc_id, value in fingerprints]


@pytest.mark.parametrize(
    "distance, segment_bits, tile_points", [(4, 2, 999), (4, 8, 5), (0, 4, 9)]
)
def test_spanning_edge_components_match_brute_force(
    spark, distance, segment_bits, tile_points
):
    rng = random.Random(5)
    values = [rng.getrandbits(64) for _ in range(20)] + [0, UINT64_MASK]
    while len(values) < 600:
        bits_to_flip = rng.sample(range(64), rng.randint(1, 6))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in bits_to_flip))
    signed = np.unique(np.array(values, np.uint64).view(np.int64)).tolist()
    fingerprints_df = create_small_dataframe(spark, zip(signed), "fingerprint long")
    edges = simhash.find_spanning_edges(
        fingerprints_df, distance, segment_bits, tile_points
    ).collect()
    assert find_connected_components(signed, edges) == find_connected_components(
        signed, find_hamming_pairs(signed, distance)
    )


def test_outliers_near_dense_cluster_keep_their_edges(spark):
    rng = random.Random(22)

    def flip_bits(value: int, bits: range, count: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(bits, count))

    cluster = [flip_bits(0, range(14), rng.randint(1, 4)) for _ in range(900)]
    # Each outlier links to at most one cluster point and has a neighbour that links only to it.
    outliers = [
        flip_bits(rng.choice(cluster), range(14, 40), rng.randint(4, 5))
        for _ in range(150)
    ]
    values = sorted(
        {
            *cluster,
            *outliers,
            *(flip_bits(outlier, range(40, 63), 4) for outlier in outliers),
        }
    )
    fingerprints_df = create_small_dataframe(spark, zip(values), "fingerprint long")
    edges = simhash.find_spanning_edges(fingerprints_df, tile_points=20).collect()
    assert find_connected_components(values, edges) == find_connected_components(
        values, find_hamming_pairs(values, 4)
    )


@pytest.mark.parametrize("points", [10, 10**5, 10**7, 10**11])
def test_any_four_segments_are_excluded_by_some_grid_mask(points):
    masks = simhash._grid_masks(points, 4, 2).view(np.uint64)
    diff_masks = [
        sum(3 << 2 * segment for segment in segments)
        for segments in combinations(range(32), 4)
    ]
    assert len(masks) <= simhash.MAX_GRIDS
    assert (np.array(diff_masks, np.uint64)[:, None] & masks == 0).any(axis=1).all()


def test_finds_chain_and_star_components_with_small_batches(spark, monkeypatch):
    monkeypatch.setattr("spokecast.llm.components.BATCHES_PER_UNION", 1)
    spark = spark.newSession()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    edges = (
        [(i, i + 1) for i in range(150)]
        + [(1_000, i) for i in range(1_001, 1_300)]
        + [(7, 7)]
    )
    labels = dict(
        connected_components(
            create_small_dataframe(spark, edges, "a long, b long")
        ).collect()
    )
    chain = frozenset(range(151))
    star = frozenset(range(1_000, 1_300))
    assert find_connected_components(labels, labels.items()) == {chain, star}


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(6)
    text = corpus.generate_text(rng, 2_000)
    unique_text = corpus.generate_text(rng, 30)
    long_text = corpus.generate_text(rng, 150_000)
    return [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        *[
            (22, text),
            (21, text.upper()),
            (21, text.upper()),
            (23, f"{text} more"),
            (None, text),
        ],
        *[(30, long_text), (30, "One two three"), (None, unique_text)],
    ]


def test_edge_case_rows(spark, odd_rows):
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, odd_rows), "fingerprint"
    )
    result = corpus.records(simhash.group_near_duplicates(docs))
    actual = [
        (row["doc_id"], row["fingerprint"] & UINT64_MASK, row["component_id"])
        for row in result
    ]
    assert sorted(actual, key=str) == sorted(expected_rows(odd_rows), key=str)
    corpus.assert_conflicting_columns_preserved(result)


def test_keeps_one_row_per_near_duplicate_group(spark, odd_rows):
    docs = corpus.with_conflicting_columns(corpus.documents(spark, odd_rows))
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    ids = [
        row.doc_id
        for row in deduplicated_df.select("doc_id").orderBy("doc_id").collect()
    ]
    assert ids == [None, 0, 3, 4, 5, 6, 7, 21, 30, 30]


def test_empty_table(spark):
    assert simhash.group_near_duplicates(corpus.documents(spark, [])).count() == 0


def test_report_matches_brute_force(spark, small_tables):
    rows = [
        (row["doc_id"], row["text"])
        for row in corpus.read_table_rows(small_tables, "documents")
    ]
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected_rows(rows)
    ]
    assert sorted(
        queries.near_duplicate_groups(spark, small_tables).collect()
    ) == sorted(expected)
