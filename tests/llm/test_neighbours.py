import math

import numpy as np
import pytest

from skyledger.llm import queries
from skyledger.llm.hnsw import HnswGraph
from skyledger.llm.neighbours import build_index, nearest_neighbours
from tests.llm.corpus import make_dataframe

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors: dict[int, list], query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        query = vectors[query_id]
        candidate_ids = (
            i for i in vectors if i != query_id and len(vectors[i]) == len(query)
        )
        ranked = sorted(
            (-np.cumsum(np.multiply(vectors[i], query))[-1], i) for i in candidate_ids
        )
        rows += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(ranked[:k], 1)
        ]
    return rows


def recall(actual: list, expected: list) -> float:
    actual, expected = (
        {(q, i, score) for q, _, i, score in rows} for rows in (actual, expected)
    )
    return len(actual & expected) / len(expected)


@pytest.mark.parametrize("shape", ["sphere", "varied lengths", "tight clusters"])
def test_hnsw_search_has_high_recall(shape):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4000, 48))
    if shape == "tight clusters":
        vectors += 20 * rng.normal(size=(25, 48))[rng.integers(25, size=4000)]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if shape == "varied lengths":
        vectors *= rng.lognormal(size=(4000, 1))
    graph = HnswGraph(vectors, degree=24)
    graph.insert_all(beam=96)
    actual = HnswGraph(vectors, 24, graph.neighbours.copy()).search(
        vectors[-200:], beam=160
    )
    expected = np.argsort(-vectors[-200:] @ vectors.T)[:, :20]
    assert [len(layer) for layer in graph.layers] == [4000, 167, 7]
    assert (
        np.mean([np.isin(*pair) for pair in zip(expected, actual, strict=True)]) > 0.95
    )


def test_search_over_stored_embeddings_has_high_recall(spark, medium_data):
    vectors = dict(
        spark.read.parquet(f"{medium_data}/embeddings.parquet").drop("label").collect()
    )
    expected = brute_force_neighbours(vectors, [i for i in vectors if i % 20 == 0], 20)
    actual = queries.similar_vectors(spark, medium_data).collect()
    assert len(actual) == len(expected) and recall(actual, expected) > 0.99


def test_merges_results_across_shards_and_blocks_with_many_duplicates(
    spark, no_broadcast
):
    vectors = np.random.default_rng(2).normal(size=(1800, 16))
    vectors[::3] = vectors[0]
    vectors = dict(enumerate(vectors.tolist()))
    df = make_dataframe(spark, vectors.items(), SCHEMA)
    index = build_index(df, shard_size=400)
    queries_df = df.filter("vec_id % 20 = 0")
    actual = nearest_neighbours(index, queries_df, 10, beam=40, block_size=50).collect()
    assert index.graphs.count() == 4 and index.copies.count() == 600
    assert (
        len(actual) == 900
        and recall(actual, brute_force_neighbours(vectors, range(0, 1800, 20), 10))
        > 0.97
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid = {-4: [1.0, 0.0], 1: [0.0, 1.0], 2: [0.0, -2.0], 3: [0.0, 1.0]}
    valid |= {4: [-1e30, 1e-30], 5: [7.0]}
    invalid = [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]
    df = make_dataframe(
        spark,
        [*valid.items(), (1, valid[1]), (None, valid[1]), *enumerate(invalid, 10)],
        SCHEMA,
    )
    actual = nearest_neighbours(build_index(df), df, 20).collect()
    assert sorted(actual) == brute_force_neighbours(valid, valid, 20)


def test_empty_input_returns_no_rows(spark):
    empty_df = make_dataframe(spark, [], SCHEMA)
    assert nearest_neighbours(build_index(empty_df), empty_df, 3).count() == 0
