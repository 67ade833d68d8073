"""Approximate nearest neighbour search by inner product, with one HNSW graph per shard.

Every distinct vector is indexed. Duplicates share a node, so a frequent vector cannot skew a shard.
Shard size is bounded, and the shard count grows with the table. Each block of queries is searched
against every shard, and the per-shard top results are merged.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.groups import salted_join_groups, summarize_groups
from skyledger.llm.hnsw import BATCH_SIZE, HnswGraph
from skyledger.operators.lookup import join_dimension
from skyledger.runtime import materialize

_GRAPHS_SCHEMA = "dimension int, shard int, degree int, ids binary, vectors binary, neighbours binary"
_HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("node", pa.int64()), ("score", pa.float64())]
)
# High-dimensional vectors get smaller shards and query blocks, keeping each near 32 MB.
_MAX_COMPONENTS_PER_TASK = 2**22


@dataclass(frozen=True)
class VectorIndex:
    """A sharded HNSW index held in two DataFrames that can be persisted and reloaded.

    `graphs` has one row per shard, with its ids, vectors and adjacency lists as flat arrays.
    `copies` holds the (node, vec_id) mapping for duplicate vectors. A node is identified by the
    smallest id that has its vector.
    """

    graphs: DataFrame
    copies: DataFrame


def build_index(
    embeddings: DataFrame, degree: int = 24, beam: int = 96, shard_size: int = 16_384
) -> VectorIndex:
    """Index `embeddings` (vec_id, embedding) in shards of up to about `shard_size` vectors.

    Each node links to `degree` of the `beam` nearest candidates found on insertion. Rows are
    skipped if the id is null, or if the vector is null, empty, all zeros, or has a null or
    non-finite component. Rows are deduplicated, and other columns are ignored.
    """
    if degree < 2:
        raise ValueError("the degree must be at least 2")

    def build_shard(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("digest")
        ids = nodes["node"].to_numpy()
        vectors = _to_matrix(nodes)
        graph = HnswGraph(vectors, degree)
        graph.insert_all(beam)
        arrays = {"ids": ids, "vectors": vectors, "neighbours": graph.neighbours}
        group_keys = {name: nodes[name][:1] for name in ("dimension", "shard")}
        serialized = {name: [values.tobytes()] for name, values in arrays.items()}
        return pa.table(
            {**group_keys, "degree": pa.array([degree], pa.int32()), **serialized}
        )

    rows = _select_valid_vectors(embeddings, "vec_id")
    rows = materialize(
        rows.withColumn("digest", F.unhex(F.sha2(F.to_json("vector"), 256)))
    )
    vector_aggs = (F.first(name).alias(name) for name in ("vector", "dimension"))
    nodes = summarize_groups(
        rows, "digest", F.min("vec_id").alias("node"), *vector_aggs
    )
    duplicates = nodes.filter("members > 1").select("digest", "members", "node")
    copies = salted_join_groups(
        rows.select("digest", "vec_id"), duplicates, "digest", "vec_id"
    )

    num_shards = max(2, _num_partitions(nodes, shard_size))
    sharded = nodes.withColumn("shard", F.pmod(F.hash("digest"), F.lit(num_shards)))
    by_shard = sharded.repartitionById(num_shards, "shard").groupBy(
        "shard", "dimension"
    )
    return VectorIndex(
        materialize(by_shard.applyInArrow(build_shard, _GRAPHS_SCHEMA)),
        materialize(copies.select("node", "vec_id").distinct()),
    )


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    beam: int = 160,
    block_size: int = 16_384,
) -> DataFrame:
    """Find the approximate top `k` neighbours of each query (vec_id, embedding), excluding its id.

    Returns query_id, rank (1-based), vec_id and score, the double-precision inner product of the
    original vectors. Ties resolve to the smaller id. Only vectors of equal dimension are compared,
    and queries that `build_index` would skip return no rows. A wider `beam` trades time for recall.
    """
    fetch_k = k + 1

    def search_shard(block: pa.Table, graphs: pa.Table) -> pa.Table:
        results = [_HITS_SCHEMA.empty_table()]
        for shard in graphs.to_pylist() if len(block) else ():
            ids = np.frombuffer(shard["ids"], np.int64)
            vectors = np.frombuffer(shard["vectors"]).reshape(len(ids), -1)
            graph = HnswGraph(
                vectors, shard["degree"], np.frombuffer(shard["neighbours"], np.int32)
            )
            for start in range(0, len(block), BATCH_SIZE):
                batch = block[start : start + BATCH_SIZE]
                results.append(
                    _search_top_k(
                        batch, graph, vectors, ids, max(beam, fetch_k), fetch_k
                    )
                )
        return pa.concat_tables(results)

    def top_n_per_key(df: DataFrame, n: int, key: str, *order_by) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
        return df.withColumn("rank", rank).filter(F.col("rank") <= n)

    valid_queries = materialize(
        _select_valid_vectors(queries, "query_id").dropDuplicates(["query_id"])
    )
    num_shards = (index.graphs.agg(F.max("shard")).first()[0] or 0) + 1
    num_blocks = _num_partitions(valid_queries, block_size)
    block_id = F.pmod(F.hash("query_id"), F.lit(num_blocks))
    num_tasks = num_shards * num_blocks
    query_tasks = F.sequence(
        block_id * num_shards, block_id * num_shards + num_shards - 1
    )
    shard_tasks = F.sequence("shard", F.lit(num_tasks - 1), F.lit(num_shards))
    valid_queries, graphs = (
        df.withColumn("task", F.explode(task_ids))
        .repartitionById(num_tasks, "task")
        .groupBy("task", "dimension")
        for df, task_ids in ((valid_queries, query_tasks), (index.graphs, shard_tasks))
    )
    hits = valid_queries.cogroup(graphs).applyInArrow(
        search_shard, "query_id long, node long, score double"
    )
    hits = top_n_per_key(hits, fetch_k, "query_id", F.desc("score"), "node").drop(
        "rank"
    )

    # Duplicate vectors tie on score, so only their smallest ids can reach the top k.
    duplicate_ids = top_n_per_key(index.copies, fetch_k, "node", "vec_id")
    duplicate_ids = duplicate_ids.groupBy("node").agg(
        F.collect_list("vec_id").alias("ids")
    )
    hits = join_dimension(materialize(hits), materialize(duplicate_ids), "node", "left")
    vec_id = F.explode(F.coalesce("ids", F.array("node"))).alias("vec_id")
    candidates = hits.select("query_id", vec_id, "score").filter("vec_id != query_id")
    ranked = top_n_per_key(candidates, k, "query_id", F.desc("score"), "vec_id")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _select_valid_vectors(embeddings: DataFrame, id_alias: str) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_nonzero = F.exists(vector, lambda x: x != 0)
    valid_rows = embeddings.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    id_col = F.col("vec_id").cast("long").alias(id_alias)
    return valid_rows.select(
        id_col, vector.alias("vector"), F.size(vector).alias("dimension")
    )


def _num_partitions(df: DataFrame, rows_per_partition: int) -> int:
    num_rows, num_components = df.agg(F.count("*"), F.sum("dimension")).first()
    return math.ceil(
        max(
            1,
            num_rows / rows_per_partition,
            (num_components or 0) / _MAX_COMPONENTS_PER_TASK,
        )
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _search_top_k(
    batch: pa.Table,
    graph: HnswGraph,
    vectors: np.ndarray,
    ids: np.ndarray,
    beam: int,
    k: int,
) -> pa.Table:
    """Search in single precision, then rerank the whole beam by exact score and keep the top `k`."""
    queries = _to_matrix(batch)
    nodes = graph.search(queries, beam)
    scores = np.empty(nodes.shape)
    for row, query in enumerate(queries):
        scores[row] = np.cumsum(vectors[nodes[row]] * query, axis=1)[:, -1]
    top_idx = np.lexsort((ids[nodes], -scores, nodes < 0))[:, :k]
    nodes, scores = (np.take_along_axis(array, top_idx, 1) for array in (nodes, scores))
    row, column = np.nonzero(nodes >= 0)
    columns = [
        batch["query_id"].take(row),
        ids[nodes[row, column]],
        scores[row, column],
    ]
    return pa.table(columns, schema=_HITS_SCHEMA)
