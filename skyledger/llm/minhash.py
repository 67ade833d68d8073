"""Near-duplicate detection using MinHash LSH with tensored banding (Andoni and Indyk, 2006).

Each text gets a few small collections of MinHash values, and every pair of collections forms the
key of one LSH table. With the defaults, 60 values yield 190 tables of six values each, where
standard banding would need 1,140. The probability that two sets share no key is 1.3e-5 at Jaccard
similarity 0.8, 2e-7 at 0.85 and 3e-10 at 0.9. Every match is verified on the full shingle sets.

Buckets are never expanded into all pairs. Identical sets are deduplicated first. Each bucket then
selects one member as its hub, and buckets with the same hub form a star graph. Comparing each spoke
with its hub connects most near-duplicate clusters in linear time. The remaining pairs, spokes of
the same star that are still in different components, are all compared in tiles.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import Batches, chunk_text_batches, rebatch_by_group
from skyledger.llm.components import connected_components
from skyledger.llm.frames import pack_row, null_to_empty, staged, unpack_row, utf8_bytes
from skyledger.llm.groups import (
    assign_tiles,
    salted_join_groups,
    bloom_semi_join,
    split_by_bloom_filter,
    summarize_groups,
    with_group_leader,
)
from skyledger.llm.shingles import (
    SKETCH_SCHEMA,
    find_candidate_pairs,
    shingle_set,
    compute_sketches,
)
from skyledger.operators.lookup import join_dimension
from skyledger.runtime import materialize

# Sample one in this many sets to detect skewed buckets. Every set is still added to every table.
_SAMPLE_MODULUS = 64


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and candidate generation settings for near-duplicate detection."""

    shingle_words: int = 5
    threshold: float = 0.8
    collections: int = 20
    hashes_per_collection: int = 3
    tile_size: int = 512

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or self.shingle_words < 1
            or self.collections < 2
        ):
            raise ValueError(
                f"{self} needs a threshold in (0, 1], a word and two collections"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


@staged
def near_duplicates(
    docs: DataFrame, rule: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for each row of `docs` (doc_id, text).

    `component_id` is the smallest id in the connected component of matches, and `kept` flags that
    document. The threshold is inclusive. Null texts and texts without words never match. Duplicate
    rows produce duplicate results. Rows with a null id only match identical shingle sets. Other
    columns are ignored, and empty input produces empty output.
    """

    def sketch_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in chunk_text_batches(batches):
            yield compute_sketches(
                batch, rule.shingle_words, rule.collections, rule.hashes_per_collection
            )

    docs = docs.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    sketches = materialize(docs.mapInArrow(sketch_batches, SKETCH_SCHEMA))
    distinct_sets = summarize_groups(
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL"),
        "digest",
        F.min("doc_id").alias("node"),
        *(F.first(name).alias(name) for name in ("n_shingles", "half_keys", "bitmap")),
    )
    labelled = _with_component(
        distinct_sets.select("digest", "members", "node"),
        _find_duplicate_components(docs, distinct_sets, rule),
    )
    rows = sketches.select("doc_id", "n_shingles", "digest")
    non_empty = salted_join_groups(
        rows.filter("n_shingles > 0"), labelled, "digest", "doc_id", how="left"
    )
    rows = non_empty.unionByName(
        rows.filter("n_shingles = 0"), allowMissingColumns=True
    )
    component = F.coalesce("component", "doc_id")
    is_canonical = component.eqNullSafe(F.col("doc_id")).alias("kept")
    return rows.select(
        "doc_id", "n_shingles", component.alias("component_id"), is_canonical
    )


def drop_near_duplicates(
    docs: DataFrame, rule: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows of `docs` that `near_duplicates` flags as kept, preserving all columns.

    Rows with the same id and text are deduplicated; rows with a null id are never dropped
    otherwise. Only texts whose id may be dropped or duplicated are shuffled.
    """
    id_stats = near_duplicates(docs, rule).groupBy("doc_id")
    id_stats = id_stats.agg(
        F.count("*").alias("members"), F.bool_and("kept").alias("kept")
    )
    duplicate_ids = materialize(id_stats.filter("members > 1 OR NOT kept"))
    rows = pack_row(docs, doc_id=F.col("doc_id").cast("long"))
    candidates, unaffected = split_by_bloom_filter(rows, duplicate_ids, "doc_id")
    retained = unpack_row(
        candidates.join(duplicate_ids.filter("NOT kept"), "doc_id", "left_anti")
    )
    return unpack_row(unaffected).union(retained.dropDuplicates(["doc_id", "text"]))


def _find_duplicate_components(
    docs: DataFrame, sketches: DataFrame, rule: MinHashConfig
) -> DataFrame:
    """Return (node, component) for each distinct shingle set that has at least one match."""
    sample = _lsh_table_entries(
        sketches.filter(F.pmod(F.hash("node"), F.lit(_SAMPLE_MODULUS)) == 0)
    )
    entries = with_group_leader(_lsh_table_entries(sketches), "key", "node", sample)
    spokes = entries.filter("node != leader").select(
        "node", F.col("leader").alias("key")
    )
    spokes = materialize(spokes.distinct())

    candidate_nodes = materialize(
        spokes.selectExpr("explode(array(node, key)) AS node").distinct()
    )
    texts = docs.select(F.col("doc_id").alias("node"), utf8_bytes("text").alias("text"))
    texts = materialize(
        bloom_semi_join(texts, candidate_nodes, "node").dropDuplicates(["node"])
    )
    bitmaps = materialize(
        bloom_semi_join(
            sketches.select("node", "n_shingles", "bitmap"), candidate_nodes, "node"
        )
    )
    components = connected_components(
        _verify_pairs(_prefilter_hub_pairs(spokes, bitmaps, rule), texts, rule)
    )

    # Each iteration considers only a set's closest candidates, since one edge is enough to merge
    # two components. The limit grows until nothing is truncated, so no candidate is lost.
    max_candidates = max(1, rule.tile_size // 8)
    while not (
        candidates := _generate_candidate_pairs(
            spokes, bitmaps, components, rule, max_candidates
        )
    ).isEmpty():
        verified = _verify_pairs(
            candidates.select("node", "other").distinct(), texts, rule
        )
        if not verified.isEmpty():
            components = connected_components(
                components.toDF("node", "other").union(verified)
            )
        if (truncated_keys := candidates.filter("has_more").select("key")).isEmpty():
            break
        spokes = materialize(join_dimension(spokes, truncated_keys.distinct(), "key"))
        max_candidates *= 8
    return components


def _lsh_table_entries(sketches: DataFrame) -> DataFrame:
    """Return (node, key) for each set in each LSH table; a key concatenates two half keys."""
    high_keys = sketches.select(
        "node", "half_keys", F.posexplode("half_keys").alias("place", "high")
    )
    low_key = F.explode(
        F.slice("half_keys", F.col("place") + 2, F.size("half_keys"))
    ).alias("low")
    return high_keys.select("*", low_key).selectExpr(
        "node", "(bigint(high) << 32) ^ low AS key"
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = df.join(components, "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _build_tiles(
    stars: DataFrame, bitmaps: DataFrame, rule: MinHashConfig
) -> DataFrame:
    return assign_tiles(stars.join(bitmaps, "node"), "key", "node", rule.tile_size)


def _prefilter_hub_pairs(
    spokes: DataFrame, bitmaps: DataFrame, rule: MinHashConfig
) -> DataFrame:
    """Return the spoke-hub pairs (node, other) that pass the bitmap filter."""

    def filter_by_bitmap(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch, tile in rebatch_by_group(batches, "key", "tile"):
            node = np.asarray(batch["node"])
            for probe, target, _ in find_candidate_pairs(batch, tile, rule.ratio):
                yield pa.record_batch({"node": node[target], "other": node[probe]})

    hubs = summarize_groups(spokes, "key")
    stars = salted_join_groups(spokes, hubs, "key", "node")
    stars = stars.unionByName(hubs.withColumn("node", F.col("key")))
    stars = stars.selectExpr(
        "*", "node AS component", "node = key AS is_probe", "1 AS probes"
    )
    return materialize(
        _build_tiles(stars, bitmaps, rule).mapInArrow(
            filter_by_bitmap, "node long, other long"
        )
    )


def _generate_candidate_pairs(
    spokes: DataFrame,
    bitmaps: DataFrame,
    components: DataFrame,
    rule: MinHashConfig,
    max_candidates: int,
) -> DataFrame:
    """Generate candidate pairs (node, other) in the same star (`key`) but different components.

    Only spokes outside a star's largest component act as probes, so a large cluster that is already
    connected is not compared with itself. Each pair is emitted only for the first star it shares.
    `has_more` indicates that a probe's candidate list was truncated.
    """

    def select_top_candidates(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch, tile in rebatch_by_group(batches, "key", "tile"):
            node = np.asarray(batch["node"])
            in_main = np.asarray(batch["in_main"])
            keys, hubs = batch["key"].to_pylist(), list(
                map(set, batch["hubs"].to_pylist())
            )
            for candidates in find_candidate_pairs(batch, tile, rule.ratio):
                probe, target, _ = candidates
                is_first_star = (
                    min(hubs[a] & hubs[b]) == keys[a]
                    for a, b, _ in zip(*candidates, strict=True)
                )
                dedup_mask = np.fromiter(is_first_star, bool) & (
                    in_main[target] | (node[target] < node[probe])
                )
                probe, target, distance = np.array(candidates)[:, dedup_mask]
                order = np.lexsort((node[target], distance, probe))
                rank = np.arange(len(probe)) - np.searchsorted(probe, probe)
                selected = order[rank <= max_candidates]
                has_more = rank[rank <= max_candidates] == max_candidates
                pair = node[probe[selected]], node[target[selected]]
                columns = [
                    np.maximum(*pair),
                    np.minimum(*pair),
                    batch["key"].take(probe[selected]),
                ]
                yield pa.record_batch(
                    [*columns, has_more], ["node", "other", "key", "has_more"]
                )

    entries = _with_component(spokes, components)
    star_stats = entries.groupBy("key", "component").count().groupBy("key")
    star_stats = star_stats.agg(
        F.sum("count").alias("members"),
        F.max(F.struct("count", "component")).alias("largest"),
    )
    probe_counts = star_stats.selectExpr(
        "key",
        "members",
        "members - largest.count AS probes",
        "largest.component AS main",
    )
    entries = salted_join_groups(
        entries, materialize(probe_counts.filter("probes > 0")), "key", "node"
    )
    entries = entries.selectExpr(
        "*", "component = main AS in_main", "NOT in_main AS is_probe"
    )
    bitmaps = bitmaps.join(
        spokes.groupBy("node").agg(F.collect_list("key").alias("hubs")), "node"
    )
    schema = "node long, other long, key long, has_more boolean"
    return materialize(
        _build_tiles(entries, bitmaps, rule).mapInArrow(select_top_candidates, schema)
    )


def _verify_pairs(pairs: DataFrame, texts: DataFrame, rule: MinHashConfig) -> DataFrame:
    """Return the `pairs` (node, other) whose exact Jaccard similarity meets the threshold."""

    def filter_by_jaccard(batches: Batches) -> Iterator[pa.RecordBatch]:
        numerator, denominator = rule.ratio.as_integer_ratio()
        for batch in batches:
            is_match = []
            for pair in zip(batch["text"], batch["other_text"], strict=True):
                left, right = (
                    shingle_set(text.as_py(), rule.shingle_words) for text in pair
                )
                overlap = len(left & right)
                is_match.append(
                    overlap * denominator
                    >= numerator * (len(left) + len(right) - overlap)
                )
            yield batch.select(["node", "other"]).filter(pa.array(is_match, pa.bool_()))

    pair_counts = pairs.groupBy("other").agg(F.count("*").alias("members"))
    other_texts = pair_counts.join(texts.toDF("other", "other_text"), "other")
    text_pairs = salted_join_groups(
        pairs.select("node", "other").join(texts, "node"), other_texts, "other", "node"
    )
    return materialize(
        text_pairs.mapInArrow(filter_by_jaccard, "node long, other long")
    )
