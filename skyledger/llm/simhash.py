"""SimHash fingerprints (Charikar, 2002) and Hamming distance search (Manku et al., 2007).

The 64 bits are split into radius + 3 blocks. Two fingerprints within the radius match on at least
three whole blocks, so there is one table for each combination of three, keyed by the fingerprint
permuted to put those blocks first. Only fingerprints that share a key are compared, and no pair is
missed.
"""

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import Batches, chunk_by_weight, tile_pairs, rebatch_by_group
from skyledger.llm.frames import pack_row, null_to_empty, staged, unpack_row
from skyledger.llm.groups import assign_tiles, salted_join_groups, summarize_groups
from skyledger.llm.words import split_words
from skyledger.runtime import materialize

FINGERPRINT_BITS = 64

_KEY_BLOCKS = 3
_WORD_LENGTH_CAP = 12.0
# Lookup table of votes per byte value: +1 for each set bit and -1 for each unset bit.
_VOTES = (
    np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
    * 2.0
    - 1
)

Blocks = tuple[tuple[int, int], ...]


def simhash(text: Column | str = "text") -> Column:
    """Return the 64-bit fingerprint of the full text, or 0 if it is null or has no words.

    Each distinct word contributes its hash, weighted by the bit length of its count multiplied by
    its byte length (capped at 12). This downweights the short, frequent words common to all texts
    in a language.
    """

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        chunks = chunk_by_weight(np.asarray(pc.binary_length(texts)) + 256, 2**20)
        return pa.array(
            np.concatenate([_compute_fingerprints(texts[chunk]) for chunk in chunks])
        )

    return fingerprints(null_to_empty(text))


def simhash_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints (about 0.5 for unrelated texts)."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / FINGERPRINT_BITS


@staged
def hamming_pairs(
    prints: DataFrame, radius: int = 3, tile_size: int = 512
) -> DataFrame:
    """Find all unique pairs of distinct `fingerprint` values within Hamming distance `radius`.

    Returns fingerprint, other (the larger value) and distance. Documents with identical
    fingerprints are not expanded into pairs, and null fingerprints are ignored.
    """

    def emit_pairs(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch, probe, target in _find_close_pairs(batches, radius):
            values = np.asarray(batch["fingerprint"])
            is_ordered = values[probe] < values[target]
            left = values[probe[is_ordered]]
            right = values[target[is_ordered]]
            distance = np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int32)
            yield pa.record_batch(
                {"fingerprint": left, "other": right, "distance": distance}
            )

    distinct = summarize_groups(prints, "fingerprint").drop("members")
    tiles = _build_block_tables(distinct, radius, tile_size)
    return tiles.mapInArrow(emit_pairs, "fingerprint long, other long, distance int")


@staged
def hamming_neighbours(
    prints: DataFrame, radius: int = 3, tile_size: int = 512
) -> DataFrame:
    """Count the neighbours within `radius` bits of each row of `prints` (doc_id, fingerprint).

    Adds or replaces n_near (the number of other matching rows) and first_near_id (the smallest ID
    among the row and its neighbours). Matches are aggregated in the task that finds them, so the
    result has one row per input row regardless of near-duplicate cluster size. Duplicate rows are
    neighbours of each other, a null fingerprint has no neighbours, and IDs may be null. `prints` is
    read twice.
    """

    def aggregate_matches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch, probe, target in _find_close_pairs(batches, radius):
            matches = batch.select(["copies", "first_id"]).take(target)
            matches = pa.table(matches).append_column(
                "fingerprint", batch["fingerprint"].take(probe)
            )
            partial_aggs = matches.group_by("fingerprint", use_threads=False)
            partial_aggs = partial_aggs.aggregate(
                [("copies", "sum"), ("first_id", "min")]
            )
            yield from partial_aggs.rename_columns(
                ["fingerprint", "copies", "first_id"]
            ).to_batches()

    prints = pack_row(
        prints, doc_id=F.col("doc_id").cast("long"), fingerprint=F.col("fingerprint")
    )
    distinct = summarize_groups(
        prints, "fingerprint", F.min("doc_id").alias("first_id")
    )
    tiles = _build_block_tables(
        distinct.withColumnRenamed("members", "copies"), radius, tile_size
    )
    near_matches = tiles.mapInArrow(
        aggregate_matches, "fingerprint long, copies long, first_id long"
    )
    exact_matches = distinct.withColumn("copies", F.col("members") - 1)
    match_stats = exact_matches.unionByName(
        near_matches, allowMissingColumns=True
    ).groupBy("fingerprint")
    match_stats = match_stats.agg(
        F.sum("members").alias("members"),
        F.sum("copies").alias("n_near"),
        F.min("first_id").alias("first_id"),
    )
    return unpack_row(
        salted_join_groups(
            prints, materialize(match_stats), "fingerprint", "doc_id", how="left"
        ),
        n_near=F.coalesce("n_near", F.lit(0)),
        first_near_id=F.coalesce("first_id", "doc_id"),
    )


def _compute_fingerprints(texts: pa.Array) -> np.ndarray:
    words = split_words(texts)
    packed_keys, counts = np.unique(words.text << 32 | words.term, return_counts=True)
    text_ids = packed_keys >> 32
    term_ids = packed_keys & 0xFFFFFFFF
    weights = (
        np.frexp(counts)[1] * np.minimum(words.term_lengths, _WORD_LENGTH_CAP)[term_ids]
    )
    # Sum the weights per value of each hash byte before expanding them to its eight bits.
    votes = [
        np.bincount(text_ids * 256 + byte, weights, len(texts) * 256).reshape(-1, 256)
        @ _VOTES
        for byte in words.term_hashes[term_ids].view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(np.hstack(votes) > 0, axis=1, bitorder="little").view("<i8").ravel()
    )


def _table_layouts(radius: int) -> list[Blocks]:
    """Return the (bit offset, width) of the blocks that form each table's key."""
    if not 0 <= radius <= FINGERPRINT_BITS - _KEY_BLOCKS:
        raise ValueError(
            f"the radius must lie between 0 and {FINGERPRINT_BITS - _KEY_BLOCKS}"
        )
    n_blocks = radius + _KEY_BLOCKS
    bounds = (FINGERPRINT_BITS * index // n_blocks for index in range(n_blocks + 1))
    return list(
        combinations([(low, high - low) for low, high in pairwise(bounds)], _KEY_BLOCKS)
    )


def _build_block_tables(
    fingerprints: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Build the entries of all tables, drop singleton buckets and assign the rest to tiles."""
    layouts, keys = _table_layouts(radius), []
    key_bits = [sum(width for _, width in blocks) for blocks in layouts]
    for table_id, blocks in enumerate(layouts):
        # The table ID ends up in the bits above the widest key, so keys never collide across tables.
        key = f"{table_id << (max(key_bits) - key_bits[table_id])}L"
        for low, width in blocks:
            key = f"(shiftleft({key}, {width}) | (shiftright(fingerprint, {low}) & {2**width - 1}))"
        keys.append(F.expr(key))
    non_null = fingerprints.filter(F.col("fingerprint").isNotNull())
    entries = non_null.select("*", F.posexplode(F.array(keys)).alias("table", "key"))
    buckets = summarize_groups(entries, "key", min_members=2)
    candidates = salted_join_groups(entries, buckets, "key", "fingerprint")
    candidates = candidates.withColumns(
        {"is_probe": F.lit(True), "probes": F.col("members")}
    )
    return assign_tiles(candidates, "key", "fingerprint", tile_size)


def _find_close_pairs(batches: Batches, radius: int) -> Iterator[tuple]:
    """Yield (batch, probe indices, target indices) for pairs within Hamming distance `radius`.

    Each pair is emitted in both directions, and only from the first table in which it shares a key.
    """
    masks = [
        sum((2**width - 1) << low for low, width in blocks)
        for blocks in _table_layouts(radius)
    ]
    for batch, tile_ids in rebatch_by_group(batches, "key", "tile"):
        values = np.asarray(batch["fingerprint"]).view(np.uint64)
        table_ids = np.asarray(batch["table"])
        sides = (
            np.flatnonzero(np.asarray(batch[side]))
            for side in ("is_probe", "is_target")
        )
        for probe, target in tile_pairs(tile_ids, *sides):
            is_close = (np.bitwise_count(values[probe] ^ values[target]) <= radius) & (
                probe != target
            )
            probe, target = probe[is_close], target[is_close]
            diff_bits = values[probe] ^ values[target]
            pair_table_ids = table_ids[probe]
            is_first = np.ones(len(probe), bool)
            for table_id, mask in enumerate(masks):
                is_first &= (pair_table_ids <= table_id) | (diff_bits & mask != 0)
            yield batch, probe[is_first], target[is_first]
