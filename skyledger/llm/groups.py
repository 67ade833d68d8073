"""Skew-tolerant joins, ranking and pairwise comparisons within groups."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.frames import shuffle_partitions
from skyledger.runtime import is_broadcastable, materialize

# Only the N largest groups are salted, which bounds the broadcast list of skewed keys. Any other
# group holds less than 1/N of the rows.
_MAX_SKEWED_KEYS = 10_000
_MIN_ROWS_PER_SLICE = 64
_BLOOM_FILTER_WORDS = 2**20


def summarize_groups(
    df: DataFrame, key: str, *aggregations: Column, min_members: int = 1
) -> DataFrame:
    """Materialize one row per `key` with its row count (`members`) and `aggregations`."""
    groups = df.groupBy(key).agg(F.count("*").alias("members"), *aggregations)
    return materialize(groups.filter(F.col("members") >= min_members))


def salted_join_groups(
    df: DataFrame, groups: DataFrame, key: str, *member_cols: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join `df` to `groups`, which has one row per `key` and a `members` count.

    `groups` is broadcast if it is small enough. Otherwise, rows with skewed keys are salted with a
    hash of `member_cols`, and the matching group row is replicated for each salt value.
    """
    if is_broadcastable(groups):
        return df.join(F.broadcast(groups), key, how)

    desired_salts = F.ceil(F.col("members") / _MIN_ROWS_PER_SLICE)
    capped_salts = F.least(desired_salts, F.lit(4 * shuffle_partitions(df))).cast("int")
    largest_groups = (
        groups.filter(desired_salts > 1)
        .orderBy(F.desc("members"), key)
        .limit(_MAX_SKEWED_KEYS)
    )
    skewed_keys = F.broadcast(largest_groups.select(key, capped_salts.alias("_slices")))
    num_salts = F.coalesce("_slices", F.lit(1))

    row_salt = F.pmod(F.hash(*member_cols), num_salts).alias("_slice")
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_slice")
    salted_df = df.join(skewed_keys, key, "left").select(*df.columns, row_salt)
    replicated_groups = groups.join(skewed_keys, key, "left").select(
        *groups.columns, all_salts
    )
    return salted_df.join(replicated_groups, [key, "_slice"], how).drop("_slice")


def with_group_leader(
    df: DataFrame, key: str, member_col: str, sample: DataFrame
) -> DataFrame:
    """Add `leader`, a representative `member_col` value for each group.

    Takes one pass where a join would need two. Non-skewed groups use a window to select their
    smallest member. Groups that are frequent in `sample`, a subset of `df`, get their leader from
    a broadcast join, so their rows stay distributed across partitions.
    """
    sample_groups = sample.groupBy(key).agg(
        F.count("*").alias("_rows"), F.min(member_col).alias("leader")
    )
    largest_groups = sample_groups.filter(F.col("_rows") > 1).orderBy(
        F.desc("_rows"), key
    )
    skewed_keys = F.broadcast(largest_groups.limit(_MAX_SKEWED_KEYS).drop("_rows"))
    group_window = Window.partitionBy(
        key, F.when(F.col("leader").isNotNull(), F.col(member_col))
    )
    leader = F.coalesce("leader", F.min(member_col).over(group_window))
    return df.join(skewed_keys, key, "left").withColumn("leader", leader)


def bloom_semi_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi join a large `df`, using a Bloom filter to drop most non-matches before the shuffle."""
    candidates, _ = split_by_bloom_filter(df, keys_df, key)
    return candidates.join(keys_df, key, "left_semi")


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` may be in `keys_df` and rows whose key definitely is not.

    A fixed-size Bloom filter is broadcast, so `df` is not shuffled. The false positive rate grows
    with the number of keys. Null is treated as a regular key, and the key must have the same type
    in both DataFrames.
    """
    word_index = F.pmod(F.xxhash64(key), F.lit(_BLOOM_FILTER_WORDS))
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.hash(key))
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(bit_mask) != 0)
    return tuple(
        df.join(F.broadcast(bloom_filter), is_set, how)
        for how in ("left_semi", "left_anti")
    )


def rank_within_group(
    df: DataFrame, key: str, *member_cols: str, largest_group: int
) -> DataFrame:
    """Add a zero-based `rank` within each `key`, in a deterministic pseudorandom order.

    Each group is split into buckets by a hash of `member_cols`. Buckets are ranked independently
    and offset by the sizes of the preceding buckets, so no window partition holds much more than
    sqrt(`largest_group`) rows. `df` is scanned twice and should be materialized.
    """
    bucketed_df = df.withColumn(
        "_lane", F.pmod(F.xxhash64(*member_cols), math.isqrt(largest_group) + 1)
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("_lane")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_offset = F.coalesce(F.sum("count").over(preceding_window), F.lit(0)).alias(
        "_before"
    )
    offsets = (
        bucketed_df.groupBy(key, "_lane").count().select(key, "_lane", bucket_offset)
    )
    local_rank = (
        F.row_number().over(Window.partitionBy(key, "_lane").orderBy(*member_cols)) - 1
    )
    ranked_df = bucketed_df.join(offsets, [key, "_lane"]).withColumn(
        "rank", F.col("_before") + local_rank
    )
    return ranked_df.drop("_lane", "_before")


def assign_tiles(
    entries: DataFrame, key: str, member_col: str, tile_size: int
) -> DataFrame:
    """Split each bucket's probe-by-member comparison matrix into bounded-size tiles.

    `entries` has one row per bucket `key` and `member_col`, with an `is_probe` flag and the
    bucket's `probes` and `members` counts. Each probe is hashed to a row of the tile grid and each
    member to a column, so every probe-member pair appears in exactly one tile.

    In the result, each tile's rows share `key` and `tile` and are contiguous within one partition.
    `is_probe` and `is_target` indicate which sides of that tile's comparison a row belongs to.
    """
    height, width = (F.ceil(F.col(name) / tile_size) for name in ("probes", "members"))
    row, column = (F.pmod(F.xxhash64(member_col), count) for count in (height, width))
    target_tiles = F.sequence(column, column + (height - 1) * width, width)
    probe_tiles = F.sequence(row * width, row * width + width - 1)
    tiles = F.when(
        F.col("is_probe"), F.array_union(target_tiles, probe_tiles)
    ).otherwise(target_tiles)
    tile = F.col("tile")
    side_flags = {
        "is_probe": F.col("is_probe")
        & tile.between(row * width, row * width + width - 1),
        "is_target": tile % width == column,
    }
    tiled_df = entries.withColumn("tile", F.explode(tiles)).withColumns(side_flags)
    return (
        tiled_df.drop("probes", "members")
        .repartition(key, tile)
        .sortWithinPartitions(key, tile)
    )
