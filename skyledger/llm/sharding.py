"""Size-balanced sharding using longest-processing-time (LPT) scheduling.

Groups of rows that must be co-located are assigned, largest first, to the least-loaded shard. There
are about as many groups as rows, so the heap operates on a bounded histogram of group sizes rather
than on individual groups. The resulting schedule specifies how many groups of each size every shard
receives, and each group is mapped to a shard by its rank within its size class.
"""

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import pack_row, unpack_row, utf8_bytes
from skyledger.llm.groups import salted_join_groups, rank_within_group, summarize_groups
from skyledger.runtime import materialize, create_small_dataframe

# Sizes that share this many leading bits are scheduled as one class, using their mean. Sizes below
# 4,096 are exact, others are within 0.05%, and there can never be more than 110,000 classes.
SIZE_BITS = 12

_SCHEDULE_SCHEMA = "size_class long, members long, shards array<int>, ends array<long>"


def stored_size(text: Column | str = "text") -> Column:
    """Return a text's size in a shard: its UTF-8 bytes (0 for null) plus an 8-byte length field."""
    return F.octet_length(utf8_bytes(text)).cast("long") + 8


def text_group_key(text: Column | str = "text") -> Column:
    """Return the text's SHA-256 as a compact grouping key. Null and empty texts share a key."""
    return F.unhex(F.sha2(utf8_bytes(text), 256))


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    group_key: Column | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Add `shard` (0 to `n_shards` - 1) and `slot` (consecutive from 0 per shard) to `docs`.

    Rows with the same `group_key` (default: identical texts) share a shard. Shard totals of `size`
    (default: `stored_size`) differ by roughly the size of the last group assigned, unless one group
    exceeds the average shard size. Slots are ordered by a hash of `doc_id`, so each shard has a
    pseudorandom but deterministic order.

    Null keys form a regular group, and a null size counts as 0. Ties go to the lowest shard ID.
    Duplicate rows each get their own slot. Existing `shard` or `slot` columns are replaced.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    packed = pack_row(
        docs,
        doc_id=F.col("doc_id"),
        group=F.struct(
            (text_group_key() if group_key is None else group_key).alias("key")
        ),
        size=F.coalesce(
            (stored_size() if size is None else size).cast("long"), F.lit(0)
        ),
    )
    groups = summarize_groups(packed, "group", F.sum("size").alias("size"))
    groups = groups.withColumn("size_class", _size_class(F.col("size")))
    class_stats = groups.groupBy("size_class").agg(
        F.count("*"), F.sum("size"), F.sum("members")
    )
    histogram = sorted(map(tuple, class_stats.collect()), reverse=True)
    schedule = create_small_dataframe(
        docs.sparkSession,
        list(_schedule_size_classes(histogram, n_shards)),
        _SCHEDULE_SCHEMA,
    )

    max_class_count = max((count for _, count, _, _ in histogram), default=0)
    ranked = rank_within_group(
        groups, "size_class", "group", largest_group=max_class_count
    )
    ranked = ranked.select(
        "group", "size_class", "rank", F.col("members").alias("rows")
    )
    schedule_index = F.size(F.filter("ends", lambda end: end <= F.col("rank")))
    assignments = salted_join_groups(ranked, schedule, "size_class", "rank").select(
        "group",
        F.col("rows").alias("members"),
        F.col("shards")[schedule_index].alias("shard"),
    )

    sharded = materialize(
        salted_join_groups(packed, materialize(assignments), "group", "doc_id").drop(
            "group"
        )
    )
    row_count = sum(n_rows for *_, n_rows in histogram)
    with_slots = rank_within_group(sharded, "shard", "doc_id", largest_group=row_count)
    return unpack_row(with_slots, shard=F.col("shard"), slot=F.col("rank"))


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write the result of `assign_shards` as a new Parquet table partitioned by shard.

    Ranges of `rows_per_file` slots are written separately, so a large shard is written in parallel.
    """
    partitioned = sharded.repartition("shard", F.floor(F.col("slot") / rows_per_file))
    partitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _size_class(size: Column) -> Column:
    dropped_bits = F.greatest(F.length(F.bin(size)) - SIZE_BITS, F.lit(0))
    return size - size % F.call_function(
        "shiftleft", F.lit(1).cast("long"), dropped_bits
    )


def _schedule_size_classes(
    histogram: Iterable[tuple], n_shards: int
) -> Iterator[tuple]:
    """Yield each size class, largest first, with its shards and their exclusive end ranks."""
    heap = [(0.0, shard) for shard in range(n_shards)]
    for size_class, count, total_size, _ in histogram:
        shard_counts = _assign_to_least_loaded(
            heap, max(total_size / count, 1.0), count
        )
        yield size_class, count, list(shard_counts), list(
            accumulate(shard_counts.values())
        )


def _assign_to_least_loaded(
    heap: list[tuple[float, int]], size: float, count: int
) -> Counter[int]:
    """Assign `count` equal-sized groups to the least-loaded shards and return per-shard counts.

    While many groups remain, every shard is guaranteed to reach the current minimum load plus an
    even share of those groups, so the least-loaded shard is filled to that target in one step.
    """
    shard_counts, target_load = Counter(), 0.0
    while count:
        load, shard = heap[0]
        target_load = max(target_load, load + count // len(heap) * size)
        n_assigned = min(count, max(1, int((target_load - load) / size)))
        heapq.heapreplace(heap, (load + n_assigned * size, shard))
        shard_counts[shard] += n_assigned
        count -= n_assigned
    return shard_counts
