"""Sequence packing using shortest-pack-first histogram packing (Krell et al., 2021).

The packing plan is computed from the histogram of piece lengths, whose size depends on the sequence
length rather than the corpus size. Lengths are assigned in descending order to the shortest packs
with enough capacity, and identical packs are stored as one pattern with a count. Each piece's
sequence and offset are then derived from its rank among pieces of the same length.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.frames import pack_row, unpack_row
from skyledger.llm.groups import rank_within_group
from skyledger.llm.tokens import ID_BYTES, token_pieces
from skyledger.runtime import materialize, create_small_dataframe

_PLACEMENTS_SCHEMA = "length long, first_rank long, end_rank long, per_pack long, first_pack long, place long"


class PackingPattern(NamedTuple):
    """A group of `packs` identical packs, each with piece `lengths` totalling `used` tokens."""

    used: int
    lengths: tuple[int, ...]
    packs: int


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize `docs` (doc_id, text) with `token_pieces` and add `sequence_id` and `offset`.

    Only documents longer than `capacity` are split, into full sequences plus one remainder.
    """
    return pack_pieces(token_pieces(docs, tokenizer_file, capacity, end_id), capacity)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add contiguous, 0-based `sequence_id` and `offset` to `pieces` (doc_id, start, length, ...).

    Lengths must be between 1 and `capacity`. Pieces of equal length are assigned by a hash of
    doc_id and start, so the result does not depend on partitioning. Duplicate rows are each packed,
    ids may be null, and empty input produces empty output. Existing `sequence_id` and `offset`
    columns are overwritten.
    """
    keys = {name: F.col(name) for name in ("doc_id", "start", "length")}
    rows = pack_row(materialize(pieces, compression="zstd"), **keys)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")

    # At most two patterns per length, each with fewer than sqrt(2 * capacity) distinct lengths.
    patterns = plan_packs(histogram, capacity)
    placements = F.broadcast(
        create_small_dataframe(
            pieces.sparkSession, list(_iter_placements(patterns)), _PLACEMENTS_SCHEMA
        )
    )
    max_group_size = max(histogram.values(), default=0)
    ranked = rank_within_group(
        rows, "length", "doc_id", "start", largest_group=max_group_size
    )
    assigned = ranked.join(placements, "length").filter(
        "first_rank <= rank AND rank < end_rank"
    )
    return unpack_row(
        assigned,
        sequence_id=F.expr("first_pack + (rank - first_rank) div per_pack"),
        offset=F.expr("place + (rank - first_rank) % per_pack * length"),
    )


def assemble_sequences(
    packed_pieces: DataFrame, capacity: int, pad_id: int = 0
) -> DataFrame:
    """Build one row per sequence_id, with token `ids` padded to `capacity` and piece `offsets`."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    padded = F.rpad(
        ids, capacity * ID_BYTES, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(pieces)
    offsets = F.col("pieces.offset").alias("offsets")
    return sequences.select("sequence_id", padded.alias("ids"), offsets)


def plan_packs(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Compute packing patterns that hold `histogram[length]` pieces of each length."""
    heap: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if heap and heap[0].used + length <= capacity:
                shortest = heapq.heappop(heap)
                per_pack = 1
                num_packs = min(shortest.packs, remaining)
                if num_packs < shortest.packs:
                    heapq.heappush(
                        heap, shortest._replace(packs=shortest.packs - num_packs)
                    )
            else:
                # No existing pack has room, so fill each new pack with as many pieces as fit.
                shortest = PackingPattern(0, (), 0)
                per_pack = min(capacity // length, remaining)
                num_packs = remaining // per_pack
            lengths = shortest.lengths + (length,) * per_pack
            heapq.heappush(
                heap,
                PackingPattern(shortest.used + length * per_pack, lengths, num_packs),
            )
            remaining -= num_packs * per_pack
    return sorted(heap, reverse=True)


def _iter_placements(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range, destination packs and offset for each length in each pattern."""
    next_rank, first_pack = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, run in groupby(pattern.lengths):
            per_pack = len(list(run))
            first_rank = next_rank[length]
            next_rank[length] += per_pack * pattern.packs
            yield length, first_rank, next_rank[length], per_pack, first_pack, offset
            offset += per_pack * length
        first_pack += pattern.packs
