import heapq
import random
import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from skyledger.llm import queries
from skyledger.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_dataframe,
    make_text_dataframe,
)


def greedy_shard_loads(sizes, num_shards: int) -> list[int]:
    loads = [0] * num_shards
    for size in sorted(sizes, reverse=True):
        heapq.heapreplace(loads, loads[0] + size)
    return sorted(loads)


def assert_contiguous_positions(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_loads_match_greedy_assignment(spark, no_broadcast):
    rng = random.Random(3)
    rows = [
        (i, rng.randrange(2500), rng.choice([3, 10, 10, 77, 300])) for i in range(3000)
    ]
    rows += [(i, None, 2) for i in range(3000, 4500)]
    docs_df = make_dataframe(spark, rows, "doc_id long, family long, bytes long")
    assignments = assign_shards(docs_df, 7, F.col("family"), F.col("bytes")).collect()
    loads, group_sizes = Counter(), Counter()
    for row in assignments:
        loads[row.shard] += row.bytes
        group_sizes[row.family] += row.bytes
    assert len(assignments) == len(rows)
    assert len({(row.family, row.shard) for row in assignments}) == len(group_sizes)
    assert sorted(loads.values()) == greedy_shard_loads(group_sizes.values(), 7)
    assert_contiguous_positions(assignments)


def test_balances_shards_and_colocates_duplicates(spark, medium_data, documents):
    rows = collect_by_id(queries.balanced_shards(spark, medium_data))
    loads, shard_by_text = Counter(), {}
    for doc in documents:
        row = rows[doc["doc_id"]]
        text_bytes = doc["text"].encode()
        assert (row["size"], row["text_crc32"]) == (
            len(text_bytes) + 8,
            zlib.crc32(text_bytes),
        )
        assert shard_by_text.setdefault(text_bytes, row["shard"]) == row["shard"]
        loads[row["shard"]] += row["size"]
    assert sorted(loads) == list(range(24))
    assert max(loads.values()) < 1.002 * min(loads.values())
    assert_contiguous_positions(rows.values())


def test_writes_all_edge_case_and_duplicate_rows(spark, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long " * 300_000]),
        (None, "x"),
        (3, "x"),
        (3, "x"),
    ]
    docs_df = make_dataframe(spark, rows, "doc_id long, text string").withColumn(
        "shard", F.lit("clash")
    )
    write_shards(assign_shards(docs_df, 20), str(tmp_path / "shards"), rows_per_file=2)
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter((row.doc_id, row.text) for row in written_rows) == Counter(rows)
    assert len({row.shard for row in written_rows}) == len(
        {text or "" for _, text in rows}
    )
    assert_contiguous_positions(written_rows)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_text_dataframe(spark, []), 4).count() == 0
