import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyledger.llm import queries
from skyledger.llm.mixing import mix_sources
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, make_dataframe

SCHEMA = "doc_id long, source string, text string"


def redistribute_budget(
    sizes: dict, weights: dict, budget: float, max_rate: float
) -> dict:
    capped = {}
    while uncapped := sizes.keys() - capped.keys():
        scale = (budget * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in uncapped
        )
        newly_capped = {
            s: max_rate * sizes[s]
            for s in uncapped
            if scale * weights[s] > max_rate * sizes[s]
        }
        if not newly_capped:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= newly_capped
    return capped


def test_targets_are_proportional_to_weights_up_to_max_rate(
    spark, medium_data, documents
):
    sizes = Counter()
    for doc in documents:
        sizes[doc["source"]] += len(doc["text"].encode().split())
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))}
    targets = redistribute_budget(sizes, weights, 1.5, 2)
    mix_df = queries.source_mix(spark, medium_data)
    rows = collect_by_id(mix_df)
    assert len(rows) == len(documents)
    assert "Python" not in mix_df._jdf.queryExecution().executedPlan().toString()
    for doc in documents:
        row, source = rows[doc["doc_id"]], doc["source"]
        rate = targets[source] / sizes[source]
        assert row["source_size"] == sizes[source]
        assert row["target"] == pytest.approx(targets[source])
        assert row["taken"] in (
            row["size"] * math.floor(rate),
            row["size"] * math.ceil(rate),
        )


def test_skewed_sources_approximate_targets_regardless_of_partitioning(
    spark, no_broadcast
):
    source = F.expr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 2) END"
    )
    docs_df = spark.range(30_000).select(
        F.col("id").alias("doc_id"), source.alias("source")
    )
    weights = {"hot": 1, "0": 2, None: 5}
    mix, repartitioned_mix = (
        mix_sources(df, weights, 1, 3, F.lit(1)).toArrow().sort_by("doc_id")
        for df in (docs_df, docs_df.repartition(7))
    )
    assert mix["doc_id"].equals(repartitioned_mix["doc_id"])
    source_counts = Counter(mix["source"].to_pylist())
    assert source_counts == pytest.approx(
        {None: 3 * 2857, "hot": 7143, "0": 14286}, rel=0.02
    )


def test_computes_sizes_for_edge_cases_and_preserves_other_columns(spark):
    rows = [
        (doc_id, "b", text)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, "w " * 200_000])
    ]
    rows += [
        (None, None, "no id"),
        (50, "é", "twice"),
        (50, "é", "twice"),
        (60, "a", None),
    ]
    docs_df = make_dataframe(spark, rows, SCHEMA).withColumn("Size", F.lit("clash"))
    mix_df = mix_sources(docs_df, [1], budget=5, max_rate=2, keep_unused=True)
    assert mix_df.columns == [
        *docs_df.columns[:-1],
        "size",
        "source_size",
        "target",
        "copy",
    ]
    actual = Counter(
        (row.doc_id, row.size) for row in mix_df.filter("copy IS NOT NULL").collect()
    )
    sizes = [0, 0, 0, 1, 2, 2, 1, 3, 200_000]
    assert actual == dict.fromkeys(enumerate(sizes), 2) | {(None, 2): 2, (50, 1): 4}
    assert mix_df.filter("copy IS NULL").select("doc_id", "`a.b`").collect() == [
        (60, "extra")
    ]


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(make_dataframe(spark, [], SCHEMA), [1, 2]).count() == 0


def test_report_counts_copies_separately_for_duplicate_rows(spark, tmp_path):
    docs_df = make_dataframe(spark, [(1, "web", "two words")] * 4, SCHEMA)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    sampled_sizes = [
        row.taken for row in queries.source_mix(spark, str(tmp_path)).collect()
    ]
    assert sampled_sizes in ([2] * 4, [4] * 4)
