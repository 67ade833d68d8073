from collections import defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa

from skyledger.llm import queries
from skyledger.llm.minhash import MinHashConfig, drop_near_duplicates, near_duplicates
from skyledger.llm.shingles import find_candidate_pairs, compute_sketches
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    make_random_text,
    make_text_dataframe,
    replace_random_words,
)


def shingles(text: str | None, shingle_size: int) -> frozenset[bytes]:
    words = (text or "").encode().lower().split()
    starts = range(max(1, len(words) - shingle_size + 1)) if words else ()
    return frozenset(b" ".join(words[start : start + shingle_size]) for start in starts)


def are_near_duplicates(left: frozenset, right: frozenset) -> bool:
    passes_length_filter = left and 5 * min(len(left), len(right)) >= 4 * max(
        len(left), len(right)
    )
    return bool(passes_length_filter) and 9 * len(left & right) >= 4 * (
        len(left) + len(right)
    )


def brute_force_clusters(
    texts: dict[int, str | None], shingle_size: int
) -> list[tuple]:
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in sorted(texts.items())
    }
    adjacency, component = defaultdict(list), {}
    for src in shingle_sets:
        adjacency[src] = [
            dst
            for dst in shingle_sets
            if are_near_duplicates(shingle_sets[src], shingle_sets[dst])
        ]
    for root_id in shingle_sets:
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in component:
                component[doc_id] = root_id
                stack += adjacency[doc_id]
    return [
        (i, len(shingle_sets[i]), component[i], component[i] == i) for i in shingle_sets
    ]


def test_clusters_match_brute_force(spark, medium_data, documents):
    expected = brute_force_clusters(
        {doc["doc_id"]: doc["text"] for doc in documents}, 2
    )
    assert sorted(queries.duplicate_groups(spark, medium_data).collect()) == expected


def test_clusters_match_brute_force_with_skewed_buckets(spark, no_broadcast):
    base = make_random_text(100, 0)
    boilerplate = make_random_text(150, 1)
    edit_chain = [make_random_text(100, 2)]
    for step in range(30):
        edit_chain.append(replace_random_words(edit_chain[-1], 4, step))
    templated = [f"{boilerplate} {make_random_text(20, 100 + i)}" for i in range(150)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b c d e",
        "A B c d e f",
        "a b c d x",
        *[base] * 200,
    ]
    texts += [replace_random_words(base, 1 + i % 8, i) for i in range(120)]
    texts += [
        *edit_chain,
        *templated,
        *(replace_random_words(text, 1, 9) for text in templated[40::5]),
    ]
    texts += [make_random_text(150_000, 3), make_random_text(150_010, 3)]
    clusters_df = near_duplicates(
        make_text_dataframe(spark, texts), MinHashConfig(shingle_words=2, tile_size=32)
    )
    assert sorted(clusters_df.collect()) == brute_force_clusters(
        dict(enumerate(texts)), 2
    )


def test_bitmap_filter_prunes_candidates_without_false_negatives():
    texts = [
        make_random_text(num_words, seed)
        for seed in range(3)
        for num_words in range(1, 300, 3)
    ]
    batch = compute_sketches(
        pa.record_batch({"doc_id": range(len(texts)), "text": texts}), 2, 2, 1
    )
    for name in ("is_probe", "is_target"):
        batch = batch.append_column(name, pa.array([True] * len(texts)))
    batch = batch.append_column("component", batch["doc_id"])
    chunks = find_candidate_pairs(batch, np.zeros(len(texts)), Fraction(4, 5))
    candidates = [
        pair for probe, target, _ in chunks for pair in zip(probe, target, strict=True)
    ]
    shingle_sets = dict(enumerate(shingles(text, 2) for text in texts))
    true_pairs = {
        (a, b)
        for a in shingle_sets
        for b in shingle_sets
        if a != b and are_near_duplicates(shingle_sets[a], shingle_sets[b])
    }
    assert true_pairs <= set(candidates) and len(candidates) < 1.1 * len(true_pairs)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = make_random_text(300, 4)
    rows = [
        (5, text),
        (5, text),
        (9, replace_random_words(text, 2, 1)),
        (7, None),
        (8, None),
    ]
    rows += [(None, "no id"), (1, "too short"), (2, "TOO\nshort"), (3, "short too")]
    docs_df = make_dataframe(spark, rows, "doc_id long, text string")
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted((row.doc_id for row in deduped_df.collect()), key=str) == [
        1,
        3,
        5,
        7,
        8,
        None,
    ]


def test_deduplicates_rows_with_null_and_int32_ids(spark, no_broadcast):
    texts = [make_random_text(30, seed) for seed in range(200)]
    rows = [*enumerate(texts), (None, "one"), (None, "other")]
    duplicates = [
        (3, texts[3]),
        (None, "one"),
        *((200 + i, texts[i]) for i in range(50)),
    ]
    deduped_df = drop_near_duplicates(
        make_dataframe(spark, rows + duplicates, "doc_id int, text string")
    )
    assert sorted((row[:2] for row in deduped_df.collect()), key=str) == sorted(
        rows, key=str
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_text_dataframe(spark, [])).count() == 0
