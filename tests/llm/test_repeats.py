import hashlib
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import queries
from skyledger.llm.repeats import remove_repeats
from skyledger.llm.suffix_sort import sort_suffixes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_dataframe,
    make_random_text,
    make_text_dataframe,
    replace_random_words,
)


def brute_force_repeats(
    texts: list[str | None], length: int
) -> list[tuple[list, bytes]]:
    texts, results = [(text or "").encode() for text in texts], []
    window_hashes = [
        [hash(t[i : i + length]) for i in range(len(t) - length + 1)] for t in texts
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    for text, doc_hashes in zip(texts, window_hashes, strict=True):
        repeat_mask = np.zeros(len(text), bool)
        for start in (
            i for i, window_hash in enumerate(doc_hashes) if counts[window_hash] > 1
        ):
            repeat_mask[start : start + length] = True
        spans = [run.span() for run in re.finditer(b"\x01+", repeat_mask.tobytes())]
        results.append((spans, np.frombuffer(text, np.uint8)[~repeat_mask].tobytes()))
    return results


def assert_matches_brute_force(
    spark, texts: list[str | None], length: int, **options
) -> None:
    rows = collect_by_id(
        remove_repeats(make_text_dataframe(spark, texts), length, **options)
    )
    for i, expected in enumerate(brute_force_repeats(texts, length)):
        assert (
            [tuple(span.values()) for span in rows[i]["spans"]],
            rows[i]["kept"],
        ) == expected


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.text("ab", min_size=9, max_size=9)), min_size=1
    ),
    st.sampled_from([0, 1, 12345]),
)
def test_suffixes_are_sorted_even_when_hashes_collide(rows, initial_base):
    rows.sort(key=lambda row: row[0])
    suffixes = np.array([list(text.encode()) for _, text in rows], np.uint8)
    order, lcp = sort_suffixes(
        suffixes, np.array([group for group, _ in rows]), initial_base
    )
    sorted_rows = [rows[i] for i in order]
    assert sorted_rows == sorted(rows)
    for i, ((prev_group, prev_text), (group, text)) in enumerate(
        pairwise(sorted_rows), start=1
    ):
        expected = (
            max(n for n in range(10) if text[:n] == prev_text[:n])
            if group == prev_group
            else -1
        )
        assert lcp[i] == expected


def test_removed_bytes_match_brute_force(spark, medium_data, documents):
    rows = collect_by_id(queries.removed_repeats(spark, medium_data))
    expected = brute_force_repeats([doc["text"] for doc in documents], 400)
    for doc, (spans, deduped_bytes) in zip(documents, expected, strict=True):
        size = len(doc["text"].encode())
        digest = hashlib.sha256(deduped_bytes).hexdigest()
        _, *stats = rows[doc["doc_id"]].values()
        assert stats == [size, size - len(deduped_bytes), len(spans), digest]


def test_handles_length_boundaries_periodic_text_and_frequent_passages(
    spark, no_broadcast
):
    passage = make_random_text(120, 1)
    line = make_random_text(30, 2)
    boundary_text = make_random_text(200, 3)
    texts = [*EDGE_CASE_TEXTS, f"A{boundary_text[:400]}B", f"C{boundary_text[:400]}D"]
    texts += [
        f"E{boundary_text[500:899]}",
        f"{boundary_text[500:899]}F",
        *["s" * 250] * 9,
    ]
    texts += [
        "q" * 400,
        "r" * 401,
        "é" * 300_000,
        "start " + "to and fro " * 90 + "end",
    ]
    texts += [
        f"{make_random_text(40, seed)} {passage} {make_random_text(40, -seed)}"
        for seed in range(10, 70)
    ]
    texts += [
        f"{make_random_text(50, seed)} {line} {make_random_text(50, seed + 500)}"
        for seed in range(100, 160)
    ]
    texts += [replace_random_words(text, 1, 1) for text in texts[-20:]]
    texts += [
        f"{make_random_text(60_000, 5)} {passage[100:520]}",
        *[make_random_text(90, 6)] * 100,
    ]
    assert_matches_brute_force(spark, texts, 400, slice_size=16)


@pytest.mark.parametrize("length", [1, 13])
def test_matches_brute_force_on_random_binary_alphabet_texts(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("ab", [3, 1], k=rng.randrange(60))) for _ in range(40)]
    assert_matches_brute_force(spark, [*texts, "c"], length, slice_size=20)


def test_treats_duplicate_rows_as_repeats_and_allows_non_unique_ids(spark):
    duplicate_text = make_random_text(100, 1)
    unique_text = make_random_text(100, 2)
    rows = [
        (1, duplicate_text),
        (1, duplicate_text),
        (1, unique_text),
        (None, duplicate_text),
    ]
    actual = remove_repeats(
        make_dataframe(spark, rows, "doc_id long, text string")
    ).collect()
    expected = {(1, b""): 2, (1, unique_text.encode()): 1, (None, b""): 1}
    assert Counter((row.doc_id, row.kept) for row in actual) == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_text_dataframe(spark, [])).count() == 0
