import random
from collections import Counter

import pytest
from xxhash import xxh3_64_intdigest

from skyledger.llm.simhash import hamming_neighbours, hamming_pairs, simhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_dataframe,
    make_random_text,
    make_text_dataframe,
    replace_random_words,
)

SCHEMA = "doc_id long, fingerprint long"


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def voted_bit_by_bit(text: str | None) -> int:
    word_counts = Counter((text or "").encode().lower().split())
    features = [
        (xxh3_64_intdigest(w), n.bit_length() * min(len(w), 12))
        for w, n in word_counts.items()
    ]
    bit_sums = (
        sum(weight if h >> bit & 1 else -weight for h, weight in features)
        for bit in range(64)
    )
    return to_signed_int64(
        sum(1 << bit for bit, bit_sum in enumerate(bit_sums) if bit_sum > 0)
    )


@pytest.fixture(scope="module")
def values() -> list[int]:
    rng, fingerprints = random.Random(2), []
    for cluster_size in (300, 20, 20, 3, 1, 1):
        centre = rng.getrandbits(64)
        bit_flips = (
            rng.sample(range(64), rng.randint(0, 4)) for _ in range(cluster_size)
        )
        fingerprints += [
            to_signed_int64(centre ^ sum(1 << bit for bit in bits))
            for bits in bit_flips
        ]
    return fingerprints


def test_fingerprints_match_reference_and_preserve_similarity(spark):
    text = make_random_text(600, 1)
    texts = [
        text,
        replace_random_words(text, 3, 1),
        make_random_text(600, 2),
        *EDGE_CASE_TEXTS,
        f"{text} " * 400,
    ]
    actual = dict(
        make_text_dataframe(spark, texts).select("doc_id", simhash()).collect()
    )
    assert actual == dict(enumerate(map(voted_bit_by_bit, texts)))
    assert (
        hamming_distance(actual[0], actual[1]) <= 5
        and hamming_distance(actual[0], actual[2]) > 20
    )


@pytest.mark.parametrize("radius", [0, 3, 5])
def test_finds_each_pair_within_radius_exactly_once(spark, values, radius):
    pairs_df = hamming_pairs(
        make_dataframe(spark, enumerate([*values, None]), SCHEMA), radius, tile_size=40
    )
    all_pairs = {
        (a, b, hamming_distance(a, b)) for a in values for b in values if a < b
    }
    assert sorted(pairs_df.collect()) == sorted(
        pair for pair in all_pairs if pair[2] <= radius
    )


def test_neighbour_counts_include_duplicates(spark, values, no_broadcast):
    rows = collect_by_id(
        hamming_neighbours(
            make_dataframe(spark, enumerate([*values, None]), SCHEMA), tile_size=40
        )
    )
    for doc_id, fingerprint in enumerate(values):
        neighbour_ids = [
            i
            for i in range(len(values))
            if hamming_distance(fingerprint, values[i]) <= 3
        ]
        assert (rows[doc_id]["n_near"], rows[doc_id]["first_near_id"]) == (
            len(neighbour_ids) - 1,
            neighbour_ids[0],
        )
    assert rows[len(values)]["n_near"] == 0


def test_preserves_rows_and_columns_with_duplicate_and_null_ids(spark):
    fingerprints_df = make_dataframe(
        spark, [(1, 7), (1, 7), (1, -1), (None, 6)], SCHEMA
    )
    neighbours_df = hamming_neighbours(fingerprints_df)
    assert neighbours_df.columns == [
        *fingerprints_df.columns,
        "n_near",
        "first_near_id",
    ]
    actual = Counter((*row[:2], *row[-2:]) for row in neighbours_df.collect())
    assert actual == {(1, 7, 2, 1): 2, (1, -1, 0, 1): 1, (None, 6, 2, 1): 1}


def test_empty_input_returns_no_rows(spark):
    fingerprints_df = make_text_dataframe(spark, []).select(
        "doc_id", simhash().alias("fingerprint")
    )
    assert hamming_neighbours(fingerprints_df).count() == 0
