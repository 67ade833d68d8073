"""Executor-side shingle sketching and candidate filtering for near-duplicate detection.

A text's shingle set contains its distinct n-grams of `width` words. A shorter text has its whole
word sequence as its only shingle, and a text without words has an empty set.
"""

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from skyledger.llm.arrays import (
    flatten_to_bytes,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    tile_pairs,
)
from skyledger.llm.words import split_words

SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, half_keys array<int>, bitmap binary"
)

_SHINGLES_PER_CHUNK = 2048
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


def compute_sketches(
    batch: pa.RecordBatch, width: int, n_keys: int, hashes_per_key: int
) -> pa.RecordBatch:
    """Compute the shingle count, set digest, `n_keys` half-keys and bitmap of each (doc_id, text).

    Each half-key combines `hashes_per_key` MinHash values. Bit b of the bitmap is the parity of the
    number of shingles whose hash is b modulo the bitmap size, which is a power of two with at least
    two bits per shingle.
    """
    multipliers = (
        splitmix64(np.arange(1, n_keys * hashes_per_key + 1, dtype=np.uint64))[:, None]
        | 1
    )
    signatures = np.full((len(batch), n_keys * hashes_per_key), 2**64 - 1, np.uint64)
    sizes, digests, bitmaps = [], [], []
    for signature, shingles in zip(
        signatures, _shingle_hashes(batch["text"], width), strict=True
    ):
        for start in range(0, len(shingles), _SHINGLES_PER_CHUNK):
            permuted = multipliers * shingles[start : start + _SHINGLES_PER_CHUNK]
            np.minimum(signature, permuted.min(axis=1), out=signature)
        n_bits = max(64, 2 << len(shingles).bit_length())
        parity = np.bincount(shingles.view(np.int64) & n_bits - 1, minlength=n_bits) & 1
        sizes.append(len(shingles))
        digests.append(hashlib.sha256(shingles).digest()[:16])
        bitmaps.append(np.packbits(parity.astype(bool)).tobytes())
    half_keys = (
        splitmix64(signatures).reshape(-1, hashes_per_key).sum(axis=1).astype(np.int32)
    )
    key_lists = pa.FixedSizeListArray.from_arrays(half_keys, n_keys).cast(
        pa.list_(pa.int32())
    )
    columns = [batch["doc_id"], sizes, digests, key_lists, bitmaps]
    return pa.record_batch(
        columns, ["doc_id", "n_shingles", "digest", "half_keys", "bitmap"]
    )


def find_candidate_pairs(
    batch: pa.RecordBatch, tile_ids: np.ndarray, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each tile's cross-component probe/target pairs that may meet the Jaccard threshold.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
    difference, so filtering on it causes no false negatives. Each pair is returned with its distance
    bound. When bitmap sizes differ, the larger is XOR-folded to the size of the smaller.
    """
    data, offsets = flatten_to_bytes(batch["bitmap"])
    bitmap_words = data.copy().view(np.uint64)
    starts = offsets[:-1] // 8
    lengths = np.diff(offsets) // 8
    sizes = np.asarray(batch["n_shingles"])
    components = np.asarray(batch["component"])
    is_probe = np.asarray(batch["is_probe"])
    is_target = np.asarray(batch["is_target"])
    numerator, denominator = threshold.as_integer_ratio()
    for fold_length in np.unique(lengths):
        max_size = sizes[lengths == fold_length].max() * denominator // numerator
        rows = np.flatnonzero((lengths >= fold_length) & (sizes <= max_size))
        chunks = bitmap_words[concat_ranges(starts[rows], lengths[rows])].reshape(
            -1, fold_length
        )
        folded = np.bitwise_xor.reduceat(
            chunks, lengths_to_offsets(lengths[rows] // fold_length)[:-1]
        )
        sides = np.flatnonzero(is_probe[rows]), np.flatnonzero(is_target[rows])
        for left, right in tile_pairs(
            tile_ids[rows], *sides, limit=max(1, 2**19 // fold_length)
        ):
            probe, target = rows[left], rows[right]
            distance = np.bitwise_count(folded[left] ^ folded[right]).sum(
                axis=1, dtype=np.int64
            )
            distance = np.maximum(distance, np.abs(sizes[probe] - sizes[target]))
            mask = distance * (denominator + numerator) <= (
                sizes[probe] + sizes[target]
            ) * (denominator - numerator)
            mask &= components[probe] != components[target]
            mask &= np.minimum(lengths[probe], lengths[target]) == fold_length
            yield probe[mask], target[mask], distance[mask]


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the exact shingle set as word tuples rather than hashes."""
    words = text.lower().split()
    return set(
        zip(*(words[shift:] for shift in range(min(width, len(words)))), strict=False)
    )


def _shingle_hashes(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's shingle set as sorted, distinct 64-bit hashes."""
    words = split_words(texts)
    word_hashes = words.term_hashes[words.term]
    counts = np.bincount(words.text, minlength=len(texts))
    ngram_hashes = word_hashes.copy()
    for shift in range(1, width):
        extended = ngram_hashes[:-shift] * _ODD_MULTIPLIER + word_hashes[shift:]
        np.copyto(
            ngram_hashes[:-shift],
            extended,
            where=words.text[:-shift] == words.text[shift:],
        )
    ngram_hashes = splitmix64(ngram_hashes)
    for start, count in zip(
        lengths_to_offsets(counts).tolist(), counts.tolist(), strict=False
    ):
        doc_hashes = np.sort(
            ngram_hashes[start : start + min(count, max(1, count - width + 1))]
        )
        yield np.concatenate(
            [doc_hashes[:1], doc_hashes[1:][doc_hashes[1:] != doc_hashes[:-1]]]
        )
