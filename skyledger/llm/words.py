"""Split batches of texts into words on ASCII whitespace, lowercasing ASCII letters."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest


class Words(NamedTuple):
    """Each word's `text` index and `term` id, in order, and each term's hash and byte length."""

    text: np.ndarray
    term: np.ndarray
    term_hashes: np.ndarray
    term_lengths: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split non-null texts. Term ids are batch-local; term hashes are stable across batches."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = words.flatten().dictionary_encode()
    terms = encoded.dictionary.cast(pa.large_binary())
    hashes = np.fromiter(
        map(xxh3_64_intdigest, terms.to_numpy(False)), np.uint64, len(terms)
    )
    lengths = np.asarray(pc.binary_length(terms))
    term_ids = np.asarray(encoded.indices)
    # Leading or trailing whitespace produces an empty word.
    is_nonempty = lengths[term_ids] > 0
    return Words(
        np.asarray(pc.list_parent_indices(words))[is_nonempty],
        term_ids[is_nonempty],
        hashes,
        lengths,
    )
