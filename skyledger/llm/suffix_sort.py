"""Hash-based suffix sorting within a single task.

Polynomial prefix hashes test in constant time whether two suffixes share a prefix, so binary search
finds their longest common extension, and therefore their order, in logarithmic time. A vectorized
bottom-up mergesort applies that comparison to many suffixes at once. The result is then verified
against the actual bytes; after a hash collision, the sort is retried with a different base.
"""

from itertools import count

import numpy as np

from skyledger.llm.arrays import run_start_mask

_MODULUS = 2**61 - 1
_FIRST_BASE = 0x1F3D5B79A1C3E5F7


def sort_suffixes(
    suffixes: np.ndarray, group_ids: np.ndarray, first_base: int = _FIRST_BASE
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and longest common prefix (LCP) array of each group of adjacent rows.

    Each row of `suffixes` holds a suffix truncated to the comparison depth. Returns the row indices
    in sorted order and, for each position, the LCP length in bytes with the previous position (-1
    at the start of a group).
    """
    for base in count(first_base):
        comparator = _HashComparator(suffixes, base)
        order = _mergesort(comparator, group_ids)
        lcp = comparator.common_extension(np.roll(order, 1), order)
        lcp[run_start_mask(group_ids)] = -1
        if _verify_suffix_order(suffixes, order, lcp):
            return order, lcp


class _HashComparator:
    def __init__(self, suffixes: np.ndarray, base: int) -> None:
        self.suffixes = suffixes
        self.depth = suffixes.shape[1]
        powers = np.array(
            [pow(base, i + 1, _MODULUS) for i in range(self.depth)], np.uint64
        )
        terms = suffixes * powers
        self.prefix_hashes = np.cumsum(terms, axis=1, out=terms).ravel()

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left = left * self.depth - 1
        right = right * self.depth - 1
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range(self.depth.bit_length())):
            candidate = np.minimum(lcp + (1 << bit), self.depth)
            is_match = (
                self.prefix_hashes[left + candidate]
                == self.prefix_hashes[right + candidate]
            )
            lcp = np.where(is_match, candidate, lcp)
        return lcp

    def precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        offset = np.minimum(self.common_extension(left, right), self.depth - 1)
        left_byte = self.suffixes[left, offset]
        right_byte = self.suffixes[right, offset]
        return (left_byte < right_byte) | ((left_byte == right_byte) & (left < right))


def _mergesort(comparator: _HashComparator, group_ids: np.ndarray) -> np.ndarray:
    """Sort each group, binary-searching the sibling run for each element's merged position."""
    start, stop = (
        np.searchsorted(group_ids, group_ids, side) for side in ("left", "right")
    )
    order, width = np.arange(len(group_ids)), 1
    while len(positions := np.flatnonzero(stop - start > width)):
        run, offset = np.divmod(positions - start[positions], width)
        sibling_start = np.minimum(
            start[positions] + (run ^ 1) * width, stop[positions]
        )
        low = sibling_start.copy()
        high = np.minimum(sibling_start + width, stop[positions])
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_after = comparator.precedes(order[middle], order[positions[active]])
            low[active[is_after]], high[active[~is_after]] = (
                middle[is_after] + 1,
                middle[~is_after],
            )
        order[start[positions] + (run & ~1) * width + offset + low - sibling_start] = (
            order[positions]
        )
        width *= 2
    return order


def _verify_suffix_order(
    suffixes: np.ndarray, order: np.ndarray, lcp: np.ndarray
) -> bool:
    positions = np.flatnonzero(lcp >= 0)
    previous = suffixes[order[positions - 1]]
    current = suffixes[order[positions]]
    mismatch = np.arange(len(positions)), (previous != current).argmax(axis=1)
    true_lcp = np.where(
        previous[mismatch] == current[mismatch], suffixes.shape[1], mismatch[1]
    )
    is_permutation = np.bincount(order, minlength=len(order)).all()
    return is_permutation and np.all(
        (true_lcp == lcp[positions]) & (previous[mismatch] <= current[mismatch])
    )
