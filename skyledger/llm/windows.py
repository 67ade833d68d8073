"""Per-task steps of substring deduplication: select window anchors and find duplicate windows.

A window is any `window_length` consecutive bytes of a text. Its anchor (minimizer) is the k-gram of
`anchor_length` bytes with the smallest hash, taking the leftmost on ties, so identical windows have
identical anchors at the same offset. A segment is the span of consecutive windows that share one
occurrence of an anchor.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from skyledger.llm.arrays import flatten_to_bytes, concat_ranges, run_start_mask
from skyledger.llm.suffix_sort import sort_suffixes

_WINDOWS_PER_CHUNK = 2**17
_POSITION_BITS = 24
_HASH_BASE = 0x9E3779B97F4A7C15


class Segmenter:
    """Splits texts of any length into segments, a bounded number of windows at a time."""

    def __init__(self, window_length: int, anchor_length: int) -> None:
        self.length = window_length
        self.anchor_length = anchor_length
        self.powers, self.inverse_powers = (
            np.cumprod(np.full(_WINDOWS_PER_CHUNK + window_length, base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        )

    def segments(self, texts: pa.Array) -> Iterator[dict[str, np.ndarray]]:
        """Yield each segment's `row`, `start`, `end`, `anchor` offset, `bucket` and `echo`.

        `bucket` is the anchor's hash. In periodic text, consecutive repeats of a segment are
        collapsed into the first; `echo` is the end offset of the last repeat, or 0 if none.
        """
        data, offsets = flatten_to_bytes(texts)
        for chunk_start in range(0, len(data) - self.length + 1, _WINDOWS_PER_CHUNK):
            chunk = data[
                chunk_start : chunk_start + _WINDOWS_PER_CHUNK + self.length - 1
            ]
            hashes, anchors = self._anchors(chunk)
            low = np.clip(offsets[:-1] - chunk_start, 0, len(anchors))
            high = np.clip(
                offsets[1:] - chunk_start - self.length + 1, low, len(anchors)
            )
            if not len(window_starts := concat_ranges(low, high - low)):
                continue
            is_first = run_start_mask(anchors[window_starts])
            start = window_starts[is_first]
            end = window_starts[np.roll(is_first, -1)] + self.length
            bucket = hashes[anchors[start]].view(np.int64)

            is_new = run_start_mask(bucket, end - start)
            for i in np.flatnonzero(~is_new).tolist():
                previous = chunk[start[i - 1] : end[i - 1]]
                current = chunk[start[i] : end[i]]
                is_new[i] = (
                    start[i] >= end[i - 1] or previous.tobytes() != current.tobytes()
                )
            repeat_end = end[np.roll(is_new, -1)]
            start, end = start[is_new], end[is_new]
            row_idx = np.searchsorted(offsets, chunk_start + start, "right") - 1
            shift = chunk_start - offsets[row_idx]
            yield {
                "row": row_idx,
                "start": start + shift,
                "end": end + shift,
                "anchor": anchors[start] - start,
                "bucket": bucket[is_new],
                "echo": np.where(repeat_end > end, repeat_end + shift, 0),
            }

    def _anchors(self, chunk: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the rolling hash of each k-gram and the anchor position of each window."""
        prefix_sums = np.cumulative_sum(
            chunk * self.powers[1 : len(chunk) + 1], include_initial=True
        )
        hashes = prefix_sums[self.anchor_length :] - prefix_sums[: -self.anchor_length]
        hashes *= self.inverse_powers[: len(hashes)]
        min_keys = hashes.view(np.int64) & -(2**_POSITION_BITS) | np.arange(len(hashes))
        span = 1
        kgrams_per_window = self.length - self.anchor_length + 1
        while step := min(span, kgrams_per_window - span):
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            span = span + step
        return hashes, min_keys & 2**_POSITION_BITS - 1


def find_repeated_windows(
    segments: pa.Array,
    anchor_offsets: np.ndarray,
    group_ids: np.ndarray,
    window_length: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's (start, end) span of windows duplicated in its group; (0, 0) if none.

    Only two suffixes per segment are sorted: the one starting at its anchor, and the reversed text
    before it. Two windows with the same anchor offset are identical if they fall in the same
    longest-common-prefix (LCP) interval of both suffix arrays. A segment's windows all overlap at
    the anchor, so the duplicated ones form a single span.
    """
    data, segment_offsets = flatten_to_bytes(segments)
    views = sliding_window_view(np.pad(data, window_length), window_length)
    anchor_pos = segment_offsets[:-1] + anchor_offsets
    (forward_order, forward_lcp), (reverse_order, reverse_lcp) = (
        sort_suffixes(suffixes, group_ids)
        for suffixes in (views[anchor_pos + window_length], views[:, ::-1][anchor_pos])
    )
    forward_rank = np.argsort(forward_order)
    reverse_rank = np.argsort(reverse_order)

    min_offsets = anchor_offsets - (np.diff(segment_offsets) - window_length)
    start, end = np.zeros((2, len(anchor_offsets)), np.int64)
    for offset in range(min_offsets.min(), anchor_offsets.max() + 1):
        rows = np.flatnonzero((min_offsets <= offset) & (offset <= anchor_offsets))
        prefix_ids = np.cumsum(reverse_lcp < offset)[reverse_rank[rows]]
        suffix_ids = np.cumsum(forward_lcp < window_length - offset)[forward_rank[rows]]
        _, window_ids, counts = np.unique(
            prefix_ids << 32 | suffix_ids, return_inverse=True, return_counts=True
        )
        rows = rows[counts[window_ids] > 1]
        start[rows] = anchor_offsets[rows] - offset
        end[rows] = np.maximum(end[rows], start[rows] + window_length)
    return start, end
