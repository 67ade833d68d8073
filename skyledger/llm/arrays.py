"""NumPy helpers for processing a task's Arrow batches in bounded-size chunks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and boundary offsets of an array of non-null strings."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def array_from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from `data` and its boundary `offsets`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row where any column differs from the row before."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split all rows into consecutive slices, each weighing under `limit` without its last row."""
    starts = np.flatnonzero(run_start_mask(lengths_to_offsets(weights)[:-1] // limit))
    for start, stop in pairwise([*starts.tolist(), len(weights)]):
        yield slice(start, stop)


def chunk_text_batches(
    batches: Batches, limit: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about `limit` bytes of `text` each."""
    for batch in batches:
        sizes = np.asarray(pc.binary_length(batch["text"]))
        for chunk in chunk_by_weight(sizes + 64, limit):
            yield batch[chunk]


def rebatch_by_group(
    batches: Batches, *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by `keys` so no group is split. Yield (batch, per-row group IDs)."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        group_ids = (
            np.cumsum(run_start_mask(*(np.asarray(pending[key]) for key in keys))) - 1
        )
        if len(group_ids) and (
            last_group_start := int(np.searchsorted(group_ids, group_ids[-1]))
        ):
            yield pending[:last_group_start], group_ids[:last_group_start]
            pending = pending[last_group_start:]
    if pending:
        yield pending, np.zeros(len(pending), np.int64)


def tile_pairs(
    tile_ids: np.ndarray, probes: np.ndarray, targets: np.ndarray, limit: int = 2**18
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of all probe-target pairs in each tile, about `limit` pairs at a time."""
    starts, stops = (
        np.searchsorted(tile_ids[targets], tile_ids[probes], side)
        for side in ("left", "right")
    )
    counts = stops - starts
    for chunk in chunk_by_weight(counts, limit):
        yield np.repeat(probes[chunk], counts[chunk]), targets[
            concat_ranges(starts[chunk], counts[chunk])
        ]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
