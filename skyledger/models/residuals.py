"""Executor-side gradient boosting: build residual histograms per node and update residuals.

See `histograms` for the layout of levels and histograms.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Row

from skyledger.models.heap import reuse_freed_memory
from skyledger.models.histograms import smaller_sides

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ((partition ID, block index within the partition), feature-major bin indices, residuals)
Block = tuple[tuple[int, int], np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ResidualSample:
    """Training sample for one `tree`: a random `share` of rows, with residuals times `scale`."""

    seed: int
    tree: int
    share: float
    scale: float

    def holds(self, block_id: tuple[int, int], num_rows: int) -> np.ndarray:
        """Return a boolean mask of the block's sampled rows, deterministic across passes."""
        rng = np.random.SFC64([self.seed % 2**64, self.tree, *block_id])
        draws = rng.random_raw(num_rows // 2 + 1).view(np.uint32)[:num_rows]
        return draws <= np.uint32(self.share * (2**32 - 1))


def unpack(stored: Iterable[Row]) -> Iterator[Block]:
    """Deserialize a partition's blocks into arrays, using the targets as initial residuals."""
    for block_idx, block in enumerate(stored):
        residuals = np.frombuffer(block.targets)
        bins = np.frombuffer(block.bins, np.uint8).reshape(-1, len(residuals))
        yield (block.part, block_idx), bins, residuals


def count(
    blocks: Iterable[Block],
    sample: ResidualSample,
    levels: Sequence[np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Build histograms for each last-level split's smaller child, or for the root of a new tree.

    Features are processed in pairs; each feature's histogram is a marginal of the joint histogram.
    """
    reuse_freed_memory()
    num_features, num_bins = shape
    node_ids = smaller_sides(levels[-1]) if levels else [0]
    joint = np.zeros(((num_features + 1) // 2, len(node_ids) * num_bins**2), complex)
    for block_id, bins, residuals in blocks:
        node_masks = [sample.holds(block_id, len(residuals))]
        for level in levels:
            node_masks = _child_masks(node_masks, level, bins)
        row_to_node = _masks_to_indices([node_masks[node_id] for node_id in node_ids])
        (row_indices,) = (row_to_node > 0).nonzero()
        offsets = (
            row_to_node.take(row_indices, mode="wrap").astype(np.intp) - 1
        ) * num_bins**2
        increments = sample.scale * residuals.take(row_indices, mode="wrap") + 1j
        joint_bins = np.multiply(bins[0::2], num_bins, dtype=np.uint16)
        joint_bins[: num_features // 2] += bins[1::2]
        for pair_hist, pair_bins in zip(joint, joint_bins, strict=True):
            np.add.at(
                pair_hist,
                offsets + pair_bins.take(row_indices, mode="wrap"),
                increments,
            )
    joint = joint.reshape(len(joint), len(node_ids), num_bins, num_bins)
    ones = np.ones(num_bins, complex)
    marginals = np.stack([joint @ ones, ones @ joint], axis=1).reshape(
        -1, len(node_ids), num_bins
    )
    return marginals[:num_features].swapaxes(0, 1).copy()


def correct(
    blocks: Iterable[Block], levels: Sequence[np.ndarray], weight: float
) -> Iterator[Block]:
    """Yield the blocks with `weight` times the tree's prediction subtracted from each residual."""
    reuse_freed_memory()
    updates = weight * np.append(0.0, _leaf_means(levels))
    for block_id, bins, residuals in blocks:
        masks, leaf_masks = [np.ones(len(residuals), bool)], []
        for level in levels:
            leaf_masks += [
                mask
                for mask, gain in zip(masks, level["gain"], strict=True)
                if gain <= 0
            ]
            masks = _child_masks(masks, level, bins)
        yield block_id, bins, residuals - updates.take(
            _masks_to_indices([*leaf_masks, *masks]), mode="wrap"
        )


def _leaf_means(levels: Sequence[np.ndarray]) -> np.ndarray:
    """Return the mean of each leaf, in level order."""
    root, leaf_means = levels[0][0], []
    node_means = np.array([root["sums"].sum() / max(root["rows"].sum(), 1)])
    for level in levels:
        is_split = level["gain"] > 0
        leaf_means.append(node_means[~is_split])
        node_means = (level["sums"][is_split] / level["rows"][is_split]).ravel()
    return np.concatenate([*leaf_means, node_means])


def _child_masks(
    node_masks: Sequence[np.ndarray], level: np.ndarray, bins: np.ndarray
) -> list[np.ndarray]:
    """Apply the splits in `level` to its nodes' row masks and return the next level's masks."""
    child_masks = []
    splits = level[["feature", "cut", "gain"]].tolist()
    for mask, (feature, threshold, gain) in zip(node_masks, splits, strict=True):
        if gain > 0:
            right_mask = mask & (bins[feature] > threshold)
            child_masks += [mask ^ right_mask, right_mask]
    return child_masks


def _masks_to_indices(masks: Sequence[np.ndarray]) -> np.ndarray:
    """Return each row's 1-based index into the disjoint `masks`, or 0 if none selects it."""
    indices = np.zeros(len(masks[0]), np.min_scalar_type(len(masks)))
    for index, mask in enumerate(masks, start=1):
        indices += mask.view(np.uint8) * indices.dtype.type(index)
    return indices
