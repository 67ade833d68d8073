"""Gradient-boosted trees for long histories, trained on rows binned once and cached in blocks.

Trees are trained sequentially, so each level of each tree needs a pass over the data. To keep
passes cheap, executors cache one byte per feature plus the residual for each row, and histograms
are built only for the smaller child of a split. The driver receives only one level's aggregated
histograms, regardless of the row count.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame

from skyledger.models import histograms, residuals
from skyledger.models.forest import Tree, bin_rows, ensemble_model, tree_nodes
from skyledger.runtime import CACHE_LEVEL, sum_partitions

# Beyond this depth a task's histograms no longer fit in the CPU cache.
MAX_DEPTH = 8

# Checkpoint the residuals at this interval to limit recomputation after an executor is lost.
_TREES_PER_CHECKPOINT = 25


def fit_boosting(
    df: DataFrame,
    feature_cols: Sequence[str],
    target_col: str,
    key_cols: Sequence[str],
    row_count: int,
    num_trees: int,
    max_depth: int,
    learning_rate: float,
    subsampling_rate: float,
    max_bins: int,
    seed: int,
) -> GBTRegressionModel:
    """Fit `num_trees` trees sequentially to the residuals, each on a new subsample of `df`.

    As in Spark ML, the first tree has weight 1, and later trees fit twice the residual with weight
    `learning_rate / 2`. Sampling hashes the unique key `key_cols`, so it does not depend on
    partitioning.
    """
    if num_trees < 1 or not 0 < subsampling_rate <= 1 or not 0 < learning_rate <= 2:
        raise ValueError(
            "boosting needs a tree, a row share in (0, 1] and a rate in (0, 2]"
        )
    binned = bin_rows(df, feature_cols, target_col, key_cols, row_count, max_bins, seed)
    weights = [1.0, *[learning_rate / 2] * (num_trees - 1)]
    nodes = []
    blocks = prev_blocks = binned.blocks.rdd.mapPartitions(residuals.unpack).persist(
        CACHE_LEVEL
    )
    try:
        for tree_idx, weight in enumerate(weights):
            sample = residuals.ResidualSample(
                seed, tree_idx, subsampling_rate, scale=2.0 if tree_idx else 1.0
            )
            tree = _grow_tree(blocks, sample, max_depth, len(feature_cols), max_bins)
            offset = 0.0 if tree_idx else binned.origin
            nodes.append(
                tree_nodes(tree_idx, tree, binned.bounds, offset, (-np.inf, np.inf))
            )
            if prev_blocks is not blocks:
                prev_blocks.unpersist()
            update_residuals = partial(residuals.correct, levels=tree, weight=weight)
            prev_blocks, blocks = blocks, blocks.mapPartitions(
                update_residuals
            ).persist(CACHE_LEVEL)
            if (tree_idx + 1) % _TREES_PER_CHECKPOINT == 0:
                blocks.checkpoint()
    finally:
        prev_blocks.unpersist()
        blocks.unpersist()

    tree_params = {
        "labelCol": target_col,
        "impurity": "variance",
        "maxDepth": max_depth,
        "maxBins": max_bins,
        "seed": seed,
    }
    gbt_params = {
        "maxIter": num_trees,
        "stepSize": learning_rate / 2,
        "subsamplingRate": float(subsampling_rate),
    }
    model_data = (pa.concat_tables(nodes), weights, len(feature_cols))
    return ensemble_model(
        df.sparkSession, GBTRegressionModel, *model_data, tree_params, gbt_params
    )


def _grow_tree(
    blocks: RDD,
    sample: residuals.ResidualSample,
    max_depth: int,
    num_features: int,
    num_bins: int,
) -> Tree:
    """Grow one tree level by level until it reaches `max_depth` or no split has positive gain."""
    tree, parent_hists = [], None
    for _ in range(max_depth):
        build_histograms = partial(
            residuals.count, sample=sample, levels=tree, shape=(num_features, num_bins)
        )
        level_hists = sum_partitions(blocks, build_histograms)
        if tree:
            level_hists = histograms.with_larger_sides(
                level_hists, parent_hists, tree[-1]
            )
        tree = [*tree, histograms.best_splits(level_hists, min_rows=1)]
        parent_hists = level_hists[tree[-1]["gain"] > 0]
        if not len(parent_hists):
            break
    return tree
