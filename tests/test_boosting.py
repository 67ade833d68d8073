"""Tests for row subsampling and partition aggregation used in boosting on long histories."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from skyledger import runtime
from skyledger.models.residuals import ResidualSample
from skyledger.models.splits import split_by_distinct_dates


def test_subsamples_rows_independently_per_tree():
    mask_a, mask_b = (
        ResidualSample(42, tree, 0.8, 1).holds((0, 0), 1_000_001) for tree in (0, 1)
    )
    assert_allclose(
        [mask_a.mean(), mask_b.mean(), (mask_a & mask_b).mean()],
        [0.8, 0.8, 0.64],
        atol=0.005,
    )
    assert ResidualSample(42, 0, 1.0, 1).holds((0, 0), 1000).all()


def test_sums_many_partitions_in_multiple_stages(spark, monkeypatch):
    monkeypatch.setattr(runtime, "_MAX_TERMS_PER_SUM", 4)
    assert runtime.sum_partitions(spark.sparkContext.range(10, numSlices=16), sum) == 45
