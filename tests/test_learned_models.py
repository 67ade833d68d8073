"""Check invariants and holdout error of clustering and tree models, as fits are not unique."""

from dataclasses import replace

import numpy as np
import pytest
from numpy.testing import assert_allclose
from skyledger.models.splits import split_by_row_quantile
from skyledger.queries import model_inputs, models
from skyledger.queries.model_inputs_sql import STANDARDIZED_MATRIX, TRAINING_MATRIX
from skyledger.schemas import TARGET
from tests.brute_force import (
    FEATURE_NAMES,
    best_cluster_cost,
    cluster_cost,
    to_sorted_pandas,
    rmse,
)
from tests.comparison import run_sql


def assert_good_clusters(labels, matrix_sql, data_dir, num_clusters):
    matrix = run_sql(f"{matrix_sql} ORDER BY city, date", data_dir).to_pandas()
    is_train = (matrix.split == "train").to_numpy()
    points = matrix[FEATURE_NAMES].to_numpy()[is_train]
    labels = labels.to_numpy()[is_train]
    cost, nearest_clusters = cluster_cost(points, labels)
    assert set(labels) == set(range(num_clusters))
    assert np.mean(nearest_clusters == labels) >= 0.97
    assert cost <= 1.05 * best_cluster_cost(points, num_clusters)


def test_cluster_feature_matches_reference_clustering_quality(spark, model_data):
    clustered = to_sorted_pandas(model_inputs.cluster_feature(spark, model_data))
    assert_good_clusters(clustered.kmeans_cluster, TRAINING_MATRIX, model_data, 5)


def test_cluster_regression_predicts_mean_training_target_per_cluster(
    spark, model_data
):
    scored = to_sorted_pandas(models.cluster_mean_regression(spark, model_data))
    assert_good_clusters(scored.cluster, STANDARDIZED_MATRIX, model_data, 8)
    train = scored[scored.split == "train"]
    test = scored[scored.split == "test"]
    assert_allclose(
        scored.prediction, scored.cluster.map(train.groupby("cluster")[TARGET].mean())
    )
    assert rmse(test.prediction, test[TARGET]) < rmse(
        train[TARGET].mean(), test[TARGET]
    )


@pytest.mark.parametrize("query", [models.random_forest, models.gradient_boosting])
def test_tree_models_outperform_naive_baselines(spark, learnable_data, query):
    scored = to_sorted_pandas(query(spark, learnable_data))
    matrix = run_sql(
        f"{TRAINING_MATRIX} ORDER BY city, date", learnable_data
    ).to_pandas()
    assert_better_than_naive(scored.assign(avg_temp_c=matrix.avg_temp_c))


def assert_better_than_naive(scored):
    train = scored[scored.split == "train"]
    test = scored[scored.split == "test"]
    assert rmse(train.prediction, train[TARGET]) < rmse(train.avg_temp_c, train[TARGET])
    assert (
        rmse(test.prediction, test[TARGET])
        < rmse(train[TARGET].mean(), test[TARGET]) / 2
    )


def test_temperature_features_dominate_random_forest_importance(spark, small_data):
    ranked = models.forest_importance(spark, small_data).orderBy("rank").toPandas()
    assert sorted(ranked.feature) == sorted(FEATURE_NAMES)
    assert ranked.importance.is_monotonic_decreasing
    assert ranked.importance.sum() == pytest.approx(1)
    is_temperature = ranked.feature.str.contains(
        "avg_temp|feels_like|temp_lag|temp_roll_mean"
    )
    assert ranked.importance[is_temperature].sum() > 0.5
