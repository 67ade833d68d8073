"""Ordinary least squares and ridge regression, solved in closed form from one pass over the data.

Each task computes a partial Gram matrix and Spark sums them, leaving one normal equation per
feature. Spark ML's solver falls back to an approximate method when features are constant or
collinear, as they are in any short history, and it fits only one model per pass.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.models.preparation import MODEL_NUMBER, Feature, TrainingSet
from skyledger.models.stages import PREDICTION, Regressor, number_sql, sql_stage
from skyledger.schemas import TARGET

RIDGE_PENALTY = 1.0

# Singular values below this fraction of the largest indicate collinearity and are treated as zero.
_RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model: an intercept and one weight per standardized feature."""

    intercept: float
    weights: Mapping[Feature, float]

    @property
    def prediction_sql(self) -> str:
        slopes = {
            feature: weight / feature.scale for feature, weight in self.weights.items()
        }
        offset = self.intercept - sum(
            slope * feature.mean for feature, slope in slopes.items()
        )
        terms = (
            f"{number_sql(slope)} * {feature.filled_sql}"
            for feature, slope in slopes.items()
        )
        return " + ".join([number_sql(offset), *terms])


def linear_regression(training_set: TrainingSet) -> Regressor:
    """Fit ordinary least squares, choosing the minimum-norm solution if there are several."""
    return ridge_regression(training_set, penalty=0.0)


def ridge_regression(
    training_set: TrainingSet, penalty: float = RIDGE_PENALTY
) -> Regressor:
    """Minimise the sum of squared errors plus `penalty` times the sum of squared weights."""
    train = training_set.train.withColumn(MODEL_NUMBER, F.lit(0))
    model = fit_linear_models(train, {0: training_set.features}, penalty)[0]
    importances = {
        feature.name: abs(weight) for feature, weight in model.weights.items()
    }
    return Regressor((sql_stage({PREDICTION: model.prediction_sql}),), importances)


def fit_linear_models(
    train: DataFrame,
    features: Mapping[int, Sequence[Feature]],
    penalty: float = RIDGE_PENALTY,
) -> dict[int, LinearFit]:
    """Fit one model per `model_number` in a single pass over `train`."""
    return {
        model_id: _solve_normal_equations(gram_matrix, features[model_id], penalty)
        for model_id, gram_matrix in _cross_products(train, features).items()
    }


def prediction_per_model(models: Mapping[int, LinearFit]) -> Column:
    """Build an expression that scores each row with the model for its `model_number`."""
    cases = " ".join(
        f"WHEN {model_id} THEN {model.prediction_sql}"
        for model_id, model in models.items()
    )
    return F.expr(f"CASE {MODEL_NUMBER} {cases} END")


def _cross_products(
    train: DataFrame, features: Mapping[int, Sequence[Feature]]
) -> dict[int, np.ndarray]:
    """Compute the Gram matrix of (1, target, standardized features) over each model's rows."""
    names = [feature.name for feature in next(iter(features.values()))]
    means = {
        model_id: np.array([f.mean for f in stats])
        for model_id, stats in features.items()
    }
    scales = {
        model_id: np.array([f.scale for f in stats])
        for model_id, stats in features.items()
    }

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            matrix = batch.to_tensor(null_to_nan=True).to_numpy()
            for model_id in np.unique(matrix[:, 0]).astype(int):
                rows = matrix[matrix[:, 0] == model_id]
                standardized = np.nan_to_num(
                    (rows[:, 2:] - means[model_id]) / scales[model_id]
                )
                terms = np.column_stack([np.ones(len(rows)), rows[:, 1], standardized])
                totals[model_id] = totals.get(model_id, 0.0) + terms.T @ terms
        for model_id, total in totals.items():
            columns = [
                np.full(total.size, model_id),
                np.arange(total.size),
                total.ravel(),
            ]
            yield pa.record_batch(columns, names=["number", "cell", "value"])

    values = train.selectExpr(
        *(f"double({name})" for name in (MODEL_NUMBER, TARGET, *names))
    )
    partial_sums = values.mapInArrow(
        compute_partial_sums, "number long, cell long, value double"
    )
    dim = len(names) + 2
    gram_matrices: dict[int, np.ndarray] = {}
    for model_id, flat_idx, value in (
        partial_sums.groupBy("number", "cell").sum("value").collect()
    ):
        gram_matrices.setdefault(model_id, np.zeros((dim, dim))).flat[flat_idx] = value
    return gram_matrices


def _solve_normal_equations(
    gram_matrix: np.ndarray, features: Sequence[Feature], penalty: float
) -> LinearFit:
    count = gram_matrix[0, 0]
    sums = gram_matrix[0, 1:]
    centred = gram_matrix[1:, 1:] - np.outer(sums, sums) / count
    regularized = centred[1:, 1:] + penalty * np.eye(len(features))
    weights = (
        np.linalg.pinv(regularized, rcond=_RANK_TOLERANCE, hermitian=True)
        @ centred[1:, 0]
    )
    intercept = (sums[0] - sums[1:] @ weights) / count
    return LinearFit(
        float(intercept), dict(zip(features, weights.tolist(), strict=True))
    )
