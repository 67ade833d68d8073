"""Single-machine reference implementations of the models, using NumPy and pandas."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from skyledger.models.preparation import CANDIDATE_FEATURES, CITY_CODE
from skyledger.queries.model_inputs_sql import encoded_features_sql
from skyledger.schemas import TARGET
from tests.comparison import run_sql

FEATURE_NAMES = [*CANDIDATE_FEATURES, CITY_CODE]
KEY = ["city", "date"]


def load_feature_rows(data_dir: str, split_sql: str) -> pd.DataFrame:
    """Load all feature rows with their encoded city. `split` is null for unlabelled rows."""
    return run_sql(encoded_features_sql(split_sql), data_dir).to_pandas()


def to_sorted_pandas(df) -> pd.DataFrame:
    return df.orderBy(*KEY).toArrow().to_pandas()


def rmse(predicted, actual) -> float:
    return float(np.sqrt(np.mean((np.asarray(predicted) - np.asarray(actual)) ** 2)))


@dataclass
class LinearModel:
    """Ridge regression as an augmented least-squares problem, solved via SVD."""

    train: pd.DataFrame
    penalty: float = 1.0
    target: str = TARGET

    def __post_init__(self) -> None:
        self.fill = self.train[FEATURE_NAMES].astype(float).mean().fillna(0)
        imputed_df = self.train[FEATURE_NAMES].astype(float).fillna(self.fill)
        self.scale = imputed_df.std(ddof=0).where(
            self.train[FEATURE_NAMES].nunique() > 1, 1.0
        )
        self.intercept = self.train[self.target].mean()
        design_matrix = np.vstack(
            [
                self.standardized(self.train),
                np.eye(len(FEATURE_NAMES)) * self.penalty**0.5,
            ]
        )
        targets = np.concatenate(
            [self.train[self.target] - self.intercept, np.zeros(len(FEATURE_NAMES))]
        )
        self.weights = np.linalg.lstsq(design_matrix, targets, rcond=1e-9)[0]

    def standardized(self, df: pd.DataFrame) -> np.ndarray:
        return (
            (df[FEATURE_NAMES].astype(float).fillna(self.fill) - self.fill) / self.scale
        ).to_numpy()

    def predict(self, df: pd.DataFrame) -> np.ndarray:
        return self.intercept + self.standardized(df) @ self.weights


def cluster_cost(points: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the within-cluster sum of squares and the label of each point's nearest centroid."""
    cluster_ids = np.unique(labels)
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
    )
    squared_distances = ((points[:, None, :] - centroids) ** 2).sum(axis=2)
    point_costs = squared_distances[
        np.arange(len(points)), np.searchsorted(cluster_ids, labels)
    ]
    return float(point_costs.sum()), cluster_ids[squared_distances.argmin(axis=1)]


def best_cluster_cost(
    points: np.ndarray, num_clusters: int, num_restarts: int = 10
) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_restarts):
        initial_centroids = rng.choice(points, num_clusters, replace=False)
        labels = (
            ((points[:, None, :] - initial_centroids) ** 2).sum(axis=2).argmin(axis=1)
        )
        for _ in range(50):
            cost, labels = cluster_cost(points, labels)
        costs.append(cost)
    return min(costs)
