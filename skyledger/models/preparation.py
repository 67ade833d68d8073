"""Prepare model input from the feature table: city encoding, splitting, imputation and scaling."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.errors import InputError
from skyledger.models.splits import Split, Splitter
from skyledger.models.stages import number_sql
from skyledger.operators.features import get_labelled_rows, get_unlabelled_rows
from skyledger.operators.ranking import add_row_number
from skyledger.runtime import is_broadcastable, materialize
from skyledger.schemas import TARGET

# Feature table columns available to models, in model input order.
CANDIDATE_FEATURES = (
    "avg_temp_c",
    "avg_feels_like_c",
    "avg_humidity",
    "avg_pressure_hpa",
    "avg_wind_speed_kmh",
    "max_wind_speed_kmh",
    "avg_cloud_pct",
    "avg_precipitation_mm",
    "avg_uv_index",
    "temp_range",
    "heat_index",
    "comfort_score",
    "weather_severity",
    "month_sin",
    "month_cos",
    "doy_sin",
    "doy_cos",
    "day_of_week",
    "is_weekend",
    "quarter",
    "temp_lag1",
    "temp_lag2",
    "temp_lag3",
    "temp_lag7",
    "humidity_lag1",
    "humidity_lag3",
    "temp_roll_mean_3d",
    "temp_roll_mean_7d",
    "temp_roll_std_3d",
    "temp_roll_std_7d",
    "precip_roll_sum_3d",
    "precip_roll_sum_7d",
)

CITY_CODE = "city_encoded"

# Identifies the model a row belongs to when several models are fitted in one pass.
MODEL_NUMBER = "model_number"


@dataclass(frozen=True)
class CityCodes:
    """Zero-based ordinal encoding of cities in code point order. Unseen cities map to `spare`.

    The mapping is joined as a lookup table because the number of cities grows with the data.
    """

    table: DataFrame
    spare: int

    @classmethod
    def fit(cls, labelled_df: DataFrame) -> CityCodes:
        cities_df = labelled_df.select("city").distinct()
        lookup_df = materialize(add_row_number(cities_df, CITY_CODE, "city", start=0))
        return cls(lookup_df, lookup_df.count())

    def encode(self, df: DataFrame) -> DataFrame:
        return df.join(self.table, "city", "left").fillna({CITY_CODE: self.spare})


@dataclass(frozen=True)
class Feature:
    """A model input with its mean and population standard deviation on imputed training data."""

    name: str
    mean: float
    deviation: float

    def __post_init__(self) -> None:
        """Require finite statistics, since missing values are imputed with the mean."""
        if not math.isfinite(self.mean + self.deviation):
            raise InputError(
                f"{self.name} has no finite mean, so its gaps cannot be filled"
            )

    @property
    def scale(self) -> float:
        return self.deviation or 1.0

    @property
    def filled_sql(self) -> str:
        """SQL expression that imputes null and NaN values with the training mean."""
        return f"coalesce(nanvl(double({self.name}), NULL), {number_sql(self.mean)})"

    @property
    def standardized_sql(self) -> str:
        return (
            f"({self.filled_sql} - {number_sql(self.mean)}) / {number_sql(self.scale)}"
        )


@dataclass(frozen=True)
class EncodedFeatures:
    """The feature table with encoded cities, materialized once so later passes avoid a shuffle."""

    rows: DataFrame
    cities: CityCodes
    names: tuple[str, ...]


@dataclass(frozen=True)
class TrainingSet:
    """Data and preprocessing state shared by all models in a training run.

    `rows` holds the labelled rows with their `split`; `newest` holds each city's forecast input.
    `stages` derive the features in `rows` that are not in the feature table.
    """

    rows: DataFrame
    newest: DataFrame
    split: Split
    cities: CityCodes
    features: tuple[Feature, ...]
    stages: tuple[Transformer, ...] = ()

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(F.col("split") == "train")

    def matrix(self, standardized: bool = False) -> DataFrame:
        """Return the labelled rows with all features imputed and optionally standardized."""
        feature_exprs = [
            f"{feature.standardized_sql if standardized else feature.filled_sql} AS {feature.name}"
            for feature in self.features
        ]
        return self.rows.selectExpr("city", "date", "split", TARGET, *feature_exprs)


def select_features(features_df: DataFrame) -> tuple[str, ...]:
    """Return the candidate features present in the DataFrame, in their declared order."""
    return tuple(name for name in CANDIDATE_FEATURES if name in features_df.columns)


def encode_features(
    features_df: DataFrame, carry: Sequence[str] = (), in_place: bool = False
) -> EncodedFeatures:
    """Encode the labelled cities and materialize the model columns plus those in `carry`.

    Set `in_place` to skip the copy when the source is a stored table that won't change during use.
    """
    feature_names = select_features(features_df)
    selected_df = features_df.select(
        "city", "country", "date", TARGET, *feature_names, *carry
    )
    stored_df = selected_df if in_place else materialize(selected_df)
    city_codes = CityCodes.fit(get_labelled_rows(stored_df))
    encoded_df = city_codes.encode(stored_df)
    if not is_broadcastable(city_codes.table):
        encoded_df = materialize(encoded_df)
    return EncodedFeatures(encoded_df, city_codes, (*feature_names, CITY_CODE))


def prepare_training_set(
    features_df: DataFrame, splitter: Splitter, in_place: bool = False
) -> TrainingSet:
    """Encode and split the feature table, computing feature statistics on training rows only."""
    encoded = encode_features(features_df, in_place=in_place)
    split = splitter(get_labelled_rows(encoded.rows))
    labelled_df = get_labelled_rows(encoded.rows).withColumn("split", split.label())
    stats = compute_feature_stats(
        labelled_df.filter(F.col("split") == "train"), encoded.names
    )
    latest_df = get_unlabelled_rows(encoded.rows).drop(CITY_CODE)
    return TrainingSet(labelled_df, latest_df, split, encoded.cities, stats)


def compute_feature_stats(
    train_df: DataFrame, names: Sequence[str]
) -> tuple[Feature, ...]:
    """Compute imputation values and scales in one pass. All-missing features are imputed with 0."""
    return compute_feature_stats_per_model(
        train_df.withColumn(MODEL_NUMBER, F.lit(0)), names
    )[0]


def compute_feature_stats_per_model(
    train_df: DataFrame, names: Sequence[str]
) -> dict[int, tuple[Feature, ...]]:
    """Like `compute_feature_stats`, but grouped by `model_number` and still in one pass."""
    values_sql = ", ".join(f"nanvl(double({name}), NULL)" for name in names)
    long_df = train_df.selectExpr(
        MODEL_NUMBER, f"posexplode(array({values_sql})) AS (place, value)"
    )
    # Mean imputation preserves the mean but scales the variance by the non-null fraction.
    variance = F.var_pop("value") * F.count("value") / F.count("*")
    has_variance = F.min("value") < F.max("value")
    stats_df = long_df.groupBy(MODEL_NUMBER, "place").agg(
        F.coalesce(F.when(has_variance, F.avg("value")), F.min("value"), F.lit(0.0)),
        F.when(has_variance, F.sqrt(variance)).otherwise(0.0),
    )
    features: dict[int, tuple[Feature, ...]] = {}
    for model_id, feature_idx, mean, stddev in sorted(stats_df.collect()):
        features[model_id] = (
            *features.get(model_id, ()),
            Feature(names[feature_idx], mean, stddev),
        )
    return features
