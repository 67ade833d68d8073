"""Queries for the feature table and its individual feature groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.indices import severity_label
from skyledger.operators import features, monitoring
from skyledger.plans import aggregate
from skyledger.sources.exports import export_csv, read_csv_export
from skyledger.sources.inputs import Inputs
from skyledger.sources.warehouse import Warehouse


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of calendar, lag, rolling and comfort features."""
    history = Inputs(spark, data_dir).daily_history
    return aggregate.refresh_features(history, Warehouse.scratch(spark))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calendar features and their cyclical encodings per city and date."""
    history = Inputs(spark, data_dir).daily_history
    return _select_added_columns(
        history, features.cyclical_features(features.calendar_features(history))
    )


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature and humidity lags and the next-day target per city and date."""
    history = Inputs(spark, data_dir).daily_history
    return _select_added_columns(
        history, features.next_day_target(features.lag_features(history))
    )


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature mean and stddev and total precipitation over the prior 3 and 7 days."""
    history = Inputs(spark, data_dir).daily_history
    return _select_added_columns(history, features.rolling_features(history))


def weather_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature range, heat index, comfort score and severity per city and date."""
    history = Inputs(spark, data_dir).daily_history
    indices = _select_added_columns(history, features.weather_indices(history))
    return indices.withColumn(
        "severity_label", severity_label(F.col("weather_severity"))
    )


def features_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update and return only the feature rows that the pending daily rows can affect."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    return aggregate.update_affected_features(
        inputs.daily_history, inputs.daily_pending, warehouse
    )


def latest_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest feature row per city, used as input to the next-day forecast."""
    return features.build_latest_features(Inputs(spark, data_dir).daily_history)


def training_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the history has labelled rows to train on, and how many."""
    return monitoring.compute_training_readiness(Inputs(spark, data_dir).daily_history)


def export_features_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the features as CSV for reporting tools, then read the export back."""
    features_df = features.build_features(Inputs(spark, data_dir).daily_history)
    warehouse = Warehouse.scratch(spark)
    export_dir = warehouse.exports / warehouse.features.name
    export_csv(features_df, export_dir)
    return read_csv_export(export_dir, features_df.schema)


def _select_added_columns(history: DataFrame, features_df: DataFrame) -> DataFrame:
    """Select the day key and the columns that `features_df` adds to `history`."""
    return features_df.select(
        *schemas.DAY_KEY, *features.get_added_columns(history, features_df)
    )
