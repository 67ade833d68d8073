"""Queries for model inputs: city encodings, train/test splits and the imputed feature matrix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.models import splits
from skyledger.models.clusters import CLUSTER_FEATURE, with_cluster_feature
from skyledger.models.preparation import CityCodes, TrainingSet, prepare_training_set
from skyledger.operators.features import (
    build_features,
    next_day_target,
    get_labelled_rows,
)
from skyledger.schemas import TARGET
from skyledger.sources.inputs import Inputs


def training_set(
    spark: SparkSession, data_dir: str, splitter: splits.Splitter
) -> TrainingSet:
    """Build a training set from the daily history in `data_dir`."""
    return prepare_training_set(
        build_features(Inputs(spark, data_dir).daily_history), splitter
    )


def encode_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each city. Cities with a single day of history share a fallback code."""
    history = Inputs(spark, data_dir).daily_history
    cities = history.groupBy("city").agg((F.count("*") > 1).alias("has_label"))
    return CityCodes.fit(cities.filter("has_label")).encode(cities)


def split_by_row_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled rows chronologically, assigning about 80% of the rows to training."""
    labelled = _load_labelled_days(spark, data_dir)
    split = splits.split_by_row_quantile(labelled)
    return _with_split(labelled, split).withColumn(
        "used_fallback", F.lit(split.used_fallback)
    )


def split_by_distinct_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled rows chronologically, assigning about 80% of the dates to training."""
    labelled = _load_labelled_days(spark, data_dir)
    return _with_split(labelled, splits.split_by_distinct_dates(labelled))


def approx_split_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 80% split date of a very large history without sorting it."""
    return splits.estimate_split_date(Inputs(spark, data_dir).daily_history)


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled feature matrix with missing values imputed from training means."""
    return training_set(spark, data_dir, splits.split_by_row_quantile).matrix()


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature matrix standardized with statistics from the training split only."""
    return training_set(spark, data_dir, splits.split_by_row_quantile).matrix(
        standardized=True
    )


def cluster_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled row to the nearest of five weather clusters."""
    training = with_cluster_feature(
        training_set(spark, data_dir, splits.split_by_row_quantile)
    )
    return training.rows.select("city", "date", "split", CLUSTER_FEATURE)


def _load_labelled_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_labelled_rows(next_day_target(Inputs(spark, data_dir).daily_history))


def _with_split(labelled: DataFrame, split: splits.Split) -> DataFrame:
    split_date = split.date.alias("split_date")
    return labelled.select(
        "city", "date", split.label().alias("split"), TARGET, split_date
    )
