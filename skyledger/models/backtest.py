"""Time series cross-validation with an expanding training window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.errors import NotEnoughHistoryError
from skyledger.functions.bands import band_index
from skyledger.functions.numbers import root_mean_square
from skyledger.models.linear import fit_linear_models, prediction_per_model
from skyledger.models.preparation import (
    MODEL_NUMBER,
    encode_features,
    compute_feature_stats_per_model,
)
from skyledger.models.splits import cumulative_counts_by_day
from skyledger.operators.features import get_labelled_rows
from skyledger.schemas import TARGET

FOLDS = 5


def ridge_backtest(features: DataFrame, num_folds: int = FOLDS) -> DataFrame:
    """Evaluate a ridge model on each block of dates after training it on all earlier blocks.

    Each fold computes imputation values and scales from its own training rows. All folds share
    three passes over the data: one each for feature statistics, fitting and scoring.
    """
    encoded = encode_features(features)
    labelled = get_labelled_rows(encoded.rows)
    cumulative_counts = cumulative_counts_by_day(labelled)
    fold_starts = _fold_start_days(list(cumulative_counts), num_folds + 1)
    blocks = labelled.withColumn("block", band_index(F.unix_date("date"), fold_starts))

    later_folds = F.explode(F.sequence(F.col("block") + 1, F.lit(num_folds)))
    train = blocks.filter(F.col("block") < num_folds).withColumn(
        MODEL_NUMBER, later_folds
    )
    models = fit_linear_models(
        train, compute_feature_stats_per_model(train, encoded.names)
    )

    test = blocks.filter(F.col("block") > 0).withColumnRenamed("block", MODEL_NUMBER)
    errors = test.select(
        F.col(MODEL_NUMBER).alias("fold"),
        "date",
        (prediction_per_model(models) - F.col(TARGET)).alias("error"),
    )
    train_counts = [
        max(n for day, n in cumulative_counts.items() if day < start)
        for start in fold_starts
    ]
    return errors.groupBy("fold").agg(
        F.element_at(F.lit(train_counts), F.col("fold"))
        .cast("long")
        .alias("train_rows"),
        F.count("*").alias("test_rows"),
        F.min("date").alias("test_start"),
        F.max("date").alias("test_end"),
        root_mean_square(F.col("error")).alias("rmse_test"),
        F.avg(F.abs("error")).alias("mae_test"),
    )


def _fold_start_days(dates: Sequence[int], num_blocks: int) -> list[int]:
    """Split `dates` into nearly equal blocks and return each block's start, except the first's."""
    if len(dates) < num_blocks:
        raise NotEnoughHistoryError(
            f"a backtest needs {num_blocks} labelled dates, not {len(dates)}"
        )
    return [
        dates[-(-block * len(dates) // num_blocks)] for block in range(1, num_blocks)
    ]
