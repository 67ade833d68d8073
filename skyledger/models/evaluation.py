"""Evaluate predictions and build the model output tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.bands import ERROR_LIMITS
from skyledger.functions.numbers import root_mean_square, round_half_even
from skyledger.models.splits import split_by_row_quantile
from skyledger.models.stages import PREDICTION
from skyledger.operators.features import city_date_window, get_labelled_rows
from skyledger.runtime import create_small_dataframe
from skyledger.schemas import TARGET

# Columns that identify the observation each prediction belongs to.
CONTEXT_COLUMNS = ("city", "country", "date", "avg_temp_c", TARGET)

METRICS = ("rmse_train", "rmse_test", "mae_test", "r2_test")


def prediction_column(model: str) -> str:
    return f"pred_{model.lower()}"


def regression_metrics(
    scored: DataFrame, predictions: Mapping[str, Column]
) -> DataFrame:
    """Evaluate and rank several models in one pass over rows that have a `split` and a target.

    Models are ranked by unrounded test RMSE, with ties broken by input order. R-squared is null
    when the test targets are all equal.
    """
    is_test = F.col("split") == "test"
    test_target = F.when(is_test, F.col(TARGET))
    variance = F.when(F.min(test_target) < F.max(test_target), F.var_pop(test_target))

    def build_metrics(order: int, model: str) -> Column:
        error = predictions[model] - F.col(TARGET)
        test_mse = F.avg(F.when(is_test, error * error))
        return F.struct(
            F.sqrt(test_mse).alias("rmse_test"),
            F.lit(order).alias("order"),
            F.lit(model).alias("model"),
            F.sqrt(F.avg(F.when(~is_test, error * error))).alias("rmse_train"),
            F.avg(F.when(is_test, F.abs(error))).alias("mae_test"),
            (1 - test_mse / variance).alias("r2_test"),
        )

    leaderboard = F.sort_array(
        F.array(*(build_metrics(*entry) for entry in enumerate(predictions)))
    )
    ranked = scored.agg(leaderboard.alias("board")).select(
        F.posexplode("board").alias("place", "entry")
    )
    return ranked.select(
        "entry.model",
        *(round_half_even(F.col(f"entry.{name}"), 4).alias(name) for name in METRICS),
        (F.col("place") == 0).alias("is_best"),
        (F.col("place") + 1).alias("position"),
    )


def baseline_leaderboard(features: DataFrame) -> DataFrame:
    """Compute metrics for three naive forecasts that serve as baselines for trained models."""
    labelled = get_labelled_rows(features)
    baselines = {
        "today": F.col("avg_temp_c"),
        "mean_3d": F.coalesce("temp_roll_mean_3d", "avg_temp_c"),
        "mean_7d": F.coalesce("temp_roll_mean_7d", "avg_temp_c"),
    }
    split = split_by_row_quantile(labelled)
    return regression_metrics(labelled.withColumn("split", split.label()), baselines)


def holdout_predictions(
    scored: DataFrame, models: Sequence[str], best_model: str
) -> DataFrame:
    """Return every model's prediction for each test row, with the best model's rounded error."""
    best_prediction = F.col(prediction_column(best_model))
    error = round_half_even(best_prediction - F.col(TARGET), 2)
    tolerance_flags = (
        (F.abs(error) <= n).cast("long").alias(f"within_{n}deg") for n in ERROR_LIMITS
    )
    return scored.filter(F.col("split") == "test").select(
        *CONTEXT_COLUMNS,
        *map(prediction_column, models),
        best_prediction.alias("pred_best"),
        F.lit(best_model).alias("model_name"),
        error.alias("error"),
        F.abs(error).alias("abs_error"),
        *tolerance_flags,
    )


def full_predictions(scored: DataFrame, prediction_col: str = PREDICTION) -> DataFrame:
    """Return actual and predicted values for all labelled rows. Errors use rounded predictions."""
    predicted = round_half_even(F.col(prediction_col), 2).alias("predicted_temp")
    error = round_half_even(F.col("predicted_temp") - F.col(TARGET), 2)
    return scored.select(*CONTEXT_COLUMNS, predicted, "split").withColumn(
        "prediction_error", error
    )


def rows_with_next_day_actuals(features: DataFrame, after: Column) -> DataFrame:
    """Return rows whose next calendar day, `forecast_date`, has data and is later than `after`."""
    df = features.withColumn("forecast_date", F.lead("date").over(city_date_window()))
    forecast_date = F.col("forecast_date")
    return df.filter((forecast_date == F.date_add("date", 1)) & (forecast_date > after))


def errors_by_forecast_date(scored: DataFrame) -> DataFrame:
    """Aggregate bias and error metrics by `forecast_date`, with the persistence baseline's RMSE."""
    error = F.col("error")
    abs_error = F.abs(round_half_even(error, 2))
    errors = scored.withColumn("error", F.col(PREDICTION) - F.col(TARGET))
    return errors.groupBy("forecast_date").agg(
        F.count("*").alias("n_forecasts"),
        F.avg(error).alias("bias"),
        F.avg(F.abs(error)).alias("mae"),
        root_mean_square(error).alias("rmse"),
        root_mean_square(F.col("avg_temp_c") - F.col(TARGET)).alias("rmse_no_change"),
        *(
            F.count_if(abs_error <= limit).alias(f"within_{limit}deg")
            for limit in ERROR_LIMITS
        ),
    )


def rank_importance(spark: SparkSession, importances: Mapping[str, float]) -> DataFrame:
    """Rank features by descending importance and add percentages. Ties keep their input order."""
    total = sum(importances.values())
    ranked = sorted(importances.items(), key=lambda item: -item[1])
    rows = [
        (
            feature,
            importance,
            rank,
            round(100 * importance / total, 2) if total else 0.0,
        )
        for rank, (feature, importance) in enumerate(ranked, start=1)
    ]
    schema = "feature string, importance double, rank long, importance_pct double"
    return create_small_dataframe(spark, rows, schema)
