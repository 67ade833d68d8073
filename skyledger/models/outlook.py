"""Direct multi-step temperature forecasts.

One ridge model is fitted per horizon, on rows whose city has an observation exactly that many
calendar days later. Recursive forecasting with a one-day model would compound its errors and also
require forecasts of humidity, wind and rain. All horizons share the same passes over the data.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.errors import NotEnoughHistoryError
from skyledger.functions.numbers import root_mean_square, round_half_even
from skyledger.models.linear import fit_linear_models, prediction_per_model
from skyledger.models.preparation import (
    MODEL_NUMBER,
    EncodedFeatures,
    encode_features,
    compute_feature_stats_per_model,
)
from skyledger.models.splits import split_by_row_quantile
from skyledger.operators.features import get_labelled_rows, get_unlabelled_rows
from skyledger.schemas import TARGET

OUTLOOK_DAYS = 7


def forecast_days_ahead(
    features: DataFrame, max_horizon: int = OUTLOOK_DAYS
) -> DataFrame:
    """Forecast each city's daily mean temperature for `max_horizon` days after its latest row."""
    encoded = _encode_with_outcomes(features, max_horizon)
    prediction = _fit_horizon_models(
        get_labelled_rows(_explode_horizons(encoded.rows)), encoded, max_horizon
    )
    return _explode_horizons(get_unlabelled_rows(encoded.rows)).select(
        "city",
        "country",
        "date",
        "avg_temp_c",
        F.col(MODEL_NUMBER).alias("days_ahead"),
        "forecast_date",
        round_half_even(prediction, 2).alias("forecast_temp_c"),
    )


def evaluate_outlook(features: DataFrame, max_horizon: int = OUTLOOK_DAYS) -> DataFrame:
    """Compute holdout error metrics per horizon, with the persistence baseline's RMSE.

    To avoid leakage, the models train only on targets that were known on the split date.
    """
    encoded = _encode_with_outcomes(features, max_horizon)
    split_date = split_by_row_quantile(get_labelled_rows(encoded.rows)).date
    labelled = get_labelled_rows(_explode_horizons(encoded.rows))
    prediction = _fit_horizon_models(
        labelled.filter(F.col("forecast_date") <= split_date), encoded, max_horizon
    )
    test = labelled.filter(F.col("date") > split_date).withColumn(
        "error", prediction - F.col(TARGET)
    )
    return test.groupBy(F.col(MODEL_NUMBER).alias("days_ahead")).agg(
        F.count("*").alias("test_rows"),
        root_mean_square(F.col("error")).alias("rmse_test"),
        F.avg(F.abs("error")).alias("mae_test"),
        root_mean_square(F.col("avg_temp_c") - F.col(TARGET)).alias("rmse_no_change"),
    )


def _encode_with_outcomes(features: DataFrame, max_horizon: int) -> EncodedFeatures:
    """Encode the features and add an `outcomes` array of targets for the next calendar days."""
    window = Window.partitionBy("city").orderBy(F.unix_date("date"))
    targets = (
        F.max("avg_temp_c").over(window.rangeBetween(n, n))
        for n in range(1, max_horizon + 1)
    )
    return encode_features(
        features.withColumn("outcomes", F.array(*targets)), carry=["outcomes"]
    )


def _explode_horizons(df: DataFrame) -> DataFrame:
    """Explode to one row per horizon, with that day's outcome as the target (null if unknown)."""
    exploded = df.drop(TARGET).select(
        "*", F.posexplode("outcomes").alias("place", TARGET)
    )
    horizon = F.col("place") + 1
    forecast_date = F.date_add("date", horizon)
    return exploded.withColumns({MODEL_NUMBER: horizon, "forecast_date": forecast_date})


def _fit_horizon_models(
    train: DataFrame, encoded: EncodedFeatures, max_horizon: int
) -> Column:
    """Fit one model per horizon and return an expression that scores each row with its model."""
    feature_stats = compute_feature_stats_per_model(train, encoded.names)
    if missing_horizons := [
        n for n in range(1, max_horizon + 1) if n not in feature_stats
    ]:
        raise NotEnoughHistoryError(
            f"no city has two training days that are {missing_horizons[0]} apart"
        )
    return prediction_per_model(fit_linear_models(train, feature_stats))
