"""Queries for individual next-day temperature models and their reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.models import backtest, clusters, evaluation, linear, outlook, trees
from skyledger.models.forecaster import Forecaster
from skyledger.models.preparation import CITY_CODE, TrainingSet, prepare_training_set
from skyledger.models.splits import split_by_distinct_dates, split_by_row_quantile
from skyledger.models.stages import PREDICTION
from skyledger.operators import dashboard
from skyledger.operators.daily import daily_summary
from skyledger.operators.features import build_features
from skyledger.plans.aggregate import merge_into_history, refresh_gold
from skyledger.plans.clean import merge_records
from skyledger.queries.dashboard import HOME_CITY
from skyledger.queries.model_inputs import training_set
from skyledger.runtime import materialize
from skyledger.schemas import TARGET
from skyledger.sources.inputs import Inputs
from skyledger.sources.warehouse import Warehouse

_LABELLED_DAY_COLUMNS = ("city", "date", "split", TARGET)


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares model and return its prediction for every labelled row."""
    training = training_set(spark, data_dir, split_by_row_quantile)
    model = linear.linear_regression(training)
    return model.predict(training.rows).select(*_LABELLED_DAY_COLUMNS, PREDICTION)


def ridge_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge model and return its prediction for every labelled row."""
    return _predict_with_ridge(spark, data_dir).select(
        *_LABELLED_DAY_COLUMNS, PREDICTION
    )


def cluster_mean_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each labelled row's target as the training mean of its weather cluster."""
    training = training_set(spark, data_dir, split_by_row_quantile)
    model = clusters.cluster_mean_regression(training)
    return model.predict(training.rows).select(
        *_LABELLED_DAY_COLUMNS, "cluster", PREDICTION
    )


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest and return its prediction for every labelled row."""
    training = training_set(spark, data_dir, split_by_row_quantile)
    return (
        trees.random_forest(training)
        .predict(training.rows)
        .select(*_LABELLED_DAY_COLUMNS, PREDICTION)
    )


def gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a gradient-boosted tree model and return its prediction for every labelled row."""
    training = training_set(spark, data_dir, split_by_distinct_dates)
    model = trees.gradient_boosting(training)
    return model.predict(training.rows).select(*_LABELLED_DAY_COLUMNS, PREDICTION)


def baseline_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate and rank the naive baselines a model must beat, using the same metrics."""
    return evaluation.baseline_leaderboard(
        build_features(Inputs(spark, data_dir).daily_history)
    )


def ridge_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the ridge model over five successive periods to check stability across seasons."""
    return backtest.ridge_backtest(
        build_features(Inputs(spark, data_dir).daily_history)
    )


def forecast_seven_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each city's daily mean temperature for the next seven days."""
    return outlook.forecast_days_ahead(
        build_features(Inputs(spark, data_dir).daily_history)
    )


def seven_day_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven-day forecast's holdout error for each forecast horizon."""
    return outlook.evaluate_outlook(
        build_features(Inputs(spark, data_dir).daily_history)
    )


def forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the random forest's ranked feature importances."""
    model = trees.random_forest(training_set(spark, data_dir, split_by_row_quantile))
    warehouse = Warehouse.scratch(spark)
    ranked_features = evaluation.rank_importance(spark, model.importances)
    return warehouse.publish(warehouse.importance, ranked_features)


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most important features of the ridge model."""
    model = linear.ridge_regression(
        training_set(spark, data_dir, split_by_distinct_dates)
    )
    return dashboard.top_features(evaluation.rank_importance(spark, model.importances))


def full_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every labelled row with a saved ridge model and write the actuals and predictions."""
    training = training_set(spark, data_dir, split_by_distinct_dates)
    return _store_predictions(training, Warehouse.scratch(spark))


def forecast_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a saved ridge model on data that arrived after training, by forecast date."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(
        spark, silver=inputs.silver_readings, daily=inputs.daily_history
    )
    model = fit_and_save_ridge_model(
        training_set(spark, data_dir, split_by_distinct_dates), warehouse
    )
    merge_records(inputs.bronze_readings, warehouse)
    updated_history = refresh_gold(warehouse.silver.read(), warehouse)
    cutoff_date = inputs.daily_history.agg(F.max("date")).scalar()
    eval_df = materialize(
        evaluation.rows_with_next_day_actuals(
            build_features(updated_history), after=cutoff_date
        )
    )
    return evaluation.errors_by_forecast_date(model.predict(eval_df))


def stored_city_views(
    spark: SparkSession, data_dir: str, cities: Sequence[str] | None = None
) -> DataFrame:
    """Write the history and ridge predictions for all cities, then return details for `cities`.

    `cities` defaults to the first five by name plus the home city.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark, daily=inputs.daily_history)
    merge_into_history(daily_summary(inputs.silver_readings), warehouse)
    daily = warehouse.daily.read()
    training = prepare_training_set(build_features(daily), split_by_distinct_dates)
    predictions = _store_predictions(training, warehouse)
    if cities is None:
        cities = [*dashboard.first_cities(daily), HOME_CITY]
    return dashboard.city_details(daily, predictions, cities)


def prediction_series(
    spark: SparkSession, data_dir: str, city: str | None = None
) -> DataFrame:
    """Return one city's actual and ridge-predicted temperatures and error band by date."""
    predictions = evaluation.full_predictions(_predict_with_ridge(spark, data_dir))
    return dashboard.prediction_series(predictions, None if city is None else [city])


def error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ridge predictions per city by error band: within one degree, within two, or more."""
    return dashboard.error_band_counts(
        evaluation.full_predictions(_predict_with_ridge(spark, data_dir))
    )


def forecast_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cities by the ridge model's next-day forecast, hottest first."""
    training = training_set(spark, data_dir, split_by_distinct_dates)
    model = Forecaster.of("Ridge", training, linear.ridge_regression(training))
    return dashboard.forecast_ranking(model.forecast_next_day(training.newest))


def fit_and_save_ridge_model(training: TrainingSet, warehouse: Warehouse) -> Forecaster:
    """Fit the ridge model, save it to the warehouse and return the reloaded model."""
    model_dir = warehouse.models / "ridge"
    Forecaster.of("Ridge", training, linear.ridge_regression(training)).save(model_dir)
    return Forecaster.load(model_dir)


def _store_predictions(training: TrainingSet, warehouse: Warehouse) -> DataFrame:
    predictions = fit_and_save_ridge_model(training, warehouse).predict(
        training.rows.drop(CITY_CODE)
    )
    warehouse.full_predictions.overwrite(evaluation.full_predictions(predictions))
    return warehouse.full_predictions.read()


def _predict_with_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    training = training_set(spark, data_dir, split_by_distinct_dates)
    return linear.ridge_regression(training).predict(training.rows)
