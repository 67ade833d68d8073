"""Dashboard views computed from the gold and model tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import bands
from skyledger.functions.numbers import round_half_even
from skyledger.operators.features import city_date_window
from skyledger.operators.merging import get_latest_per_city
from skyledger.operators.ranking import add_row_number, add_rank
from skyledger.operators.responses import live_snapshots
from skyledger.schemas import DAY_KEY

DEFAULT_COMPARISON_CITY_COUNT = 5
DEFAULT_LIVE_CITY_COUNT = 9
TOP_FEATURE_COUNT = 15


def filter_cities(df: DataFrame, cities: str | Sequence[str] | DataFrame) -> DataFrame:
    """Filter to `cities`: a single name, a short list, or a DataFrame with a `city` column."""
    if isinstance(cities, DataFrame):
        return df.join(cities.select("city").distinct(), "city", "left_semi")
    return df.filter(
        F.col("city").isin([cities] if isinstance(cities, str) else list(cities))
    )


def overview_kpis(latest_df: DataFrame) -> DataFrame:
    """Aggregate the latest reading per city into a single row of KPIs."""
    sort_key = F.struct("temperature_c", "city")
    return latest_df.agg(
        F.count("*").alias("city_count"),
        F.max_by("city", sort_key).alias("hottest_city"),
        F.max("temperature_c").alias("hottest_temp_c"),
        F.min_by("city", sort_key).alias("coldest_city"),
        F.min("temperature_c").alias("coldest_temp_c"),
        F.avg("temperature_c").alias("mean_temp_c"),
    )


def current_ranking(latest_df: DataFrame) -> DataFrame:
    """Rank cities by current temperature, highest first."""
    return _rank_by_temperature(
        latest_df, "temperature_c", bands.CURRENT_TEMPERATURE_EDGES
    )


def climate_ranking(stats_df: DataFrame) -> DataFrame:
    """Rank cities by long-term mean temperature, highest first."""
    return _rank_by_temperature(
        stats_df, "overall_avg_temp", bands.DAILY_TEMPERATURE_EDGES
    )


def forecast_ranking(forecast_df: DataFrame) -> DataFrame:
    """Rank cities by next-day forecast temperature, highest first."""
    temp_col = "forecast_temp_next_day"
    selected_df = forecast_df.select(
        "city", "country", "avg_temp_c", temp_col, "forecast_date"
    )
    return _rank_by_temperature(selected_df, temp_col, bands.DAILY_TEMPERATURE_EDGES)


def distinct_cities(df: DataFrame) -> DataFrame:
    """Return the distinct cities, numbered in code point order, for a city picker."""
    return add_row_number(df.select("city").distinct(), "position", "city").orderBy(
        "position"
    )


def daily_trend(daily_df: DataFrame) -> DataFrame:
    """Return each city's temperature, rain and UV by date; `day_number` is the dense date rank."""
    selected_df = daily_df.select(
        "city", "date", "avg_temp_c", "avg_precipitation_mm", "avg_uv_index"
    )
    return add_rank(selected_df, "day_number", by="date", dense=True).orderBy(
        "date", "city"
    )


def first_cities(
    df: DataFrame, limit: int = DEFAULT_COMPARISON_CITY_COUNT
) -> list[str]:
    """Return the first `limit` cities by name, used as a view's default selection."""
    return [
        row.city for row in df.select("city").distinct().orderBy("city").take(limit)
    ]


def city_history(df: DataFrame, cities: Sequence[str]) -> DataFrame:
    """Return the rows for the selected cities, numbered per city in date order."""
    position = F.row_number().over(city_date_window()).cast("long")
    return (
        filter_cities(df, cities)
        .withColumn("position", position)
        .orderBy("city", "position")
    )


def city_details(
    daily_df: DataFrame, predictions_df: DataFrame, cities: Sequence[str]
) -> DataFrame:
    """Return `city_history` with each day's stored prediction and error band, null if missing."""
    prediction_cols = (
        "split",
        "target_next_temp",
        "predicted_temp",
        "abs_error",
        "error_band",
    )
    banded_df = with_error_band(filter_cities(predictions_df, cities)).select(
        *DAY_KEY, *prediction_cols
    )
    history_df = city_history(daily_df.join(banded_df, list(DAY_KEY), "left"), cities)
    return history_df.select(*daily_df.columns, "position", *prediction_cols)


def pivot_city_trend(
    daily_df: DataFrame, cities: Sequence[str] | None = None
) -> DataFrame:
    """Pivot daily mean temperatures by city, defaulting to the first five cities by name.

    City names make poor column names, so `temp_<n>` holds the values of the city in `city_<n>`.
    """
    if cities is None:
        cities = first_cities(daily_df)
    cities = list(dict.fromkeys(cities))
    padding = [None] * (DEFAULT_COMPARISON_CITY_COUNT - len(cities))
    city_literals = {
        n: F.lit(city).cast("string")
        for n, city in enumerate([*cities, *padding], start=1)
    }
    city_cols = [city.alias(f"city_{n}") for n, city in city_literals.items()]
    temp_cols = [
        F.max(F.when(F.col("city") == city, F.col("avg_temp_c"))).alias(f"temp_{n}")
        for n, city in city_literals.items()
    ]
    return (
        filter_cities(daily_df, cities)
        .groupBy("date")
        .agg(*city_cols, *temp_cols)
        .orderBy("date")
    )


def index_bands(features_df: DataFrame) -> DataFrame:
    """Return the temperature, comfort and heat index bands for each city and date."""
    return features_df.select(
        "city",
        "date",
        "avg_temp_c",
        "comfort_score",
        "heat_index",
        bands.band_index(F.col("avg_temp_c"), bands.DAILY_TEMPERATURE_EDGES).alias(
            "temp_band"
        ),
        bands.band_index(F.col("comfort_score"), bands.COMFORT_EDGES).alias(
            "comfort_band"
        ),
        bands.band_index(F.col("heat_index"), bands.HEAT_INDEX_EDGES).alias(
            "heat_band"
        ),
    )


def live_selected_cities(
    responses_df: DataFrame,
    stations_df: DataFrame,
    codes_df: DataFrame,
    cities: Sequence[str] | None = None,
) -> DataFrame:
    """Return the latest usable live reading per city, defaulting to the first nine stations."""
    if cities is None:
        cities = [
            row.city
            for row in stations_df.orderBy("station_no").take(DEFAULT_LIVE_CITY_COUNT)
        ]
    snapshots_df = live_snapshots(
        filter_cities(responses_df, cities),
        filter_cities(stations_df, cities),
        codes_df,
    )
    temp_band = bands.band_index(F.col("temp"), bands.CURRENT_TEMPERATURE_EDGES)
    return get_latest_per_city(snapshots_df, "fetched_at").withColumn(
        "temp_band", temp_band
    )


def model_leaderboard(metrics_df: DataFrame) -> DataFrame:
    """Return the models from the latest training run, best first."""
    return metrics_df.orderBy("position")


def top_features(importance_df: DataFrame, limit: int = TOP_FEATURE_COUNT) -> DataFrame:
    """Return the top `limit` features by importance."""
    return importance_df.orderBy("rank").limit(limit)


def with_error_band(predictions_df: DataFrame) -> DataFrame:
    """Add each prediction's `abs_error`, rounded to 2 decimals, and its `error_band`."""
    abs_error = round_half_even(
        F.abs(F.col("predicted_temp") - F.col("target_next_temp")), 2
    )
    errors_df = predictions_df.withColumn("abs_error", abs_error)
    return errors_df.withColumn("error_band", bands.error_band(F.col("abs_error")))


def prediction_series(
    predictions_df: DataFrame, cities: Sequence[str] | None = None
) -> DataFrame:
    """Return actual and predicted temperatures by city and date, defaulting to the first city."""
    if cities is None:
        cities = first_cities(predictions_df, 1)
    selected_df = predictions_df.select(
        "city", "date", "split", "target_next_temp", "predicted_temp"
    )
    return city_history(with_error_band(selected_df), cities)


def error_band_counts(predictions_df: DataFrame) -> DataFrame:
    """Count predictions per city and split by error band: within 1 degree, within 2, or beyond."""
    count_exprs = (
        F.count_if(F.col("error_band") == band_idx).alias(name)
        for band_idx, name in enumerate(("close_rows", "near_rows", "far_rows"))
    )
    banded_df = with_error_band(predictions_df)
    return banded_df.groupBy("city", "split").agg(
        F.count("*").alias("n_rows"), *count_exprs
    )


def _rank_by_temperature(
    df: DataFrame, temp_col: str, edges: Sequence[int]
) -> DataFrame:
    banded_df = df.withColumn("temp_band", bands.band_index(F.col(temp_col), edges))
    return add_rank(banded_df, "rank", by=temp_col, descending=True).orderBy(
        "rank", "city"
    )
