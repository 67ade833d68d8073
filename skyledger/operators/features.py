"""Feature engineering for each city and date.

Lags, rolling windows and the target use row offsets rather than calendar days, so they span date
gaps. They share one window spec and hence one shuffle and one sort. The history has one row per
city and date, so window partition size is bounded by the number of dates, not the polling rate.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions import indices
from skyledger.schemas import DAY_KEY, TARGET

LAGS = (1, 2, 3, 7)
ROLLING_WINDOW_SIZES = (3, 7)

# Maximum number of preceding rows that a row's features depend on.
LOOKBACK = max(*LAGS, *ROLLING_WINDOW_SIZES)


def calendar_features(daily_df: DataFrame) -> DataFrame:
    """Add calendar fields. Monday is day 0 and weeks follow ISO 8601."""
    return daily_df.withColumns(
        {
            "month": F.month("date"),
            "day_of_year": F.dayofyear("date"),
            "day_of_week": F.weekday("date"),
            "week_of_year": F.weekofyear("date"),
            "quarter": F.quarter("date"),
            "is_weekend": (F.weekday("date") >= 5).cast("int"),
        }
    )


def cyclical_features(daily_df: DataFrame) -> DataFrame:
    """Add sine/cosine encodings of month and day of year, so December is adjacent to January."""
    month_angle = F.month("date") * math.tau / 12
    day_angle = F.dayofyear("date") * math.tau / 365
    return daily_df.withColumns(
        {
            "month_sin": F.sin(month_angle),
            "month_cos": F.cos(month_angle),
            "doy_sin": F.sin(day_angle),
            "doy_cos": F.cos(day_angle),
        }
    )


def lag_features(daily_df: DataFrame, lags: Sequence[int] = LAGS) -> DataFrame:
    """Add lagged temperature and humidity columns; null where there is not enough history."""
    window = city_date_window()
    columns = {}
    for lag in lags:
        columns[f"temp_lag{lag}"] = F.lag("avg_temp_c", lag).over(window)
        columns[f"humidity_lag{lag}"] = F.lag("avg_humidity", lag).over(window)
    return daily_df.withColumns(columns)


def rolling_features(
    daily_df: DataFrame, sizes: Sequence[int] = ROLLING_WINDOW_SIZES
) -> DataFrame:
    """Add rolling temperature mean and stddev and precipitation sum, excluding the current row."""
    window = city_date_window()
    columns = {}
    for size in sizes:
        trailing_window = window.rowsBetween(-size, -1)
        stddev = F.stddev_samp("avg_temp_c").over(trailing_window)
        columns[f"temp_roll_mean_{size}d"] = F.avg("avg_temp_c").over(trailing_window)
        columns[f"temp_roll_std_{size}d"] = F.coalesce(stddev, F.lit(0.0))
        columns[f"precip_roll_sum_{size}d"] = F.sum("avg_precipitation_mm").over(
            trailing_window
        )
    return daily_df.withColumns(columns)


def weather_indices(daily_df: DataFrame) -> DataFrame:
    """Add temperature range, heat index, comfort score and severity."""
    temperature = F.col("avg_temp_c")
    humidity = F.col("avg_humidity")
    wind = F.col("avg_wind_speed_kmh")
    precipitation = F.col("avg_precipitation_mm")
    return daily_df.withColumns(
        {
            "temp_range": indices.temp_range(F.col("max_temp_c"), F.col("min_temp_c")),
            "heat_index": indices.heat_index(temperature, humidity),
            "comfort_score": indices.comfort_score(temperature, humidity, wind),
            "weather_severity": indices.weather_severity(precipitation, wind),
        }
    )


def next_day_target(daily_df: DataFrame) -> DataFrame:
    """Add the next row's mean temperature as the target; null on a city's last row."""
    return daily_df.withColumn(TARGET, F.lead("avg_temp_c").over(city_date_window()))


def build_features(daily_df: DataFrame) -> DataFrame:
    """Build the feature table: daily columns, then calendar, lag, rolling, index and target."""
    # Apply the window functions first so that only the daily columns are shuffled.
    labelled_df = next_day_target(daily_df)
    lagged_df = rolling_features(lag_features(labelled_df))
    calendar_df = cyclical_features(calendar_features(lagged_df))
    features_df = weather_indices(calendar_df)
    return features_df.select(
        *daily_df.columns,
        *get_added_columns(lagged_df, calendar_df),
        *get_added_columns(labelled_df, lagged_df),
        *get_added_columns(calendar_df, features_df),
        TARGET,
    )


def get_added_columns(before_df: DataFrame, after_df: DataFrame) -> list[str]:
    return [name for name in after_df.columns if name not in before_df.columns]


def recent_days(daily_df: DataFrame) -> DataFrame:
    """Return each city's latest row and the `LOOKBACK` rows preceding it.

    Spark applies this limit within each task before the shuffle, so older rows are not shuffled.
    """
    row_num = F.row_number().over(Window.partitionBy("city").orderBy(F.desc("date")))
    return (
        daily_df.withColumn("_age", row_num)
        .filter(F.col("_age") <= LOOKBACK + 1)
        .drop("_age")
    )


def get_unlabelled_rows(features_df: DataFrame) -> DataFrame:
    """Return rows with a null target: only each city's latest, as every day has a temperature."""
    return features_df.filter(F.col(TARGET).isNull())


def get_labelled_rows(features_df: DataFrame) -> DataFrame:
    """Return rows with a non-null target."""
    return features_df.filter(F.col(TARGET).isNotNull())


def build_latest_features(daily_df: DataFrame) -> DataFrame:
    """Build each city's latest feature row for forecasting, without building the full table."""
    return get_unlabelled_rows(build_features(recent_days(daily_df)))


def get_required_day_keys(history_df: DataFrame, revisions_df: DataFrame) -> DataFrame:
    """Return the keys needed by `build_affected_features`, reading and shuffling only key columns.

    They cover the rows a revised day can affect, plus the rows that their features depend on.
    """
    existing_keys_df = history_df.select(*DAY_KEY, F.lit(False).alias("is_revised"))
    keys_df = existing_keys_df.union(
        revisions_df.select(*DAY_KEY, F.lit(True))
    ).repartition("city")
    distinct_keys_df = keys_df.groupBy(*DAY_KEY).agg(
        F.max("is_revised").alias("is_revised")
    )
    window = city_date_window().rowsBetween(-LOOKBACK - 1, LOOKBACK + 1)
    flagged_df = distinct_keys_df.withColumn(
        "is_near", F.max("is_revised").over(window)
    )
    return flagged_df.filter("is_near").select(*DAY_KEY)


def build_affected_features(merged_df: DataFrame) -> DataFrame:
    """Rebuild the feature rows that may be affected by the `is_fresh` rows of a merged history.

    An upserted day affects its own row, the previous row's target and the lookback of later rows.
    """
    window = city_date_window().rowsBetween(-LOOKBACK, 1)
    flagged_df = merged_df.withColumn(
        "is_affected", F.max("is_fresh").over(window)
    ).drop("is_fresh")
    return build_features(flagged_df).filter("is_affected").drop("is_affected")


def city_date_window() -> WindowSpec:
    """Return a window partitioned by city and ordered by date."""
    return Window.partitionBy("city").orderBy("date")
