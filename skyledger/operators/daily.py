"""Daily aggregates per city, upserts into the daily history, and statistics over that history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.numbers import (
    exact_sum,
    mean_half_even,
    mean_half_up,
    round_half_even,
    round_half_up,
)
from skyledger.operators.merging import get_first_per_key
from skyledger.runtime import is_broadcastable

# Columns of the cleaned readings required by `daily_summary`.
SUMMARY_INPUTS = (
    "city",
    "country",
    "date",
    "temperature_c",
    "feels_like_c",
    "humidity",
    "pressure_hpa",
    "wind_speed_kmh",
    "cloud_cover_pct",
    "precipitation_mm",
    "uv_index",
)


def daily_summary(readings_df: DataFrame) -> DataFrame:
    """Aggregate readings into means, minimums and maximums per city, country and UTC date."""
    return readings_df.groupBy("city", "country", "date").agg(*daily_aggregates())


def daily_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll up cleaned readings into a daily row."""
    return [
        mean_half_up("temperature_c", 2).alias("avg_temp_c"),
        round_half_up(F.max("temperature_c"), 2).alias("max_temp_c"),
        round_half_up(F.min("temperature_c"), 2).alias("min_temp_c"),
        mean_half_up("feels_like_c", 2).alias("avg_feels_like_c"),
        mean_half_up("humidity", 1).alias("avg_humidity"),
        mean_half_up("pressure_hpa", 1).alias("avg_pressure_hpa"),
        mean_half_up("wind_speed_kmh", 2).alias("avg_wind_speed_kmh"),
        round_half_up(F.max("wind_speed_kmh"), 2).alias("max_wind_speed_kmh"),
        mean_half_up("cloud_cover_pct", 1).alias("avg_cloud_pct"),
        mean_half_up("precipitation_mm", 2).alias("avg_precipitation_mm"),
        mean_half_up("uv_index", 1).alias("avg_uv_index"),
        F.count("*").alias("sample_count"),
    ]


def summarise_affected_days(readings_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Compute `daily_summary` for only the (city, date) keys in `changes_df`.

    A small key set is broadcast to filter the readings before aggregation. Otherwise both sides
    are aggregated before the join to avoid skew from heavily polled cities.
    """
    keys_df = changes_df.select(*schemas.DAY_KEY).distinct()
    if is_broadcastable(keys_df):
        return daily_summary(
            readings_df.join(F.broadcast(keys_df), keys_df.columns, "left_semi")
        )
    summary_df = daily_summary(readings_df).join(keys_df, keys_df.columns, "left_semi")
    return summary_df.select(*schemas.DAILY.names)


def with_freshness_flag(df: DataFrame, is_fresh: bool) -> DataFrame:
    """Add the `is_fresh` flag that `dedup_daily` uses to tell incoming rows from existing ones."""
    return df.withColumn("is_fresh", F.lit(is_fresh))


def dedup_daily(df: DataFrame) -> DataFrame:
    """Deduplicate by city and date, keeping the row with the highest `sample_count`.

    Ties are broken by preferring incoming rows, then by country ascending with nulls last.
    """
    order_by = (
        -F.col("sample_count"),
        ~F.col("is_fresh"),
        F.col("country").isNull(),
        "country",
    )
    return get_first_per_key(df, schemas.DAY_KEY, *order_by)


def accumulate_daily(history: DataFrame, fresh: DataFrame) -> DataFrame:
    """Merge incoming daily rows into the history, keeping each day's row with the most samples.

    `is_fresh` marks the incoming rows. Counts are never summed, so the merge is idempotent.
    """
    combined_df = with_freshness_flag(history, False).unionByName(
        with_freshness_flag(fresh, True)
    )
    return dedup_daily(combined_df)


def resolve_daily_upserts(history: DataFrame, fresh: DataFrame) -> DataFrame:
    """Return the merged row per key in `fresh`, with an `outcome` of inserted, replaced or kept."""
    join_keys = list(schemas.DAY_KEY)
    existing_df = history.join(fresh.select(*join_keys), join_keys, "left_semi")
    existing_keys_df = existing_df.select(*join_keys, F.lit(True).alias("was_stored"))
    outcome = (
        F.when(~F.col("is_fresh"), "kept")
        .when(F.col("was_stored"), "replaced")
        .otherwise("inserted")
    )
    merged_df = accumulate_daily(existing_df, fresh).join(
        existing_keys_df, join_keys, "left"
    )
    return merged_df.select(*schemas.DAILY.names, outcome.alias("outcome"))


def city_stats(daily: DataFrame) -> DataFrame:
    """Compute climate statistics per city and non-null country, weighting all days equally."""
    total_precipitation = F.coalesce(exact_sum("avg_precipitation_mm"), F.lit(0.0))
    return (
        daily.filter(F.col("country").isNotNull())
        .groupBy("city", "country")
        .agg(
            F.count("*").alias("days_tracked"),
            mean_half_even("avg_temp_c", 2).alias("overall_avg_temp"),
            round_half_even(F.max("max_temp_c"), 2).alias("overall_max_temp"),
            round_half_even(F.min("min_temp_c"), 2).alias("overall_min_temp"),
            round_half_even(F.stddev_samp("avg_temp_c"), 2).alias("temp_std"),
            mean_half_even("avg_humidity", 2).alias("avg_humidity"),
            mean_half_even("avg_wind_speed_kmh", 2).alias("avg_wind_speed"),
            mean_half_even("avg_precipitation_mm", 2).alias("avg_precipitation"),
            mean_half_even("avg_uv_index", 2).alias("avg_uv_index"),
            mean_half_even("avg_cloud_pct", 2).alias("avg_cloud_pct"),
            round_half_even(total_precipitation, 2).alias("total_precipitation"),
            F.min("date").alias("first_recorded"),
            F.max("date").alias("last_recorded"),
        )
    )
