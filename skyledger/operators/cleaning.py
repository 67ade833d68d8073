"""Clean raw records: cast types, drop incomplete rows and deduplicate by city and hour."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.numbers import finite_or_null
from skyledger.functions.times import parse_iso_time, run_timestamp, utc_date, utc_hour
from skyledger.operators.merging import get_first_per_key, get_new_rows

# Physically plausible ranges (inclusive).
PLAUSIBLE_TEMPERATURE_C = (-60, 60)
PLAUSIBLE_HUMIDITY_PCT = (0, 100)

# Hourly deduplication keeps the earliest reading by fetch time, ingestion time, then landing order.
DEDUP_ORDER_COLUMNS = (
    "crawled_at",
    "ingested_at",
    "source_seq",
    "source_file",
    "source_position",
)


def cast_observations(raw_df: DataFrame) -> DataFrame:
    """Cast raw columns to their target types. Unparseable or overflowing values become null."""
    casts = {
        name: finite_or_null(F.col(name).try_cast("double"))
        for name in schemas.RECORD_NUMERIC_COLUMNS
    }
    for name in schemas.INTEGER_MEASURES:
        casts[name] = casts[name].try_cast("int")
    return raw_df.withColumns(
        {**casts, "crawled_at": parse_iso_time(F.col("crawled_at"))}
    )


def with_date_and_hour(df: DataFrame) -> DataFrame:
    """Add the UTC `date` and `hour` of the fetch time."""
    return df.withColumns(
        {"date": utc_date("crawled_at"), "hour": utc_hour("crawled_at")}
    )


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop typed readings with a null city, temperature or timestamp."""
    return df.filter(
        _missing_field_reason(F.col("temperature_c"), F.col("crawled_at")).isNull()
    )


def incomplete_reason() -> Column:
    """Return the reason `drop_incomplete` would reject a raw record, or null if it is complete."""
    return _missing_field_reason(
        finite_or_null(F.col("temperature_c")), parse_iso_time(F.col("crawled_at"))
    )


def incomplete_records(raw_df: DataFrame) -> DataFrame:
    """Return the raw records rejected as incomplete, with their original values and a `reason`."""
    return raw_df.withColumn("reason", incomplete_reason()).filter(
        F.col("reason").isNotNull()
    )


def prepare_readings(raw_df: DataFrame) -> DataFrame:
    """Cast raw records, drop incomplete ones and add date and hour, without deduplicating."""
    return with_date_and_hour(drop_incomplete(cast_observations(raw_df)))


def get_dedup_order_columns(df: DataFrame) -> list[str]:
    """Return the `DEDUP_ORDER_COLUMNS` present in the DataFrame."""
    return [name for name in DEDUP_ORDER_COLUMNS if name in df.columns]


def dedup_hourly(
    df: DataFrame, columns: Sequence[str] = tuple(schemas.SILVER.names)
) -> DataFrame:
    """Keep `columns` of the first reading per city and hour; no other column is shuffled."""
    return get_first_per_key(
        df, schemas.HOUR_KEY, *get_dedup_order_columns(df), columns=columns
    )


def clean_readings(
    raw_df: DataFrame, columns: Sequence[str] = tuple(schemas.SILVER.names)
) -> DataFrame:
    """Run the full cleaning step. The result is unaffected by duplicates or input order."""
    return dedup_hourly(prepare_readings(raw_df), columns)


def find_new_readings(
    existing_df: DataFrame, cleaned_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply `get_new_rows` to `clean_readings` output, preserving its city/hour partitioning."""
    if tuple(key) != tuple(schemas.READING_KEY):
        return get_new_rows(existing_df, cleaned_df, key)
    return get_new_rows(
        with_date_and_hour(existing_df),
        cleaned_df,
        schemas.HOUR_KEY,
        subkeys=["crawled_at"],
    )


def flag_valid(df: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Add `is_valid` and `processed_at`. Readings with null humidity are invalid."""
    temperature_in_range = F.col("temperature_c").between(*PLAUSIBLE_TEMPERATURE_C)
    humidity_in_range = F.col("humidity").between(*PLAUSIBLE_HUMIDITY_PCT)
    is_valid = F.coalesce(temperature_in_range & humidity_in_range, F.lit(False))
    return df.withColumns({"is_valid": is_valid, "processed_at": run_timestamp(now)})


def _missing_field_reason(temperature: Column, timestamp: Column) -> Column:
    return (
        F.when(F.col("city").isNull(), "no_city")
        .when(temperature.isNull(), "no_temperature")
        .when(timestamp.isNull(), "bad_time")
    )
