"""Schemas for the input tables and the warehouse layers."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


def _override_types(
    schema: StructType, overrides: dict[str, DataType]
) -> list[StructField]:
    return [
        StructField(field.name, overrides.get(field.name, field.dataType))
        for field in schema
    ]


STATION = StructType(
    _fields(StringType(), "city", "country")
    + _fields(DoubleType(), "lat", "lon")
    + _fields(StringType(), "timezone")
    + _fields(LongType(), "station_no")
)

WEATHER_CODE = StructType(
    _fields(LongType(), "code") + _fields(StringType(), "description", "live_label")
)

RESPONSE = StructType(
    _fields(StringType(), "city")
    + _fields(TimestampType(), "fetched_at")
    + _fields(IntegerType(), "status")
    + _fields(StringType(), "body")
)

LANDED_FILE = StructType(_fields(StringType(), "file_name", "content"))

# Flattened landing record: all numeric fields are doubles and the fetch time is an ISO 8601 string.
RECORD = StructType(
    _fields(StringType(), "city", "country")
    + _fields(DoubleType(), "latitude", "longitude")
    + _fields(StringType(), "timezone")
    + _fields(
        DoubleType(),
        "temperature_c",
        "feels_like_c",
        "humidity",
        "pressure_hpa",
        "precipitation_mm",
        "rain_mm",
        "cloud_cover_pct",
        "visibility_m",
        "wind_speed_kmh",
        "wind_direction_deg",
        "wind_gusts_kmh",
        "uv_index",
        "weather_code",
    )
    + _fields(StringType(), "weather_desc")
    + _fields(
        DoubleType(),
        "temp_max_c",
        "temp_min_c",
        "precip_sum_mm",
        "wind_max_kmh",
        "uv_index_max",
    )
    + _fields(StringType(), "sunrise", "sunset", "crawled_at")
)

RECORD_NUMERIC_COLUMNS = tuple(
    field.name for field in RECORD if field.dataType == DoubleType()
)

OBSERVATION = StructType(_override_types(RECORD, {"crawled_at": TimestampType()}))

BRONZE = StructType(
    RECORD.fields
    + _fields(TimestampType(), "ingested_at")
    + _fields(StringType(), "source_file")
    + _fields(LongType(), "source_seq")
)

# The stored bronze table adds each record's position in its file, a tiebreaker during cleaning.
STORED_BRONZE = StructType(BRONZE.fields + _fields(IntegerType(), "source_position"))

BATCH_NAME = StructType(_fields(StringType(), "file_name"))

INTEGER_MEASURES = (
    "humidity",
    "cloud_cover_pct",
    "visibility_m",
    "wind_direction_deg",
    "weather_code",
)

SILVER = StructType(
    _override_types(OBSERVATION, dict.fromkeys(INTEGER_MEASURES, IntegerType()))
    + _fields(TimestampType(), "ingested_at")
    + _fields(DateType(), "date")
    + _fields(IntegerType(), "hour")
)

DAILY = StructType(
    _fields(StringType(), "city", "country")
    + _fields(DateType(), "date")
    + _fields(
        DoubleType(),
        "avg_temp_c",
        "max_temp_c",
        "min_temp_c",
        "avg_feels_like_c",
        "avg_humidity",
        "avg_pressure_hpa",
        "avg_wind_speed_kmh",
        "max_wind_speed_kmh",
        "avg_cloud_pct",
        "avg_precipitation_mm",
        "avg_uv_index",
    )
    + _fields(LongType(), "sample_count")
)

# A daily row with a flag that distinguishes new versions from rows in the stored history.
DAILY_VERSION = StructType(DAILY.fields + _fields(BooleanType(), "is_fresh"))

LIVE_SNAPSHOT = StructType(
    _fields(StringType(), "city", "flag")
    + _fields(DoubleType(), "lat", "lon")
    + _fields(
        DoubleType(),
        "temp",
        "feels",
        "humidity",
        "precip",
        "wind",
        "cloud",
        "vis",
        "pressure",
    )
    + _fields(IntegerType(), "code")
    + _fields(StringType(), "live_label")
    + _fields(DoubleType(), "tmax", "tmin")
    + _fields(TimestampType(), "fetched_at")
)

READING_KEY = ("city", "crawled_at")
HOUR_KEY = ("city", "date", "hour")
DAY_KEY = ("city", "date")

TARGET = "target_next_temp"
