"""Builders for small test DataFrames. All locations and readings in the tests are synthetic."""

import datetime as dt
import json
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.sources.tables import DatedTable

FIRST_DAY = dt.date(2024, 1, 1)


def date(day_number: int) -> dt.date:
    """Return the date for `day_number`, where day 1 is `FIRST_DAY`."""
    return FIRST_DAY + dt.timedelta(days=day_number - 1)


def epoch_day(day_number: int) -> int:
    """Return the date for `day_number` as days since the Unix epoch."""
    return (date(day_number) - dt.date(1970, 1, 1)).days


def utc(timestamp: str) -> dt.datetime:
    return dt.datetime.fromisoformat(timestamp).replace(tzinfo=dt.UTC)


def table(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for a single column, or sorted tuples for multiple columns."""
    sorted_table = df.select(*columns).sort(*columns).toArrow()
    rows = [tuple(row.values()) for row in sorted_table.to_pylist()]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def list_data_files(
    dated_table: DatedTable, partition_date: dt.date | str = "*"
) -> set[Path]:
    """Return the Parquet files of a table or date partition, asserting at least one exists."""
    paths = set(
        Path(dated_table.location.path).glob(f"date={partition_date}/*.parquet")
    )
    assert paths
    return paths


def record(time: str | None = "2024-01-01T07:05:00", **fields) -> dict:
    """Build a raw landing-zone record."""
    return {
        "city": "Alder",
        "country": "XA",
        "temperature_c": 20.0,
        "crawled_at": time,
        **fields,
    }


def bronze(spark: SparkSession, *records: Mapping) -> DataFrame:
    source_metadata = {"source_file": "weather_latest1.json", "source_seq": 1}
    lineage = {"ingested_at": utc("2024-02-01"), **source_metadata}
    return table(spark, schemas.BRONZE, ({**lineage, **fields} for fields in records))


def make_reading(time: str = "2024-01-01T07:05:00", **fields) -> dict:
    """Build a cleaned reading for the silver table."""
    timestamp = utc(time)
    time_fields = {
        "crawled_at": timestamp,
        "ingested_at": timestamp,
        "date": timestamp.date(),
    }
    return record(**time_fields, hour=timestamp.hour) | fields


def silver(spark: SparkSession, *readings: Mapping) -> DataFrame:
    return table(spark, schemas.SILVER, readings)


def day(day_number: int, temp: float = 20.0, **fields) -> dict:
    """Build a daily aggregate row."""
    temperatures = {"avg_temp_c": temp, "max_temp_c": temp + 2, "min_temp_c": temp - 2}
    key_fields = {"city": "Alder", "country": "XA", "date": date(day_number)}
    return {**key_fields, **temperatures, "sample_count": 4, **fields}


def daily(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return table(spark, schemas.DAILY, rows)


def files(spark: SparkSession, contents: Mapping[int | str, list | str]) -> DataFrame:
    """Build a DataFrame of landed files. Integer keys become batch file names; lists become JSON."""
    rows = (
        {
            "file_name": (
                f"weather_latest{name}.json" if isinstance(name, int) else name
            ),
            "content": (
                content if isinstance(content, str) else json.dumps(content, indent=1)
            ),
        }
        for name, content in contents.items()
    )
    return table(spark, schemas.LANDED_FILE, rows)


def stations(spark: SparkSession, *cities: str) -> DataFrame:
    location = {"country": "XA", "lat": 12.5, "lon": -45.25, "timezone": "Etc/UTC"}
    rows = (
        {"city": city, "station_no": n, **location}
        for n, city in enumerate(cities or ["Alder"])
    )
    return table(spark, schemas.STATION, rows)


def make_weather_codes(spark: SparkSession) -> DataFrame:
    rows = [
        {"code": 0, "description": "Clear", "live_label": "clear"},
        {"code": 61, "description": "Rain", "live_label": "rain"},
    ]
    return table(spark, schemas.WEATHER_CODE, rows)


def make_response_body(daily_fields: Mapping | None = None, **current) -> str:
    """Build the JSON body of a weather API response."""
    return json.dumps(
        {"current": {"temperature_2m": 20.5, **current}, "daily": daily_fields or {}}
    )


def make_responses(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    """Build stored API responses, defaulting to HTTP 200 for one city at one-minute intervals."""
    rows = (
        {
            "city": "Alder",
            "fetched_at": utc("2024-01-01T05:00") + dt.timedelta(minutes=n),
            "status": 200,
            "body": make_response_body(),
            **fields,
        }
        for n, fields in enumerate(overrides)
    )
    return table(spark, schemas.RESPONSE, rows)
