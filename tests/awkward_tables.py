"""Synthetic datasets covering edge cases: ties, rounding boundaries, nulls and unusual names.

Value ranges are deliberately small so that keys collide and means fall on rounding midpoints.
"""

import datetime as dt
import json
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger import schemas
from skyledger.queries.dashboard import HOME_CITY

CITIES = [
    HOME_CITY,
    "",
    " ",
    "a",
    "a ",
    "A",
    "Zệ",
    "ｶ",
    "𠮷",
    'q"u,o\\te',
    "two\nlines",
    "null",
]
COUNTRIES = [None, "", "XA", "XA", "XA", "xa", "XB"]
MEASURES = [
    None,
    -60.0,
    -0.01,
    0.0,
    0.05,
    0.1,
    5.0,
    10.15,
    15.0,
    22.0,
    38.0,
    50.0,
    60.0,
    60.01,
]
START = dt.datetime(2020, 12, 30, tzinfo=dt.UTC)


def write_learnable_history(folder: Path, seed: int) -> None:
    """Write a daily history with mean-reverting temperatures per city, so models have a signal.

    Includes date gaps, nulls, all-null measures and a city with only one day of data.
    """
    rng = random.Random(seed)
    rows = []
    for city_index, city in enumerate([*CITIES, "only once"]):
        mean_temperature = temperature = 4.0 * city_index - 10
        day_offsets = [0] if city == "only once" else sorted(rng.sample(range(90), 80))
        for offset in day_offsets:
            temperature = round(rng.gauss((mean_temperature + temperature) / 2, 2), 2)
            rows.append(
                {
                    "city": city,
                    "country": rng.choice(COUNTRIES),
                    "date": START.date() + dt.timedelta(days=offset),
                    **dict.fromkeys(
                        ("avg_temp_c", "max_temp_c", "min_temp_c"), temperature
                    ),
                    "avg_humidity": rng.choice(MEASURES),
                    "avg_wind_speed_kmh": rng.choice(MEASURES),
                    "sample_count": 1,
                }
            )
    table = pa.Table.from_pylist(rows, to_arrow_schema(schemas.DAILY))
    pq.write_table(table, folder / "daily_history.parquet")


def _deduplicate(key_columns: Sequence[str], rows: Iterable[dict]) -> list[dict]:
    return list(
        {tuple(row[name] for name in key_columns): row for row in rows}.values()
    )
