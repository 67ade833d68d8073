"""Tests that jobs handle parseable timestamps with UTC dates outside the years 1 to 9999."""

from pathlib import Path

import pytest

from skyledger.operators.cleaning import clean_readings
from skyledger.operators.daily import daily_summary
from skyledger.queries import cleaning, history, model_inputs, streams
from tests.builders import bronze, record

TIMES = (
    "0001-01-01T00:00:00+07:00",
    "2024-01-01T07:05:00",
    "9999-12-31T23:59:59-03:00",
)
DATES = ["0000-12-31", "2024-01-01", "+10000-01-01"]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("extreme")
    silver_df = clean_readings(bronze(spark, *map(record, TIMES)))
    tables = {
        "bronze_readings": bronze(spark, *map(record, TIMES * 3)),
        "silver_readings": silver_df,
        "daily_history": daily_summary(silver_df),
    }
    for name, df in tables.items():
        df.write.parquet(str(Path(folder, f"{name}.parquet")))
    return str(folder)


def collect_dates(df) -> list[str]:
    return [
        date_str
        for (date_str,) in df.orderBy("date").selectExpr("string(date)").collect()
    ]


@pytest.mark.parametrize(
    "query",
    [
        cleaning.silver_first_load,
        cleaning.silver_merge,
        cleaning.silver_upsert,
        streams.stream_clean,
        history.gold_refresh,
    ],
)
def test_deduplicates_readings_with_extreme_dates(spark, data_dir, query):
    assert collect_dates(query(spark, data_dir)) == DATES


def test_quantile_split_handles_extreme_dates(spark, data_dir):
    assert (
        collect_dates(model_inputs.split_by_row_quantile(spark, data_dir)) == DATES[:2]
    )
