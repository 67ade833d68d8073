"""Tests for when a load is repartitioned by date before writing."""

import pytest

from skyledger.sources import tables
from tests.builders import daily, day, list_data_files
from tests.comparison import assert_same_rows


@pytest.mark.parametrize(
    "threshold, max_dates, files", [("-1", 2, 4), ("-1", 1, 2), ("10m", 2, 2)]
)
def test_append_repartitions_only_when_load_is_small_or_spans_many_dates(
    spark, warehouse, configure, monkeypatch, threshold, max_dates, files
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    monkeypatch.setattr(tables, "MAX_DATES_PER_TASK", max_dates)
    daily_rows = (
        day(day_number, city=city)
        for day_number in (1, 2)
        for city in ("Alder", "Birch")
    )
    df = daily(spark, *daily_rows).repartitionByRange(2, "city")
    assert warehouse.daily.append(df) == 4
    assert len(list_data_files(warehouse.daily)) == files
    assert_same_rows(warehouse.daily.read(), df)
