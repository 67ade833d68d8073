"""Tests that a refresh avoids redundant full passes over bronze and silver data."""

import pytest

from skyledger.operators.merging import filter_latest_candidates, get_latest_per_city
from skyledger.plans.aggregate import refresh_latest
from tests.builders import bronze, make_reading, silver
from tests.comparison import assert_same_rows


@pytest.mark.parametrize("threshold, candidates", [("10MB", 5), ("-1", 7)])
def test_older_readings_are_filtered_before_sort(
    spark, warehouse, configure, threshold, candidates
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    base_rows = [make_reading(f"2024-01-0{day}T07:00") for day in (1, 3, 2)]
    null_city_rows = [row | {"city": None} for row in base_rows[:2]]
    mixed_timestamp_rows = [
        row | {"city": ""} for row in (base_rows[0], make_reading(crawled_at=None))
    ]
    readings_df = silver(spark, *base_rows, *null_city_rows, *mixed_timestamp_rows)

    assert filter_latest_candidates(readings_df).count() == candidates
    refresh_latest(readings_df, warehouse)
    assert_same_rows(warehouse.latest.read(), get_latest_per_city(readings_df))
