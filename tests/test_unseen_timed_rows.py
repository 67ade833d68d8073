"""Tests for new-row detection that skips the join for readings outside the stored time range."""

import pytest

from skyledger.operators.merging import get_new_rows, get_new_rows_by_time
from skyledger.schemas import READING_KEY
from tests.builders import make_reading, silver
from tests.comparison import assert_same_rows


@pytest.mark.parametrize("stored_days", [(), (2, 4)])
def test_get_new_rows_by_time_matches_get_new_rows(spark, stored_days):
    stored_df = silver(
        spark, *(make_reading(f"2024-01-0{day}T07:00") for day in stored_days)
    )
    base_rows = [make_reading(f"2024-01-0{day}T07:00") for day in (1, 2, 3, 4, 5, 5)]
    incoming_df = silver(
        spark, *base_rows, make_reading(crawled_at=None), base_rows[1] | {"city": None}
    )
    expected_df = get_new_rows(stored_df, incoming_df, READING_KEY)
    assert expected_df.count() == 8 - len(stored_days)
    assert_same_rows(
        get_new_rows_by_time(stored_df, incoming_df, READING_KEY), expected_df
    )
