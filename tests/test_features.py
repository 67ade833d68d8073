import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from skyledger.operators.daily import accumulate_daily
from skyledger.operators.features import (
    build_features,
    build_latest_features,
    get_unlabelled_rows,
)
from skyledger.plans.aggregate import update_affected_features
from skyledger.schemas import TARGET
from tests.builders import daily, date, day, list_data_files, values
from tests.comparison import assert_same_rows


def test_lags_rolling_windows_and_target_use_row_offsets_across_date_gaps(spark):
    series = [(1, 10.0, 1.0), (2, 12.0, None), (4, 14.0, 3.0), (5, 20.0, 4.0)]
    history_df = daily(
        spark,
        *(
            day(n, temp, avg_precipitation_mm=rain, avg_humidity=rain)
            for n, temp, rain in series
        ),
        day(3, 99.0, city="alder"),
    )
    features = (
        build_features(history_df)
        .filter("city = 'Alder'")
        .orderBy("date")
        .toArrow()
        .to_pydict()
    )
    assert features["temp_lag1"] == [None, 10, 12, 14]
    assert features["humidity_lag1"] == [None, 1, None, 3]
    assert features["temp_lag7"] == [None] * 4
    assert features["temp_roll_mean_3d"] == [None, 10, 11, 12]
    assert features["temp_roll_std_3d"] == pytest.approx([0, 0, math.sqrt(2), 2])
    assert features["precip_roll_sum_3d"] == [None, 1, 1, 4]
    assert features[TARGET] == [12, 14, 20, None]


def test_calendar_features_at_year_boundaries(spark):
    dates = (dt.date(2021, 1, 3), dt.date(2024, 1, 1), dt.date(2024, 12, 31))
    features_df = build_features(daily(spark, *(day(1, date=d) for d in dates)))
    columns = (
        "date",
        "day_of_week",
        "is_weekend",
        "week_of_year",
        "day_of_year",
        "quarter",
    )
    assert [row[1:] for row in values(features_df, *columns)] == [
        (6, 1, 53, 3, 1),
        (0, 0, 1, 1, 1),
        (1, 0, 1, 366, 4),
    ]


def test_features_do_not_leak_future_data(spark):
    past_rows = [day(n, float(n * n)) for n in range(1, 10)]
    with_future_df = build_features(daily(spark, *past_rows, day(10, -50.0)))
    assert_same_rows(
        with_future_df.filter(with_future_df.date < date(10)).drop(TARGET),
        build_features(daily(spark, *past_rows)).drop(TARGET),
    )


def test_latest_features_match_features_built_from_full_history(spark):
    history_df = daily(
        spark, *(day(3 * n, float(n * n)) for n in range(12)), day(1, city="Birch")
    )
    assert_same_rows(
        build_latest_features(history_df),
        get_unlabelled_rows(build_features(history_df)),
    )


def test_incremental_update_matches_full_rebuild(spark, warehouse):
    rows_with_gap = (day(n, float(n)) for n in range(1, 21) if n != 5)
    history_df = daily(spark, *rows_with_gap, day(5, city="Birch"))
    updates_df = daily(
        spark, day(5, -9.0), day(18, sample_count=1), day(5, city="Cedar")
    )
    warehouse.features.overwrite(build_features(history_df))
    unaffected_files = list_data_files(warehouse.features, date(13))
    rebuilt_df = build_features(
        accumulate_daily(history_df, updates_df).drop("is_fresh")
    )

    for _ in range(2):
        affected_df = update_affected_features(history_df, updates_df, warehouse)
        assert values(affected_df.filter("city = 'Alder'"), "date") == [
            date(n) for n in range(4, 13)
        ]
        assert_same_rows(
            warehouse.features.read().select(*rebuilt_df.columns), rebuilt_df
        )
    assert unaffected_files < list_data_files(warehouse.features)


def test_incremental_update_reads_full_rows_only_within_required_window(
    spark, warehouse
):
    history_df = daily(spark, *(day(5 * n, float(n)) for n in range(1, 40)))
    warehouse.features.overwrite(build_features(history_df))
    warehouse.daily.append(history_df)
    in_window = F.col("date").between(date(5 * 12), date(5 * 28))
    guarded_temp = F.when(in_window, F.col("avg_temp_c")).otherwise(
        F.raise_error(F.col("city"))
    )
    stored_df = warehouse.daily.read().withColumn("avg_temp_c", guarded_temp)
    updates_df = daily(spark, day(5 * 20, -9.0))
    affected_df = update_affected_features(stored_df, updates_df, warehouse)
    rebuilt_df = build_features(
        accumulate_daily(history_df, updates_df).drop("is_fresh")
    )
    assert_same_rows(
        affected_df,
        rebuilt_df.filter(F.col("date").between(date(5 * 19), date(5 * 27))),
    )
