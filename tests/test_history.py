import pytest

from skyledger.errors import MissingInputError
from skyledger.operators.daily import accumulate_daily, city_stats, daily_summary
from skyledger.operators.features import build_features
from skyledger.operators.merging import get_latest_per_city
from skyledger.plans.aggregate import (
    refresh_city_stats,
    refresh_gold,
    update_affected_days,
)
from skyledger.sources.exports import read_csv_export
from tests.builders import (
    bronze,
    daily,
    date,
    day,
    make_reading,
    record,
    silver,
    list_data_files,
    values,
)
from tests.comparison import assert_same_rows


def test_daily_means_are_exact_and_skip_nulls(spark):
    rain_readings = (
        make_reading(precipitation_mm=mm, temperature_c=-mm)
        for mm in (0.1, 0.2, 0.2, 0.2)
    )
    summary_df = daily_summary(
        silver(spark, *rain_readings, make_reading(country=None, humidity=7))
    )
    columns = (
        "country",
        "avg_precipitation_mm",
        "avg_temp_c",
        "avg_humidity",
        "sample_count",
    )
    assert values(summary_df, *columns) == [
        (None, None, 20.0, 7.0, 1),
        ("XA", 0.18, -0.18, None, 4),
    ]


def test_daily_merge_prefers_most_samples_then_incoming_row_then_lowest_country_code(
    spark,
):
    history_df = daily(spark, day(1, 1.0), day(2, 1.0), day(3, 1.0), day(4, 1.0))
    incoming_df = daily(
        spark,
        day(1, 2.0, sample_count=3),
        day(2, 2.0, country="XZ"),
        day(3, 2.0, sample_count=5, country=None),
        day(3, 3.0, sample_count=5, country="xa"),
        day(3, 4.0, sample_count=5, country="XB"),
        day(5, 2.0, sample_count=1),
    )
    merged_df = accumulate_daily(history_df, incoming_df).drop("is_fresh")
    assert [temp for _, temp in values(merged_df, "date", "avg_temp_c")] == [
        1.0,
        2.0,
        4.0,
        1.0,
        2.0,
    ]
    assert_same_rows(
        accumulate_daily(merged_df, incoming_df).drop("is_fresh"), merged_df
    )


def test_latest_reading_does_not_fill_nulls_from_older_rows(spark):
    readings_df = silver(
        spark, make_reading(humidity=50), make_reading("2024-01-01T07:05:00.000001")
    )
    assert values(get_latest_per_city(readings_df), "humidity") == [None]


def test_city_stats_handle_short_and_sparse_histories(spark):
    history_df = daily(
        spark,
        day(1, city="Birch"),
        day(2, city="Birch", country=None),
        *(
            day(n, temp, avg_precipitation_mm=0.1)
            for n, temp in enumerate((8.3, 8.3, 8.3, 8.35))
        ),
    )
    columns = (
        "city",
        "days_tracked",
        "temp_std",
        "total_precipitation",
        "avg_precipitation",
    )
    assert values(city_stats(history_df), *columns) == [
        ("Alder", 4, 0.02, 0.4, 0.1),
        ("Birch", 1, None, 0.0, None),
    ]


def test_city_stats_are_not_written_for_empty_history(spark, warehouse):
    assert refresh_city_stats(daily(spark), warehouse).count() == 0
    assert not warehouse.city_stats.exists()


def test_gold_refresh_writes_and_exports_all_tables_idempotently(spark, warehouse):
    warehouse.daily.append(daily(spark, day(1, 5.0), day(2, 6.0, sample_count=1)))
    unaffected_files = list_data_files(warehouse.daily, date(1))
    readings_df = silver(
        spark,
        make_reading("2024-01-02T07:00:00.123456"),
        make_reading("2024-01-03T07:00"),
    )

    for _ in range(2):
        history_df = refresh_gold(readings_df, warehouse)
        assert values(history_df, "avg_temp_c", "sample_count") == [
            (5.0, 4),
            (20.0, 1),
            (20.0, 1),
        ]
    assert unaffected_files < list_data_files(warehouse.daily)
    assert values(warehouse.coverage.read(), "n_days") == [3]
    expected_by_table = {
        warehouse.daily: history_df,
        warehouse.latest: get_latest_per_city(readings_df),
        warehouse.features: build_features(history_df),
        warehouse.city_stats: city_stats(history_df),
    }
    for table, df in expected_by_table.items():
        assert_same_rows(table.read(), df)
        assert_same_rows(read_csv_export(warehouse.exports / table.name, df.schema), df)


def test_gold_refresh_skips_features_for_single_day_history(spark, warehouse):
    refresh_gold(silver(spark, make_reading()), warehouse)
    assert not warehouse.features.exists()
    exported_tables = warehouse.exports.child_names()
    assert exported_tables == [
        "gold_city_stats",
        "gold_weather_daily",
        "gold_weather_latest",
    ]


def test_gold_refresh_raises_without_readings(spark, warehouse):
    with pytest.raises(MissingInputError):
        refresh_gold(warehouse.silver.read(), warehouse)


@pytest.fixture
def late_records(spark, warehouse):
    readings = [make_reading(), make_reading("2024-01-02T07:05", temperature_c=10.0)]
    daily_rows = [day(1, 0.0, sample_count=1), day(2, sample_count=2), day(3)]
    warehouse.silver.append(silver(spark, *readings))
    warehouse.daily.append(daily(spark, *daily_rows))
    day_times = ("01T07:05", "02T09:00", "03T09:00", "04T09:00")
    return bronze(
        spark,
        *(
            record(f"2024-01-{day_time}:00", temperature_c=30.0)
            for day_time in day_times
        ),
    )


def test_updates_only_days_with_new_readings(warehouse, late_records):
    unaffected_files = list_data_files(warehouse.daily, date(1))
    updated_df = update_affected_days(late_records, warehouse)
    assert values(updated_df, "date", "outcome", "sample_count") == [
        (date(2), "replaced", 2),
        (date(3), "kept", 4),
        (date(4), "inserted", 1),
    ]
    assert update_affected_days(late_records, warehouse).count() == 0
    assert values(warehouse.daily.read(), "max_temp_c") == [2.0, 22.0, 30.0, 30.0]
    assert unaffected_files < list_data_files(warehouse.daily)


def test_retry_completes_update_after_failure_between_writes(
    warehouse, late_records, monkeypatch
):
    def failing_append(_df):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(warehouse.silver, "append", failing_append)
        update_affected_days(late_records, warehouse)
    update_affected_days(late_records, warehouse)
    assert values(warehouse.daily.read(), "sample_count") == [1, 1, 2, 4]
    assert warehouse.silver.read().count() == 5
