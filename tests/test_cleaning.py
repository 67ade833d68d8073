import pytest
from skyledger.operators.cleaning import clean_readings, flag_valid, incomplete_records
from skyledger.operators.monitoring import compute_cleaning_losses
from tests.builders import bronze, date, make_reading, record, silver, utc, values

NAN, INFINITY = float("nan"), float("inf")


def test_numeric_casts_truncate_fractions_and_null_invalid_values(spark):
    edge_case_record = record(
        humidity=46.9,
        wind_direction_deg=-0.9,
        visibility_m=2.0**31,
        cloud_cover_pct=2.0**31 - 0.5,
        weather_code=NAN,
        uv_index=-INFINITY,
    )
    row = clean_readings(bronze(spark, edge_case_record)).first()
    assert (row.humidity, row.wind_direction_deg, row.cloud_cover_pct) == (
        46,
        0,
        2**31 - 1,
    )
    assert {row.visibility_m, row.weather_code, row.uv_index} == {None}


def test_deduplication_keeps_earliest_complete_reading_per_utc_hour(spark):
    bronze_df = bronze(
        spark,
        record("2024-01-01T07:00:00", temperature_c=NAN),
        record("2024-01-01T07:59:00", temperature_c=1.0),
        record(
            "2024-01-01T14:05:00+07:00",
            temperature_c=2.0,
            ingested_at=utc("2024-01-02"),
        ),
        record(
            "2024-01-01T07:05:00",
            temperature_c=3.0,
            ingested_at=utc("2024-01-03"),
            humidity=9,
        ),
        record("2024-01-01T08:00:00", temperature_c=4.0),
        record("2024-01-01T08:30:00", temperature_c=5.0, city="Alder "),
    )
    expected = [(2.0, 7, None), (4.0, 8, None), (5.0, 8, None)]
    for input_df in (bronze_df, bronze_df.union(bronze_df).repartition(5)):
        assert (
            values(clean_readings(input_df), "temperature_c", "hour", "humidity")
            == expected
        )


def test_rejection_reasons_and_loss_counts_cover_all_records(spark):
    bronze_df = bronze(
        spark,
        record("n/a", city=None, temperature_c=None),
        record("n/a", temperature_c=INFINITY),
        record(None),
        record(),
        record(),
        record("2024-01-01T23:00:00"),
        record("2024-01-02T07:05:00"),
        record(city=""),
    )
    reasons = values(incomplete_records(bronze_df), "reason")
    assert reasons == ["bad_time", "no_city", "no_temperature"]
    losses_df = compute_cleaning_losses(bronze_df)
    assert values(losses_df, *losses_df.columns) == [
        (None, 1, 1, 0, 0, 0),
        ("", 1, 0, 0, 1, 1),
        ("Alder", 6, 2, 1, 3, 2),
    ]


def test_validity_bounds_are_inclusive_and_missing_humidity_is_invalid(spark):
    cases = [
        (-60.0, 0, True),
        (20.0, None, False),
        (20.0, 101, False),
        (60.0, 100, True),
    ]
    cases.append((60.1, 50, False))
    readings_df = silver(
        spark, *(make_reading(temperature_c=t, humidity=h) for t, h, _ in cases)
    )
    assert (
        values(flag_valid(readings_df), "temperature_c", "humidity", "is_valid")
        == cases
    )
