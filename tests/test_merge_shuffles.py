"""Tests that full rows are shuffled only once when loading the silver table."""

from skyledger import schemas
from skyledger.operators.cleaning import clean_readings, find_new_readings
from tests.builders import bronze, make_reading, record, silver, values


def test_find_new_readings_does_not_reshuffle_cleaned_readings(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    stored_df = silver(
        spark,
        make_reading("2024-01-01T07:05:00", hour=3),
        make_reading("2024-01-01T08:30:00"),
    )
    bronze_df = bronze(
        spark, *(record(f"2024-01-01T0{hour}:05:00") for hour in (7, 8, 9))
    )
    new_df = find_new_readings(
        stored_df, clean_readings(bronze_df), schemas.READING_KEY
    )
    plan = new_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[plan.index("SortMergeJoin") : plan.index("min_by")]
    assert values(new_df, "hour") == [8, 9]
