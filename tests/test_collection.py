import json

from skyledger.operators.dashboard import live_selected_cities
from skyledger.operators.monitoring import build_fetch_round_report
from tests.builders import (
    make_response_body,
    make_weather_codes,
    make_responses,
    stations,
    utc,
    values,
)


def test_selected_cities_show_latest_usable_response(spark):
    other_responses = ({"city": "Birch"}, {"city": "Cedar"})
    responses_df = make_responses(
        spark, {}, {"body": "{}"}, {"status": 500}, *other_responses
    )
    stations_df = stations(spark, "Alder", "Birch", "Cedar", "Dogwood")
    result_df = live_selected_cities(
        responses_df,
        stations_df,
        make_weather_codes(spark),
        ["Alder", "Birch", "Dogwood"],
    )
    assert values(result_df, "city", "temp", "temp_band") == [
        ("Alder", None, None),
        ("Birch", 20.5, 2),
    ]


def test_fetch_report_counts_duplicate_responses_once(spark):
    duplicate = {"fetched_at": utc("2024-01-01T04:59")}
    responses_df = make_responses(
        spark, duplicate, duplicate, {}, {}, {"city": "Birch", "status": 500}
    )
    report_df = build_fetch_round_report(
        responses_df, stations(spark, "Alder", "Birch", "Cedar")
    )
    assert values(report_df, *report_df.columns) == [
        (utc("2023-12-31T23:00"), 1, 1, 1, 2),
        (utc("2024-01-01T05:00"), 3, 2, 1, 2),
    ]
