import math
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.functions import bands, indices, json_values, numbers, times
from skyledger.functions.batch_names import batch_number
from skyledger.runtime import create_small_dataframe
from tests.builders import utc, values


def evaluate(spark, column_fn, schema, inputs):
    """Apply `column_fn` to the columns in `schema`; return one result per input tuple or scalar."""
    df = create_small_dataframe(
        spark, [i if isinstance(i, tuple) else (i,) for i in inputs], schema
    )
    return df.select(column_fn(*map(F.col, df.columns))).toArrow().column(0).to_pylist()


def assert_maps(spark, column_fn, schema, expected):
    assert (
        dict(zip(expected, evaluate(spark, column_fn, schema, expected), strict=True))
        == expected
    )


def test_parses_only_valid_iso_timestamps(spark):
    valid = {
        "2021-01-19T05:00:07.123400": utc("2021-01-19T05:00:07.123400"),
        "2021-01-19 05:00:07": utc("2021-01-19T05:00:07"),
        "2021-01-19T05:00:07.5Z": utc("2021-01-19T05:00:07.500"),
        "2021-01-19T05:00:07+07:00": utc("2021-01-18T22:00:07"),
        "2021-01-19T23:00:07.25-03:30": utc("2021-01-20T02:30:07.250"),
    }
    invalid = [None, "", "n/a", "2021", "2021-01-19", "05:00:07", "2021-02-30T05:10:00"]
    invalid += [
        "27/01/2021 11:05",
        "2021-01-19T25:00:00",
        "2021-01-19T05:00:07\n",
        "now",
    ]
    assert_maps(
        spark, times.parse_iso_time, "text string", valid | dict.fromkeys(invalid)
    )


def test_dates_hours_and_periods_are_in_utc(spark):
    timestamp = utc("2021-01-19T23:30:00.000001")
    assert_maps(spark, times.utc_date, "t timestamp", {timestamp: timestamp.date()})
    assert_maps(
        spark,
        times.utc_hour,
        "t timestamp",
        {timestamp: 23, utc("1969-12-31T22:59"): 22},
    )
    assert_maps(
        spark, times.iso_text, "t timestamp", {timestamp: "2021-01-19T23:30:00.000001"}
    )
    period_starts = {
        utc("2021-01-20T04:59:59.999999"): utc("2021-01-19T23:00"),
        utc("2021-01-20T05:00"): utc("2021-01-20T05:00"),
    }
    assert_maps(
        spark, lambda t: times.period_start(t, 6, 5), "t timestamp", period_starts
    )


def test_batch_number_requires_exact_filename_pattern(spark):
    valid = {"weather_latest007.json": 7, f"weather_latest{'9' * 18}.json": 10**18 - 1}
    invalid = [f"weather_latest{n}.json" for n in ("", "x", "-1", "٣", "9" * 19)]
    invalid += [
        "Weather_Latest1.json",
        "old_weather_latest1.json",
        "weather_latest1.json\n",
    ]
    invalid += ["weather_latest1xjson", "weather_latest1.json.tmp"]
    assert_maps(spark, batch_number, "name string", valid | dict.fromkeys(invalid))


def test_rounding_doubles_uses_decimal_semantics(spark):
    half_even = {
        1.015: 1.02,
        8.345: 8.34,
        -2.675: -2.68,
        0.125: 0.12,
        1.0051: 1.01,
        None: None,
    }
    assert_maps(spark, lambda x: numbers.round_half_even(x, 2), "x double", half_even)
    half_up = {1.005: 1.01, -8.345: -8.35, 0.124: 0.12}
    assert_maps(spark, lambda x: numbers.round_half_up(x, 2), "x double", half_up)
    (zero,) = evaluate(
        spark, lambda x: numbers.round_half_even(x, 2), "x double", [-0.001]
    )
    assert math.copysign(1, zero) == 1


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(-110_000, 110_000), min_size=1, max_size=8), min_size=20
    )
)
def test_means_match_decimal_arithmetic(spark, groups):
    rows = [(key, value / 100) for key, group in enumerate(groups) for value in group]
    means_df = (
        create_small_dataframe(spark, rows, "key int, x double")
        .groupBy("key")
        .agg(
            numbers.mean_half_up("x", 2).alias("up"),
            numbers.mean_half_even("x", 2).alias("even"),
        )
    )
    exact_means = [Decimal(sum(group)) / len(group) for group in groups]
    assert values(means_df, "key", "up", "even") == [
        (
            key,
            *(
                int(mean.quantize(1, mode)) / 100
                for mode in (ROUND_HALF_UP, ROUND_HALF_EVEN)
            ),
        )
        for key, mean in enumerate(exact_means)
    ]


def test_means_handle_extreme_values_and_nulls(spark):
    df = create_small_dataframe(
        spark, [(1e200, None), (3e200, None)], "huge double, none double"
    )
    large_mean, null_mean = df.agg(
        numbers.mean_half_up("huge", 2), numbers.mean_half_up("none", 2)
    ).first()
    assert (large_mean, null_mean) == (pytest.approx(2e200), None)


def test_heat_index_rounds_exactly_for_every_plausible_reading(spark):
    """Check values near rounding ties exactly; no others of the 170 million pairs can misround."""

    def polynomial(temperature, humidity, to_number):
        return sum(
            to_number(coefficient) * temperature**i * humidity**j
            for coefficient, i, j in indices.HEAT_INDEX_TERMS
        )

    num_humidity_values = 12_001
    grid_df = spark.range(14_001 * num_humidity_values).select(
        ((F.floor(F.col("id") / num_humidity_values) - 7_500) / 100).alias("t"),
        (F.col("id") % num_humidity_values / 100).alias("r"),
    )
    tenths = polynomial(F.col("t"), F.col("r"), float) * 10
    near_ties_df = grid_df.filter(F.abs(F.abs(tenths - F.rint(tenths)) - 0.5) < 1e-6)
    results = near_ties_df.select(
        "t", "r", indices.heat_index(F.col("t"), F.col("r"))
    ).collect()
    assert len(results) > 100
    for t, r, heat_index in results:
        exact = polynomial(
            Fraction(str(t)), Fraction(str(r)), lambda c: Fraction(str(c))
        )
        assert heat_index == float(round(exact, 1))


def test_heat_index_values(spark):
    expected = {(0.0, 0.0): -8.8, (32.0, 70.0): 40.4, (30.0, None): None}
    assert_maps(spark, indices.heat_index, "t double, r double", expected)


def test_comfort_score_is_clipped_and_propagates_nulls(spark):
    expected = {
        (22.0, 50.0, 10.0): 100.0,
        (27.0, 60.0, 20.0): 76.7,
        (-40.0, 50.0, 90.0): 33.3,
        (22.0, 50.0, 10.15): 99.8,
        (22.0, 50.0, 10.25): 99.8,
        (22.0, None, 10.0): None,
    }
    assert_maps(spark, indices.comfort_score, "t double, r double, v double", expected)


def test_severity_uses_first_matching_rule(spark):
    expected = {(5, 50): 0, (15, 0): 1, (21, 50): 2, (21, 60): 3, (21, 61): 4}
    expected |= {(None, None): 0, (None, 70): 3, (30, None): 2}
    assert_maps(spark, indices.weather_severity, "rain double, wind double", expected)
    assert_maps(spark, indices.severity_label, "level int", {0: "Normal", 4: "Extreme"})


def test_band_index_includes_lower_bound_and_error_band_includes_upper_bound(spark):
    expected_bands = {17.99: 0, 18.0: 1, 28.0: 2, 99.0: 3, None: None}
    assert_maps(
        spark, lambda x: bands.band_index(x, (18, 28, 35)), "x double", expected_bands
    )
    assert_maps(
        spark,
        bands.error_band,
        "x double",
        {1.0: 0, 1.01: 1, 2.0: 1, 2.01: 2, None: None},
    )


def test_json_parsing_requires_single_complete_value(spark):
    # Synthetic JSON inputs, intentionally malformed.
    malformed = [
        None,
        "",
        " ",
        '{"a": 1',
        '{"a": 1} x',
        "{} {}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        "<html>",
    ]
    malformed += ["{},[]]} junk", '{},[]],"x":[1', '1],"pair":[{}']
    non_objects = ["[]", "[{}]", "null", "3", '"{}"']
    objects = ["{}", ' \n{"a": [1, {"b": "}"}]}\n']
    df = create_small_dataframe(
        spark, [(text,) for text in malformed + non_objects + objects], "text string"
    )
    parsed_df = json_values.with_parsed_json(df, "text", "value")
    assert set(values(parsed_df.filter(F.col("value").isNull()), "text")) - {
        "null"
    } == set(malformed)
    assert set(
        values(parsed_df.filter(json_values.is_object(F.col("value"))), "text")
    ) == set(objects)


def test_duplicate_json_keys_parse_regardless_of_session_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    df = create_small_dataframe(session, [('{"x": 1, "x": 2}',)], "text string")
    parsed_df = json_values.with_parsed_json(df, "text", "value")
    assert parsed_df.select(F.to_json("value")).first()[0] == '{"x":2}'


def test_as_number_accepts_only_json_numbers(spark):
    expected = {"12": 12.0, "-0.25": -0.25, "1e3": 1000.0, "9" * 25: float("9" * 25)}
    expected |= dict.fromkeys(['"12.5"', '"NaN"', "true", "null", "[1]", "{}"])
    assert_maps(
        spark, lambda x: json_values.as_number(F.parse_json(x)), "x string", expected
    )
