"""DuckDB reference SQL for the feature queries."""

from skyledger.queries.exact_sql import divide_half_even, hundredths
from skyledger.queries.history_sql import most_complete_versions_sql

_CITY_WINDOW = "WINDOW series AS (PARTITION BY city ORDER BY date)"

_CALENDAR = """
CAST(month(date) AS INTEGER) AS month, CAST(dayofyear(date) AS INTEGER) AS day_of_year,
CAST(isodow(date) - 1 AS INTEGER) AS day_of_week, CAST(week(date) AS INTEGER) AS week_of_year,
CAST(quarter(date) AS INTEGER) AS quarter, CAST(isodow(date) >= 6 AS INTEGER) AS is_weekend,
sin(2 * pi() * month(date) / 12) AS month_sin, cos(2 * pi() * month(date) / 12) AS month_cos,
sin(2 * pi() * dayofyear(date) / 365) AS doy_sin, cos(2 * pi() * dayofyear(date) / 365) AS doy_cos
"""

_LAGS = ", ".join(
    f"lag(avg_temp_c, {n}) OVER series AS temp_lag{n}, "
    f"lag(avg_humidity, {n}) OVER series AS humidity_lag{n}"
    for n in (1, 2, 3, 7)
)

_ROLLING = ", ".join(
    f"avg(avg_temp_c) OVER {frame} AS temp_roll_mean_{n}d, "
    f"coalesce(stddev_samp(avg_temp_c) OVER {frame}, 0) AS temp_roll_std_{n}d, "
    f"sum(avg_precipitation_mm) OVER {frame} AS precip_roll_sum_{n}d"
    for n in (3, 7)
    for frame in [f"(series ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"]
)

_TARGET = "lead(avg_temp_c) OVER series AS target_next_temp"

_T, _R, _V = map(hundredths, ("avg_temp_c", "avg_humidity", "avg_wind_speed_kmh"))

# Fixed-point heat index in units of 1e-17, from temperature and humidity in hundredths.
_HEAT_INDEX = f"""
-878469475556000000 + 1611394110000000 * {_T} + 2338548838890000 * {_R}
- 1461160500000 * {_T} * {_R} - 123080940000 * {_T} * {_T} - 164248280000 * {_R} * {_R}
+ 221173200 * {_T} * {_T} * {_R} + 72546000 * {_T} * {_R} * {_R} - 3582 * {_T} * {_T} * {_R} * {_R}
"""

# Sum of the three comfort scores in hundredths; (x + |x|) / 2 clips at zero and preserves nulls.
_COMFORT = " + ".join(
    f"(({score}) + abs({score})) // 2"
    for score in (
        f"10000 - 4 * abs({_T} - 2200)",
        f"10000 - 2 * abs({_R} - 5000)",
        f"10000 - 3 * abs({_V} - 1000)",
    )
)

_INDICES = f"""
({hundredths("max_temp_c")} - {hundredths("min_temp_c")}) / 100 AS temp_range,
{divide_half_even(_HEAT_INDEX, str(10**16), 1)} AS heat_index,
{divide_half_even(_COMFORT, "30", 1)} AS comfort_score,
CASE WHEN avg_precipitation_mm > 20 AND avg_wind_speed_kmh > 60 THEN 4
     WHEN avg_wind_speed_kmh > 50 THEN 3 WHEN avg_precipitation_mm > 15 THEN 2
     WHEN avg_precipitation_mm > 5 THEN 1 ELSE 0 END AS weather_severity
"""

_ALL_FEATURES = ", ".join([_CALENDAR, _LAGS, _ROLLING, _INDICES, _TARGET])


def latest_features_sql(history: str) -> str:
    """Build SQL for the latest feature row per city from a table or subquery of daily rows."""
    return f"""
    SELECT *, {_ALL_FEATURES} FROM {history} {_CITY_WINDOW}
    QUALIFY date = max(date) OVER (PARTITION BY city)
    """


FEATURES = f"SELECT *, {_ALL_FEATURES} FROM daily_history {_CITY_WINDOW}"

CALENDAR_FEATURES = f"SELECT city, date, {_CALENDAR} FROM daily_history"

LAG_FEATURES = (
    f"SELECT city, date, {_LAGS}, {_TARGET} FROM daily_history {_CITY_WINDOW}"
)

ROLLING_FEATURES = f"SELECT city, date, {_ROLLING} FROM daily_history {_CITY_WINDOW}"

WEATHER_INDICES = f"""
SELECT city, date, {_INDICES},
       ['Normal', 'Light', 'Moderate', 'Severe', 'Extreme'][weather_severity + 1] AS severity_label
FROM daily_history
"""

LATEST_FEATURE_ROWS = latest_features_sql("daily_history")

AFFECTED_FEATURE_ROWS = f"""
SELECT * EXCLUDE (is_fresh), {_ALL_FEATURES}
FROM ({most_complete_versions_sql("SELECT * FROM daily_pending")}) {_CITY_WINDOW}
QUALIFY bool_or(is_fresh) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 FOLLOWING)
"""

TRAINING_READINESS = """
SELECT count(*) AS total_rows, count(DISTINCT city) AS total_cities,
       count(*) FILTER (is_labelled) AS labelled_rows,
       count(DISTINCT city) FILTER (is_labelled) AS labelled_cities,
       min(date) FILTER (is_labelled) AS first_date, max(date) FILTER (is_labelled) AS last_date,
       labelled_rows > 0 AS is_ready
FROM (SELECT *, date < max(date) OVER (PARTITION BY city) AS is_labelled FROM daily_history)
"""
