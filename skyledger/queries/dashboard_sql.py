"""DuckDB reference SQL for the dashboard queries with their default arguments."""

from skyledger.queries.collection_sql import LIVE_BOARD
from skyledger.queries.exact_sql import bucket_index
from skyledger.queries.features_sql import FEATURES
from skyledger.queries.history_sql import CITY_STATS, LATEST_READINGS

CURRENT_RANKING = f"""
SELECT *, {bucket_index("temperature_c", 10, 20, 32, 38)} AS temp_band,
       rank() OVER (ORDER BY temperature_c DESC) AS rank
FROM ({LATEST_READINGS})
"""

OVERVIEW_KPIS = f"""
SELECT count(*) AS city_count,
       last(city ORDER BY temperature_c, city) AS hottest_city,
       max(temperature_c) AS hottest_temp_c,
       first(city ORDER BY temperature_c, city) AS coldest_city,
       min(temperature_c) AS coldest_temp_c, avg(temperature_c) AS mean_temp_c
FROM ({LATEST_READINGS})
"""

CLIMATE_RANKING = f"""
SELECT *, {bucket_index("overall_avg_temp", 18, 28, 35)} AS temp_band,
       rank() OVER (ORDER BY overall_avg_temp DESC) AS rank
FROM ({CITY_STATS})
"""

DISTINCT_CITIES = """
SELECT city, row_number() OVER (ORDER BY city) AS position FROM daily_history GROUP BY city
"""

DAILY_TREND = """
SELECT city, date, avg_temp_c, avg_precipitation_mm, avg_uv_index,
       dense_rank() OVER (ORDER BY date) AS day_number
FROM daily_history
"""

HOME_CITY_HISTORY = """
SELECT *, row_number() OVER (ORDER BY date) AS position
FROM daily_history WHERE city = 'Port Ul''Varrow'
"""

_CITY_POSITIONS = range(1, 6)

CITY_COMPARISON = f"""
WITH chosen AS (SELECT * FROM ({DISTINCT_CITIES}) WHERE position <= 5)
SELECT date,
       {", ".join(f"(SELECT city FROM chosen WHERE position = {n}) AS city_{n}" for n in _CITY_POSITIONS)},
       {", ".join(f"max(avg_temp_c) FILTER (position = {n}) AS temp_{n}" for n in _CITY_POSITIONS)}
FROM daily_history JOIN chosen USING (city) GROUP BY date
"""

INDEX_BANDS = f"""
SELECT city, date, avg_temp_c, comfort_score, heat_index,
       {bucket_index("avg_temp_c", 18, 28, 35)} AS temp_band,
       {bucket_index("comfort_score", 40, 70)} AS comfort_band,
       {bucket_index("heat_index", 32, 40)} AS heat_band
FROM ({FEATURES})
"""

LIVE_SELECTED_CITIES = f"""
SELECT *, {bucket_index('"temp"', 10, 20, 32, 38)} AS temp_band
FROM ({LIVE_BOARD}) WHERE city IN (SELECT city FROM stations ORDER BY station_no LIMIT 9)
"""
