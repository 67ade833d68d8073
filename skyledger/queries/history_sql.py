"""DuckDB reference SQL for the history queries."""

from skyledger.queries.cleaning_sql import CLEAN_READINGS, MERGED_READINGS
from skyledger.queries.exact_sql import hundredths, mean_half_even, mean_half_up


def daily_summary_sql(readings: str) -> str:
    """Build SQL for the daily aggregates of a table or subquery of cleaned readings."""
    return f"""
    SELECT city, country, date,
           {mean_half_up("temperature_c", 2)} AS avg_temp_c,
           round(max(temperature_c), 2) AS max_temp_c,
           round(min(temperature_c), 2) AS min_temp_c,
           {mean_half_up("feels_like_c", 2)} AS avg_feels_like_c,
           {mean_half_up("humidity", 1)} AS avg_humidity,
           {mean_half_up("pressure_hpa", 1)} AS avg_pressure_hpa,
           {mean_half_up("wind_speed_kmh", 2)} AS avg_wind_speed_kmh,
           round(max(wind_speed_kmh), 2) AS max_wind_speed_kmh,
           {mean_half_up("cloud_cover_pct", 1)} AS avg_cloud_pct,
           {mean_half_up("precipitation_mm", 2)} AS avg_precipitation_mm,
           {mean_half_up("uv_index", 1)} AS avg_uv_index,
           count(*) AS sample_count
    FROM {readings} GROUP BY city, country, date
    """


def most_complete_versions_sql(
    updates_query: str, history: str = "daily_history"
) -> str:
    """Build SQL that keeps the row with the most samples per city and date.

    Rows from `updates_query` are flagged with `is_fresh` and win ties against `history`.
    """
    return f"""
    SELECT * FROM (SELECT *, false AS is_fresh FROM {history}
                   UNION ALL SELECT *, true FROM ({updates_query}))
    QUALIFY row_number() OVER (
      PARTITION BY city, date ORDER BY sample_count DESC, is_fresh DESC, country NULLS LAST) = 1
    """


def merged_history_sql(updates_query: str, history: str = "daily_history") -> str:
    return f"SELECT * EXCLUDE (is_fresh) FROM ({most_complete_versions_sql(updates_query, history)})"


DAILY_SUMMARY = daily_summary_sql("silver_readings")

DAILY_FROM_RAW = daily_summary_sql(f"({CLEAN_READINGS})")

ACCUMULATED_HISTORY = merged_history_sql(DAILY_SUMMARY)

REPAIRED_HISTORY = merged_history_sql("SELECT * FROM daily_pending")

AFFECTED_DAYS = f"""
WITH merged AS ({MERGED_READINGS}),
touched AS (
  SELECT DISTINCT city, date FROM merged ANTI JOIN silver_readings USING (city, crawled_at)
)
SELECT w.* EXCLUDE (is_fresh),
       CASE WHEN h.city IS NULL THEN 'inserted' WHEN is_fresh THEN 'replaced' ELSE 'kept' END
         AS outcome
FROM ({most_complete_versions_sql(daily_summary_sql("merged"))}) w
JOIN touched t ON (t.city, t.date) = (w.city, w.date)
LEFT JOIN daily_history h ON (h.city, h.date) = (w.city, w.date)
"""

LATEST_READINGS = """
SELECT * FROM silver_readings QUALIFY crawled_at = max(crawled_at) OVER (PARTITION BY city)
"""

# Round the standard deviation by comparing the exact variance with the squared rounding midpoint.
CITY_STATS = f"""
WITH sums AS (
  SELECT city, country, count(*) AS days_tracked,
         {mean_half_even("avg_temp_c")} AS overall_avg_temp,
         max(max_temp_c) AS overall_max_temp,
         min(min_temp_c) AS overall_min_temp,
         sum(t) AS total, sum(t * t) AS squares,
         {mean_half_even("avg_humidity")} AS avg_humidity,
         {mean_half_even("avg_wind_speed_kmh")} AS avg_wind_speed,
         {mean_half_even("avg_precipitation_mm")} AS avg_precipitation,
         {mean_half_even("avg_uv_index")} AS avg_uv_index,
         {mean_half_even("avg_cloud_pct")} AS avg_cloud_pct,
         coalesce(sum({hundredths("avg_precipitation_mm")}), 0) / 100 AS total_precipitation,
         min(date) AS first_recorded, max(date) AS last_recorded
  FROM (SELECT *, {hundredths("avg_temp_c")} AS t FROM daily_history WHERE country IS NOT NULL)
  GROUP BY city, country
), spread AS (
  SELECT *, days_tracked * squares - total * total AS scatter,
         nullif(days_tracked * (days_tracked - 1), 0) AS pairs,
         CAST(floor(sqrt(scatter / pairs)) AS HUGEINT) AS whole
  FROM sums
)
SELECT city, country, days_tracked, overall_avg_temp, overall_max_temp, overall_min_temp,
       (whole + CAST(4 * scatter + whole % 2 > (2 * whole + 1) * (2 * whole + 1) * pairs AS INT))
         / 100 AS temp_std,
       avg_humidity, avg_wind_speed, avg_precipitation, avg_uv_index, avg_cloud_pct,
       total_precipitation, first_recorded, last_recorded
FROM spread
"""

HISTORY_COVERAGE = """
SELECT *, rank() OVER (ORDER BY n_days) AS rank, min(n_days) OVER () AS shortest_n_days
FROM (SELECT city, count(DISTINCT date) AS n_days, min(date) AS first_date, max(date) AS last_date
      FROM daily_history GROUP BY city)
"""

HISTORY_GAPS = """
SELECT city, previous + 1 AS gap_start, date - 1 AS gap_end,
       CAST(date - previous - 1 AS INTEGER) AS missing_days
FROM (SELECT city, date, lag(date) OVER (PARTITION BY city ORDER BY date) AS previous
      FROM daily_history)
WHERE date - previous > 1
"""
