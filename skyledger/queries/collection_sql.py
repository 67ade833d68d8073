"""DuckDB reference SQL for the collection queries."""


def json_number(document: str, path: str) -> str:
    return (
        f"CASE WHEN json_type({document}, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
        f"THEN TRY_CAST(json_extract_string({document}, '$.{path}') AS DOUBLE) END"
    )


def _current_value(name: str) -> str:
    return json_number("payload", f"current.{name}")


def _daily_value(name: str) -> str:
    return json_number("payload", f"daily.{name}[0]")


VALIDATED_RESPONSES = f"""
SELECT r.*, s.country, s.lat, s.lon, s.timezone,
       CASE WHEN s.city IS NULL THEN 'unknown_city'
            WHEN status IS NULL OR status >= 400 THEN 'request_failed'
            WHEN json_type(payload) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN json_type(payload, '$.current') IS DISTINCT FROM 'OBJECT'
              OR json_type(payload, '$.daily') IS DISTINCT FROM 'OBJECT' THEN 'missing_section'
            WHEN {_current_value("temperature_2m")} IS NULL THEN 'no_temperature'
       END AS reason
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS payload FROM api_responses) r
LEFT JOIN stations s ON r.city = s.city
"""

OBSERVATIONS = f"""
SELECT city, country, lat AS latitude, lon AS longitude, timezone,
       {_current_value("temperature_2m")} AS temperature_c,
       {_current_value("apparent_temperature")} AS feels_like_c,
       {_current_value("relative_humidity_2m")} AS humidity,
       {_current_value("surface_pressure")} AS pressure_hpa,
       {_current_value("precipitation")} AS precipitation_mm,
       {_current_value("rain")} AS rain_mm,
       {_current_value("cloud_cover")} AS cloud_cover_pct,
       {_current_value("visibility")} AS visibility_m,
       {_current_value("wind_speed_10m")} AS wind_speed_kmh,
       {_current_value("wind_direction_10m")} AS wind_direction_deg,
       {_current_value("wind_gusts_10m")} AS wind_gusts_kmh,
       {_current_value("uv_index")} AS uv_index,
       weather_code,
       coalesce(description, 'Code ' || CAST(weather_code AS BIGINT)) AS weather_desc,
       {_daily_value("temperature_2m_max")} AS temp_max_c,
       {_daily_value("temperature_2m_min")} AS temp_min_c,
       {_daily_value("precipitation_sum")} AS precip_sum_mm,
       {_daily_value("wind_speed_10m_max")} AS wind_max_kmh,
       {_daily_value("uv_index_max")} AS uv_index_max,
       json_extract_string(payload, '$.daily.sunrise[0]') AS sunrise,
       json_extract_string(payload, '$.daily.sunset[0]') AS sunset,
       fetched_at AS crawled_at
FROM (SELECT *, coalesce({_current_value("weather_code")}, 0) AS weather_code
      FROM ({VALIDATED_RESPONSES}) WHERE reason IS NULL)
LEFT JOIN weather_codes ON code = weather_code
"""

REJECTED_RESPONSES = f"""
SELECT city, fetched_at, status, body, reason FROM ({VALIDATED_RESPONSES}) WHERE reason IS NOT NULL
"""

FETCH_ROUND_REPORT = f"""
SELECT to_timestamp((epoch_us(fetched_at) // 1000000 - 18000) // 21600 * 21600 + 18000)
         AS round_start,
       count(*) AS responses,
       count(*) FILTER (reason IS NULL) AS accepted,
       count(DISTINCT city) FILTER (reason IS NULL) AS cities_saved,
       (SELECT count(*) FROM stations) - cities_saved AS cities_missed
FROM (SELECT DISTINCT * FROM ({VALIDATED_RESPONSES}))
GROUP BY round_start
"""

SILENT_STATIONS = """
SELECT city, country, station_no, last_reading_at, silence // 21600000000 AS missed_fetches
FROM (SELECT *,
             (SELECT max(crawled_at) FROM silver_readings WHERE city = s.city) AS last_reading_at,
             (SELECT epoch_us(max(crawled_at)) FROM silver_readings) AS newest
      FROM stations s), LATERAL (SELECT newest - epoch_us(last_reading_at) AS silence)
WHERE silence IS NULL OR silence > 86400000000
"""

LIVE_SNAPSHOTS = f"""
SELECT city, country AS flag, lat, lon,
       {_current_value("temperature_2m")} AS "temp",
       {_current_value("apparent_temperature")} AS feels,
       {_current_value("relative_humidity_2m")} AS humidity,
       {_current_value("precipitation")} AS precip,
       {_current_value("wind_speed_10m")} AS wind,
       {_current_value("cloud_cover")} AS cloud,
       {_current_value("visibility")} AS vis,
       {_current_value("surface_pressure")} AS pressure,
       CAST(coalesce({_current_value("weather_code")}, 0) AS INTEGER) AS code,
       coalesce(live_label, '?') AS live_label,
       {_daily_value("temperature_2m_max")} AS tmax,
       {_daily_value("temperature_2m_min")} AS tmin,
       fetched_at
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS payload FROM live_responses)
JOIN stations USING (city)
LEFT JOIN weather_codes c ON c.code = coalesce({_current_value("weather_code")}, 0)
WHERE status BETWEEN 200 AND 299 AND json_type(payload) = 'OBJECT'
"""

LIVE_BOARD = f"""
SELECT * FROM ({LIVE_SNAPSHOTS})
QUALIFY row_number() OVER (PARTITION BY city ORDER BY fetched_at DESC) = 1
"""
