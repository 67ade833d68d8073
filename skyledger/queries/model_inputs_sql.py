"""DuckDB reference SQL for the model inputs and the baseline forecast metrics."""

from skyledger.models.preparation import CANDIDATE_FEATURES, CITY_CODE
from skyledger.queries.features_sql import FEATURES

_FEATURE_NAMES = (*CANDIDATE_FEATURES, CITY_CODE)

CITY_CODES = """
SELECT city, has_label,
       CASE WHEN has_label THEN row_number() OVER (PARTITION BY has_label ORDER BY city) - 1
            ELSE count(*) FILTER (has_label) OVER () END AS city_encoded
FROM (SELECT city, count(*) > 1 AS has_label FROM daily_history GROUP BY city)
"""


def encoded_features_sql(split_query: str) -> str:
    """Build SQL for all feature rows with their city code and split label, ordered by key."""
    return f"""
    SELECT f.*, city_encoded, split FROM ({FEATURES}) f
    JOIN ({CITY_CODES}) USING (city) LEFT JOIN ({split_query}) USING (city, date) ORDER BY city, date
    """


LABELLED_FEATURES = f"SELECT * FROM ({FEATURES}) WHERE target_next_temp IS NOT NULL"

FEATURES_SPLIT_BY_ROWS = f"""
WITH placed AS (
  SELECT *, count(*) OVER () AS n, row_number() OVER (ORDER BY date) - 1 AS place,
         row_number() OVER (ORDER BY city DESC, date DESC) AS place_from_end,
         dense_rank() OVER (ORDER BY city) - 1 AS city_encoded
  FROM ({LABELLED_FEATURES})
), cut AS (
  SELECT *, max(date) FILTER (place = (8 * (n - 1) + 5) // 10) OVER () AS split_date,
         split_date = max(date) OVER () AS used_fallback
  FROM placed
)
SELECT *, CASE WHEN if(used_fallback, place_from_end <= greatest(1, n // 5), date > split_date)
               THEN 'test' ELSE 'train' END AS split
FROM cut
"""

SPLIT_BY_ROWS = f"""
SELECT city, date, split, target_next_temp, split_date, used_fallback
FROM ({FEATURES_SPLIT_BY_ROWS})
"""

SPLIT_BY_DATES = f"""
WITH labelled AS ({LABELLED_FEATURES}),
cut AS (
  SELECT date FROM (SELECT DISTINCT date FROM labelled)
  QUALIFY row_number() OVER (ORDER BY date) - 1 = count(*) OVER () * 4 // 5
)
SELECT city, date, if(date <= (FROM cut), 'train', 'test') AS split, target_next_temp,
       (FROM cut) AS split_date
FROM labelled
"""

_IMPUTED_FEATURES = ", ".join(
    f"coalesce(CAST({name} AS DOUBLE), avg({name}) FILTER (split = 'train') OVER (), 0) AS {name}"
    for name in _FEATURE_NAMES
)

TRAINING_MATRIX = f"""
SELECT city, date, split, target_next_temp, {_IMPUTED_FEATURES} FROM ({FEATURES_SPLIT_BY_ROWS})
"""

_OVER_TRAIN = "FILTER (split = 'train') OVER ()"

_STANDARDIZED_FEATURES = ", ".join(
    f"({name} - avg({name}) {_OVER_TRAIN}) / "
    f"if(min({name}) {_OVER_TRAIN} = max({name}) {_OVER_TRAIN}, "
    f"1, stddev_pop({name}) {_OVER_TRAIN}) AS {name}"
    for name in _FEATURE_NAMES
)

STANDARDIZED_MATRIX = f"""
SELECT city, date, split, target_next_temp, {_STANDARDIZED_FEATURES} FROM ({TRAINING_MATRIX})
"""

BASELINE_LEADERBOARD = f"""
WITH errors AS (
  SELECT split, target_next_temp AS actual, unnest(['today', 'mean_3d', 'mean_7d']) AS model,
         unnest([1, 2, 3]) AS named_at,
         coalesce(unnest([avg_temp_c, temp_roll_mean_3d, temp_roll_mean_7d]), avg_temp_c)
           - target_next_temp AS miss
  FROM ({FEATURES_SPLIT_BY_ROWS})
), means AS (
  SELECT model, named_at, avg(miss * miss) FILTER (split = 'train') AS train_mse,
         avg(miss * miss) FILTER (split = 'test') AS test_mse,
         avg(abs(miss)) FILTER (split = 'test') AS test_mae,
         var_pop(actual) FILTER (split = 'test') AS test_variance
  FROM errors GROUP BY model, named_at
)
SELECT model, round_even(sqrt(train_mse), 4) AS rmse_train,
       round_even(sqrt(test_mse), 4) AS rmse_test, round_even(test_mae, 4) AS mae_test,
       round_even(1 - test_mse / nullif(test_variance, 0), 4) AS r2_test,
       row_number() OVER best_first = 1 AS is_best,
       CAST(row_number() OVER best_first AS INTEGER) AS position
FROM means WINDOW best_first AS (ORDER BY test_mse, named_at)
"""
