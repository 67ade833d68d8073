"""Tests for reports on a warehouse with data newer than its archived history."""

import datetime as dt

import pyarrow.parquet as pq
from numpy.testing import assert_allclose

from skyledger.queries import cleaning_sql, history_sql, models
from skyledger.queries.dashboard import HOME_CITY
from skyledger.queries.model_inputs_sql import SPLIT_BY_DATES
from skyledger.schemas import TARGET
from tests.brute_force import LinearModel, load_feature_rows, to_sorted_pandas, rmse
from tests.comparison import run_sql


def build_expected_features(history_query: str, data_dir: str, output_dir):
    pq.write_table(
        run_sql(history_query, data_dir), output_dir / "daily_history.parquet"
    )
    return load_feature_rows(str(output_dir), SPLIT_BY_DATES)


def test_forecast_verification_scores_new_days_without_retraining(
    spark, medium_data, tmp_path
):
    archived = load_feature_rows(medium_data, SPLIT_BY_DATES)
    city_codes = archived.dropna(subset="split").groupby("city").city_encoded.first()
    summary_sql = history_sql.daily_summary_sql(f"({cleaning_sql.MERGED_READINGS})")
    features = build_expected_features(
        history_sql.merged_history_sql(summary_sql), medium_data, tmp_path
    )
    features["city_encoded"] = features.city.map(city_codes).fillna(len(city_codes))
    features["error"] = (
        LinearModel(archived[archived.split == "train"]).predict(features)
        - features[TARGET]
    )
    features["tomorrow"] = features.date + dt.timedelta(days=1)
    next_date = features.groupby("city").date.shift(-1)
    is_eval_row = (next_date == features.tomorrow) & (
        features.tomorrow > archived.date.max()
    )

    report = sorted(models.forecast_verification(spark, medium_data).collect())
    assert len(report) > 20
    for row, (date, group) in zip(
        report, features[is_eval_row].groupby("tomorrow"), strict=True
    ):
        error = group.error
        abs_error = group.error.round(2).abs()
        assert (*row[:2], *row[6:]) == (
            date,
            len(group),
            sum(abs_error <= 1),
            sum(abs_error <= 2),
        )
        metrics = error.mean(), error.abs().mean(), rmse(error, 0)
        assert_allclose(
            row[2:6], [*metrics, rmse(group.avg_temp_c, group[TARGET])], atol=1e-6
        )


def test_city_views_return_selected_cities_with_predictions(
    spark, medium_data, tmp_path
):
    features = build_expected_features(
        history_sql.ACCUMULATED_HISTORY, medium_data, tmp_path
    )
    features["predicted"] = (
        LinearModel(features[features.split == "train"]).predict(features).round(2)
    )
    expected = features[
        features.city.isin([*sorted(set(features.city))[:5], HOME_CITY])
    ]

    actual = to_sorted_pandas(models.stored_city_views(spark, medium_data))
    assert (
        actual[["city", "date"]].values.tolist()
        == expected[["city", "date"]].values.tolist()
    )
    assert list(actual.position) == list(expected.groupby("city").cumcount() + 1)
    assert_allclose(
        actual.predicted_temp, expected.predicted.where(expected.split.notna())
    )
    assert_allclose(
        actual.abs_error, (actual.predicted_temp - actual[TARGET]).abs().round(2)
    )
