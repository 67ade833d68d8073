"""Tests for query plan properties that affect performance on large or skewed data."""

import re

import pytest
from pyspark.sql import functions as F
from skyledger.operators.cleaning import clean_readings
from skyledger.operators.features import build_features
from skyledger.operators.lookup import join_dimension
from skyledger.queries import dashboard, features, history, model_inputs, models
from skyledger.sources.inputs import Inputs
from tests.builders import daily, date, day, values
from tests.comparison import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_physical_operators(plan: str) -> list[str]:
    """Return the physical operator names in a formatted plan, from the scans upward."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_all_features_share_one_shuffle_sort_and_window(spark, small_data, plan_of):
    operators = get_physical_operators(
        plan_of(build_features(Inputs(spark, small_data).daily_history))
    )
    assert [operators.count(name) for name in ("Exchange", "Sort", "Window")] == [
        1,
        1,
        1,
    ]


def test_cleaning_deduplicates_map_side_before_single_shuffle(
    spark, small_data, plan_of
):
    plan = plan_of(clean_readings(Inputs(spark, small_data).bronze_readings))
    assert get_physical_operators(plan).count("Exchange") == 1
    assert "partial_min_by" in plan


def test_latest_features_apply_window_group_limit_before_shuffle(
    spark, small_data, plan_of
):
    operators = get_physical_operators(
        plan_of(features.latest_feature_rows(spark, small_data))
    )
    assert operators.count("Exchange") == 1
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_data, plan_of):
    assert "sunrise" not in plan_of(history.daily_from_bronze(spark, small_data))
    assert "EqualTo(city,Alder)" in plan_of(
        dashboard.city_history(spark, small_data, "Alder")
    )


@pytest.mark.parametrize(
    "query",
    [
        dashboard.current_ranking,
        dashboard.distinct_cities,
        dashboard.daily_trend,
        model_inputs.encode_city,
        model_inputs.split_by_row_quantile,
        models.forecast_ranking,
    ],
)
def test_global_ordering_avoids_single_partition(spark, small_data, plan_of, query):
    plan = plan_of(query(spark, small_data))
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop|EvalPython", plan)


def test_merge_reads_only_affected_date_partitions(spark, warehouse):
    warehouse.daily.append(daily(spark, day(1), day(2), day(3)))
    (path,) = warehouse.daily.rows_near(daily(spark, day(2), day(9))).inputFiles()
    assert f"date={date(2)}" in path


@pytest.mark.parametrize("how", ["inner", "left"])
def test_non_broadcast_dimension_join_spreads_skewed_key_across_partitions(
    spark, configure, how
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    skewed_key = F.expr(
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 101 > 0 THEN id % 30000 END"
    )
    fact_df = spark.range(0, 100_000, numPartitions=64).select(skewed_key.alias("key"))
    dim_df = spark.range(20_000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )

    joined_df = join_dimension(fact_df, dim_df, "key", how)
    assert_same_rows(joined_df, fact_df.join(dim_df, "key", how))
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4
