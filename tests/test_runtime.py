import threading
from types import SimpleNamespace

import pytest

from skyledger.runtime import (
    materialize,
    run_concurrently,
    scratch_scope,
    get_shared_folder,
)
from skyledger.sources.location import Location


def make_fake_cluster_session(conf):
    """Return a stub SparkSession with a YARN master and the given config."""
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda _path: None,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    configured_session = make_fake_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///scratch"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///scratch"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_cluster_session({}))


def test_materialize_writes_to_shared_folder(spark):
    df = materialize(spark.range(10))
    assert df.count() == 10
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in df.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (inner_df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
        assert inner_df.count() == 3
    assert not any(Location(spark, path).exists() for path in inner_df.inputFiles())
    assert outer_df.count() == 3


def test_run_concurrently_preserves_result_order_and_local_properties(spark):
    context = spark.sparkContext
    pool_property = "spark.scheduler.pool"
    context.setLocalProperty(pool_property, "weather")
    try:
        results = run_concurrently(
            spark, lambda: 1, lambda: context.getLocalProperty(pool_property)
        )
    finally:
        context.setLocalProperty(pool_property, None)
    assert results == [1, "weather"]


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    failed, results = threading.Event(), []

    def failing_action():
        failed.set()
        raise ConnectionError

    with pytest.raises(ConnectionError):
        run_concurrently(
            spark,
            failing_action,
            lambda: results.append(failed.wait() and spark.range(5).count()),
        )
    assert results == [5]
