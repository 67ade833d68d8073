"""Utilities for materializing intermediate results and running concurrent Spark actions.

Operations that truncate lineage write to the shared directory set by `spark.checkpoint.dir`, so
their results survive executor loss.
"""

import math
import operator
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

import pyarrow as pa
from pyspark import RDD, StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.sources.location import Location, TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
# Cache blocks deserialized to avoid decompressing them on every pass.
CACHE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

_MAX_ROWS_PER_CACHED_TASK = 2_000_000
_MAX_TERMS_PER_SUM = 256
# The JVM does not JIT-compile methods whose bytecode exceeds this size.
_MAX_COMPILED_METHOD_BYTES = 8000

_active_scratch_scope: ContextVar[Location | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, setting the checkpoint directory if unset.

    If none is configured, a local session uses a temporary directory and any other session raises.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder the whole cluster shares"
            )
        folder = tempfile.mkdtemp(prefix="skyledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a folder on shared storage that lasts until the active scope or application ends."""
    return TemporaryFolder(
        _active_scratch_scope.get() or Location(spark, get_shared_folder(spark))
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Open a scope whose scratch tables are cleaned up on exit."""
    folder = create_scratch_folder(spark)
    token = _active_scratch_scope.set(folder)
    try:
        yield
    finally:
        _active_scratch_scope.reset(token)
        folder.release()


def materialize(
    rows: DataFrame, folder: Location | None = None, compression: str | None = None
) -> DataFrame:
    """Write `rows` as Parquet to `folder` (default: a new scratch folder) and read it back.

    Unlike a checkpoint, the table supports column pruning and has accurate size statistics, so a
    join broadcasts it only when it is below the session's threshold and shuffles it otherwise.
    """
    path = ((folder or create_scratch_folder(rows.sparkSession)) / "rows").path
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows` (total file size for a stored table)."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size of `rows` is within the session's broadcast threshold."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def choose_num_partitions(row_count: int, min_rows_per_task: int) -> int:
    """Choose a partition count for an iterative algorithm over `row_count` rows.

    Each iteration has a fixed overhead per task, so partition count and size grow together until
    partitions would be too large to cache. The count is independent of cluster size, so the same
    data produces the same model on any cluster.
    """
    target_partitions = math.ceil(math.sqrt(row_count / min_rows_per_task))
    return max(2, target_partitions, math.ceil(row_count / _MAX_ROWS_PER_CACHED_TASK))


def max_concurrent_fits(spark: SparkSession, partitions: int) -> int:
    """Return how many concurrent fits saturate all cores. Each caches its own copy of the data."""
    return max(1, 2 * spark.sparkContext.defaultParallelism // partitions)


def checkpoint_partitions(
    rows: DataFrame, partitions: int, key: Sequence[str]
) -> DataFrame:
    """Repartition and sort by the unique `key`, drop it, and checkpoint for fault tolerance."""
    get_shared_folder(rows.sparkSession)
    return (
        rows.repartition(partitions, *key)
        .sortWithinPartitions(*key)
        .drop(*key)
        .checkpoint()
    )


@contextmanager
def cached[Rows: (DataFrame, RDD)](rows: Rows) -> Iterator[Rows]:
    """Persist `rows` for reuse across actions and unpersist on exit. Lost blocks are recomputed."""
    rows.persist(CACHE_LEVEL)
    try:
        yield rows
    finally:
        rows.unpersist()


def sum_partitions(rdd: RDD, partial_sum: Callable[[Iterator[Any]], Any]) -> Any:
    """Sum `partial_sum` across partitions, reducing on the executors first if there are many."""
    depth = max(1, math.ceil(math.log(rdd.getNumPartitions(), _MAX_TERMS_PER_SUM)))
    return rdd.mapPartitions(lambda partition: [partial_sum(partition)]).treeReduce(
        operator.add, depth
    )


@contextmanager
def compilable_stages(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable whole-stage codegen for stages too large to JIT-compile."""
    original_limit = spark.conf.get(METHOD_LIMIT_SETTING)
    spark.conf.set(
        METHOD_LIMIT_SETTING, min(int(original_limit), _MAX_COMPILED_METHOD_BYTES)
    )
    try:
        yield
    finally:
        spark.conf.set(METHOD_LIMIT_SETTING, original_limit)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], limit: int | None = None
) -> list[Any]:
    """Submit independent Spark actions, all or `limit` at a time; return their results in order.

    All actions finish before any exception is raised, so a retry cannot race a running action.
    """
    with ThreadPoolExecutor(limit or max(1, len(actions))) as pool:
        targets = map(inheritable_thread_target(spark), actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame with size statistics from a few local rows, such as model metrics."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def generate_unique_id() -> str:
    """Generate a unique ID for a run or load."""
    return uuid.uuid4().hex
