"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.runtime import materialize, create_scratch_folder, scratch_scope
from skyledger.sources.location import Location

PACKED_ROW_COL = "carried"

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Below this size a Parquet table is often a single row group, which only one task can read.
_SMALL_TABLE_BYTES = 16 * 2**20
_MIN_BYTES_PER_TASK = 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, repartitioning small tables for parallelism."""
    location = Location(spark, data_dir) / f"{name}.parquet"
    rows = spark.read.parquet(location.path)
    size_bytes = location.size()
    num_partitions = min(
        size_bytes // _MIN_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return (
        rows.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < _SMALL_TABLE_BYTES
        else rows
    )


def use_small_batches(spark: SparkSession) -> None:
    """Lower the Arrow batch size limit from 64 MB to 8 MB, unless the session already sets it.

    Both the JVM and the Python workers retain off-heap buffers sized for their largest batch.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "8m")


def shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def utf8_bytes(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def pack_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Pack each row into a struct alongside `columns` to avoid column name collisions."""
    aliased_cols = (column.alias(name) for name, column in columns.items())
    return rows.select(F.struct("*").alias(PACKED_ROW_COL), *aliased_cols)


def unpack_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Reverse `pack_row` and add `columns`, replacing any packed columns with the same name."""
    output_cols = {
        name.lower(): F.col(PACKED_ROW_COL).getField(name).alias(name)
        for name in rows.schema[PACKED_ROW_COL].dataType.names
    }
    output_cols.update(
        {name.lower(): column.alias(name) for name, column in columns.items()}
    )
    return rows.select(*output_cols.values())


def staged[**P](operator: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a multi-step operator to run eagerly and keep only its result, as a scratch table.

    Each step's shuffle files are deleted once its output is materialized, and intermediate tables
    when the operator returns. Peak disk usage is thus that of the largest step, not of all steps.
    """

    @wraps(operator)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        spark = rows.sparkSession
        use_small_batches(spark)
        folder = create_scratch_folder(spark)
        previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP)
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            with scratch_scope(spark):
                return materialize(operator(rows, *args, **kwargs), folder)
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP, previous_cleanup)

    return wrapper
