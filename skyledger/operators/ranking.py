"""Global ranks and row numbers, computed without moving all rows to a single partition.

An unpartitioned window would sort everything in one task. Instead, rows are range-partitioned,
numbered within each partition, and offset by the sizes of the preceding partitions.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.runtime import materialize


def add_row_number(
    df: DataFrame, name: str, *order_by: Column | str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers ordered by `order_by`, which must be unique per row."""
    return _add_cumulative_offset(df, name, order_by, F.lit(1), start)


def add_rank(
    df: DataFrame, name: str, by: str, descending: bool = False, dense: bool = False
) -> DataFrame:
    """Add a global rank starting at 1, or a dense rank if `dense` is set.

    Ties share a rank and nulls come last. Only distinct values are sorted, so a skewed value is
    counted map-side instead of having all its rows shuffled to one task.
    """
    counts = df.groupBy(F.col(by).alias("_value")).agg(F.count("*").alias("_rows"))
    order_by = F.desc_nulls_last("_value") if descending else F.asc_nulls_last("_value")
    weight = F.lit(1) if dense else F.col("_rows")
    ranks = _add_cumulative_offset(counts, name, (order_by,), weight, start=1).drop(
        "_rows"
    )
    return df.join(ranks, F.col(by).eqNullSafe(F.col("_value")), "left").drop("_value")


def _add_cumulative_offset(
    df: DataFrame,
    name: str,
    order: tuple[Column | str, ...],
    weight: Column,
    start: int,
) -> DataFrame:
    # Range boundaries are randomly sampled, so materialize the partitions before using them twice.
    repartitioned = df.repartitionByRange(*order)
    with_partition_id = materialize(
        repartitioned.withColumn("_range", F.spark_partition_id())
    )
    # Only one total per shuffle partition is collected to the driver.
    totals = dict(with_partition_id.groupBy("_range").agg(F.sum(weight)).collect())
    sizes = (totals.get(index, 0) for index in range(max(totals, default=0)))
    offsets = ", ".join(f"{offset}L" for offset in accumulate(sizes, initial=start))
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    position = F.expr(f"array({offsets})[_range]") + F.sum(weight).over(window) - weight
    return with_partition_id.withColumn(name, position).drop("_range")
