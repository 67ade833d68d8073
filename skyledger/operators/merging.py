"""Deduplication by key and merge operations for keyed tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.runtime import is_broadcastable, materialize


def get_first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    *order_by: Column | str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the first row per key by `order_by`, optionally selecting only `columns`.

    Partial aggregation reduces each key to one row per task before the shuffle, so a skewed key
    costs no more than any other.
    """
    columns = columns or df.columns
    values = F.struct(*(name for name in columns if name not in keys))
    first_rows = df.groupBy(*keys).agg(
        F.min_by(values, F.struct(*order_by)).alias("chosen")
    )
    return first_rows.select(*keys, "chosen.*").select(*columns)


def get_latest_per_city(df: DataFrame, time_col: str = "crawled_at") -> DataFrame:
    """Return the latest row for each city. Nulls are not filled from older rows."""
    return get_first_per_key(df, ["city"], -F.unix_micros(time_col))


def filter_latest_candidates(df: DataFrame, time_col: str = "crawled_at") -> DataFrame:
    """Pre-filter a stored table for `get_latest_per_city` without changing its result.

    If the latest timestamps per city fit in a broadcast, older rows are dropped during the scan.
    """
    latest_times = materialize(
        df.groupBy("city").agg(F.max(time_col)).toDF("_city", "_newest")
    )
    if not is_broadcastable(latest_times):
        return df
    is_older = (F.col("city") == F.col("_city")) & (F.col(time_col) < F.col("_newest"))
    return df.join(F.broadcast(latest_times), is_older, "left_anti")


def get_new_rows(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    subkeys: Sequence[str] = (),
) -> DataFrame:
    """Return the incoming rows whose key is not in `stored`, for an insert-only merge.

    `subkeys` are part of the join key, but do not trigger another shuffle of data that is
    already partitioned by `keys`.
    """
    # Spark cannot split skewed partitions on the right side of an anti join, so deduplicate first.
    stored_keys = stored.select(*keys, *subkeys).distinct()
    stored_keys = stored_keys.toDF(*(f"_known_{name}" for name in stored_keys.columns))
    conditions = [F.col(name) == F.col(f"_known_{name}") for name in keys]
    # Match subkeys with a range predicate, since Spark shuffles by every equi-join column.
    conditions += [
        F.col(name).between(*[F.col(f"_known_{name}")] * 2) for name in subkeys
    ]
    return incoming.join(stored_keys, conditions, "left_anti")


def get_new_rows_by_time(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    time_col: str = "crawled_at",
) -> DataFrame:
    """Return new rows like `get_new_rows`, for keys that include `time_col`.

    Rows outside the stored time range skip the join.
    """
    min_time, max_time = (
        stored.agg(agg_func(time_col)).scalar() for agg_func in (F.min, F.max)
    )
    in_stored_range = F.coalesce(
        F.col(time_col).between(min_time, max_time), F.lit(False)
    )
    new_rows = get_new_rows(stored, incoming.filter(in_stored_range), keys)
    return new_rows.unionByName(incoming.filter(~in_stored_range))


def replace_rows(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all incoming rows plus the stored rows whose key is not in `incoming`."""
    return get_new_rows(incoming, stored, keys).unionByName(incoming)


def upsert_rows(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert rows by unique key, adding a `merge_action` of updated, inserted or kept."""
    values = F.struct(*(name for name in stored.columns if name not in keys))
    target = stored.select(*keys, values.alias("old"))
    source = incoming.select(*keys, values.alias("new"))
    action = (
        F.when(F.col("new").isNull(), "kept")
        .when(F.col("old").isNull(), "inserted")
        .otherwise("updated")
    )
    merged = target.join(source, list(keys), "full").select(
        *keys, F.coalesce("new", "old").alias("chosen"), action.alias("merge_action")
    )
    return merged.select("*", "chosen.*").select(*stored.columns, "merge_action")
