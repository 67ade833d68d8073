"""Skew-aware joins to potentially large dimension tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.runtime import is_broadcastable

# A hot key has more than 1 / NUM_SALT_BUCKETS of the rows, so this also bounds the hot key count.
NUM_SALT_BUCKETS = 10_000


def join_dimension(
    fact_df: DataFrame, dim_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join to a dimension with one row per `key`, spreading hot keys across tasks.

    A dimension below the session's broadcast threshold is broadcast. Otherwise each hot key is
    salted in proportion to its row count. AQE skew join handling is not enough here, since it is
    disabled for cached plans and wherever a later step could reuse the join's partitioning.
    """
    if is_broadcastable(dim_df):
        return fact_df.join(F.broadcast(dim_df), key, how)

    counts_df = fact_df.groupBy(key).count()
    total_rows = counts_df.agg(F.sum("count")).scalar()
    num_buckets = F.ceil(F.col("count") * NUM_SALT_BUCKETS / total_rows).cast("int")
    hot_keys_df = F.broadcast(
        counts_df.select(key, num_buckets.alias("_splits")).filter(F.col("_splits") > 1)
    )
    salts_per_key = F.coalesce("_splits", F.lit(1))

    # Salting by input partition ID spreads even exact duplicates and is stable across task retries.
    salt = F.pmod(F.col("_source"), salts_per_key)
    tagged_df = fact_df.withColumn("_source", F.spark_partition_id())
    salted_df = tagged_df.join(hot_keys_df, key, "left").select(
        *fact_df.columns, salt.alias("_salt")
    )
    all_salts = F.explode(F.sequence(F.lit(0), salts_per_key - 1))
    replicated_df = dim_df.join(hot_keys_df, key, "left").select(
        *dim_df.columns, all_salts.alias("_salt")
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")
