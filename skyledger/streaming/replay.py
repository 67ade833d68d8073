"""Replay an archived table through a streaming job."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.runtime import create_scratch_folder

DEFAULT_NUM_BATCHES = 3


def replay(
    df: DataFrame,
    start_job: Callable[[DataFrame], StreamingQuery],
    num_batches: int = DEFAULT_NUM_BATCHES,
    seed: int = 0,
) -> None:
    """Replay all rows of `df` through a streaming job in random batches, ignoring event time.

    The job stops after processing each batch and resumes from its checkpoint for the next one.
    """
    spark = df.sparkSession
    source_dir = create_scratch_folder(spark)
    staging_dir = source_dir / "_undelivered"
    batched_df = df.withColumn("delivery", F.floor(F.rand(seed) * num_batches))
    batched_df.write.partitionBy("delivery").parquet(staging_dir.path)

    reader = spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
    stream_df = reader.parquet(source_dir.path)
    for batch_index in range(num_batches):
        batch_dir = staging_dir / f"delivery={batch_index}"
        if batch_dir.exists():
            batch_dir.rename(source_dir / f"delivery-{batch_index}")
        start_job(stream_df).awaitTermination()
