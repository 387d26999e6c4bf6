"""Replay a stored table through a streaming job, including a restart from its checkpoint."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.sources import files
from tillwork.sources.scratch import create_scratch_dir
from tillwork.sources.settings import default_settings
from tillwork.sources.tables import read_table
from tillwork.streaming.job import SMALL_SPLIT_CONF, StreamJob

_NUM_DELIVERIES = 3
_ROWS_PER_PARTITION = 3_000_000

# Allow more concurrent writers than output partitions to avoid a per-task sort by partition column.
_CONCURRENT_WRITERS_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": str(_NUM_DELIVERIES + 1)
}


def replay(job: StreamJob, table_path: str) -> DataFrame:
    """Stream a whole Parquet table through the job in micro-batches and return the job's output.

    The columns the job uses are copied round-robin into three ``delivery`` partitions, regardless
    of the table's layout. The job stops after the first and restarts from its checkpoint for the
    rest. To backfill without this copy, pass the table path directly to ``job.run``.
    """
    staging_dir = create_scratch_dir(job.spark)
    source = read_table(job.spark, table_path, job.input_schema).select(
        *job.used_columns
    )
    deliveries = source.withColumn(
        "delivery", F.monotonically_increasing_id() % _NUM_DELIVERIES
    )
    with default_settings(job.spark, {**SMALL_SPLIT_CONF, **_CONCURRENT_WRITERS_CONF}):
        deliveries.write.partitionBy("delivery").parquet(
            staging_dir, mode="append", compression="zstd"
        )
    staged = read_table(job.spark, staging_dir, job.input_schema)

    files_per_delivery = max(1, len(staged.inputFiles()) // _NUM_DELIVERIES)
    job = replace(job, files_per_batch=min(job.files_per_batch, files_per_delivery))
    # The first run fixes the number of state partitions, which Spark does not adapt afterwards.
    min_partitions = staged.count() // _ROWS_PER_PARTITION + 1
    num_partitions = max(job.spark.sparkContext.defaultParallelism, min_partitions)
    with default_settings(
        job.spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
    ):
        job.run(f"{staging_dir}/delivery=[0]")
    job.run(f"{staging_dir}/delivery=*")
    files.remove_owned_dir(job.spark, staging_dir)
    return job.read()
