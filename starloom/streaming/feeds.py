"""Read change streams from landing directories and process them in micro-batches.

Each job in this package processes all available files in bounded micro-batches and then stops;
schedule it as often as needed. Changes may arrive out of order, duplicated, or years late, so no
watermark could bound a state store. The jobs keep their state in stored tables instead, using
idempotent, order-independent merges. That also makes it safe for Spark to replay a micro-batch
after a failure.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.tables import Table

FILES_PER_BATCH = 1000


def read_change_stream(
    spark: SparkSession,
    landing_dir: str,
    table: Table,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files in ``landing_dir`` as a stream with the table's declared schema."""
    reader = spark.readStream.schema(table.ddl).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(landing_dir)


def process_available_batches(
    stream_df: DataFrame, checkpoint: str, process_batch: Callable[[DataFrame], None]
) -> None:
    """Process every available micro-batch not yet committed to ``checkpoint``, then stop."""
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def repartition_across_cores(batch: DataFrame) -> DataFrame:
    """Repartition a batch with too few partitions so that expensive per-row work uses all cores."""
    num_cores = batch.sparkSession.sparkContext.defaultParallelism
    return (
        batch.repartition(num_cores)
        if batch.rdd.getNumPartitions() < num_cores
        else batch
    )


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch for reuse across actions until exit. Lost partitions are recomputed."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()
