"""Point-in-time and incremental reads over a directory of source tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.changes import filter_after_watermark
from starloom.sources.narrowing import filter_to_changed_keys
from starloom.sources.order_system import ORDER_DETAILS, MODIFIED_COL, Sources
from starloom.sources.snapshots import snapshot_table, write_snapshot
from starloom.sources.store import TableStore

START_OF_2014 = datetime(2014, 1, 1)


def source_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot all history tables as of the start of 2014 and return the stored order lines."""
    store = TableStore.temporary(spark)
    write_snapshot(Sources.from_parquet(spark, source_dir), START_OF_2014, store)
    return store.read(snapshot_table(ORDER_DETAILS))


def incremental_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the order lines whose latest version was modified after the start of 2014."""
    sources = filter_to_changed_keys(
        Sources.from_parquet(spark, source_dir), START_OF_2014, ORDER_DETAILS
    )
    return filter_after_watermark(
        sources.current(ORDER_DETAILS), MODIFIED_COL, START_OF_2014
    )
