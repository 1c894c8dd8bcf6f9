"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.joins import union_all
from starloom.sources.folders import HadoopDirectory

# Writer options for tables of IDs, timestamps and amounts. Small row groups allow finer input
# splits. These values rarely repeat within a file, so dictionary encoding would only add overhead.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
}

# A task can sort this many rows in memory, assuming a few hundred bytes per row.
ROWS_PER_TASK = 500_000


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
    return sc.getCheckpointDir()


def limit_rows_per_task(
    materialized_df: DataFrame, row_count: int, limit: int = ROWS_PER_TASK
) -> DataFrame:
    """Read a :meth:`Scratch.keep` result with at most roughly ``limit`` rows per task.

    Spark sizes tasks by compressed bytes, but also spreads each scan over all cores, so the files
    are split across as many scans as needed to meet the limit.
    """
    spark = materialized_df.sparkSession
    rows_per_scan = limit * spark.sparkContext.defaultParallelism
    if row_count <= rows_per_scan:
        return materialized_df
    files = sorted(materialized_df.inputFiles())
    files_per_scan = max(1, len(files) * rows_per_scan // row_count)
    file_groups = (
        files[start : start + files_per_scan]
        for start in range(0, len(files), files_per_scan)
    )
    return union_all(
        spark.read.schema(materialized_df.schema).parquet(*group)
        for group in file_groups
    )


class Scratch(HadoopDirectory):
    """A unique temporary directory under the shared checkpoint directory.

    It is deleted when its ``with`` block exits. If it backs a lazy result and so is not used as a
    context manager, it is deleted when the application exits.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(spark, f"{get_checkpoint_dir(spark)}/starloom-{uuid4().hex}")
        self._own_folder = self._hadoop_path(self.location)
        self._files.mkdirs(self._own_folder)
        self._files.deleteOnExit(self._own_folder)

    def keep(
        self, df: DataFrame, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back, truncating its lineage.

        ``options`` are passed to the Parquet writer.
        """
        path = self.path(uuid4().hex)
        df.write.options(**(options or {})).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._files.cancelDeleteOnExit(self._own_folder)
        self._files.delete(self._own_folder, True)
