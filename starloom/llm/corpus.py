"""Shared utilities for document tables: row keys, fold assignment and training samples."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, octet_length, struct, xxhash64

from starloom.llm.batches import sanitize_text
from starloom.operators.joins import lookup

# The most common stop words in English, German, French and Spanish.
COMMON_WORDS = frozenset("""
    a an and are as at be by for from had has have in is it not of on or that the this to was
    were will with
    als auch auf das dem den der des die ein eine es für im ist mit nicht sich sie und von zu
    au avec ce dans de du en est et il la le les ne par pas pour que qui sur un une
    al como con del el las lo los no para por se su una y
    """.split())


def read_table(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{source_dir}/{table_name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``; false for null."""
    return expr(f"crc32(string(doc_id)) % {num_folds} <=> {fold}")


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number between 0 and 1."""
    return xxhash64(*columns) / 2.0**64 + 0.5


def row_key() -> Column:
    """Build a compact key shared only by identical rows, even when ``doc_id`` is not unique.

    Keys sort by ``doc_id``, nulls last.
    """
    return expr(
        "struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(string(struct(*))) AS content)"
    ).alias("row_key")


def with_rows(selected_df: DataFrame, docs_df: DataFrame) -> DataFrame:
    """Join ``selected_df`` to ``docs_df`` on ``row_key``, adding each document as the struct ``row``.

    Documents are partially deduplicated before the shuffle, and the join reuses that partitioning.
    """
    # Stored keys have nullable fields. An implicit cast in the join would add a second shuffle.
    join_key = row_key().cast(selected_df.schema["row_key"].dataType).alias("row_key")
    keyed_df = docs_df.select(join_key, struct("*").alias("row"))
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    return selected_df.join(
        keyed_df.withColumn("copy", row_number).where("copy = 1").drop("copy"),
        "row_key",
    )


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count (``rows``) and text bytes (``size``) of a training sample."""

    rows: int
    size: int


def collect_stratified_sample(
    texts_df: DataFrame, labels_df: DataFrame, limits: SampleLimits
) -> pa.Table:
    """Collect a deterministic random sample of ``text`` and ``label``, stratified by label.

    ``labels_df`` has ``doc_id`` and ``label``; ``texts_df`` is joined to it on their common columns.
    Nulls, empty texts and texts larger than one eighth of the byte limit are excluded.
    """
    labels_df = labels_df.select("doc_id", "label").dropna().distinct()
    with_counts_df = lookup(
        labels_df, labels_df.groupBy("label").count(), "label", "inner"
    )
    sort_cols = ["rank", "doc_id", "label"]
    ranked_df = with_counts_df.withColumn(
        "rank", uniform("doc_id") * col("count")
    ).select(*sort_cols)
    sampled_ids_df = broadcast(ranked_df.orderBy(*sort_cols).limit(limits.rows))

    eligible_df = texts_df.where(octet_length("text").between(1, limits.size // 8))
    sample_df = eligible_df.join(
        sampled_ids_df, [name for name in labels_df.columns if name in texts_df.columns]
    )
    sample_df = sample_df.groupBy(*sort_cols).agg(
        F.min(sanitize_text("text")).alias("text")
    )
    cumulative_bytes = F.sum(octet_length("text")).over(Window.orderBy(*sort_cols))
    sample_df = sample_df.withColumn("filled", cumulative_bytes).where(
        col("filled") <= limits.size
    )
    return sample_df.orderBy(*sort_cols).select("text", "label").toArrow()
