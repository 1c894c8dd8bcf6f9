"""Watermark filtering, deduplication and compaction of change histories."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, max_by, min_by, struct

from starloom.functions.dates import sql_literal
from starloom.operators.joins import KeyBitmap

CHANGE_COUNT = "change_count"


def filter_after_watermark(
    df: DataFrame, timestamp_col: str, watermark: datetime | None
) -> DataFrame:
    """Return the rows timestamped strictly after ``watermark``, or all rows if it is None."""
    return (
        df
        if watermark is None
        else df.where(f"{timestamp_col} > {sql_literal(watermark)}")
    )


def get_latest_per_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Return the row with the greatest ``order_by`` value for each key.

    Spark also applies the rank limit before the shuffle, so each task shuffles one row per key
    regardless of the length of that key's history.
    """
    rank = expr(f"row_number() OVER (PARTITION BY {key} ORDER BY {order_by} DESC)")
    return df.withColumn("_recency", rank).where("_recency = 1").drop("_recency")


def find_duplicate_ids(df: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that occur in more than one row."""
    return df.groupBy(key).count().where("count > 1").select(key)


def deduplicate_keys(
    df: DataFrame, key: str, order_by: str, duplicate_ids: DataFrame
) -> DataFrame:
    """Like :func:`get_latest_per_key`, but shuffle only rows that may have a duplicate key.

    ``duplicate_ids`` holds the duplicated values of ``key``, which must be an integer column.
    """
    bitmap = KeyBitmap(duplicate_ids, key)
    candidate_rows = bitmap.near(df, key).unionByName(df.where(f"{key} IS NULL"))
    unique_rows = bitmap.apart(df.where(f"{key} IS NOT NULL"), key)
    return get_latest_per_key(candidate_rows, key, order_by).unionByName(unique_rows)


def compute_net_changes(
    changes: DataFrame, key: str, order_by: Sequence[str], updatable_cols: Sequence[str]
) -> DataFrame:
    """Compact each key's changes into the row that applying them sequentially would produce.

    The ``updatable_cols`` come from the last change in ``order_by`` order and all other columns
    from the first. ``change_count`` is the number of changes compacted into the row.
    """
    immutable_cols = [
        column for column in changes.columns if column not in (key, *updatable_cols)
    ]
    compacted = changes.groupBy(key).agg(
        min_by(struct(*immutable_cols), struct(*order_by)).alias("first"),
        max_by(struct(*updatable_cols), struct(*order_by)).alias("last"),
        count("*").alias(CHANGE_COUNT),
    )
    return compacted.select(key, "first.*", "last.*", CHANGE_COUNT)
