"""Persisted point-in-time snapshots of the order system."""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, max_by, struct

from starloom.session import run_concurrently
from starloom.sources.order_system import COMMITTED_COL, HISTORY_TABLES, Sources
from starloom.sources.store import TableStore
from starloom.sources.tables import Field, Table


def snapshot_table(history_table: Table) -> Table:
    """Return the table definition extended with ``state_count``, the number of versions per key."""
    return replace(
        history_table, fields=(*history_table.fields, Field("state_count", "bigint"))
    )


def _get_latest_states(sources: Sources, table: Table) -> DataFrame:
    value_struct = struct(*(field.name for field in table.fields_except(table.key)))
    grouped = sources.history(table).groupBy(table.key)
    latest_df = grouped.agg(
        max_by(value_struct, COMMITTED_COL).alias("last"),
        count_distinct(COMMITTED_COL).alias("states"),
    )
    return latest_df.selectExpr(table.key, "last.*", "states AS state_count")


def write_snapshot(sources: Sources, as_of: datetime, store: TableStore) -> None:
    """Write each row's latest version committed by ``as_of``, publishing all tables together."""
    jobs = (
        partial(
            store.rewrite,
            snapshot_table(table),
            _get_latest_states(sources.at(as_of), table),
        )
        for table in HISTORY_TABLES
    )
    store.publish(*run_concurrently(sources.spark, jobs))
