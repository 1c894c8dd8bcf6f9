"""State tables that hold the latest committed record for each key in a stream."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from starloom.operators.changes import get_latest_per_key
from starloom.operators.joins import KeyFilter
from starloom.sources.order_system import COMMITTED_COL
from starloom.sources.scratch import Scratch
from starloom.sources.store import TableStore
from starloom.sources.tables import Table, fields


def state_table(name: str, **columns: str) -> Table:
    """Define a table keyed and sorted by its first column, enabling data skipping on reads."""
    key = next(iter(columns))
    return Table(name, fields(**columns), key=key, gathered=True, sort_by=(key,))


class StateDelta(NamedTuple):
    """A batch's rows to upsert (``entering``) and the stored rows they supersede (``leaving``)."""

    entering: DataFrame
    leaving: DataFrame


def newer_states(
    store: TableStore, table: Table, changes: DataFrame, scratch: Scratch
) -> StateDelta:
    """Build a delta from each key's latest change, if it is new or newer than the stored row."""
    key = table.key
    latest_df = scratch.keep(get_latest_per_key(changes, key, COMMITTED_COL))
    stored_df = store.read_near(table, KeyFilter(latest_df, key), key)
    joined_df = latest_df.join(
        stored_df.selectExpr(key, "struct(*) AS stored"), key, "left"
    )
    newer_df = scratch.keep(
        joined_df.where(f"stored IS NULL OR {COMMITTED_COL} > stored.{COMMITTED_COL}")
    )
    return StateDelta(
        newer_df.drop("stored"), newer_df.where("stored IS NOT NULL").select("stored.*")
    )
