"""Source pruning for incremental fact loads.

Whether a line changed depends on the latest version of both the line and its order, so the change
filter can only be applied after both histories are deduplicated and joined. Without pruning, a
nightly load would shuffle the entire order history. This module first finds the candidate lines
using only scans, then filters out all other rows before the first shuffle.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from starloom.functions.dates import sql_literal
from starloom.operators.joins import KeyFilter
from starloom.sources.narrowing import is_selective
from starloom.sources.order_system import ORDER_DETAILS, ORDER_HEADERS, Sources
from starloom.sources.scratch import COMPACT_PARQUET_OPTIONS, Scratch
from starloom.warehouse.schema import FACT_SALES
from starloom.warehouse.state import Warehouse

_LINE_ID = ORDER_DETAILS.key
_ORDER_ID = ORDER_HEADERS.key

# Pruning reads only IDs and avoids shuffling full rows, so it pays off even when most orders match.
_MAX_ORDER_SHARE = 0.75


@dataclass(frozen=True)
class SourceScope:
    """Pruned sources that are complete for the lines in scope but may omit any others."""

    sources: Sources
    lines: KeyFilter | None = None

    def stored_facts(self, warehouse: Warehouse) -> DataFrame:
        """Read the stored facts that may match the lines in scope."""
        if self.lines:
            return warehouse.read_near(FACT_SALES, self.lines, FACT_SALES.key)
        return warehouse.read(FACT_SALES)


def build_scope_from_ids(
    sources: Sources, ids: DataFrame, key: str, scratch: Scratch
) -> SourceScope:
    """Scope to the full history of the lines in ``ids`` and of every order they belonged to."""
    line_filter = KeyFilter(ids, key)
    details = line_filter.near(sources.history(ORDER_DETAILS), _LINE_ID)
    order_filter = KeyFilter(
        scratch.keep(details.select(_ORDER_ID), COMPACT_PARQUET_OPTIONS), _ORDER_ID
    )
    headers = order_filter.near(sources.history(ORDER_HEADERS), _ORDER_ID)
    pruned = sources.with_rows({ORDER_DETAILS: details, ORDER_HEADERS: headers})
    return SourceScope(pruned.measured(order_filter.count), line_filter)


def build_scope_from_predicates(
    sources: Sources, header_predicate: str, line_predicate: str, scratch: Scratch
) -> SourceScope:
    """Scope to lines where any version of the line or its order header matches its SQL predicate."""
    details = sources.history(ORDER_DETAILS)
    headers = sources.history(ORDER_HEADERS)
    if not is_selective(headers, header_predicate, _MAX_ORDER_SHARE):
        return SourceScope(sources.measured())
    order_lines = KeyFilter(headers.where(header_predicate), _ORDER_ID).near(
        details, _ORDER_ID
    )
    ids = details.where(line_predicate).unionByName(
        order_lines.where(f"NOT ({line_predicate})")
    )
    ids = scratch.keep(ids.select(_LINE_ID), COMPACT_PARQUET_OPTIONS)
    return build_scope_from_ids(sources, ids, _LINE_ID, scratch)


def scope_of_changes(
    sources: Sources, column: str, watermark: datetime, scratch: Scratch
) -> SourceScope:
    """Scope to lines where any version of the line or its order has ``column`` > ``watermark``."""
    is_new = f"{column} > {sql_literal(watermark)}"
    return build_scope_from_predicates(sources, is_new, is_new, scratch)
