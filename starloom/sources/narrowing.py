"""Prune the history of unchanged keys before the first shuffle.

Whether a row changed depends on its latest version, so a watermark can only be applied after
deduplication. However, only keys with some version modified after the watermark can qualify, and
a scan with predicate pushdown finds those. These functions return sources with the full history
of such keys, plus a few false positives. Callers must still apply the watermark to the latest
versions.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from starloom.functions.dates import sql_literal
from starloom.operators.changes import filter_after_watermark
from starloom.operators.joins import KeyBitmap, KeyFilter, union_all
from starloom.sources.order_system import (
    INITIAL_WATERMARK,
    CUSTOMER_ACCOUNTS,
    ENTITY_ADDRESSES,
    PERSON_CONTACTS,
    PERSONS,
    MODIFIED_COL,
    STORES,
    Sources,
)
from starloom.sources.tables import Table

# Above this fraction of matching rows, pruning related tables costs more than it saves.
MAX_SELECTIVITY = 0.5

_ENTITY_ID = PERSONS.key


def is_selective(
    df: DataFrame, condition: str, max_selectivity: float = MAX_SELECTIVITY
) -> bool:
    """Return whether the SQL ``condition`` is selective enough to justify pruning other tables."""
    match_count, total_count = df.selectExpr(
        f"count_if({condition})", "count(*)"
    ).first()
    return match_count <= total_count * max_selectivity


def filter_to_changed_keys(
    sources: Sources, watermark: datetime | None, *tables: Table
) -> Sources:
    """Prune tables that share a key to the keys modified after ``watermark`` in any of them."""
    if watermark in (None, INITIAL_WATERMARK):
        return sources
    key = tables[0].key
    key_filter = KeyFilter(
        union_all(_get_changed_ids(sources, table, watermark) for table in tables), key
    )
    return sources.with_rows(
        {table: key_filter.near(sources.history(table), key) for table in tables}
    )


def filter_to_changed_customers(
    sources: Sources, watermark: datetime | None
) -> Sources:
    """Prune the customer tables to customers whose account, person or store may have changed."""
    accounts_df, key = sources.history(CUSTOMER_ACCOUNTS), CUSTOMER_ACCOUNTS.key
    if watermark in (None, INITIAL_WATERMARK) or not is_selective(
        accounts_df, f"{MODIFIED_COL} > {sql_literal(watermark)}"
    ):
        return sources
    candidate_dfs = [_get_changed_ids(sources, CUSTOMER_ACCOUNTS, watermark)]
    for table, foreign_key in ((PERSONS, "person_id"), (STORES, "store_id")):
        changed_filter = KeyFilter(
            _get_changed_ids(sources, table, watermark), _ENTITY_ID
        )
        candidate_dfs.append(changed_filter.near(accounts_df, foreign_key).select(key))
    accounts_df = KeyFilter(union_all(candidate_dfs), key).near(accounts_df, key)

    person_ids, store_ids, customer_ids = (
        KeyBitmap(accounts_df, join_key) for join_key in ("person_id", "store_id", key)
    )
    bitmaps = {
        PERSONS: person_ids,
        PERSON_CONTACTS: person_ids,
        STORES: store_ids,
        ENTITY_ADDRESSES: customer_ids,
    }
    related_dfs = {
        table: bitmap.near(sources.history(table), _ENTITY_ID)
        for table, bitmap in bitmaps.items()
    }
    return sources.with_rows({CUSTOMER_ACCOUNTS: accounts_df} | related_dfs)


def _get_changed_ids(sources: Sources, table: Table, watermark: datetime) -> DataFrame:
    return filter_after_watermark(
        sources.history(table), MODIFIED_COL, watermark
    ).select(table.key)
