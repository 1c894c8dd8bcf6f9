"""Monitor late changes, committed so long after their modified date that a load may miss them."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starloom.functions.dates import year_month
from starloom.operators.joins import KeyFilter
from starloom.operators.merges import find_new_rows
from starloom.sources.order_system import COMMITTED_COL, ORDER_DETAILS, MODIFIED_COL
from starloom.sources.store import TableStore
from starloom.sources.tables import Table, fields
from starloom.streaming.feeds import process_available_batches

LATENESS_THRESHOLD = timedelta(hours=24)

# Append-only. Duplicates share a commit time, so they always fall in the same partition.
SEEN_CHANGES = Table(
    "seen_changes",
    fields(
        sales_order_detail_id="bigint",
        committed_at="timestamp_ntz",
        modified_date="timestamp_ntz",
        commit_month="int",
    ),
    partition="commit_month",
    gathered=True,
)
DAILY_LATENESS = Table(
    "daily_lateness",
    fields(
        stamp_day="date",
        changes="bigint",
        late_changes="bigint",
        max_delay_seconds="bigint",
    ),
)


def _update_lateness_counts(
    store: TableStore, batch_df: DataFrame, late_after: timedelta
) -> None:
    line_key = ORDER_DETAILS.key
    changes_df = batch_df.withColumn(
        "commit_month", year_month(COMMITTED_COL)
    ).selectExpr(*SEEN_CHANGES.columns)
    commit_months = changes_df.selectExpr(
        f"collect_set({SEEN_CHANGES.partition_label})"
    ).first()[0]
    seen_df = store.read_near(
        SEEN_CHANGES, KeyFilter(changes_df, line_key), line_key, commit_months
    )
    new_changes_draft = store.write(
        SEEN_CHANGES, find_new_rows(seen_df, changes_df, [line_key, COMMITTED_COL])
    )

    delay_expr = f"CAST({COMMITTED_COL} - {MODIFIED_COL} AS decimal(20,6))"
    increments_df = store.read_draft(new_changes_draft).selectExpr(
        f"CAST({MODIFIED_COL} AS date) AS stamp_day",
        "1L AS changes",
        f"bigint({delay_expr} > {late_after.total_seconds():f}) AS late_changes",
        f"bigint(floor({delay_expr})) AS max_delay_seconds",
    )
    grouped_by_day = increments_df.unionByName(store.read(DAILY_LATENESS)).groupBy(
        "stamp_day"
    )
    totals_df = grouped_by_day.agg(
        expr("sum(changes) AS changes"),
        expr("sum(late_changes) AS late_changes"),
        expr("max(max_delay_seconds) AS max_delay_seconds"),
    )
    store.publish(new_changes_draft, store.rewrite(DAILY_LATENESS, totals_df))


def stream_lateness(
    details: DataFrame,
    store: TableStore,
    checkpoint: str,
    late_after: timedelta = LATENESS_THRESHOLD,
) -> None:
    """Maintain the line change count, late change count and maximum delay per modified date."""
    process_available_batches(
        details,
        checkpoint,
        lambda batch_df: _update_lateness_counts(store, batch_df, late_after),
    )
