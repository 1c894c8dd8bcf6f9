"""Join order lines to their headers when the two arrive as separate streams."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, isnotnull

from starloom.functions.measures import prorated_charges
from starloom.functions.money import MONEY_TYPE
from starloom.operators.changes import get_latest_per_key
from starloom.operators.joins import KeyFilter, lookup
from starloom.session import run_concurrently
from starloom.sources.order_system import COMMITTED_COL, MODIFIED_COL
from starloom.sources.scratch import Scratch
from starloom.sources.store import TableStore
from starloom.streaming.feeds import process_available_batches
from starloom.streaming.state import newer_states, state_table
from starloom.warehouse.extracts import rename_line_columns, rename_order_columns

ORDER_STATES = state_table(
    "order_states",
    nk_pedido="bigint",
    data_venda="date",
    nk_cliente="bigint",
    sub_total=MONEY_TYPE,
    tax_amt=MONEY_TYPE,
    freight=MONEY_TYPE,
    order_stamp="timestamp_ntz",
    committed_at="timestamp_ntz",
)
ASSEMBLED_LINES = state_table(
    "assembled_lines",
    nk_detalhe="bigint",
    nk_pedido="bigint",
    has_header="boolean",
    data_venda="date",
    nk_cliente="bigint",
    receita_liquida=MONEY_TYPE,
    frete_rateado=MONEY_TYPE,
    imposto_rateado=MONEY_TYPE,
    modified_date="timestamp_ntz",
    line_stamp="timestamp_ntz",
    committed_at="timestamp_ntz",
)
_METADATA_COLUMNS = ("line_stamp", COMMITTED_COL)
_LINE_STATE_COLUMNS = ("nk_detalhe", "nk_pedido", "receita_liquida", *_METADATA_COLUMNS)


def _join_order_headers(lines_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    joined_df = lookup(lines_df, orders_df.drop(COMMITTED_COL), "nk_pedido")
    last_modified = greatest("line_stamp", "order_stamp")
    derived_columns = {
        "has_header": isnotnull("order_stamp"),
        MODIFIED_COL: last_modified,
    }
    return joined_df.withColumns(derived_columns | prorated_charges())


def _assemble_batch(store: TableStore, changes_df: DataFrame) -> None:
    """Upsert changed headers and lines, and rejoin the unchanged lines of changed headers."""
    changes_by_table = {
        ORDER_STATES: changes_df.where("nk_detalhe IS NULL").select(
            *ORDER_STATES.columns
        ),
        ASSEMBLED_LINES: changes_df.where("nk_detalhe IS NOT NULL").select(
            *_LINE_STATE_COLUMNS
        ),
    }
    with Scratch(store.spark) as scratch:
        delta_tasks = (
            partial(newer_states, store, *item, scratch)
            for item in changes_by_table.items()
        )
        header_delta, line_delta = run_concurrently(store.spark, delta_tasks)
        lines_to_rejoin_df = store.read_keys(
            ASSEMBLED_LINES, header_delta.entering, "nk_pedido"
        )
        lines_to_rejoin_df = lines_to_rejoin_df.join(
            line_delta.entering, "nk_detalhe", "left_anti"
        )
        lines_to_rejoin_df = scratch.keep(
            lines_to_rejoin_df.select(*_LINE_STATE_COLUMNS)
        )

        affected_df = line_delta.entering.unionByName(lines_to_rejoin_df)
        orders_df = store.read_near(
            ORDER_STATES, KeyFilter(line_delta.entering, "nk_pedido"), "nk_pedido"
        )
        orders_df = get_latest_per_key(
            orders_df.unionByName(header_delta.entering), "nk_pedido", COMMITTED_COL
        )
        superseded_df = line_delta.leaving.select(*_LINE_STATE_COLUMNS).unionByName(
            lines_to_rejoin_df
        )
        write_tasks = [
            partial(store.revise, ORDER_STATES, *header_delta),
            partial(
                store.revise,
                ASSEMBLED_LINES,
                _join_order_headers(affected_df, orders_df),
                superseded_df,
            ),
        ]
        store.publish(*run_concurrently(store.spark, write_tasks))


def stream_assembly(
    headers: DataFrame, details: DataFrame, store: TableStore, checkpoint: str
) -> None:
    """Maintain each line's latest state joined to its latest header, regardless of arrival order.

    A stream-stream join cannot retract a match when either side is updated. So the two streams
    are unioned, and each micro-batch recomputes the join for the lines and orders it changes.
    """
    orders_df = rename_order_columns(headers).withColumnRenamed(
        "order_committed_at", COMMITTED_COL
    )
    changes_df = orders_df.unionByName(
        rename_line_columns(details), allowMissingColumns=True
    )
    process_available_batches(
        changes_df, checkpoint, lambda batch_df: _assemble_batch(store, batch_df)
    )


def assembled_lines(store: TableStore) -> DataFrame:
    """Read the lines written by :func:`stream_assembly`. Header columns are null if unmatched."""
    return store.read(ASSEMBLED_LINES).drop(*_METADATA_COLUMNS)
