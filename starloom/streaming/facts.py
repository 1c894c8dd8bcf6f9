"""Load the sales fact table from a stream of order line changes."""

from pyspark.sql import DataFrame

from starloom.operators.changes import compute_net_changes
from starloom.operators.joins import KeyFilter
from starloom.plans import batches
from starloom.plans.facts import (
    IS_ORPHAN,
    LOAD_ORDER,
    OPTIONAL_FOREIGN_KEY_RULES,
    REFRESHED_COLUMNS,
    build_fact_rows,
    quarantine,
)
from starloom.plans.run import Run
from starloom.sources.order_system import Sources
from starloom.sources.scratch import Scratch
from starloom.streaming.feeds import (
    cached,
    process_available_batches,
    repartition_across_cores,
)
from starloom.warehouse.extracts import rename_line_columns, compute_line_measures
from starloom.warehouse.schema import FACT_SALES, FIRST_COMMIT_COL, LAST_COMMIT_COL
from starloom.warehouse.star import get_product_costs_with_keys, get_orders_with_keys

_KEY = FACT_SALES.key
_IMMUTABLE_COLUMNS = (_KEY, FACT_SALES.surrogate, "data_carga")


def _apply_by_commit_order(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Take refreshed measures from the latest commit and other mutable columns from the earliest."""
    is_later = f"new.{LAST_COMMIT_COL} > {LAST_COMMIT_COL}"
    is_earlier = f"new.{FIRST_COMMIT_COL} < {FIRST_COMMIT_COL}"
    update_conditions = {
        field.name: is_later if field.name in REFRESHED_COLUMNS else is_earlier
        for field in FACT_SALES.fields_except(*_IMMUTABLE_COLUMNS)
    }
    new_values_df = updates.selectExpr(
        _KEY, f"struct({', '.join(update_conditions)}) AS new"
    )
    merge_exprs = (
        f"if({condition}, new.{name}, {name}) AS {name}"
        for name, condition in update_conditions.items()
    )
    return stored.join(new_values_df, _KEY).selectExpr(
        *_IMMUTABLE_COLUMNS, *merge_exprs
    )


def _load_batch(
    run: Run, lines_df: DataFrame, orders_df: DataFrame, costs_df: DataFrame
) -> None:
    warehouse = run.warehouse
    batch_orders_df = KeyFilter(lines_df, "nk_pedido").near(orders_df, "nk_pedido")
    measures_df = compute_line_measures(
        repartition_across_cores(lines_df), batch_orders_df, costs_df, how="left"
    )
    with cached(build_fact_rows(run, measures_df)) as facts_df, Scratch(
        warehouse.spark
    ) as scratch:
        quarantine(run, facts_df.where(IS_ORPHAN))

        valid_df = facts_df.where(f"NOT ({IS_ORPHAN})")
        changes_df = compute_net_changes(
            valid_df, _KEY, [FIRST_COMMIT_COL], REFRESHED_COLUMNS
        )
        stored_df = warehouse.read_near(FACT_SALES, KeyFilter(valid_df, _KEY), _KEY)
        classified_df = batches.classify_upserts(
            batches.with_stored_partition(changes_df, stored_df, FACT_SALES)
        )
        batch = run.stage(
            FACT_SALES, classified_df, LOAD_ORDER, scratch, OPTIONAL_FOREIGN_KEY_RULES
        )
        run.publish(batches.write_upserts(warehouse, batch, _apply_by_commit_order))


def stream_facts(
    details: DataFrame, sources: Sources, run: Run, checkpoint: str
) -> None:
    """Upsert a stream of order line changes into the fact table, committing each micro-batch.

    The result is the same as loading each line's valid changes in commit order. Changes with no
    matching date, product or customer in the dimensions are quarantined. Orders and costs are
    read from ``sources`` once, at startup.
    """
    with Scratch(sources.spark) as scratch:
        orders_df = scratch.keep(get_orders_with_keys(sources, run.warehouse))
        costs_df = scratch.keep(get_product_costs_with_keys(sources, run.warehouse))
        process_available_batches(
            details,
            checkpoint,
            lambda batch_df: _load_batch(
                run, rename_line_columns(batch_df), orders_df, costs_df
            ),
        )
