"""The sales fact loader."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, expr

from starloom.functions.dates import literal, sql_literal
from starloom.functions.measures import line_measures, prorated_charges
from starloom.functions.money import cast_amount
from starloom.operators.bundles import join_bundled
from starloom.operators.changes import (
    filter_after_watermark,
    deduplicate_keys,
    get_latest_per_key,
)
from starloom.operators.checks import UNKNOWN_KEY, Rule, conform_to_schema
from starloom.operators.joins import KeyBitmap, lookup_by_id
from starloom.operators.merges import find_new_rows
from starloom.plans import batches
from starloom.plans.batches import ACTION_COL, INSERT, REJECT, UPDATE, Batch
from starloom.plans.run import Run
from starloom.plans.scope import SourceScope, scope_of_changes
from starloom.session import run_concurrently, started_together
from starloom.sources.order_system import (
    INITIAL_WATERMARK,
    COMMITTED_COL,
    ORDER_DETAILS,
    MODIFIED_COL,
    Sources,
)
from starloom.sources.scratch import (
    COMPACT_PARQUET_OPTIONS,
    Scratch,
    limit_rows_per_task,
)
from starloom.sources.store import Draft
from starloom.warehouse import schema
from starloom.warehouse.extracts import (
    rename_line_columns,
    choose_order_lookup,
    compute_line_measures,
)
from starloom.warehouse.schema import FACT_SALES, QUARANTINE, REFRESHED_MEASURES
from starloom.warehouse.star import (
    get_product_costs_with_keys,
    get_orders_with_keys,
    with_surrogate_keys,
)

log = logging.getLogger(__name__)

# Conditions that reject an order line. Its other three foreign keys are nullable.
REJECTION_REASONS = {
    "missing_date": "sk_tempo IS NULL",
    "missing_product": "sk_produto IS NULL",
    "missing_customer": "sk_cliente IS NULL",
}
IS_ORPHAN = " OR ".join(REJECTION_REASONS.values())

OPTIONAL_FOREIGN_KEY_RULES = tuple(
    Rule(
        table.key, UNKNOWN_KEY, f"{table.key} IS NOT NULL AND {table.surrogate} IS NULL"
    )
    for table in schema.OPTIONAL_DIMENSIONS
)

REFRESHED_COLUMNS = (*REFRESHED_MEASURES, "data_atualizacao", schema.LAST_COMMIT_COL)
LOAD_ORDER = (MODIFIED_COL, FACT_SALES.key)

# Metadata key for the last surrogate key before a load. Set with its facts, cleared with its watermark.
_COUNTED_UNTIL_KEY = "counted_until"

ORDER_AMOUNT_COLUMNS = ("sub_total", "tax_amt", "freight")

# Columns needed to match an existing line and derive its refreshed columns.
_UPDATE_INPUT_COLUMNS = {
    FACT_SALES.key,
    ACTION_COL,
    batches.STORED_PARTITION_COL,
    "custo_padrao",
    *REFRESHED_COLUMNS,
}

# Facts reference dimensions by surrogate key, so after validation only the quarantine needs these.
_DIMENSION_NATURAL_KEYS = tuple(table.key for table in schema.SOURCED_DIMENSIONS)


def build_fact_rows(
    run: Run, priced_lines_df: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Build every fact column except ``sk_venda`` from lines joined to keyed orders and costs.

    The natural keys, ``passthrough_cols`` and orphan rows are retained.
    """
    run_ts_sql = sql_literal(run.clock)
    foreign_keys = [
        table.surrogate for table in (schema.DIM_DATE, *schema.SOURCED_DIMENSIONS)
    ]
    metadata_cols = [
        f"{run_ts_sql} AS data_carga",
        f"{run_ts_sql} AS data_atualizacao",
        f"{COMMITTED_COL} AS {schema.FIRST_COMMIT_COL}",
        f"{COMMITTED_COL} AS {schema.LAST_COMMIT_COL}",
        schema.SALE_MONTH_COL,
    ]
    keyed_df = with_surrogate_keys(priced_lines_df, run.warehouse, schema.DIM_PROMOTION)
    return conform_to_schema(
        keyed_df,
        schema.SALES_LINES,
        also=[*foreign_keys, *metadata_cols, *passthrough_cols],
    )


def build_incremental_facts(
    run: Run,
    sources: Sources,
    lines_df: DataFrame,
    mark: datetime,
    *passthrough_cols: str,
) -> DataFrame:
    """Apply :func:`build_fact_rows` where the line or its order was modified after ``mark``."""
    orders_df = get_orders_with_keys(sources, run.warehouse)
    costs_df = get_product_costs_with_keys(sources, run.warehouse)
    order_lookup_fn = choose_order_lookup(sources)
    priced_lines_df = compute_line_measures(
        lines_df,
        orders_df,
        costs_df,
        find_cost=lookup_by_id,
        find_order=order_lookup_fn,
    )
    return build_fact_rows(
        run,
        filter_after_watermark(priced_lines_df, MODIFIED_COL, mark),
        *passthrough_cols,
    )


def get_lines_with_stored_partition(
    sources: Sources, target_df: DataFrame
) -> DataFrame:
    """Return each line's latest visible version with its month partition in ``target_df``.

    A new line with a single version needs neither deduplication nor a join, so only its id is
    shuffled. The other lines are joined to the existing keys while partitioned by id, or with a
    bundled join for a bulk source.
    """
    key = ORDER_DETAILS.key
    history_df = sources.history(ORDER_DETAILS)
    duplicate_keys_df = sources.repeated(ORDER_DETAILS)
    candidate_keys = KeyBitmap(
        duplicate_keys_df.union(target_df.select(FACT_SALES.key)), key
    )
    candidates_df = candidate_keys.near(history_df, key)
    if sources.is_bulk and not target_df.isEmpty():
        latest_df = rename_line_columns(
            deduplicate_keys(candidates_df, key, COMMITTED_COL, duplicate_keys_df)
        )
        key_partitions_df = batches.get_key_partitions(target_df, FACT_SALES)
        joined_df = join_bundled(
            latest_df, key_partitions_df, FACT_SALES.key, "left", sources.line_count
        )
    else:
        latest_df = rename_line_columns(
            get_latest_per_key(candidates_df, key, COMMITTED_COL)
        )
        joined_df = batches.with_stored_partition(latest_df, target_df, FACT_SALES)
    return joined_df.unionByName(
        rename_line_columns(candidate_keys.apart(history_df, key)),
        allowMissingColumns=True,
    )


def classify_facts(run: Run, scope: SourceScope, mark: datetime) -> DataFrame:
    """Return the lines modified after the watermark as fact rows with their merge action.

    Lines are matched across all sale month partitions.
    """
    lines_df = get_lines_with_stored_partition(
        scope.sources, scope.stored_facts(run.warehouse)
    )
    facts_df = build_incremental_facts(
        run,
        scope.sources,
        lines_df,
        mark,
        batches.STORED_PARTITION_COL,
        *ORDER_AMOUNT_COLUMNS,
    )
    return batches.classify_upserts(facts_df, IS_ORPHAN)


def quarantine(run: Run, orphans: DataFrame) -> None:
    """Quarantine rejected lines with their reasons. Replaying a run adds no duplicates."""
    warehouse = run.warehouse
    run_date = run.clock.date()
    audit_cols = {
        name: expr(condition) for name, condition in REJECTION_REASONS.items()
    }
    audit_cols |= {"run_ts": literal(run.clock), "run_date": literal(run_date)}
    audit_cols[COMMITTED_COL] = col(schema.LAST_COMMIT_COL)
    existing_df = warehouse.read(QUARANTINE, [run_date.isoformat()])
    new_rejects_df = find_new_rows(
        existing_df,
        orphans.withColumns(audit_cols),
        ["run_ts", "nk_detalhe", COMMITTED_COL],
    )
    observation = Observation()
    draft = warehouse.write(
        QUARANTINE, new_rejects_df.observe(observation, expr("count(*) AS lines"))
    )
    if rejected_count := observation.get["lines"]:
        warehouse.publish(draft)
        log.warning(
            "%s: %d lines rejected, see %s",
            FACT_SALES.name,
            rejected_count,
            QUARANTINE.name,
        )


def _write_facts(
    run: Run, batch: Batch, scratch: Scratch, notes: Mapping[str, int] | None
) -> None:
    months_per_batch = run.options.months_per_batch
    if months_per_batch and batch.is_bulk:
        inserts_df = scratch.keep(batch.inserts, COMPACT_PARQUET_OPTIONS)
        batch = replace(
            batch, inserts=limit_rows_per_task(inserts_df, batch.count(INSERT))
        )
    for sub_batch in batch.split(months_per_batch) if months_per_batch else [batch]:
        draft = batches.write_overwrites(run.warehouse, sub_batch, REFRESHED_COLUMNS)
        run.publish(replace(draft, notes=notes))


def get_derived_measures(classified_df: DataFrame) -> dict[str, Column]:
    """Return the measures to recompute instead of shuffle, if the order amounts are present."""
    if not set(ORDER_AMOUNT_COLUMNS) <= set(classified_df.columns):
        return {}
    measure_types = {field.name: field.type for field in schema.MEASURE_FIELDS}
    measures = line_measures() | prorated_charges()
    return {
        name: measure.try_cast(measure_types[name])
        for name, measure in measures.items()
    }


def merge_facts(
    run: Run,
    classified_df: DataFrame,
    scratch: Scratch,
    notes: Mapping[str, int] | None = None,
    is_bulk: bool = False,
) -> Batch:
    """Quarantine orphans, insert new lines and update existing ones.

    Each row of ``classified_df`` is a single version of its line, so its first and last commit are
    the same. A line stays in its original month partition. The watermark is not updated.
    """
    derived = get_derived_measures(classified_df) | {
        schema.FIRST_COMMIT_COL: col(schema.LAST_COMMIT_COL)
    }
    insert_only = sorted(
        set(classified_df.columns) - _UPDATE_INPUT_COLUMNS - set(derived)
    )
    batch = run.stage(
        FACT_SALES,
        classified_df,
        LOAD_ORDER,
        scratch,
        OPTIONAL_FOREIGN_KEY_RULES,
        derived,
        insert_only,
        is_bulk,
        reject_only=_DIMENSION_NATURAL_KEYS,
    )
    quarantine_jobs = (
        [partial(quarantine, run, batch.marked(REJECT))] if batch.count(REJECT) else []
    )
    run_concurrently(
        scratch.spark,
        [*quarantine_jobs, partial(_write_facts, run, batch, scratch, notes)],
    )
    return batch


def _get_pending_scope(
    sources: Sources, mark: datetime, scratch: Scratch
) -> SourceScope:
    if mark == INITIAL_WATERMARK:
        return SourceScope(sources.measured())
    return scope_of_changes(sources, MODIFIED_COL, mark, scratch)


def load_facts(
    run: Run, sources: Sources, meanwhile: Callable[[], None] | None = None
) -> None:
    """Load the lines changed since the watermark, and only then advance the watermark.

    An interrupted load is safe to rerun: lines it already wrote are updated, not duplicated, and
    count as inserted once a load completes. Rejected lines do not advance the watermark.

    Change detection does not depend on the dimensions, so the ``meanwhile`` callback can load them
    concurrently. If it raises, the facts and their control row are left unchanged.
    """
    mark = run.warehouse.mark(FACT_SALES)
    with Scratch(sources.spark) as scratch:
        find_changes = partial(_get_pending_scope, sources, mark, scratch)
        with started_together(sources.spark, [find_changes]) as results:
            if meanwhile:
                meanwhile()
            with run.loading(FACT_SALES):
                scope = next(results)
                _merge_and_update_control(
                    run, classify_facts(run, scope, mark), scope.sources, scratch
                )


def _merge_and_update_control(
    run: Run, pending_df: DataFrame, sources: Sources, scratch: Scratch
) -> None:
    """Merge the pending facts from ``sources``, then publish their row counts and the watermark."""
    warehouse = run.warehouse
    last_key = warehouse.last_key(FACT_SALES)
    last_counted_key = warehouse.notes(FACT_SALES).get(_COUNTED_UNTIL_KEY, last_key)
    batch = merge_facts(
        run,
        pending_df,
        scratch,
        {_COUNTED_UNTIL_KEY: last_counted_key},
        sources.is_bulk,
    )

    updated_count = batch.count(UPDATE)
    recovered_count = 0
    if last_counted_key < last_key:
        is_uncounted = col(FACT_SALES.surrogate).between(last_counted_key + 1, last_key)
        uncounted_df = warehouse.read(FACT_SALES).where(is_uncounted)
        updated_count = (
            batch.marked(UPDATE).join(uncounted_df, FACT_SALES.key, "left_anti").count()
        )
        recovered_count = uncounted_df.count()
    mark = batch.advance(warehouse.mark(FACT_SALES), sources.complete_until)
    run.publish(
        Draft(FACT_SALES, notes={}),
        run.note(batch, mark, updated_count, recovered_count),
    )


def preview_facts(run: Run, sources: Sources) -> DataFrame:
    """Dry-run :func:`load_facts`, returning each pending line's merge action and revenue change."""
    mark = run.warehouse.mark(FACT_SALES)
    scope = _get_pending_scope(sources, mark, Scratch(sources.spark))
    pending_df = classify_facts(run, scope, mark)
    measures_sql = f"struct({', '.join(REFRESHED_MEASURES)})"
    existing_df = scope.stored_facts(run.warehouse).selectExpr(
        "nk_detalhe", f"{measures_sql} AS stored"
    )
    revenue_change_sql = f"if({ACTION_COL} = '{REJECT}', 0, receita_liquida - coalesce(stored.receita_liquida, 0))"
    return pending_df.join(existing_df, "nk_detalhe", "left").select(
        "nk_detalhe",
        MODIFIED_COL,
        ACTION_COL,
        expr(
            f"if({ACTION_COL} = '{UPDATE}', {measures_sql} <> stored, NULL) AS measures_differ"
        ),
        cast_amount(revenue_change_sql).alias("revenue_change"),
    )
