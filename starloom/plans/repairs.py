"""Retries and backfills for lines that incremental runs missed. Watermarks are not changed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starloom.functions.dates import DateRange
from starloom.operators.joins import KeyFilter
from starloom.plans.batches import REJECT
from starloom.plans.dimensions import DateDimensionLoader, load_dimensions
from starloom.plans.facts import classify_facts, merge_facts
from starloom.plans.run import Run
from starloom.plans.scope import build_scope_from_ids, build_scope_from_predicates
from starloom.sources.order_system import INITIAL_WATERMARK, Sources
from starloom.sources.scratch import Scratch
from starloom.warehouse.schema import FACT_SALES, QUARANTINE
from starloom.warehouse.star import with_date_attributes
from starloom.warehouse.state import Warehouse


def get_quarantined_lines(warehouse: Warehouse) -> DataFrame:
    """Return rejected lines not yet in the fact table, with how many runs rejected each."""
    quarantine = warehouse.read(QUARANTINE)
    loaded = warehouse.read_near(
        FACT_SALES, KeyFilter(quarantine, "nk_detalhe"), "nk_detalhe"
    )
    rejected = quarantine.groupBy("nk_detalhe").agg(
        expr("int(count(DISTINCT run_ts)) AS times_rejected")
    )
    return rejected.join(loaded, "nk_detalhe", "left_anti")


def retry_quarantined(run: Run, sources: Sources, calendar: DateRange) -> DataFrame:
    """Extend the date dimension, then retry quarantined lines using their current source state.

    Returns each line's ``outcome``: ``loaded``, ``rejected`` again, or ``gone`` if it is no longer
    in the source extract.
    """
    load_dimensions(run, sources, [DateDimensionLoader(calendar)])
    scratch = Scratch(sources.spark)
    pending = scratch.keep(get_quarantined_lines(run.warehouse))
    scope = build_scope_from_ids(sources, pending, "nk_detalhe", scratch)
    facts = classify_facts(run, scope, INITIAL_WATERMARK).join(
        pending, "nk_detalhe", "left_semi"
    )
    last_key = run.warehouse.last_key(FACT_SALES)
    batch = merge_facts(run, facts, scratch, is_bulk=scope.sources.is_bulk)

    # Read the inserts back from storage: reusing a bulk batch would reshuffle all their columns.
    inserted = scope.stored_facts(run.warehouse).where(
        f"{FACT_SALES.surrogate} > {last_key}"
    )
    loaded = with_date_attributes(
        inserted, run.warehouse, "data_completa AS data_venda"
    ).selectExpr(
        "nk_detalhe", "'loaded' AS outcome", "sk_venda", "data_venda", "receita_liquida"
    )
    rejected = batch.marked(REJECT).selectExpr("nk_detalhe", "'rejected' AS outcome")
    retried = loaded.unionByName(rejected, allowMissingColumns=True)
    return pending.join(retried, "nk_detalhe", "left").fillna({"outcome": "gone"})


def backfill_year(run: Run, sources: Sources, year: int) -> dict[str, int]:
    """Load all lines sold in ``year``, ignoring the watermark; return counts per merge action."""
    with Scratch(sources.spark) as scratch:
        scope = build_scope_from_predicates(
            sources, f"year(order_date) = {year}", "false", scratch
        )
        facts = classify_facts(run, scope, INITIAL_WATERMARK).where(
            f"year(data_venda) = {year}"
        )
        return merge_facts(run, facts, scratch, is_bulk=scope.sources.is_bulk).counts
