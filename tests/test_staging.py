"""Test that a fact load stages only the data needed by the fact and quarantine tables."""

from starloom.plans.dimensions import get_dimension_loaders, load_dimensions
from starloom.plans.facts import classify_facts, merge_facts
from starloom.plans.refresh import start_run
from starloom.plans.scope import SourceScope
from starloom.sources.order_system import INITIAL_WATERMARK
from starloom.warehouse.extracts import DEFAULT_CALENDAR
from starloom.warehouse.schema import FACT_SALES, FIRST_COMMIT_COL, QUARANTINE
from tests.support import at, make_customer, line, order, product, has_same_rows


def test_only_rejected_lines_are_staged_with_dimension_natural_keys(
    spark, make_sources, tmp_path, scratch
):
    sources = make_sources(
        products=[product()],
        customer_accounts=[make_customer()],
        order_headers=[order(territory_id=5), order(2, customer=9)],
        order_details=[line(1, 1, on="2012-03-04"), line(2, 2, order=2)],
    )
    run = start_run(sources, str(tmp_path), at("2013-01-01"))
    load_dimensions(run, sources, get_dimension_loaders(DEFAULT_CALENDAR))
    batch = merge_facts(
        run, classify_facts(run, SourceScope(sources), INITIAL_WATERMARK), scratch
    )

    natural_keys = ["nk_detalhe", "nk_produto", "nk_cliente"]
    facts_df = run.warehouse.read(FACT_SALES).select(
        "nk_detalhe", "sk_cliente", FIRST_COMMIT_COL
    )
    assert has_same_rows(facts_df, [(1, 1, at("2012-03-04"))])
    assert has_same_rows(
        run.warehouse.read(QUARANTINE).select(*natural_keys), [(2, 1, 9)]
    )
    assert [violation.column for violation in batch.violations] == ["nk_territorio"]
    staged_df = spark.read.parquet(*batch.rows.inputFiles())
    assert has_same_rows(staged_df.select(*natural_keys), [(1, None, None), (2, 1, 9)])
    assert FIRST_COMMIT_COL not in staged_df.columns
