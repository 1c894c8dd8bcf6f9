"""Test the streaming jobs with out-of-order changes, duplicates and mid-batch failures."""

from datetime import date
from functools import partial
from random import Random
from uuid import uuid4

import pytest
from pyspark.errors import StreamingQueryException

from starloom.plans.refresh import start_run
from starloom.plans.replay import LAST_RUN, AS_OF_DATE
from starloom.sources.order_system import (
    ORDER_DETAILS,
    ORDER_HEADERS,
    PRODUCTS,
    Sources,
)
from starloom.sources.store import TableStore
from starloom.streaming import facts, lateness, orders, products, sql, summaries
from starloom.streaming.feeds import read_change_stream
from starloom.streaming.replay import seed_dimensions
from starloom.warehouse.schema import FACT_SALES, QUARANTINE
from starloom.warehouse.star import facts_by_natural_key
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    at,
    make_customer,
    line,
    matches_sql,
    order,
    product,
    has_same_rows,
    count_written_rows,
    values,
    write_rows,
)


@pytest.fixture
def sources(spark, odd_dir):
    return Sources.from_parquet(spark, odd_dir)


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a function that runs a job on two overlapping, randomly ordered files per table.

    The job fails right after it first publishes ``output_table``, before Spark commits the
    micro-batch, and is then restarted from its checkpoint.
    """

    def run_with_restart(job, output_table, *source_tables):
        for table in source_tables:
            rows = generate_edge_case_tables()[table.name]
            Random(5).shuffle(rows)
            (tmp_path / table.name).mkdir()
            write_rows(
                tmp_path / table.name / "a.parquet", table, rows[: len(rows) * 3 // 5]
            )
            write_rows(
                tmp_path / table.name / "b.parquet", table, rows[len(rows) * 2 // 5 :]
            )
        streams = [
            read_change_stream(spark, str(tmp_path / table.name), table, 1)
            for table in source_tables
        ]
        start_job = partial(job, *streams, checkpoint=str(tmp_path / "checkpoint"))
        original_publish = TableStore.publish

        def publish_then_fail(store, *drafts):
            original_publish(store, *drafts)
            if output_table in (draft.table for draft in drafts):
                raise OSError("the job was killed")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="killed"
        ):
            patch.setattr(TableStore, "publish", publish_then_fail)
            start_job()
        start_job()

    return run_with_restart


def test_product_versions(deliver, sources, store, odd_dir):
    job = partial(products.stream_versions, sources=sources, store=store)
    deliver(job, products.PRODUCT_VERSIONS, PRODUCTS)
    assert matches_sql(
        products.product_versions(store), sql.STREAM_PRODUCT_VERSIONS, odd_dir
    )


def test_monthly_revenue(deliver, sources, store, odd_dir):
    job = partial(summaries.stream_months, sources=sources, store=store)
    deliver(job, summaries.MONTHLY_REVENUE, ORDER_DETAILS)
    assert matches_sql(
        summaries.monthly_revenue(store), sql.STREAM_MONTHLY_REVENUE, odd_dir
    )


def test_customer_segments(deliver, sources, store, odd_dir):
    job = partial(summaries.stream_customers, sources=sources, store=store)
    deliver(job, summaries.CUSTOMER_ACTIVITY, ORDER_HEADERS)
    assert matches_sql(
        summaries.get_customer_segments(store, AS_OF_DATE),
        sql.STREAM_CUSTOMER_RFM,
        odd_dir,
    )


def test_order_assembly(deliver, store, odd_dir):
    job = partial(orders.stream_assembly, store=store)
    deliver(job, orders.ORDER_STATES, ORDER_HEADERS, ORDER_DETAILS)
    assert matches_sql(
        orders.assembled_lines(store), sql.STREAM_ORDER_ASSEMBLY, odd_dir
    )


def test_lateness(deliver, store, odd_dir):
    deliver(
        partial(lateness.stream_lateness, store=store),
        lateness.DAILY_LATENESS,
        ORDER_DETAILS,
    )
    assert matches_sql(
        store.read(lateness.DAILY_LATENESS), sql.STREAM_LATE_CHANGE_MONITOR, odd_dir
    )


LATER_DATE = "2013-01-01"
# IDs of filler rows that later batches never modify.
BULK_IDS = range(100, 600)


@pytest.fixture
def feed(spark, store, tmp_path):
    """Return a function that runs a job on a new batch and counts rows written per output table."""

    def run_batch(job, rows_by_table, *output_tables):
        counts_before = [count_written_rows(store, table) for table in output_tables]
        for table, rows in rows_by_table.items():
            (tmp_path / table.name).mkdir(exist_ok=True)
            write_rows(tmp_path / table.name / f"{uuid4().hex}.parquet", table, rows)
        streams = (
            read_change_stream(spark, str(tmp_path / table.name), table)
            for table in rows_by_table
        )
        job(*streams, checkpoint=str(tmp_path / "checkpoint"))
        return [
            count_written_rows(store, table) - before
            for table, before in zip(output_tables, counts_before, strict=True)
        ]

    return run_batch


def test_out_of_order_change_corrects_insert_only_columns_of_one_fact(
    feed, make_sources, store
):
    sources = make_sources(
        products=[product(cost=1), product(2, cost=5)],
        customer_accounts=[make_customer()],
        order_headers=[order(1, "2012-01-05"), order(2, "2012-02-05")],
    )
    run = start_run(sources, store.location, LAST_RUN)
    seed_dimensions(run, sources)
    job = partial(facts.stream_facts, sources=sources, run=run)
    feed(
        job,
        {
            ORDER_DETAILS: [
                line(1, 30, 2, 2, on=LATER_DATE),
                *(line(n, 1) for n in BULK_IDS),
            ]
        },
    )
    late_changes = [line(1, 10), line(1, 99, order=9, on="2014-01-01")]
    assert feed(job, {ORDER_DETAILS: late_changes}, FACT_SALES, QUARANTINE) == [2, 1]
    fact_df = facts_by_natural_key(run.warehouse).where("nk_detalhe = 1")
    assert values(
        fact_df, "data_venda", "custo_padrao", "receita_liquida", "custo_total"
    ) == [(date(2012, 1, 5), 1, 30, 5)]


def test_late_product_change_rewrites_only_preceding_version(feed, make_sources, store):
    job = partial(products.stream_versions, sources=make_sources(), store=store)
    feed(
        job,
        {
            PRODUCTS: [
                product(cost=1),
                product(cost=3, on="2014-01-01"),
                *map(product, BULK_IDS),
            ]
        },
    )
    assert feed(
        job, {PRODUCTS: [product(cost=2, on=LATER_DATE)]}, products.PRODUCT_VERSIONS
    ) == [3]
    versions_df = products.product_versions(store).where("nk_produto = 1")
    assert has_same_rows(
        versions_df.select("custo_padrao", "valid_to", "registro_atual"),
        [(1, at(LATER_DATE), False), (2, at("2014-01-01"), False), (3, None, True)],
    )


def test_moved_line_updates_only_old_and_new_months(feed, make_sources, store):
    sources = make_sources(
        products=[product()],
        customer_accounts=[make_customer()],
        order_headers=[order(month, f"2012-0{month}-05") for month in (1, 2, 3)],
    )
    job = partial(summaries.stream_months, sources=sources, store=store)
    feed(
        job,
        {
            ORDER_DETAILS: [
                line(1, 10),
                line(2, 5, 2),
                *(line(n, 1, 3) for n in BULK_IDS),
            ]
        },
    )
    tables = summaries.LINE_MONTHS, summaries.MONTHLY_REVENUE
    assert feed(
        job, {ORDER_DETAILS: [line(1, 20, order=2, on=LATER_DATE)]}, *tables
    ) == [2, 3]
    assert has_same_rows(
        summaries.monthly_revenue(store),
        [(2012, 2, 2, 1, 25, 25), (2012, 3, 500, 1, 500, 500)],
    )
    assert feed(job, {ORDER_DETAILS: [line(1, 10)]}, *tables) == [0, 0]


def test_reassigned_order_updates_only_old_and_new_customers(feed, make_sources, store):
    ids = [1, 2, *BULK_IDS]
    sources = make_sources(
        products=[product()],
        customer_accounts=[make_customer(n) for n in ids],
        order_details=[line(n, 10 * n, order=n) for n in ids],
    )
    job = partial(summaries.stream_customers, sources=sources, store=store)
    initial_orders = [
        order(1, "2014-01-01"),
        order(2, "2014-12-31"),
        *(order(n, customer=n) for n in BULK_IDS),
    ]
    feed(job, {ORDER_HEADERS: initial_orders})
    update_batch = {ORDER_HEADERS: [order(2, "2014-12-31", customer=2, on=LATER_DATE)]}
    assert feed(
        job, update_batch, summaries.CUSTOMER_ORDERS, summaries.CUSTOMER_ACTIVITY
    ) == [2, 3]
    assert has_same_rows(
        summaries.get_customer_segments(store, AS_OF_DATE).where("nk_cliente < 3"),
        [
            (1, date(2014, 1, 1), 365, 1, 10, "Ocasional"),
            (2, date(2014, 12, 31), 1, 1, 20, "Ocasional"),
        ],
    )


def test_late_header_rewrites_only_its_own_lines(feed, store):
    job = partial(orders.stream_assembly, store=store)
    lines = [line(1, 30), *(line(n, 1, order=n) for n in BULK_IDS)]
    feed(job, {ORDER_HEADERS: [order(n) for n in BULK_IDS], ORDER_DETAILS: lines})
    columns = "has_header", "frete_rateado", "modified_date"
    unmatched_df = orders.assembled_lines(store).where("nk_detalhe = 1")
    assert values(unmatched_df, *columns) == [(False, None, at("2012-01-01"))]

    header_batch = {
        ORDER_HEADERS: [order(sub_total=120, freight=8, on=LATER_DATE)],
        ORDER_DETAILS: [],
    }
    assert feed(job, header_batch, orders.ORDER_STATES, orders.ASSEMBLED_LINES) == [
        1,
        2,
    ]
    joined_df = orders.assembled_lines(store).where("nk_detalhe = 1")
    assert values(joined_df, *columns) == [(True, 2, at(LATER_DATE))]


def test_change_is_late_only_when_delay_exceeds_one_day(feed, store):
    commit_times = ["2012-01-02", "2012-01-02 00:00:00.5", "2012-01-02 00:00:00.5"]
    changes = [
        line(1, 1, on=commit_time, stamp="2012-01-01") for commit_time in commit_times
    ]
    early_change = line(2, 1, on="2012-02-29 23:59:59.5", stamp="2012-03-01")
    feed(
        partial(lateness.stream_lateness, store=store),
        {ORDER_DETAILS: [*changes, early_change]},
    )
    assert has_same_rows(
        store.read(lateness.DAILY_LATENESS),
        [(date(2012, 1, 1), 2, 1, 86_400), (date(2012, 3, 1), 1, 0, -1)],
    )
