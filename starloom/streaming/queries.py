"""Queries that run the streaming jobs on the change history in a directory of source tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.replay import LAST_RUN, AS_OF_DATE, Replay
from starloom.sources.order_system import (
    ORDER_DETAILS,
    ORDER_HEADERS,
    PRODUCTS,
    Sources,
)
from starloom.sources.store import TableStore
from starloom.streaming import facts, lateness, orders, products, summaries
from starloom.streaming.replay import seed_dimensions, replay_histories
from starloom.warehouse.star import facts_by_natural_key


def stream_product_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one version per product change, valid from its commit time until the next one."""
    sources = Sources.from_parquet(spark, source_dir)
    store = TableStore.temporary(spark)
    job = partial(products.stream_versions, sources=sources, store=store)
    replay_histories(sources, [PRODUCTS], job)
    return products.product_versions(store)


def stream_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly order counts and revenue after streaming all order line changes."""
    sources = Sources.from_parquet(spark, source_dir)
    store = TableStore.temporary(spark)
    job = partial(summaries.stream_months, sources=sources, store=store)
    replay_histories(sources, [ORDER_DETAILS], job)
    return summaries.monthly_revenue(store)


def stream_customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return customer RFM segments as of the start of 2015 after streaming all order headers."""
    sources = Sources.from_parquet(spark, source_dir)
    store = TableStore.temporary(spark)
    job = partial(summaries.stream_customers, sources=sources, store=store)
    replay_histories(sources, [ORDER_HEADERS], job)
    return summaries.get_customer_segments(store, AS_OF_DATE)


def stream_order_assembly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order lines joined to their headers after streaming both tables."""
    sources = Sources.from_parquet(spark, source_dir)
    store = TableStore.temporary(spark)
    job = partial(orders.stream_assembly, store=store)
    replay_histories(sources, [ORDER_HEADERS, ORDER_DETAILS], job)
    return orders.assembled_lines(store)


def stream_late_change_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily metrics on line changes committed more than a day after their modified date."""
    sources = Sources.from_parquet(spark, source_dir)
    store = TableStore.temporary(spark)
    replay_histories(
        sources, [ORDER_DETAILS], partial(lateness.stream_lateness, store=store)
    )
    return store.read(lateness.DAILY_LATENESS)
