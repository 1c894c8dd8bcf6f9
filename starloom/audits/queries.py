"""Audit queries that run against a source table directory or a replay of its yearly loads."""

from pyspark.sql import DataFrame, SparkSession

from starloom.audits import constraints, customers, integrity, orders
from starloom.operators.joins import union_all
from starloom.plans.dimensions import CUSTOMER_LOADER
from starloom.plans.replay import (
    FIRST_RUN,
    LAST_RUN,
    SECOND_RUN,
    YEARLY_RUNS,
    Replay,
    with_run_timestamp,
)
from starloom.sources.order_system import Sources


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find keys that occur in more than one source row."""
    return constraints.find_duplicate_source_keys(
        Sources.from_parquet(spark, source_dir)
    )


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count nulls per column of the sales extract."""
    return constraints.count_sales_nulls(Sources.from_parquet(spark, source_dir))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find source foreign keys that have no matching parent row."""
    return constraints.find_orphaned_source_keys(
        Sources.from_parquet(spark, source_dir)
    )


def conform_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find extracted values that exceed the length or numeric range of their warehouse column."""
    return constraints.conform_extracts(Sources.from_parquet(spark, source_dir)).misfits


def check_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the constraint violations in a fully loaded warehouse."""
    return integrity.check_star_schema(Replay(spark, source_dir).refresh(LAST_RUN))


def customer_fanout_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find customers that fan out to multiple versions in a single load."""
    return customers.find_customer_fanout(Sources.from_parquet(spark, source_dir))


def customer_own_address(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve each customer's address through its owner and flag mismatches with the extract."""
    return customers.resolve_owner_addresses(Sources.from_parquet(spark, source_dir))


def order_charge_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each order header against the sum of its lines."""
    return orders.reconcile_order_charges(Sources.from_parquet(spark, source_dir))


def promotion_terms_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the sales lines that violate each offer's terms."""
    return orders.find_offer_violations(Sources.from_parquet(spark, source_dir))


def stale_customer_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find customer dimension attributes that differ from the source after the yearly loads."""
    replay = Replay(spark, source_dir)
    warehouse = replay.load_dimensions([CUSTOMER_LOADER], *YEARLY_RUNS)
    return customers.find_stale_attributes(replay.sources, warehouse)
