"""Report entry points that run on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.joins import union_all
from starloom.plans.replay import AS_OF_DATE, YEARLY_RUNS, Replay, with_run_timestamp
from starloom.reports import breakdowns, estimates, product_history
from starloom.sources.order_system import Sources
from starloom.sources.store import TableStore
from starloom.warehouse.star import SourceStarSchema


def _build_source_star(spark: SparkSession, source_dir: str) -> SourceStarSchema:
    return SourceStarSchema(Sources.from_parquet(spark, source_dir))


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate sales by year, region and category, including all subtotals."""
    return breakdowns.sales_cube(Sources.from_parquet(spark, source_dir))


def daily_revenue_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue for every territory and calendar day, with running totals."""
    return breakdowns.daily_revenue(Sources.from_parquet(spark, source_dir))


def top_products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten products per category and year."""
    return breakdowns.top_products_by_category(Sources.from_parquet(spark, source_dir))


def customer_revenue_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank all customers by revenue and compute their cumulative share."""
    return breakdowns.revenue_concentration(Sources.from_parquet(spark, source_dir))


def rfm_segment_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize customer transitions between RFM segments during 2014."""
    return breakdowns.segment_migration(Sources.from_parquet(spark, source_dir), 2014)


def product_validity_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each product's validity periods of unchanged price, cost and subcategory."""
    return product_history.build_validity_periods(
        Sources.from_parquet(spark, source_dir)
    )


def margin_at_sale_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare category margins at current costs and at costs as of the sale date."""
    return product_history.margin_at_sale_date(Sources.from_parquet(spark, source_dir))


def approx_average_ticket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate order count and average order value by month and category."""
    return estimates.estimate_average_ticket(Sources.from_parquet(spark, source_dir))


def approx_customer_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct buyers per territory and period from stored monthly sketches."""
    store = TableStore.temporary(spark)
    estimates.store_buyer_sketches(Sources.from_parquet(spark, source_dir), store)
    return estimates.estimate_customer_reach(store)


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate order value percentiles per year and customer type."""
    return estimates.estimate_order_value_quantiles(
        Sources.from_parquet(spark, source_dir)
    )


def approx_hot_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the key values that account for at least 1% of all sales lines."""
    return estimates.find_hot_keys(Sources.from_parquet(spark, source_dir))
