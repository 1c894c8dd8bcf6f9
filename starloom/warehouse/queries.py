"""Entry points that run the extracts and exports on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.dates import DateRange
from starloom.sources.order_system import INITIAL_WATERMARK, Sources
from starloom.sources.store import TableStore
from starloom.warehouse import extracts


def date_dimension(
    spark: SparkSession,
    source_dir: str,
    date_range: DateRange = extracts.VALID_DATE_RANGE,
) -> DataFrame:
    """Build the date dimension for the whole years spanned by the orders within ``date_range``."""
    sources = Sources.from_parquet(spark, source_dir)
    return extracts.build_calendar(
        spark, extracts.get_order_year_range(sources, date_range)
    )


def extract_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract all products with their subcategory and category."""
    return extracts.extract_product(
        Sources.from_parquet(spark, source_dir), INITIAL_WATERMARK
    )


def extract_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract all customers, with one row per combination of email, phone and address."""
    return extracts.extract_customer(
        Sources.from_parquet(spark, source_dir), INITIAL_WATERMARK
    )


def extract_salesperson(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract all employed salespeople with their territory and compensation."""
    return extracts.extract_salesperson(
        Sources.from_parquet(spark, source_dir), INITIAL_WATERMARK
    )


def extract_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract all order lines with their revenue, cost, profit, margin and prorated charges."""
    return extracts.extract_sales(
        Sources.from_parquet(spark, source_dir), INITIAL_WATERMARK
    )
