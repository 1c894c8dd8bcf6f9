"""Entry points that run the data mining jobs on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from starloom.mining import baskets, customers, identities, regressions
from starloom.plans.replay import FIRST_RUN, SECOND_RUN, AS_OF_DATE
from starloom.sources.order_system import Sources


def customer_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group customer accounts that share a person or contact details."""
    return identities.resolve_identities(Sources.from_parquet(spark, source_dir))


def frequent_product_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find sets of two to four products that are frequently ordered together."""
    return baskets.frequent_product_sets(Sources.from_parquet(spark, source_dir))


def learn_rfm_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster customers into three RFM segments as of the start of 2015."""
    return customers.fit_rfm_clusters(
        Sources.from_parquet(spark, source_dir), AS_OF_DATE
    )


def learn_repeat_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each customer's probability of buying in 2014, using a model trained on 2013."""
    sources = Sources.from_parquet(spark, source_dir)
    return customers.predict_repeat_purchase(
        sources, FIRST_RUN.date(), SECOND_RUN.date()
    )


def learn_discount_response(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate how units per order line vary with the discount."""
    return regressions.fit_discount_response(Sources.from_parquet(spark, source_dir))


def learn_seasonal_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast quarterly revenue for 2015 by territory and category."""
    return regressions.forecast_seasonal_revenue(
        Sources.from_parquet(spark, source_dir), 2011, 2014
    )
