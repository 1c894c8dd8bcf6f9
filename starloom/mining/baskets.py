"""Market basket analysis: products that are frequently bought together."""

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starloom.functions.dates import DateRange
from starloom.functions.money import percent
from starloom.operators.joins import lookup
from starloom.sources.order_system import Sources
from starloom.sources.scratch import Scratch
from starloom.warehouse.extracts import DEFAULT_CALENDAR, get_valid_sales

# Maximum size of a projected database (such as a best seller's baskets) to mine in a single task;
# larger ones stay distributed.
_ITEMS_PER_TASK = 2_000_000


def frequent_product_sets(
    sources: Sources,
    calendar: DateRange = DEFAULT_CALENDAR,
    min_orders: int = 10,
    min_support: Fraction = Fraction(1, 1000),
    max_size: int = 4,
) -> DataFrame:
    """Return all frequent itemsets of 2 to ``max_size`` products, with exact order counts.

    Product returns are excluded. Infrequent products are dropped before baskets are aggregated, so
    even a very large order's basket is bounded by the mean basket size divided by ``min_support``.
    """
    sales = get_valid_sales(sources, calendar).where("quantidade > 0")
    scratch = Scratch(sources.spark)
    order_products = scratch.keep(sales.select("nk_pedido", "nk_produto").distinct())
    order_count = max(order_products.select("nk_pedido").distinct().count(), 1)
    min_count = max(min_orders, ceil(min_support * order_count))

    frequent_products = (
        order_products.groupBy("nk_produto").count().where(f"count >= {min_count}")
    )
    baskets = lookup(
        order_products, frequent_products, "nk_produto", "left_semi"
    ).groupBy("nk_pedido")
    baskets = baskets.agg(expr("array(collect_list(nk_produto)) AS sequence"))
    # Mining costs far more per byte than a scan, so repartition the baskets across all cores.
    num_partitions = sources.spark.sparkContext.defaultParallelism
    baskets = scratch.keep(
        baskets.where("size(sequence[0]) > 1").repartition(num_partitions)
    )
    # On single-basket sequences PrefixSpan mines itemsets, and unlike FPGrowth it can cap their
    # size. It takes support as a fraction of its input and rounds the resulting count up.
    basket_support = min((min_count - 0.5) / max(baskets.count(), 1), 1.0)
    prefix_span = PrefixSpan(
        minSupport=basket_support,
        maxPatternLength=max_size,
        maxLocalProjDBSize=_ITEMS_PER_TASK,
    )
    itemsets = prefix_span.findFrequentSequentialPatterns(baskets).selectExpr(
        "sequence[0] AS ids", "freq"
    )
    return itemsets.where(f"size(ids) > 1 AND freq >= {min_count}").select(
        expr("array_join(sort_array(ids), ',') AS product_ids"),
        expr("size(ids) AS set_size"),
        expr("freq AS order_count"),
        percent("freq", str(order_count)).alias("support_pct"),
    )
