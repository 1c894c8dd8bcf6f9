"""Approximate reports based on mergeable sketches of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    month,
    percentile_approx,
    year,
)

from starloom.functions.dates import DateRange
from starloom.functions.money import ratio, sum_amounts
from starloom.sources.order_system import Sources
from starloom.sources.scratch import Scratch
from starloom.sources.store import TableStore
from starloom.sources.tables import Table, fields
from starloom.warehouse.extracts import (
    DEFAULT_CALENDAR,
    get_sales_with_category,
    extract_territory,
    get_valid_sales,
    get_order_values,
)

# 2^14 HyperLogLog registers give a standard error of 0.8% using at most 16 KB.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000
# Counters per frequent-items sketch; the count error is at most 0.03% of all rows.
MAX_TRACKED_KEYS = 10_000

PERCENTILES = (25, 50, 75, 90, 99)

# Sales join keys, mapped from order system column name to warehouse column name.
SALES_KEYS = {
    "product_id": "nk_produto",
    "special_offer_id": "nk_promocao",
    "customer_id": "nk_cliente",
    "sales_person_id": "nk_vendedor",
    "territory_id": "nk_territorio",
}

BUYER_SKETCHES = Table(
    "buyer_sketches",
    fields(
        nk_territorio="bigint",
        ano="int",
        mes="int",
        line_count="bigint",
        buyers="binary",
    ),
)
REACH_LEVELS = {
    "territory_month": ["nk_territorio", "ano", "mes"],
    "territory_year": ["nk_territorio", "ano"],
    "year": ["ano"],
    "all": [],
}


def _with_year_month(sales: DataFrame) -> DataFrame:
    return sales.withColumns({"ano": year("data_venda"), "mes": month("data_venda")})


def estimate_average_ticket(
    sources: Sources, calendar: DateRange = DEFAULT_CALENDAR
) -> DataFrame:
    """Estimate order count and average order value by month and category.

    Line counts and revenue are exact.
    """
    sales = _with_year_month(get_sales_with_category(sources, calendar))
    order_sketch = hll_sketch_agg("nk_pedido", HLL_PRECISION)
    aggregated = sales.groupBy("ano", "mes", "categoria").agg(
        expr("count(*) AS line_count"),
        sum_amounts("receita_liquida").alias("receita_total"),
        hll_sketch_estimate(order_sketch).alias("orders_estimate"),
    )
    return aggregated.withColumn(
        "ticket_estimate", ratio("receita_total", "orders_estimate")
    )


def store_buyer_sketches(
    sources: Sources, store: TableStore, calendar: DateRange = DEFAULT_CALENDAR
) -> None:
    """Store one HyperLogLog sketch of distinct buyers per known territory and month."""
    orders = _with_year_month(get_order_values(sources, calendar))
    sketches = orders.groupBy("nk_territorio", "ano", "mes").agg(
        expr("sum(line_count) AS line_count"),
        hll_sketch_agg("nk_cliente", HLL_PRECISION).alias("buyers"),
    )
    matched = sketches.join(extract_territory(sources), "nk_territorio", "left_semi")
    store.publish(store.rewrite(BUYER_SKETCHES, matched))


def estimate_customer_reach(store: TableStore) -> DataFrame:
    """Estimate distinct buyers at each level in ``REACH_LEVELS`` using only the stored sketches."""
    columns = REACH_LEVELS["territory_month"]
    when_clauses = " ".join(
        f"WHEN {len(columns) - len(level_cols)} THEN '{name}'"
        for name, level_cols in REACH_LEVELS.items()
    )
    rollup_depth = " + ".join(f"grouping({column})" for column in columns)
    grouped = store.read(BUYER_SKETCHES).groupingSets(
        list(REACH_LEVELS.values()), *columns
    )
    return grouped.agg(
        expr(f"CASE {rollup_depth} {when_clauses} END AS group_level"),
        expr("sum(line_count) AS line_count"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("customers_estimate"),
    ).select("group_level", *columns, "line_count", "customers_estimate")


def estimate_order_value_quantiles(
    sources: Sources,
    calendar: DateRange = DEFAULT_CALENDAR,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate order value percentiles per year and customer type.

    The sketch uses doubles, so each estimate is joined back to an order to get its exact value.
    """
    group_cols = ["ano", "tipo_cliente"]
    orders = get_order_values(sources, calendar).selectExpr(
        "year(data_venda) AS ano", "tipo_cliente", "order_value"
    )
    orders = (
        Scratch(sources.spark)
        .keep(orders)
        .selectExpr("*", "double(order_value) AS estimate")
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = orders.groupBy(*group_cols).agg(
        expr("count(*) AS total_pedidos"),
        percentile_approx("estimate", probabilities, QUANTILE_ACCURACY).alias(
            "estimates"
        ),
    )
    by_percentile = map_from_arrays(lit(list(percentiles)), "estimates")
    estimates = quantiles.select(
        *group_cols,
        "total_pedidos",
        explode(by_percentile).alias("percentile", "estimate"),
    )
    # Safe to broadcast: one row per year, customer type and percentile.
    matches = orders.join(broadcast(estimates), [*group_cols, "estimate"])
    return matches.groupBy(*group_cols, "percentile", "total_pedidos").agg(
        expr("min(order_value) AS order_value")
    )


def find_hot_keys(
    sources: Sources, calendar: DateRange = DEFAULT_CALENDAR, min_share: float = 0.01
) -> DataFrame:
    """Find join key values that cause skew by appearing in at least ``min_share`` of sales lines.

    The threshold is lowered by 10% so that sketch error does not cause false negatives.
    """
    threshold = min_share * 0.9
    top_k = int(1 / threshold) + 1
    max_tracked = max(MAX_TRACKED_KEYS, 50 * top_k)
    sketches = ", ".join(
        f"'{name}', approx_top_k({column}, {top_k}, {max_tracked})"
        for name, column in SALES_KEYS.items()
    )
    sales = get_valid_sales(sources, calendar)
    return (
        sales.selectExpr("count(*) AS total_lines", f"map({sketches}) AS sketches")
        .selectExpr("total_lines", "explode(sketches) AS (column_name, leaders)")
        .selectExpr(
            "column_name", "inline(leaders) AS (key_id, lines_estimate)", "total_lines"
        )
        .where(f"key_id IS NOT NULL AND lines_estimate >= {threshold} * total_lines")
    )
