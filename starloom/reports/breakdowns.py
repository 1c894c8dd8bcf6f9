"""Sales breakdowns at a finer grain than the KPIs, computed directly from the order system."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, desc, explode, expr, first, isnull, when

from starloom.functions.dates import DateRange, is_weekend, literal, sql_literal
from starloom.functions.labels import (
    DEFAULT_SEGMENT_RULES,
    SegmentRules,
    customer_segment,
)
from starloom.functions.money import (
    cast_amount,
    percent,
    sum_amounts,
    sum_amounts_or_zero,
)
from starloom.operators.joins import lookup
from starloom.operators.ordering import assign_range_ids, with_rank
from starloom.sources.order_system import Sources
from starloom.sources.scratch import Scratch
from starloom.warehouse.extracts import (
    DEFAULT_CALENDAR,
    get_sales_with_category,
    extract_product,
    extract_territory,
    get_valid_sales,
    get_order_values,
)

# Segment for customers with no purchases yet.
NEW_CUSTOMER_SEGMENT = "Novo"


def sales_cube(sources: Sources, calendar: DateRange = DEFAULT_CALENDAR) -> DataFrame:
    """Aggregate sales by year, region and category, with all subtotals and exact distinct counts.

    Two distinct counts over a cube would expand each line into 24 rows. Since an order has a
    single year, region and customer, lines are instead aggregated by order, then by customer,
    then by cube cell. The row counts at each stage give both distinct counts.
    """
    regions = extract_territory(sources).selectExpr(
        "nk_territorio", "grupo AS regiao_grupo"
    )
    sales = lookup(get_sales_with_category(sources, calendar), regions, "nk_territorio")
    sums = [
        expr(f"sum({name}) AS {name}") for name in ("quantidade", "receita_liquida")
    ]

    order_cols = ["nk_pedido", "nk_cliente", "ano", "regiao_grupo"]
    orders = sales.withColumn("ano", F.year("data_venda"))
    orders = orders.groupingSets(
        [[*order_cols, "categoria"], order_cols], *order_cols, "categoria"
    ).agg(expr("grouping(categoria) = 1 AS all_categories"), *sums)
    customer_cols = ["nk_cliente", "categoria", "all_categories"]
    levels = [["ano", "regiao_grupo"], ["ano"], ["regiao_grupo"], []]
    customers = orders.groupingSets(
        [customer_cols + level for level in levels], *customer_cols, *levels[0]
    ).agg(
        expr("grouping(ano) = 1 AS all_years"),
        expr("grouping(regiao_grupo) = 1 AS all_regions"),
        expr("count(*) AS orders"),
        *sums,
    )
    cube_cols = [
        "ano",
        "regiao_grupo",
        "categoria",
        "all_years",
        "all_regions",
        "all_categories",
    ]
    return customers.groupBy(*cube_cols).agg(
        expr("sum(orders) AS total_pedidos"),
        expr("count(*) AS total_clientes"),
        expr("sum(quantidade) AS qtd_itens"),
        sum_amounts("receita_liquida").alias("receita_total"),
    )


def daily_revenue(
    sources: Sources, calendar: DateRange = DEFAULT_CALENDAR
) -> DataFrame:
    """Return revenue per territory and calendar day, with YTD and rolling 28-day totals."""
    keys = ["nk_territorio", "data_completa"]
    orders = get_order_values(sources, calendar).withColumnRenamed(
        "data_venda", "data_completa"
    )
    daily_sales = orders.groupBy(*keys).agg(
        expr("count(*) AS orders"), expr("sum(order_value) AS value")
    )
    date_spine = (
        extract_territory(sources)
        .select("nk_territorio", explode(calendar.days()))
        .toDF(*keys)
    )
    filled = date_spine.join(daily_sales, keys, "left").select(
        *keys,
        is_weekend("data_completa").alias("eh_fim_semana"),
        expr("coalesce(orders, 0) AS total_pedidos"),
        cast_amount("coalesce(value, 0)").alias("receita_total"),
    )
    ytd_window = (
        "PARTITION BY nk_territorio, year(data_completa) ORDER BY data_completa"
    )
    window_28d = "PARTITION BY nk_territorio ORDER BY data_completa ROWS 27 PRECEDING"
    rolling = filled.withColumn(
        "revenue_28d", cast_amount(f"sum(receita_total) OVER ({window_28d})")
    )
    revenue_ytd = cast_amount(f"sum(receita_total) OVER ({ytd_window})")
    return rolling.select(
        *filled.columns, revenue_ytd.alias("revenue_ytd"), "revenue_28d"
    )


def top_products_by_category(
    sources: Sources, calendar: DateRange = DEFAULT_CALENDAR, top_n: int = 10
) -> DataFrame:
    """Return the top products per category and year, with revenue share and prior-year rank.

    Ties share a rank, so a category may list more than ``top_n`` products.
    """
    group_cols = ["ano", "categoria"]
    order_by = [desc("receita_total"), "nk_produto"]
    sales = get_valid_sales(sources, calendar).groupBy(
        "nk_produto", expr("year(data_venda) AS ano")
    )
    products = extract_product(sources).select(
        "nk_produto", "nome_produto", "categoria"
    )
    yearly = sales.agg(sum_amounts("receita_liquida").alias("receita_total")).join(
        products, "nk_produto"
    )
    partitioned = assign_range_ids(
        yearly, [*group_cols, *order_by], Scratch(sources.spark)
    )

    ranked = with_rank(partitioned, group_cols, order_by, "receita_total", "ranking")
    prior_year_window = (
        Window.partitionBy("nk_produto").orderBy("ano").rangeBetween(-1, -1)
    )
    ranked = ranked.withColumn(
        "previous_ranking", first("ranking").over(prior_year_window)
    )
    totals = partitioned.groupBy(*group_cols).agg(
        expr("sum(receita_total) AS category_revenue")
    )
    top_products = ranked.where(f"ranking <= {top_n}").join(totals, group_cols)
    return top_products.select(
        *group_cols,
        expr("int(ranking) AS ranking"),
        "nk_produto",
        "nome_produto",
        "receita_total",
        percent("receita_total", "category_revenue").alias("share_pct"),
        expr("int(previous_ranking) AS previous_ranking"),
    )


def revenue_concentration(
    sources: Sources, calendar: DateRange = DEFAULT_CALENDAR
) -> DataFrame:
    """Rank customers by descending revenue, with the cumulative share of total revenue."""
    order_by = [desc("receita_total"), "nk_cliente"]
    by_customer = get_order_values(sources, calendar).groupBy("nk_cliente")
    revenues = by_customer.agg(sum_amounts("order_value").alias("receita_total"))
    partitioned = assign_range_ids(revenues, order_by, Scratch(sources.spark))

    running_sums = {"list_position": "1", "cumulative": "receita_total"}
    ranked = with_rank(
        partitioned, [], order_by, "receita_total", "ranking", running_sums
    )
    total_revenue = partitioned.agg(F.sum("receita_total")).scalar()
    return ranked.withColumn("overall", total_revenue).select(
        "nk_cliente",
        "receita_total",
        "list_position",
        "ranking",
        cast_amount("cumulative").alias("cumulative_revenue"),
        percent("cumulative", "overall").alias("cumulative_pct"),
    )


def segment_migration(
    sources: Sources,
    year: int,
    calendar: DateRange = DEFAULT_CALENDAR,
    rules: SegmentRules = DEFAULT_SEGMENT_RULES,
) -> DataFrame:
    """Count customers by their segment at the start and at the end of ``year``.

    ``revenue_<year>`` is the revenue from those customers in that year.
    """
    start = date(year, 1, 1)
    end = date(year + 1, 1, 1)
    orders = get_order_values(sources, calendar).where(
        f"data_venda < {sql_literal(end)}"
    )
    agg_exprs = [
        sum_amounts_or_zero("order_value", f"data_venda >= {sql_literal(start)}").alias(
            "spent"
        )
    ]
    segments = []
    for suffix, cutoff in (("before", start), ("after", end)):
        cutoff_filter = f"FILTER (WHERE data_venda < {sql_literal(cutoff)})"
        days_col, count_col, value_col = (
            f"{measure}_{suffix}" for measure in ("days", "orders", "value")
        )
        agg_exprs += [
            datediff(literal(cutoff), expr(f"max(data_venda) {cutoff_filter}")).alias(
                days_col
            ),
            expr(f"count(*) {cutoff_filter} AS {count_col}"),
            expr(f"sum(order_value) {cutoff_filter} AS {value_col}"),
        ]
        segment = when(isnull(days_col), NEW_CUSTOMER_SEGMENT)
        segment = segment.otherwise(
            customer_segment(days_col, count_col, value_col, rules)
        )
        segments.append(segment.alias(f"segment_{suffix}"))
    transitions = orders.groupBy("nk_cliente").agg(*agg_exprs).groupBy(*segments)
    return transitions.agg(
        expr("count(*) AS total_clientes"),
        sum_amounts("spent").alias(f"revenue_{year}"),
    )
