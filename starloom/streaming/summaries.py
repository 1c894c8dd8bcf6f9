"""Streaming aggregates in which a correction replaces a row's previous contribution.

Each aggregate is backed by a state table with the latest version of every row. A micro-batch
writes the changed state rows and the affected aggregate rows, and publishes both together.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, datediff, expr, lit, when

from starloom.functions.dates import DateRange, literal, split_year_month, year_month
from starloom.functions.labels import (
    DEFAULT_SEGMENT_RULES,
    SegmentRules,
    customer_segment,
)
from starloom.functions.money import MONEY_TYPE, TOTAL_TYPE, ratio, sum_amounts
from starloom.operators.joins import KeyFilter, lookup, union_all
from starloom.sources.order_system import COMMITTED_COL, Sources
from starloom.sources.scratch import Scratch
from starloom.sources.store import TableStore
from starloom.streaming.feeds import process_available_batches
from starloom.streaming.state import StateDelta, newer_states, state_table
from starloom.warehouse import extracts
from starloom.warehouse.extracts import DEFAULT_CALENDAR

# Sentinel month for excluded lines. They stay in state so an older version cannot overwrite them.
_UNKNOWN_MONTH = 0

LINE_MONTHS = state_table(
    "line_months",
    nk_detalhe="bigint",
    nk_pedido="bigint",
    receita_liquida=MONEY_TYPE,
    committed_at="timestamp_ntz",
    ano_mes="int",
)
MONTHLY_REVENUE = state_table(
    "monthly_revenue",
    ano_mes="int",
    line_count="bigint",
    total_pedidos="bigint",
    receita_total=TOTAL_TYPE,
)

# Excluded orders stay in state with a null customer key.
CUSTOMER_ORDERS = state_table(
    "customer_orders",
    nk_pedido="bigint",
    nk_cliente="bigint",
    data_venda="date",
    order_value=TOTAL_TYPE,
    committed_at="timestamp_ntz",
)
CUSTOMER_ACTIVITY = state_table(
    "customer_activity",
    nk_cliente="bigint",
    ultima_compra="date",
    total_pedidos="bigint",
    valor_total=TOTAL_TYPE,
)


def _compute_monthly_deltas(store: TableStore, state_delta: StateDelta) -> DataFrame:
    """Compute the change in line count, order count and revenue for each affected month.

    An order counts toward a month as long as it has at least one line in that month.
    """
    group_keys = ["ano_mes", "nk_pedido"]
    line_deltas = union_all(
        df.selectExpr(
            *group_keys, f"{sign}1 AS gained", f"{sign}receita_liquida AS revenue"
        )
        for sign, df in zip("+-", state_delta, strict=True)
    ).where(f"ano_mes <> {_UNKNOWN_MONTH}")
    existing = store.read_near(
        LINE_MONTHS, KeyFilter(line_deltas, "nk_pedido"), "nk_pedido"
    )
    existing = existing.groupBy(*group_keys).agg(expr("count(*) AS held"))
    agg_exprs = expr("sum(gained) AS gained"), sum_amounts("revenue").alias("revenue")
    order_deltas = (
        line_deltas.groupBy(*group_keys)
        .agg(*agg_exprs)
        .join(existing, group_keys, "left")
        .fillna({"held": 0})
    )
    return order_deltas.groupBy("ano_mes").agg(
        expr("sum(gained) AS line_count"),
        expr("count_if(held + gained > 0) - count_if(held > 0) AS total_pedidos"),
        sum_amounts("revenue").alias("receita_total"),
    )


def _update_monthly_revenue(store: TableStore, lines: DataFrame) -> None:
    with Scratch(store.spark) as scratch:
        state_delta = newer_states(
            store, LINE_MONTHS, lines.select(*LINE_MONTHS.columns), scratch
        )
        monthly_deltas = scratch.keep(_compute_monthly_deltas(store, state_delta))
        old_totals = store.read(MONTHLY_REVENUE).join(
            monthly_deltas, "ano_mes", "left_semi"
        )
        by_month = old_totals.unionByName(monthly_deltas).groupBy("ano_mes")
        new_totals = by_month.agg(
            expr("sum(line_count) AS line_count"),
            expr("sum(total_pedidos) AS total_pedidos"),
            sum_amounts("receita_total").alias("receita_total"),
        )
        revenue_update = store.revise(
            MONTHLY_REVENUE, new_totals.where("line_count > 0"), retired=old_totals
        )
        store.publish(store.revise(LINE_MONTHS, *state_delta), revenue_update)


def stream_months(
    details: DataFrame,
    sources: Sources,
    store: TableStore,
    checkpoint: str,
    calendar: DateRange = DEFAULT_CALENDAR,
) -> None:
    """Update monthly line counts, order counts and revenue from a stream of order-line changes."""
    with Scratch(sources.spark) as scratch:
        orders = extracts.get_valid_orders(sources, calendar).select(
            "nk_pedido", "data_venda"
        )
        products = extracts.get_current_costs(sources).selectExpr(
            "nk_produto", "true AS has_product"
        )
        orders, products = scratch.keep(orders), scratch.keep(products)

        def process_batch(batch: DataFrame) -> None:
            lines = extracts.rename_line_columns(batch)
            batch_orders = KeyFilter(lines, "nk_pedido").near(orders, "nk_pedido")
            enriched = lookup(
                lookup(lines, batch_orders, "nk_pedido"), products, "nk_produto"
            )
            month = when(col("has_product"), year_month("data_venda"))
            _update_monthly_revenue(
                store,
                enriched.withColumn("ano_mes", coalesce(month, lit(_UNKNOWN_MONTH))),
            )

        process_available_batches(details, checkpoint, process_batch)


def monthly_revenue(store: TableStore) -> DataFrame:
    """Return the monthly totals stored by :func:`stream_months`, with average order value."""
    months = store.read(MONTHLY_REVENUE).withColumns(split_year_month("ano_mes"))
    avg_order_value = ratio("receita_total", "total_pedidos").alias("ticket_medio")
    return months.select(
        "ano", "mes", "line_count", "total_pedidos", "receita_total", avg_order_value
    )


def _update_customer_activity(store: TableStore, orders: DataFrame) -> None:
    """Recompute totals for the affected customers, since a max date cannot be retracted."""
    table = CUSTOMER_ORDERS
    key = CUSTOMER_ACTIVITY.key
    with Scratch(store.spark) as scratch:
        state_delta = newer_states(store, table, orders.select(*table.columns), scratch)
        changed_orders = union_all(state_delta)
        retained_orders = store.read_keys(table, changed_orders, key)
        retained_orders = retained_orders.join(
            state_delta.entering, table.key, "left_anti"
        )
        by_customer = retained_orders.unionByName(
            state_delta.entering.dropna(subset=key)
        ).groupBy(key)
        new_totals = by_customer.agg(
            expr("max(data_venda) AS ultima_compra"),
            expr("count(*) AS total_pedidos"),
            sum_amounts("order_value").alias("valor_total"),
        )
        old_totals = store.read_keys(CUSTOMER_ACTIVITY, changed_orders, key)
        activity_update = store.revise(
            CUSTOMER_ACTIVITY, new_totals, retired=old_totals
        )
        store.publish(store.revise(table, *state_delta), activity_update)


def stream_customers(
    headers: DataFrame,
    sources: Sources,
    store: TableStore,
    checkpoint: str,
    calendar: DateRange = DEFAULT_CALENDAR,
) -> None:
    """Update each customer's last purchase, order count and spend from an order-header stream."""
    with Scratch(sources.spark) as scratch:
        order_totals = scratch.keep(extracts.aggregate_lines_by_order(sources))
        customers = scratch.keep(extracts.get_customer_types(sources))

        def process_batch(batch: DataFrame) -> None:
            orders = extracts.rename_order_columns(batch).withColumnRenamed(
                "order_committed_at", COMMITTED_COL
            )
            batch_totals = KeyFilter(orders, "nk_pedido").near(
                order_totals, "nk_pedido"
            )
            enriched = lookup(
                lookup(orders, batch_totals, "nk_pedido"), customers, "nk_cliente"
            )
            is_complete = expr("line_count IS NOT NULL AND tipo_cliente IS NOT NULL")
            customer_key = when(
                is_complete & calendar.holds("data_venda"), col("nk_cliente")
            )
            _update_customer_activity(
                store, enriched.withColumn("nk_cliente", customer_key)
            )

        process_available_batches(headers, checkpoint, process_batch)


def get_customer_segments(
    store: TableStore, today: date, rules: SegmentRules = DEFAULT_SEGMENT_RULES
) -> DataFrame:
    """Return the customers stored by :func:`stream_customers`, segmented as of ``today``.

    Recency is computed at read time because it changes even for customers that no batch updates.
    """
    recency = datediff(literal(today), "ultima_compra")
    rfm_cols = ["recencia_dias", "total_pedidos", "valor_total"]
    segment = customer_segment(*rfm_cols, rules).alias("segmento_cliente")
    customers = store.read(CUSTOMER_ACTIVITY).withColumn("recencia_dias", recency)
    return customers.select("nk_cliente", "ultima_compra", *rfm_cols, segment)
