"""Order audits: header-to-line reconciliation and compliance with special offer terms."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starloom.functions.dates import DateRange
from starloom.functions.money import cast_amount, sum_amounts_or_zero
from starloom.operators.joins import lookup
from starloom.sources.order_system import INITIAL_WATERMARK, Sources
from starloom.warehouse.extracts import (
    DEFAULT_CALENDAR,
    get_current_orders,
    extract_promotion,
    extract_sales,
    get_valid_sales,
)

# SQL predicate for a violation of each offer term. A null term never counts as violated.
OFFER_VIOLATION_CONDITIONS = {
    "outside_period": "data_venda < date(data_inicio) OR data_venda > date(data_fim)",
    "outside_quantity": "quantidade < quantidade_min OR quantidade > quantidade_max",
    "wrong_rate": "desconto_unitario <> percentual_desconto",
}


def reconcile_order_charges(sources: Sources) -> DataFrame:
    """Return each order's header subtotal, freight and tax minus the corresponding line totals."""
    total_cols = {
        "lines_total": "receita_liquida",
        "freight_allocated": "frete_rateado",
        "tax_allocated": "imposto_rateado",
    }
    line_totals_df = (
        extract_sales(sources, INITIAL_WATERMARK)
        .groupBy("nk_pedido")
        .agg(
            expr("count(*) AS line_count"),
            *(
                expr(f"sum({measure}) AS {name}")
                for name, measure in total_cols.items()
            ),
        )
    )
    orders_df = get_current_orders(sources).join(line_totals_df, "nk_pedido", "left")
    return orders_df.withColumns(
        {name: cast_amount(f"coalesce({name}, 0)") for name in total_cols}
    ).select(
        "nk_pedido",
        expr("coalesce(line_count, 0) AS line_count"),
        *total_cols,
        cast_amount("sub_total - lines_total").alias("subtotal_gap"),
        cast_amount("freight - freight_allocated").alias("freight_gap"),
        cast_amount("tax_amt - tax_allocated").alias("tax_gap"),
    )


def find_offer_violations(
    sources: Sources, calendar: DateRange = DEFAULT_CALENDAR
) -> DataFrame:
    """Count the sales lines that violate each offer's period, quantity or rate, and sum their discounts."""
    sales_df = get_valid_sales(sources, calendar)
    offer_sales_df = lookup(
        sales_df, extract_promotion(sources), "nk_promocao", "inner"
    )
    any_violation = " OR ".join(OFFER_VIOLATION_CONDITIONS.values())
    return offer_sales_df.groupBy("nk_promocao").agg(
        expr("count(*) AS line_count"),
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in OFFER_VIOLATION_CONDITIONS.items()
        ),
        expr(f"count_if({any_violation}) AS breaking_lines"),
        sum_amounts_or_zero("receita_bruta - receita_liquida", any_violation).alias(
            "breaking_discount"
        ),
    )
