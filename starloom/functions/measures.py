"""Derived measures for order lines."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from starloom.functions.money import prorate, ratio

_COST = "quantidade * custo_padrao"
_PROFIT = f"receita_liquida - {_COST}"

# Condition under which each ratio is defined. A null despite the condition indicates overflow.
RATIO_DEFINED_WHEN = {
    "margem_percentual": "custo_padrao IS NOT NULL",
    "frete_rateado": "freight IS NOT NULL AND sub_total <> 0",
    "imposto_rateado": "tax_amt IS NOT NULL AND sub_total <> 0",
}


def line_measures() -> dict[str, Column]:
    """Return exact gross revenue, cost and profit, plus margin as a fraction of net revenue.

    The margin is 0 for lines without positive net revenue.
    """
    margin = ratio(_PROFIT, "receita_liquida", precision=10, scale=4)
    zero_margin = expr("CAST(0 AS decimal(10,4))")
    return {
        "receita_bruta": expr("quantidade * preco_unitario"),
        "custo_total": expr(_COST),
        "lucro_bruto": expr(_PROFIT),
        "margem_percentual": when(expr("receita_liquida > 0"), margin).otherwise(
            zero_margin
        ),
    }


def prorated_charges() -> dict[str, Column]:
    """Prorate the order's freight and tax by each line's share of the stored subtotal."""
    return {
        "frete_rateado": prorate("freight", "receita_liquida", "sub_total"),
        "imposto_rateado": prorate("tax_amt", "receita_liquida", "sub_total"),
    }
