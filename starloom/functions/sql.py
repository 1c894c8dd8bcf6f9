"""DuckDB SQL for exact ratios. Uses integer arithmetic, as DuckDB divides decimals as doubles."""


def units(value: str) -> str:
    """Convert an amount to an integer number of ten-thousandths."""
    return f"CAST(CAST({value} AS DECIMAL(33,4)) * 10000 AS HUGEINT)"


def rounded_quotient(
    numerator: str, denominator: str, precision: int, scale: int
) -> str:
    """Divide two integers, round half away from zero and scale the result by ``10**-scale``."""
    divisor = f"nullif(abs({denominator}), 0)"
    magnitude = f"abs({numerator}) // {divisor} + CAST(2 * (abs({numerator}) % {divisor}) >= {divisor} AS INT)"
    unscaled = f"TRY_CAST(sign({numerator}) * sign({denominator}) * ({magnitude}) AS DECIMAL({precision},0))"
    return f"CAST({unscaled} * {10**-scale:.{scale}f} AS DECIMAL({precision},{scale}))"


def ratio(numerator: str, denominator: str) -> str:
    """Divide two amounts, rounding to two decimal places."""
    return rounded_quotient(f"100 * {units(numerator)}", units(denominator), 29, 2)


def percent(part: str, total: str) -> str:
    """Express ``part`` as a percentage of ``total``, rounded to two decimal places."""
    return rounded_quotient(f"10000 * {units(part)}", units(total), 29, 2)


def prorate(charge: str) -> str:
    """Prorate an order-level charge by the line's share of the subtotal."""
    return rounded_quotient(
        f"{units(charge)} * {units('line_total')}", units("sub_total"), 19, 4
    )


def cast_amount(value: str) -> str:
    """Cast ``value`` to the decimal type used for monetary totals."""
    return f"CAST({value} AS DECIMAL(29,4))"


MONTH_NAME = """(['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto',
    'Setembro', 'Outubro', 'Novembro', 'Dezembro'])[mes]"""


def customer_segment(recency_days: str, order_count: str, total_value: str) -> str:
    """Assign a customer segment using the default thresholds."""
    return f"""CASE WHEN {recency_days} <= 365 AND {order_count} >= 5 AND {total_value} >= 10000 THEN 'Premium'
        WHEN {recency_days} <= 730 AND {order_count} >= 2 THEN 'Recorrente' ELSE 'Ocasional' END"""
