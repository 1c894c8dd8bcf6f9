"""Exact decimal arithmetic. Operands are column names or SQL expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

MONEY_TYPE = "decimal(19,4)"
TOTAL_TYPE = "decimal(29,4)"

# Spark rounds the quotient of two decimals of this type to six places, half away from zero.
_WIDE_DECIMAL_TYPE = "decimal(38,4)"
_QUOTIENT_SCALE = 6


def ratio(
    numerator: str, denominator: str, precision: int = 29, scale: int = 2
) -> Column:
    """Divide and round exactly once to ``scale`` decimal places, half away from zero.

    Rounding Spark's six-place quotient again would turn 12.3449999 into 12.35. To avoid double
    rounding, the divisor is scaled up so that the sixth place holds the last required digit.
    Returns null for a null operand, division by zero or overflow.
    """
    scale_factor = 10 ** (_QUOTIENT_SCALE - scale)
    quotient = f"try_divide(CAST({numerator} AS {_WIDE_DECIMAL_TYPE}), CAST({denominator} AS {_WIDE_DECIMAL_TYPE}) * {scale_factor})"
    return expr(
        f"try_cast(try_multiply({quotient}, {scale_factor}) AS decimal({precision},{scale}))"
    )


def percent(part: str, total: str) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to two decimal places."""
    return ratio(f"CAST({part} AS {_WIDE_DECIMAL_TYPE}) * 100", total)


def prorate(charge: str, weight: str, total_weight: str) -> Column:
    """Prorate ``charge`` by ``weight / total_weight``. Rounding remainders are not redistributed."""
    # With the charge in ten-thousandths, charge * weight fits in 38 digits without rounding.
    charge_units = f"CAST(CAST({charge} AS {MONEY_TYPE}) * 10000 AS decimal(19,0))"
    return ratio(
        f"{charge_units} * ({weight})",
        f"CAST({total_weight} AS {MONEY_TYPE}) * 10000",
        precision=19,
        scale=4,
    )


def cast_amount(value: str) -> Column:
    """Cast ``value`` to the decimal type that reports use for monetary totals."""
    return expr(f"CAST({value} AS {TOTAL_TYPE})")


def sum_amounts(value: str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return cast_amount(f"sum({value})")


def sum_amounts_or_zero(value: str, condition: str = "true") -> Column:
    """Sum the amounts in rows matching ``condition``, returning 0 if there are none."""
    return cast_amount(f"coalesce(sum({value}) FILTER (WHERE {condition}), 0)")
