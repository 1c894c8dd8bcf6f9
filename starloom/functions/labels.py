"""Business rules for classifying and labelling rows. Operands are column names."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, format_string, isnotnull, lit, when

# Customer segments and quota outcomes, ordered from best to worst.
SEGMENTS = ("Premium", "Recorrente", "Ocasional")
QUOTA_OUTCOMES = ("Atingiu", "Próximo", "Abaixo")

# Minimum revenue-to-quota ratio that counts as near quota.
NEAR_QUOTA_THRESHOLD = Decimal("0.8")


@dataclass(frozen=True)
class SegmentRules:
    """Recency, frequency and monetary (RFM) thresholds for the top two segments."""

    premium_days: int = 365
    premium_orders: int = 5
    premium_value: Decimal = Decimal(10000)
    recurring_days: int = 730
    recurring_orders: int = 2


DEFAULT_SEGMENT_RULES = SegmentRules()


def customer_segment(
    recency_days: str,
    order_count: str,
    total_value: str,
    rules: SegmentRules = DEFAULT_SEGMENT_RULES,
) -> Column:
    """Return the highest segment whose thresholds the customer meets."""
    premium, recurring, occasional = SEGMENTS
    is_premium = expr(
        f"{recency_days} <= {rules.premium_days} AND {order_count} >= {rules.premium_orders}"
        f" AND {total_value} >= {rules.premium_value:f}"
    )
    is_recurring = expr(
        f"{recency_days} <= {rules.recurring_days} AND {order_count} >= {rules.recurring_orders}"
    )
    return when(is_premium, premium).when(is_recurring, recurring).otherwise(occasional)


def quota_outcome(
    revenue: str, quota: str, near_threshold: Decimal = NEAR_QUOTA_THRESHOLD
) -> Column:
    """Classify quota attainment as met, near or below. A null quota counts as below."""
    met, near, below = QUOTA_OUTCOMES
    return (
        when(expr(f"{revenue} >= {quota}"), met)
        .when(expr(f"{revenue} >= {quota} * {near_threshold:f}"), near)
        .otherwise(below)
    )


def customer_type(person_id: str) -> Column:
    """Classify an account as an individual if it has a person ID, otherwise as a store."""
    return when(isnotnull(person_id), "Individual").otherwise("Loja")


def full_name(first_name: str, last_name: str) -> Column:
    """Join the names with a space. Return null if either is null, so a fallback can apply."""
    return concat(first_name, lit(" "), last_name)


def quarter_label(year: str, quarter: str) -> Column:
    """Format a quarter label such as ``Q1/2012``."""
    return format_string("Q%d/%d", quarter, year)
