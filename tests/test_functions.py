"""Tests for exact decimal arithmetic, calendar attributes and classification labels."""

from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest

from starloom.functions.dates import DateRange, sql_literal
from starloom.functions.labels import customer_segment, quota_outcome
from starloom.functions.money import MONEY_TYPE, percent, prorate, ratio
from starloom.warehouse.extracts import DEFAULT_CALENDAR, build_calendar
from tests.support import values

MAX_DECIMAL = Decimal("999999999999999.9999")


def reference_divide(numerator, denominator, precision, scale):
    if denominator == 0:
        return None
    exact = Fraction(numerator) / Fraction(denominator) * 10**scale
    rounded = int(abs(exact) + Fraction(1, 2))
    return (
        Decimal(f"{'-' * (exact < 0)}{rounded}E-{scale}")
        if rounded < 10**precision
        else None
    )


def test_ratios_match_exact_fractions_rounded_once(spark):
    rng = Random(1)

    def random_amount():
        limit = 10 ** rng.choice([1, 3, 7, 13, 19])
        return Decimal(rng.randrange(1 - limit, limit)).scaleb(-4)

    cases = [(random_amount(), random_amount(), random_amount()) for _ in range(3000)]
    cases += [
        (MAX_DECIMAL, MAX_DECIMAL, divisor)
        for divisor in (MAX_DECIMAL, Decimal("0.0001"), Decimal(0))
    ]
    df = spark.createDataFrame(cases, f"a {MONEY_TYPE}, b {MONEY_TYPE}, c {MONEY_TYPE}")
    assert values(df, ratio("a", "c"), percent("a", "c"), prorate("a", "b", "c")) == [
        (
            reference_divide(a, c, 29, 2),
            reference_divide(100 * Fraction(a), c, 29, 2),
            reference_divide(Fraction(a) * Fraction(b), c, 19, 4),
        )
        for a, b, c in cases
    ]


def test_rounds_half_away_from_zero_without_double_rounding(spark):
    exprs = [
        ratio("4.69", "2"),
        ratio("-4.69", "2"),
        percent("123449999", "1000000000"),
    ]
    exprs += [prorate("0.0001", "499999999.9999", "1000000000"), ratio("NULL", "2")]
    assert values(spark.range(1), *exprs) == [
        (Decimal("2.35"), Decimal("-2.35"), Decimal("12.34"), 0, None)
    ]


def test_calendar_has_one_row_per_day_with_iso_week_and_labels(spark):
    days = values(build_calendar(spark, DEFAULT_CALENDAR))
    assert len(days) == DEFAULT_CALENDAR.day_count == 1461
    assert days[0] == (date(2011, 1, 1), 2011, 1, 1, "Janeiro", 52, 1, "Sábado", True)
    assert days[-1] == (
        date(2014, 12, 31),
        2014,
        4,
        12,
        "Dezembro",
        1,
        31,
        "Quarta",
        False,
    )


def test_calendar_is_empty_for_reversed_date_range(spark):
    assert build_calendar(
        spark, DateRange(date(2012, 1, 2), date(2012, 1, 1))
    ).isEmpty()


def test_sql_literal_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError, match="time zone"):
        sql_literal(datetime(2014, 1, 1, tzinfo=UTC))


def test_segment_thresholds_are_inclusive(spark):
    cases_df = spark.sql(
        "VALUES (365, 5, 10000), (366, 5, 10000), (1, 5, 9999.9999), (730, 2, 1), (731, 9, 99999)"
    )
    segments = values(cases_df, customer_segment("col1", "col2", "col3"))
    assert segments == [("Premium",), *[("Recorrente",)] * 3, ("Ocasional",)]


def test_quota_outcomes(spark):
    cases_df = spark.sql(
        "VALUES (100, 100), (80, 100), (79.99, 100), (5, NULL), (0, 0)"
    )
    outcomes = [label for (label,) in values(cases_df, quota_outcome("col1", "col2"))]
    assert outcomes == ["Atingiu", "Próximo", "Abaixo", "Abaixo", "Atingiu"]
