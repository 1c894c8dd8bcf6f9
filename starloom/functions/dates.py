"""Calendar attributes and date/timestamp literals, all independent of time zone."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    element_at,
    expr,
    lit,
    month,
    quarter,
    sequence,
    weekofyear,
    year,
)

# Portuguese month names (January first) and weekday names (Monday first) used in the warehouse.
MONTH_NAMES = (
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
)
WEEKDAY_NAMES = ("Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sábado", "Domingo")


def sql_literal(value: date | datetime) -> str:
    """Format a date as a DATE literal, or a naive datetime as TIMESTAMP_NTZ to avoid time zone conversion."""
    if not isinstance(value, datetime):
        return f"DATE'{value.isoformat()}'"
    if value.tzinfo is not None:
        raise ValueError(f"change stamps carry no time zone, but {value} does")
    return f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'"


def literal(value: date | datetime) -> Column:
    """Return :func:`sql_literal` as a Column."""
    return expr(sql_literal(value))


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``; empty if ``first`` is after ``last``."""

    first: date
    last: date

    @classmethod
    def of_years(cls, first_year: int, last_year: int) -> "DateRange":
        return cls(date(first_year, 1, 1), date(last_year, 12, 31))

    @property
    def day_count(self) -> int:
        return max((self.last - self.first).days + 1, 0)

    def holds(self, date_col: str) -> Column:
        """Return whether ``date_col`` falls within the range."""
        return expr(
            f"{date_col} BETWEEN {sql_literal(self.first)} AND {sql_literal(self.last)}"
        )

    def days(self) -> Column:
        """Return an array column of every date in the range."""
        if not self.day_count:
            return expr("CAST(array() AS array<date>)")
        return sequence(literal(self.first), literal(self.last))


def _name_at_position(names: tuple[str, ...], position_expr: str) -> Column:
    return element_at(lit(list(names)), expr(position_expr))


def month_name(month_expr: str) -> Column:
    """Return the Portuguese name for a 1-based month number."""
    return _name_at_position(MONTH_NAMES, month_expr)


def year_month(date_col: str) -> Column:
    """Return a date's year and month as a YYYYMM integer, such as 201403."""
    return expr(f"year({date_col}) * 100 + month({date_col})")


def split_year_month(year_month_col: str) -> dict[str, Column]:
    """Split a :func:`year_month` value into ``ano`` (year) and ``mes`` (month) columns."""
    return {
        "ano": expr(f"int({year_month_col} div 100)"),
        "mes": expr(f"mod({year_month_col}, 100)"),
    }


def is_weekend(date_col: str) -> Column:
    """Return whether a date is a Saturday or a Sunday."""
    return expr(f"weekday({date_col}) >= 5")


def calendar_attributes(date_col: str) -> dict[str, Column]:
    """Return the date dimension columns. The ISO week is paired with the calendar year, not the ISO year."""
    return {
        "ano": year(date_col),
        "trimestre": quarter(date_col),
        "mes": month(date_col),
        "nome_mes": month_name(f"month({date_col})"),
        "semana_ano": weekofyear(date_col),
        "dia": dayofmonth(date_col),
        "dia_semana": _name_at_position(WEEKDAY_NAMES, f"weekday({date_col}) + 1"),
        "eh_fim_semana": is_weekend(date_col),
    }
