"""Constraint checks. Parquet enforces no constraints, so each check queries for violations."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from starloom.functions.dates import sql_literal
from starloom.operators.joins import union_all
from starloom.sources.tables import RUN_TIMESTAMP_DEFAULT, Table

MISSING_VALUE = "missing_value"
TOO_LONG = "too_long"
OVERFLOW = "overflow"
DUPLICATE_KEY = "duplicate_key"
UNKNOWN_KEY = "unknown_key"


@dataclass(frozen=True)
class Rule:
    """A rule that reports ``problem`` on ``column`` if the SQL predicate ``broken_when`` holds."""

    column: str
    problem: str
    broken_when: str


@dataclass(frozen=True)
class Violation:
    """The number of rows with a ``problem`` in ``column``, and the smallest key among them."""

    column: str
    problem: str
    row_count: int
    first_key: object

    def __str__(self) -> str:
        return f"{self.problem} in {self.column} ({self.row_count} rows, from key {self.first_key})"


def conform_to_schema(
    rows: DataFrame, table: Table, also: Sequence[str] = ()
) -> DataFrame:
    """Select the table's columns cast to their declared types, then the columns in ``also``.

    Strings are not truncated, and numbers that overflow their type become null.
    """
    cast_exprs = [
        f"try_cast({field.name} AS {field.type}) AS {field.name}"
        for field in table.fields
    ]
    return rows.selectExpr(*cast_exprs, *also)


def with_defaults(rows: DataFrame, table: Table, clock: datetime) -> DataFrame:
    """Select the table's columns by name, filling missing columns with their default or null."""
    input_cols = set(rows.columns)
    if undeclared_cols := input_cols - set(table.columns):
        raise ValueError(
            f"{table.name} has no column {', '.join(sorted(undeclared_cols))}"
        )
    select_exprs = []
    for field in table.fields:
        default = (
            sql_literal(clock)
            if field.default == RUN_TIMESTAMP_DEFAULT
            else field.default or "NULL"
        )
        value = field.name if field.name in input_cols else default
        select_exprs.append(f"CAST({value} AS {field.type}) AS {field.name}")
    return rows.selectExpr(*select_exprs)


def not_null_rules(table: Table) -> list[Rule]:
    """Build not-null rules for required columns, except the surrogate key that the load assigns."""
    return [
        Rule(field.name, MISSING_VALUE, f"{field.name} IS NULL")
        for field in table.fields
        if field.required and field.name != table.surrogate
    ]


def length_rules(table: Table) -> list[Rule]:
    """Build rules that flag strings longer than their declared length."""
    return [
        Rule(field.name, TOO_LONG, f"length({field.name}) > {field.max_length}")
        for field in table.fields
        if field.max_length is not None
    ]


def overflow_rules(
    table: Table, defined_when: Mapping[str, str] | None = None
) -> list[Rule]:
    """Build rules that flag numbers that overflow their declared decimal type.

    For a column that already evaluates to null on overflow, ``defined_when`` gives the SQL
    predicate under which it should have a value.
    """
    rules = []
    for field in table.fields:
        if field.type.startswith("decimal"):
            has_value = (defined_when or {}).get(
                field.name, f"{field.name} IS NOT NULL"
            )
            cast_is_null = f"try_cast({field.name} AS {field.type}) IS NULL"
            rules.append(Rule(field.name, OVERFLOW, f"{has_value} AND {cast_is_null}"))
    return rules


def find_violations(rows: DataFrame, key: str, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per input row and violated rule, in a single pass without a shuffle.

    The columns are ``natural_key``, ``column_name``, ``problem`` and, for length violations,
    ``text_length``.
    """
    rule_structs = ", ".join(
        f"struct('{rule.column}' AS column_name, '{rule.problem}' AS problem,"
        f" {f'length({rule.column})' if rule.problem == TOO_LONG else 'int(NULL)'} AS text_length,"
        f" {rule.broken_when} AS broken)"
        for rule in rules
    )
    invalid_rows = rows.where(" OR ".join(f"({rule.broken_when})" for rule in rules))
    rule_results = invalid_rows.selectExpr(
        f"{key} AS natural_key", f"inline(array({rule_structs}))"
    )
    return rule_results.where("broken").drop("broken")


def duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicated key values with their ``row_count`` and ``distinct_rows``."""
    row_counts = rows.groupBy(*rows.columns).count()
    key_counts = row_counts.groupBy(*key).agg(
        expr("sum(count) AS row_count"), expr("count(*) AS distinct_rows")
    )
    return key_counts.where("row_count > 1")


def count_nulls(rows: DataFrame, required_cols: Collection[str]) -> DataFrame:
    """Count the nulls in each column and flag the required columns that contain any."""
    column_structs = ", ".join(
        f"struct('{name}' AS column_name, {name in required_cols} AS mandatory,"
        f" count(*) AS row_count, count(*) - count({name}) AS null_count)"
        for name in rows.columns
    )
    counts = rows.selectExpr(f"array({column_structs}) AS counts").selectExpr(
        "inline(counts)"
    )
    return counts.withColumn("violated", expr("mandatory AND null_count > 0"))


def dangling_keys(rows: DataFrame, references: Mapping[str, DataFrame]) -> DataFrame:
    """Return the non-null foreign keys missing from their referenced table, with row counts.

    ``references`` maps a column of ``rows`` to a one-column DataFrame of valid ids. The rows are
    read once and aggregated per value before the join, so a hot key is reduced to a single row.
    """
    foreign_keys = rows.unpivot(
        [], list(references), "column_name", "missing_id"
    ).dropna()
    key_counts = foreign_keys.groupBy("column_name", "missing_id").agg(
        expr("count(*) AS row_count")
    )
    valid_ids = union_all(
        ids.toDF("missing_id").withColumn("column_name", lit(name))
        for name, ids in references.items()
    )
    return key_counts.join(
        valid_ids.distinct(), ["column_name", "missing_id"], "left_anti"
    )
