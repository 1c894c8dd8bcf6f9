"""Integrity checks on the stored tables, covering the constraints a relational database would enforce."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starloom.operators import checks
from starloom.operators.checks import DUPLICATE_KEY, UNKNOWN_KEY
from starloom.operators.joins import KeyBitmap, bit_mask_sql, union_all
from starloom.sources.tables import Table
from starloom.warehouse.schema import (
    DIM_DATE,
    FACT_SALES,
    LOADED_TABLES,
    SOURCED_DIMENSIONS,
)
from starloom.warehouse.star import StarSchema, get_current_rows


def _find_invalid_values(star: StarSchema, table: Table) -> DataFrame:
    rules = [*checks.not_null_rules(table), *checks.length_rules(table)]
    invalid_df = checks.find_violations(star.read(table), table.surrogate, rules)
    return invalid_df.selectExpr(
        f"'{table.name}' AS table_name", "column_name", "problem", "1L AS row_count"
    )


def _find_duplicate_key_candidates(keys: DataFrame) -> DataFrame:
    """Prefilter keys to the buckets of 64 consecutive values that have more rows than distinct values.

    Grouping by individual key would keep one aggregation entry per stored row in memory.
    """
    bucketed_df = keys.selectExpr(
        "*", "xxhash64(table_name, column_name, shiftright(value, 6)) AS page"
    )
    distinct_count_expr = f"coalesce(bit_count(bit_or({bit_mask_sql('value')})), 0)"
    buckets_df = bucketed_df.groupBy("page").agg(
        expr(f"count(*) > {distinct_count_expr} AS is_crowded")
    )
    return (
        KeyBitmap(buckets_df.where("is_crowded"), "page")
        .near(bucketed_df, "page")
        .drop("page")
    )


def _find_duplicate_keys(star: StarSchema) -> DataFrame:
    """Find duplicate surrogate keys across all rows and duplicate natural keys across current rows."""
    keys_df = union_all(
        df.selectExpr(
            f"'{table.name}' AS table_name",
            f"'{key}' AS column_name",
            (
                f"bigint(unix_date({key})) AS value"
                if key == DIM_DATE.key
                else f"{key} AS value"
            ),
        )
        for table in LOADED_TABLES
        for key, df in (
            (table.surrogate, star.read(table)),
            (table.key, get_current_rows(star, table)),
        )
    )
    return checks.duplicate_keys(
        _find_duplicate_key_candidates(keys_df), keys_df.columns
    ).selectExpr(
        "table_name", "column_name", f"'{DUPLICATE_KEY}' AS problem", "row_count"
    )


def _find_orphaned_fact_keys(star: StarSchema) -> DataFrame:
    dimension_keys = {
        dimension.surrogate: star.read(dimension).select(dimension.surrogate)
        for dimension in (DIM_DATE, *SOURCED_DIMENSIONS)
    }
    return checks.dangling_keys(star.read(FACT_SALES), dimension_keys).selectExpr(
        f"'{FACT_SALES.name}' AS table_name",
        "column_name",
        f"'{UNKNOWN_KEY}' AS problem",
        "row_count",
    )


def check_star_schema(star: StarSchema) -> DataFrame:
    """Count the stored rows that violate a constraint, by table, column and violation type.

    Loads intentionally keep rows with over-length strings or overflowed measures. A duplicate or
    orphaned key means the warehouse is corrupt.
    """
    violation_dfs = [_find_invalid_values(star, table) for table in LOADED_TABLES]
    violation_dfs += [_find_duplicate_keys(star), _find_orphaned_fact_keys(star)]
    grouped_violations = union_all(violation_dfs).groupBy(
        "table_name", "column_name", "problem"
    )
    return grouped_violations.agg(expr("sum(row_count) AS row_count"))
