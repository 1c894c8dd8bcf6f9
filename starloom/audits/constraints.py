"""Pre-load validation of source rows against the warehouse constraints."""

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from starloom.functions.measures import RATIO_DEFINED_WHEN
from starloom.operators import checks
from starloom.operators.joins import union_all
from starloom.sources import order_system as source
from starloom.sources.order_system import (
    INITIAL_WATERMARK,
    COMMITTED_COL,
    MODIFIED_COL,
    Sources,
)
from starloom.sources.tables import Table
from starloom.warehouse import extracts, schema

# Source history tables whose IDs become natural keys in the warehouse.
SOURCES_WITH_PRIMARY_KEY = (
    source.ORDER_DETAILS,
    source.ORDER_HEADERS,
    source.PRODUCTS,
    source.CUSTOMER_ACCOUNTS,
    source.SALESPEOPLE,
    source.TERRITORIES,
    source.SPECIAL_OFFERS,
)

# Maps each source table to its foreign key columns and the tables they reference.
FOREIGN_KEYS = {
    source.ORDER_DETAILS: {
        "sales_order_id": source.ORDER_HEADERS,
        "product_id": source.PRODUCTS,
        "special_offer_id": source.SPECIAL_OFFERS,
    },
    source.ORDER_HEADERS: {
        "customer_id": source.CUSTOMER_ACCOUNTS,
        "sales_person_id": source.SALESPEOPLE,
        "territory_id": source.TERRITORIES,
    },
    source.CUSTOMER_ACCOUNTS: {
        "person_id": source.PERSONS,
        "store_id": source.STORES,
        "territory_id": source.TERRITORIES,
    },
    source.SALESPEOPLE: {
        "business_entity_id": source.PERSONS,
        "territory_id": source.TERRITORIES,
    },
    source.PRODUCTS: {"product_subcategory_id": source.SUBCATEGORIES},
}


def find_duplicate_source_keys(
    sources: Sources, tables: Sequence[Table] = SOURCES_WITH_PRIMARY_KEY
) -> DataFrame:
    """Find duplicate source keys, by ID (``id``) and by ID and modified timestamp (``id_stamp``).

    Rows with the same ID differ if and only if their commit times do, so no other column is read.
    """
    versions_df = union_all(
        sources.history(table).selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.key} AS id",
            f"{MODIFIED_COL} AS stamp",
            COMMITTED_COL,
        )
        for table in tables
    )
    stack_expr = (
        f"stack(2, 'id', NULL, 'id_stamp', stamp) AS (key_name, {MODIFIED_COL})"
    )
    keys_df = versions_df.selectExpr("table_name", "id", COMMITTED_COL, stack_expr)
    return checks.duplicate_keys(
        keys_df, ["table_name", "key_name", "id", MODIFIED_COL]
    )


def count_sales_nulls(sources: Sources) -> DataFrame:
    """Count nulls per column of the sales extract, flagging those in required fact columns."""
    required_cols = [
        field.name for field in schema.SALES_LINES.fields if field.required
    ]
    return checks.count_nulls(
        extracts.extract_sales(sources, INITIAL_WATERMARK), required_cols
    )


def find_orphaned_source_keys(sources: Sources) -> DataFrame:
    """Find foreign keys in the current source rows that have no matching parent row."""
    violation_dfs = []
    for table, foreign_keys in FOREIGN_KEYS.items():
        parent_keys = {
            column: sources.history(parent).select(parent.key)
            for column, parent in foreign_keys.items()
        }
        orphans_df = checks.dangling_keys(sources.current(table), parent_keys)
        violation_dfs.append(
            orphans_df.selectExpr(f"'{table.name}' AS table_name", "*")
        )
    return union_all(violation_dfs)


class ConformedExtracts(NamedTuple):
    """Extracts cast to their declared types, keyed by target table, and their schema violations."""

    rows: dict[str, DataFrame]
    misfits: DataFrame


def _without_loader_columns(dimension: Table) -> Table:
    """Return the dimension definition without the surrogate key and validity columns its loader populates."""
    validity_cols = [
        field.name for field in dimension.fields if field in schema.VALIDITY_FIELDS
    ]
    return replace(
        dimension, fields=dimension.fields_except(dimension.surrogate, *validity_cols)
    )


def conform_extracts(sources: Sources) -> ConformedExtracts:
    """Cast all extracts to their target schemas and report length and overflow violations per key and column."""
    extracts_by_table = {
        _without_loader_columns(schema.DIM_PRODUCT): extracts.extract_product(
            sources, INITIAL_WATERMARK
        ),
        _without_loader_columns(schema.DIM_CUSTOMER): extracts.extract_customer(
            sources, INITIAL_WATERMARK
        ),
        _without_loader_columns(schema.DIM_SALESPERSON): extracts.extract_salesperson(
            sources, INITIAL_WATERMARK
        ),
        _without_loader_columns(schema.DIM_TERRITORY): extracts.extract_territory(
            sources
        ),
        _without_loader_columns(schema.DIM_PROMOTION): extracts.extract_promotion(
            sources
        ),
        replace(
            schema.SALES_LINES, name=schema.FACT_SALES.name
        ): extracts.extract_lines_with_measures(sources, INITIAL_WATERMARK),
    }
    violation_dfs = []
    for table, df in extracts_by_table.items():
        rules = [
            *checks.length_rules(table),
            *checks.overflow_rules(table, RATIO_DEFINED_WHEN),
        ]
        invalid_df = checks.find_violations(df, table.key, rules)
        violation_dfs.append(invalid_df.withColumn("table_name", lit(table.name)))
    grouped_violations = union_all(violation_dfs).groupBy(
        "table_name", "natural_key", "column_name", "problem"
    )
    return ConformedExtracts(
        {
            table.name: checks.conform_to_schema(df, table)
            for table, df in extracts_by_table.items()
        },
        grouped_violations.agg(expr("max(text_length) AS max_length")),
    )
