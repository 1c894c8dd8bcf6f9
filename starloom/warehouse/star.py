"""Conversions between natural and surrogate keys, and a star schema view of the source tables."""

from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, count, count_distinct, expr, lit

from starloom.functions.dates import DateRange, sql_literal
from starloom.operators.bundles import lookup_in_bundles
from starloom.operators.joins import LookupFn, lookup, lookup_by_id
from starloom.operators.merges import IS_CURRENT_COL
from starloom.sources.order_system import MODIFIED_COL, Sources
from starloom.sources.store import TableStore
from starloom.sources.tables import Table
from starloom.warehouse import extracts
from starloom.warehouse.schema import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_PROMOTION,
    DIM_SALESPERSON,
    DIM_TERRITORY,
    FACT_SALES,
    FIRST_COMMIT_COL,
    LAST_COMMIT_COL,
    LOADED_TABLES,
    MEASURE_NAMES,
    SALE_MONTH_COL,
    SOURCED_DIMENSIONS,
    SCD2_DIMENSIONS,
)


class StarSchema(Protocol):
    """A provider of the fact and dimension tables: a warehouse or a :class:`SourceStarSchema`."""

    def read(self, table: Table) -> DataFrame: ...


_DIMENSION_EXTRACTORS = {
    DIM_PRODUCT: extracts.extract_product,
    DIM_CUSTOMER: extracts.customer_profiles,
    DIM_SALESPERSON: extracts.extract_salesperson,
    DIM_TERRITORY: extracts.extract_territory,
    DIM_PROMOTION: extracts.extract_promotion,
}


@dataclass(frozen=True)
class SourceStarSchema:
    """The star schema a full load would produce, exposed as a view of the order system.

    Natural keys serve as surrogate keys and every row is current. The customer dimension
    omits contact and address columns.
    """

    sources: Sources
    calendar: DateRange = extracts.DEFAULT_CALENDAR

    def read(self, table: Table) -> DataFrame:
        if table == FACT_SALES:
            return self._linked(extracts.get_valid_sales(self.sources, self.calendar))
        if table == DIM_DATE:
            dates_df = extracts.build_calendar(self.sources.spark, self.calendar)
            return self._with_day_number(dates_df, "data_completa")
        dim_df = _DIMENSION_EXTRACTORS[table](self.sources)
        return dim_df.selectExpr(
            f"{table.key} AS {table.surrogate}", "*", f"true AS {IS_CURRENT_COL}"
        )

    def orders(self) -> DataFrame:
        """Return the facts aggregated per order, with the foreign keys its lines share."""
        measure_renames = {"units": "quantidade", "order_value": "receita_liquida"}
        orders_df = extracts.get_order_values(self.sources, self.calendar)
        return self._linked(orders_df.withColumnsRenamed(measure_renames))

    def _linked(self, sales_df: DataFrame) -> DataFrame:
        key_renames = {
            dimension.key: dimension.surrogate for dimension in SOURCED_DIMENSIONS
        }
        return self._with_day_number(sales_df, "data_venda").withColumnsRenamed(
            key_renames
        )

    def _with_day_number(self, df: DataFrame, date_col: str) -> DataFrame:
        date_key_expr = (
            f"bigint(datediff({date_col}, {sql_literal(self.calendar.first)})) + 1"
        )
        return df.withColumn("sk_tempo", expr(date_key_expr))


def get_order_sales(star: StarSchema) -> tuple[DataFrame, Column]:
    """Return sales for reports that need no product or promotion, and an order count aggregate.

    Each row has a ``line_count``. Rows read from the source are whole orders. Stored lines of
    one order may have different foreign keys, so counting stored orders needs a distinct count.
    """
    if isinstance(star, SourceStarSchema):
        return star.orders(), count("*")
    return star.read(FACT_SALES).withColumn("line_count", lit(1)), count_distinct(
        "nk_pedido"
    )


def get_current_rows(star: StarSchema, dimension: Table) -> DataFrame:
    """Return a dimension's current rows, excluding expired SCD Type 2 versions."""
    dim_df = star.read(dimension)
    return dim_df.where(IS_CURRENT_COL) if dimension in SCD2_DIMENSIONS else dim_df


def with_date_attributes(
    facts_df: DataFrame, star: StarSchema, *columns: str
) -> DataFrame:
    """Add date dimension columns with a broadcast join; the date type bounds its row count."""
    dates_df = star.read(DIM_DATE).selectExpr("sk_tempo", *columns)
    return facts_df.join(broadcast(dates_df), "sk_tempo")


def _choose_lookup_strategy(
    star: StarSchema, dimension: Table, otherwise: LookupFn = lookup
) -> LookupFn:
    """Use a size-aware lookup for stored SCD Type 2 dimensions, and a plain lookup for the rest.

    These dimensions outgrow Spark's broadcast threshold, but are cheap to measure once stored.
    """
    is_stored_scd2 = isinstance(star, TableStore) and dimension in SCD2_DIMENSIONS
    return partial(lookup_by_id, otherwise=otherwise) if is_stored_scd2 else lookup


def with_dimension_attributes(
    facts_df: DataFrame,
    star: StarSchema,
    dimension: Table,
    *columns: str,
    otherwise: LookupFn = lookup,
) -> DataFrame:
    """Add columns of the referenced dimension row, expired or current. Unmatched facts get nulls.

    ``otherwise`` is the fallback join for a stored dimension that is too large to broadcast.
    """
    dim_df = star.read(dimension).selectExpr(dimension.surrogate, *columns)
    return _choose_lookup_strategy(star, dimension, otherwise)(
        facts_df, dim_df, dimension.surrogate, "left"
    )


def with_surrogate_keys(
    df: DataFrame, star: StarSchema, *dimensions: Table
) -> DataFrame:
    """Add the current surrogate key for each natural key, or null if there is no match."""
    for dimension in dimensions:
        keys_df = get_current_rows(star, dimension).selectExpr(
            dimension.key, dimension.surrogate
        )
        df = _choose_lookup_strategy(star, dimension)(
            df, keys_df, dimension.key, "left"
        )
    return df


def get_orders_with_keys(sources: Sources, star: StarSchema) -> DataFrame:
    """Return the orders with the four surrogate keys that their lines share.

    Looking up the keys per order avoids shuffling the more numerous, wider lines for each key.
    """
    dates_df = star.read(DIM_DATE).selectExpr(
        "data_completa AS data_venda",
        "sk_tempo",
        f"ano * 100 + mes AS {SALE_MONTH_COL}",
    )
    orders_df = extracts.get_current_orders(sources).join(
        broadcast(dates_df), "data_venda", "left"
    )
    return with_surrogate_keys(
        orders_df, star, DIM_CUSTOMER, DIM_SALESPERSON, DIM_TERRITORY
    )


def get_product_costs_with_keys(sources: Sources, star: StarSchema) -> DataFrame:
    """Return each product's current cost and surrogate key, so order lines get both in one join."""
    keys_df = get_current_rows(star, DIM_PRODUCT).select(
        DIM_PRODUCT.key, DIM_PRODUCT.surrogate
    )
    return extracts.get_current_costs(sources).join(keys_df, DIM_PRODUCT.key, "left")


def facts_by_natural_key(star: StarSchema) -> DataFrame:
    """Return the stored facts with foreign keys resolved to natural keys and version timestamps."""
    return to_natural_key_view(star.read(FACT_SALES), star)


def to_natural_key_view(
    facts_df: DataFrame, star: StarSchema, *leading_cols: str
) -> DataFrame:
    """Convert fact rows to the :func:`facts_by_natural_key` layout, with ``leading_cols`` first."""
    dim_columns = {
        DIM_PRODUCT: {"nk_produto": "nk_produto", "produto_stamp": MODIFIED_COL},
        DIM_CUSTOMER: {"nk_cliente": "nk_cliente", "cliente_stamp": MODIFIED_COL},
        DIM_SALESPERSON: {"nk_vendedor": "nk_vendedor", "vendedor_stamp": MODIFIED_COL},
        DIM_TERRITORY: {"nk_territorio": "nk_territorio"},
        DIM_PROMOTION: {"nk_promocao": "nk_promocao"},
    }
    facts_df, attribute_cols = _join_dimensions(
        facts_df, star, "data_completa AS data_venda", dim_columns
    )
    key_cols = [*leading_cols, "sk_venda", "nk_pedido", "nk_detalhe", "data_venda"]
    return facts_df.selectExpr(
        *key_cols, *attribute_cols, *MEASURE_NAMES, "data_carga", "data_atualizacao"
    )


def facts_by_name(star: StarSchema) -> DataFrame:
    """Return the stored facts with foreign keys resolved to human-readable attributes."""
    dim_columns = {
        DIM_PRODUCT: {"nome_produto": "nome_produto", "categoria": "categoria"},
        DIM_CUSTOMER: {
            "cliente": "nome_completo",
            "email": "email",
            "cidade": "cidade",
        },
        DIM_SALESPERSON: {"vendedor": "nome_completo"},
        DIM_TERRITORY: {"nome_territorio": "nome_territorio"},
        DIM_PROMOTION: {"promocao": "descricao"},
    }
    facts_df, attribute_cols = _join_dimensions(
        star.read(FACT_SALES), star, "data_completa", dim_columns
    )
    key_cols = ["sk_venda", "nk_pedido", "nk_detalhe", "sk_tempo", "data_completa"]
    return facts_df.selectExpr(*key_cols, *attribute_cols, *MEASURE_NAMES)


def _join_dimensions(
    facts_df: DataFrame,
    star: StarSchema,
    date_expr: str,
    dim_columns: dict[Table, dict[str, str]],
) -> tuple[DataFrame, list[str]]:
    joined_df = with_date_attributes(
        facts_df.drop(FIRST_COMMIT_COL, LAST_COMMIT_COL), star, date_expr
    )
    # Customers are the first to outgrow a broadcast, so join them before other columns widen the rows.
    for dimension in sorted(dim_columns, key=lambda table: table != DIM_CUSTOMER):
        select_exprs = (
            f"{column} AS {alias}" for alias, column in dim_columns[dimension].items()
        )
        join_key = dimension.surrogate
        keys_df = facts_df.select(join_key).union(star.read(dimension).select(join_key))
        bundled_lookup = partial(lookup_in_bundles, keys=keys_df)
        joined_df = with_dimension_attributes(
            joined_df, star, dimension, *select_exprs, otherwise=bundled_lookup
        )
    return joined_df, [alias for columns in dim_columns.values() for alias in columns]


def register_views(star: StarSchema) -> None:
    """Register the fact and dimension tables as temporary views under their table names."""
    for table in LOADED_TABLES:
        star.read(table).createOrReplaceTempView(table.name)
