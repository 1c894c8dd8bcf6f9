"""Drill-through queries that fetch sales by date, order or line without a full fact table scan."""

from pyspark.sql import DataFrame

from starloom.functions.dates import DateRange
from starloom.operators.joins import KeyFilter, lookup_by_id
from starloom.sources.scratch import COMPACT_PARQUET_OPTIONS, Scratch
from starloom.warehouse.schema import DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES
from starloom.warehouse.star import with_date_attributes
from starloom.warehouse.state import Warehouse


def get_sales_by_dates(warehouse: Warehouse, date_range: DateRange) -> DataFrame:
    """Return the fact rows within ``date_range``, reading only the matching month partitions."""
    first_month, last_month = (
        day.year * 100 + day.month for day in (date_range.first, date_range.last)
    )
    months = [
        month
        for month in warehouse.partitions(FACT_SALES)
        if first_month <= int(month) <= last_month
    ]
    facts = _with_sale_date(warehouse, warehouse.read(FACT_SALES, months))
    return _with_dimension_names(warehouse, facts.where(date_range.holds("data_venda")))


def get_sales_by_ids(warehouse: Warehouse, key: str, ids: DataFrame) -> DataFrame:
    """Return the fact rows whose ``key`` (``nk_pedido`` or ``nk_detalhe``) is in ``ids``.

    ``ids`` must have a single column. Its value range is pushed down to the scan, and the fact
    files are sorted by line ID.
    """
    facts = warehouse.read_keys(FACT_SALES, ids.toDF(key), key)
    return _with_dimension_names(warehouse, _with_sale_date(warehouse, facts))


def _with_sale_date(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    return with_date_attributes(facts, warehouse, "data_completa AS data_venda")


def _with_dimension_names(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Add product and customer names, shuffling or broadcasting only those the facts reference."""
    name_exprs = {DIM_PRODUCT: "nome_produto", DIM_CUSTOMER: "nome_completo AS cliente"}
    foreign_keys = facts.select(*(dimension.surrogate for dimension in name_exprs))
    foreign_keys = Scratch(warehouse.spark).keep(foreign_keys, COMPACT_PARQUET_OPTIONS)
    for dimension, name_expr in name_exprs.items():
        join_key = dimension.surrogate
        versions = warehouse.read_near(
            dimension, KeyFilter(foreign_keys, join_key), join_key
        )
        facts = lookup_by_id(facts, versions.selectExpr(join_key, name_expr), join_key)
    return facts.select(
        "nk_detalhe",
        "sk_venda",
        "nk_pedido",
        "data_venda",
        "nome_produto",
        "cliente",
        "quantidade",
        "preco_unitario",
        "receita_liquida",
        "lucro_bruto",
        "data_atualizacao",
    )
