"""Build SCD Type 2 product history from a stream of product changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from starloom.functions.money import MONEY_TYPE
from starloom.operators.joins import KeyFilter
from starloom.operators.merges import IS_CURRENT_COL, find_new_rows
from starloom.operators.ordering import assign_range_ids, with_lag_lead
from starloom.sources.order_system import COMMITTED_COL, Sources
from starloom.sources.scratch import Scratch
from starloom.sources.store import TableStore
from starloom.sources.tables import Table, fields
from starloom.streaming.feeds import process_available_batches
from starloom.warehouse.extracts import with_category

PRODUCT_VERSIONS = Table(
    "product_versions",
    fields(
        nk_produto="bigint",
        valid_from="timestamp_ntz",
        valid_to="timestamp_ntz",
        registro_atual="boolean",
        nome_produto="string",
        preco_lista=MONEY_TYPE,
        custo_padrao=MONEY_TYPE,
        subcategoria="string",
        categoria="string",
    ),
    key="nk_produto",
    subkey="valid_from",
    gathered=True,
    sort_by=("nk_produto",),
)


def _merge_versions(store: TableStore, versions_df: DataFrame) -> None:
    """Insert new versions into each product's history and update those whose ``valid_to`` changes."""
    table = PRODUCT_VERSIONS
    key = PRODUCT_VERSIONS.key
    version_keys = [key, table.subkey]
    stored_df = store.read_near(table, KeyFilter(versions_df, key), key)
    stored_df = stored_df.selectExpr(
        *versions_df.columns, "valid_to AS stored_to", "true AS is_stored"
    )
    history_df = stored_df.unionByName(
        find_new_rows(stored_df, versions_df, version_keys), allowMissingColumns=True
    )
    with Scratch(store.spark) as scratch:
        ranged_df = assign_range_ids(history_df, version_keys, scratch)
        intervals_df = with_lag_lead(
            ranged_df, [key], "valid_from", following={"valid_to": "valid_from"}
        )
        changed_df = intervals_df.where(
            "is_stored IS NULL OR NOT valid_to <=> stored_to"
        )
        changed_df = scratch.keep(
            changed_df.withColumn(IS_CURRENT_COL, isnull("valid_to"))
        )
        store.publish(
            store.revise(table, changed_df, retired=changed_df.where("is_stored"))
        )


def stream_versions(
    products: DataFrame, sources: Sources, store: TableStore, checkpoint: str
) -> None:
    """Maintain one version per product change, valid from its commit time until the next one.

    A late-arriving change is inserted between the existing versions.
    """

    def process_batch(batch_df: DataFrame) -> None:
        versions_df = with_category(batch_df, sources).selectExpr(
            "product_id AS nk_produto",
            f"{COMMITTED_COL} AS valid_from",
            "product_name AS nome_produto",
            "list_price AS preco_lista",
            "standard_cost AS custo_padrao",
            "subcategoria",
            "categoria",
        )
        _merge_versions(store, versions_df)

    process_available_batches(products, checkpoint, process_batch)


def product_versions(store: TableStore) -> DataFrame:
    """Read the product history written by :func:`stream_versions`."""
    return store.read(PRODUCT_VERSIONS)
