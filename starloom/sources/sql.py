"""Reference DuckDB SQL that the tests use to verify this package's query results."""

PRIMARY_KEYS = {
    "order_details": "sales_order_detail_id",
    "order_headers": "sales_order_id",
    "products": "product_id",
    "customer_accounts": "customer_id",
    "persons": "business_entity_id",
    "stores": "business_entity_id",
    "salespeople": "business_entity_id",
    "territories": "territory_id",
    "special_offers": "special_offer_id",
}


def snapshot_sql(table: str, as_of: str = "infinity") -> str:
    """Build a subquery that selects the latest version of each row committed by ``as_of``."""
    return f"""(SELECT DISTINCT ON ({PRIMARY_KEYS[table]}) * FROM {table}
        WHERE committed_at <= TIMESTAMP '{as_of}' ORDER BY committed_at DESC)"""


SOURCE_SNAPSHOT = f"""
SELECT d.*, (SELECT count(DISTINCT h.committed_at) FROM order_details h
             WHERE h.sales_order_detail_id = d.sales_order_detail_id
               AND h.committed_at <= d.committed_at) AS state_count
FROM {snapshot_sql("order_details", "2014-01-01")} d
"""

INCREMENTAL_SCAN = f"""
SELECT * FROM {snapshot_sql("order_details")} WHERE modified_date > TIMESTAMP '2014-01-01'
"""
