"""DuckDB reference SQL that gives the tests the expected results of this package's queries."""

from string import ascii_lowercase, ascii_uppercase

from starloom.functions.sql import percent
from starloom.sources.sql import snapshot_sql
from starloom.warehouse.sql import SALES

CUSTOMER_IDENTITY_GROUPS = f"""
WITH RECURSIVE customers AS MATERIALIZED {snapshot_sql("customer_accounts")},
traits AS MATERIALIZED (
    SELECT customer_id, 'person ' || person_id AS trait FROM customers
    UNION
    SELECT customer_id, kind || ':' || translate(trim(contact, ' '), '{ascii_uppercase}',
           '{ascii_lowercase}')
    FROM customers JOIN person_contacts ON business_entity_id = person_id
    WHERE trim(contact, ' ') NOT IN ('', '+999 0000-0000')),
links AS MATERIALIZED (
    SELECT DISTINCT here.customer_id AS here, there.customer_id AS there
    FROM traits here JOIN traits there USING (trait)),
reach(origin, nk_cliente) AS (
    SELECT customer_id, customer_id FROM customers
    UNION
    SELECT origin, there FROM reach JOIN links ON here = nk_cliente WHERE there > origin)
SELECT nk_cliente, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach GROUP BY nk_cliente
"""


def _extend_itemsets_sql(itemsets_cte: str) -> str:
    """Build SQL for each order's frequent itemsets that extend ``itemsets_cte`` by one product."""
    return f"""(
    SELECT sales_order_id, list_append(ids, product_id) AS ids
    FROM {itemsets_cte} JOIN items USING (sales_order_id) WHERE product_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY {itemsets_cte}.ids, product_id) >= (SELECT needed
        FROM baskets))"""


FREQUENT_PRODUCT_SETS = f"""
WITH items AS MATERIALIZED (
    SELECT DISTINCT sales_order_id, product_id FROM {SALES} WHERE order_qty > 0),
baskets AS (SELECT count(DISTINCT sales_order_id) AS n, greatest(10, (n + 999) // 1000) AS needed
       FROM items),
singles AS (SELECT sales_order_id, [product_id] AS ids FROM items),
pairs AS MATERIALIZED {_extend_itemsets_sql("singles")},
triples AS MATERIALIZED {_extend_itemsets_sql("pairs")},
quadruples AS {_extend_itemsets_sql("triples")}
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, count(*) AS order_count,
       {percent("count(*)", "(SELECT n FROM baskets)")} AS support_pct
FROM (FROM pairs UNION ALL FROM triples UNION ALL FROM quadruples) GROUP BY ids
"""
