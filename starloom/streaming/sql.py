"""DuckDB reference SQL that tests use to compute the expected results of this package's queries."""

from starloom.functions.sql import cast_amount, prorate, ratio
from starloom.reports.sql import customer_activity
from starloom.sources.sql import snapshot_sql
from starloom.warehouse.sql import (
    EXTRACT_SALESPERSON,
    IS_LOADABLE,
    REFRESHED_MEASURES,
    SALES,
    extract_order_lines,
)

STREAM_FACT_LOAD = f"""
SELECT * EXCLUDE (modified_date, line_commit, order_commit) REPLACE (
    if(nk_vendedor IN (SELECT #1 FROM ({EXTRACT_SALESPERSON})), nk_vendedor, NULL) AS nk_vendedor,
    if(nk_territorio IN (SELECT #1 FROM territories), nk_territorio, NULL) AS nk_territorio,
    if(nk_promocao IN (SELECT #1 FROM special_offers), nk_promocao, NULL) AS nk_promocao,
    {", ".join(f"last({name}) OVER states AS {name}" for name in REFRESHED_MEASURES)})
FROM {extract_order_lines("order_details")} WHERE {IS_LOADABLE}
WINDOW states AS (PARTITION BY nk_detalhe ORDER BY line_commit
                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY row_number() OVER states = 1
"""

STREAM_PRODUCT_VERSIONS = """
SELECT product_id AS nk_produto, committed_at AS valid_from,
       lead(committed_at) OVER (PARTITION BY product_id ORDER BY committed_at) AS valid_to,
       valid_to IS NULL AS registro_atual, product_name AS nome_produto, list_price AS preco_lista,
       standard_cost AS custo_padrao, ifnull(subcategory_name, 'Sem Subcategoria') AS subcategoria,
       ifnull(category_name, 'Sem Categoria') AS categoria
FROM (SELECT DISTINCT * FROM products) LEFT JOIN subcategories USING (product_subcategory_id)
"""

STREAM_MONTHLY_REVENUE = f"""
SELECT ano, mes, count(*) AS line_count, count(DISTINCT sales_order_id) AS total_pedidos,
       {cast_amount("sum(line_total)")} AS receita_total,
       {ratio("receita_total", "total_pedidos")} AS ticket_medio
FROM {SALES} GROUP BY ano, mes
"""

STREAM_CUSTOMER_RFM = f"SELECT * FROM {customer_activity('2015-01-01')}"

STREAM_ORDER_ASSEMBLY = f"""
SELECT sales_order_detail_id AS nk_detalhe, sales_order_id AS nk_pedido,
       head.committed_at IS NOT NULL AS has_header, order_date::DATE AS data_venda,
       customer_id AS nk_cliente, line_total AS receita_liquida,
       {prorate("freight")} AS frete_rateado, {prorate("tax_amt")} AS imposto_rateado,
       greatest(line.modified_date, head.modified_date) AS modified_date
FROM {snapshot_sql("order_details")} line LEFT JOIN {snapshot_sql("order_headers")} head USING (sales_order_id)
"""

STREAM_LATE_CHANGE_MONITOR = """
SELECT modified_date::DATE AS stamp_day, count(*) AS changes,
       count(*) FILTER (micros > 86400000000) AS late_changes,
       max((micros - (micros % 1000000 + 1000000) % 1000000) // 1000000) AS max_delay_seconds
FROM (SELECT DISTINCT *, epoch_us(committed_at) - epoch_us(modified_date) AS micros
      FROM order_details)
GROUP BY stamp_day
"""
