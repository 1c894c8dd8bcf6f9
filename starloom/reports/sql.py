"""Reference DuckDB SQL that the tests use to verify this package's query results."""

from starloom.functions.sql import (
    MONTH_NAME,
    cast_amount,
    percent,
    ratio,
    customer_segment,
)
from starloom.plans import sql as loads
from starloom.warehouse.sql import (
    SALES,
    customer_profiles_at,
    promotions_at,
    salespeople_at,
    territories_at,
)

_TOTAL_REVENUE = cast_amount("sum(line_total)")
_ORDER_COUNT = "count(DISTINCT sales_order_id)"
_TOTAL_UNITS = "sum(order_qty)::BIGINT"


def _period_over_period_sql(period_cols: str) -> str:
    return f"""(SELECT *, lag(receita_total) OVER (ORDER BY {period_cols}) AS earlier,
        {cast_amount("receita_total - earlier")} AS gain
    FROM (SELECT {period_cols}, {_TOTAL_REVENUE} AS receita_total FROM {SALES} GROUP BY ALL))"""


KPI_MONTHLY_REVENUE = f"""
SELECT ano, mes, {MONTH_NAME} AS nome_mes, receita_total, gain AS variacao_periodo_anterior,
       {percent("gain", "earlier")} AS variacao_pct
FROM {_period_over_period_sql("ano, mes")}
"""

KPI_YOY_GROWTH = f"""
SELECT ano, receita_total, earlier AS receita_ano_anterior, gain AS variacao_absoluta,
       {percent("gain", "earlier")} AS crescimento_yoy_pct
FROM {_period_over_period_sql("ano")}
"""

KPI_AVERAGE_TICKET = f"""
SELECT *, {ratio("receita_total", "total_pedidos")} AS ticket_medio
FROM (SELECT ano, mes, {MONTH_NAME} AS nome_mes, {_ORDER_COUNT} AS total_pedidos,
             {_TOTAL_REVENUE} AS receita_total
      FROM {SALES} GROUP BY ALL)
"""

KPI_CATEGORY_MARGIN = f"""
SELECT *, {percent("lucro_bruto", "receita_total")} AS margem_pct
FROM (SELECT categoria, subcategoria, {_TOTAL_REVENUE} AS receita_total,
             {cast_amount("sum(cost)")} AS custo_total, {cast_amount("sum(line_total - cost)")} AS lucro_bruto
      FROM {SALES} GROUP BY ALL)
"""

KPI_TOP_PRODUCTS = f"""
SELECT (rank() OVER (ORDER BY receita_total DESC))::INT AS ranking, *
FROM (SELECT nome_produto, categoria, subcategoria, {_TOTAL_UNITS} AS qtd_vendida,
             {_TOTAL_REVENUE} AS receita_total, {cast_amount("sum(line_total - cost)")} AS lucro_total
      FROM {SALES} GROUP BY ALL)
ORDER BY ALL LIMIT 10
"""

KPI_QUOTA_ATTAINMENT = f"""
SELECT *, {percent("receita_realizada", "cota_anual")} AS pct_atingimento_cota,
       if(receita_realizada >= cota_anual, 'Atingiu',
          if(receita_realizada >= 0.8 * cota_anual, 'Próximo', 'Abaixo')) AS status_cota
FROM (SELECT nome_completo AS vendedor, territorio, ano, {_TOTAL_REVENUE} AS receita_realizada,
             max(cota_anual) AS cota_anual
      FROM {SALES} JOIN {salespeople_at()} ON nk_vendedor = sales_person_id GROUP BY ALL)
"""

KPI_TERRITORY_SHARE = f"""
SELECT *, {percent("receita_total", "sum(receita_total) OVER (PARTITION BY ano)")}
       AS pct_receita_ano
FROM (SELECT grupo AS regiao_grupo, pais, nome_territorio, ano, {_ORDER_COUNT} AS total_pedidos,
             {_TOTAL_UNITS} AS qtd_itens, {_TOTAL_REVENUE} AS receita_total
      FROM {SALES} JOIN {territories_at()} ON nk_territorio = territory_id GROUP BY ALL)
"""

KPI_PROMOTION_IMPACT = f"""
SELECT *, {cast_amount("receita_bruta_total - receita_liquida_total")} AS total_desconto_concedido
FROM (SELECT descricao AS promocao, tipo_desconto, offer.categoria,
             (percentual_desconto * 100)::DECIMAL(29,2) AS desconto_medio_pct,
             {_ORDER_COUNT} AS pedidos_com_desconto, {_TOTAL_UNITS} AS qtd_vendida,
             {cast_amount("sum(order_qty * unit_price)")} AS receita_bruta_total,
             {_TOTAL_REVENUE} AS receita_liquida_total
      FROM {SALES} JOIN {promotions_at()} offer ON nk_promocao = special_offer_id GROUP BY ALL)
"""


def customer_activity(as_of_date: str) -> str:
    """Build a subquery of RFM metrics per customer, using sales before ``as_of_date``."""
    return f"""(
    SELECT customer_id AS nk_cliente, max(day) AS ultima_compra,
           (DATE '{as_of_date}' - max(day))::INT AS recencia_dias, {_ORDER_COUNT} AS total_pedidos,
           {_TOTAL_REVENUE} AS valor_total,
           {customer_segment("recencia_dias", "total_pedidos", "valor_total")} AS segmento_cliente
    FROM {SALES} WHERE day < DATE '{as_of_date}' GROUP BY customer_id)"""


KPI_CUSTOMER_RFM = f"""
SELECT nk_cliente, nome_completo, tipo_cliente, pais, ultima_compra, recencia_dias, total_pedidos,
       {ratio("valor_total", "1")} AS valor_monetario,
       {ratio("valor_total", "total_pedidos")} AS ticket_medio, segmento_cliente
FROM {customer_activity("2015-01-01")} JOIN {customer_profiles_at()} USING (nk_cliente)
"""

KPI_QUARTERLY_SEASONALITY = f"""
SELECT *, {percent("receita_total", "sum(receita_total) OVER same_year")} AS pct_receita_no_ano,
       {percent("receita_total * count(*) OVER same_season", "sum(receita_total) OVER same_season")}
           AS indice_sazonalidade
FROM (SELECT ano, quarter(day)::INT AS trimestre, 'Q' || quarter(day) || '/' || ano AS periodo,
             {_ORDER_COUNT} AS total_pedidos, {_TOTAL_UNITS} AS qtd_itens, {_TOTAL_REVENUE} AS receita_total,
             {ratio("sum(line_total)", "count(*)")} AS receita_media_por_item
      FROM {SALES} GROUP BY ALL)
WINDOW same_year AS (PARTITION BY ano), same_season AS (PARTITION BY trimestre)
"""


def _report_total_sql(
    report_name: str, group_by: str, joins: str = "", revenue: str = "", cut: str = ""
) -> str:
    return f"""
    SELECT '{report_name}' AS report, count(*) AS row_count, {cast_amount("ifnull(sum(revenue), 0)")} AS revenue
    FROM (SELECT {revenue or "sum(receita_liquida)"} AS revenue FROM facts {joins}
          GROUP BY {group_by} {cut})"""


def current_version_join_sql(dimension: str) -> str:
    """Build a join that keeps facts linked to the current version of an SCD Type 2 dimension."""
    return f"""JOIN (
        SELECT DISTINCT ON (nk_{dimension}) *, modified_date AS {dimension}_stamp
        FROM dim_{dimension}_log ORDER BY run_ts DESC) USING (nk_{dimension}, {dimension}_stamp)"""


REFRESH_KPI_REPORTS = f"WITH {loads.warehouse()} " + " UNION ALL ".join(
    [
        _report_total_sql("kpi_monthly_revenue", "date_trunc('month', data_venda)"),
        _report_total_sql("kpi_average_ticket", "date_trunc('month', data_venda)"),
        _report_total_sql(
            "kpi_quarterly_seasonality", "date_trunc('quarter', data_venda)"
        ),
        _report_total_sql("kpi_yoy_growth", "year(data_venda)"),
        _report_total_sql(
            "kpi_category_margin",
            "categoria, subcategoria",
            current_version_join_sql("produto"),
        ),
        _report_total_sql(
            "kpi_top_products",
            "nome_produto, categoria, subcategoria",
            current_version_join_sql("produto"),
            cut="ORDER BY revenue DESC LIMIT 10",
        ),
        _report_total_sql(
            "kpi_quota_attainment",
            "nome_completo, territorio, year(data_venda)",
            current_version_join_sql("vendedor"),
        ),
        _report_total_sql(
            "kpi_customer_rfm",
            "nk_cliente",
            current_version_join_sql("cliente"),
            revenue=ratio("sum(receita_liquida)", "1"),
        ),
        _report_total_sql(
            "kpi_territory_share",
            "grupo, pais, nome_territorio, year(data_venda)",
            f"JOIN ({loads.LOAD_DIM_TERRITORY}) USING (nk_territorio)",
        ),
        _report_total_sql(
            "kpi_promotion_impact",
            "descricao, tipo_desconto, categoria, percentual_desconto",
            f"JOIN ({loads.LOAD_DIM_PROMOTION}) USING (nk_promocao)",
        ),
    ]
)

MAINTAIN_MONTHLY_SUMMARY = f"WITH {loads.warehouse()} " + " UNION ALL ".join(
    f"""
    SELECT TIMESTAMP '{run_ts}' AS run_ts, year(data_venda)::INT AS ano, month(data_venda)::INT
           AS mes,
           count(*) AS line_count, count(DISTINCT nk_pedido) AS total_pedidos,
           sum(quantidade)::BIGINT AS qtd_itens, {cast_amount("sum(receita_liquida)")} AS receita_total,
           {cast_amount("sum(lucro_bruto)")} AS lucro_total
    FROM ({loads.fact_table_sql(f"fato_vendas_{run_number}")}) GROUP BY ano, mes"""
    for run_number, run_ts in enumerate(loads.YEARLY_RUNS, start=1)
)

SALES_CUBE = f"""
SELECT ano, grupo AS regiao_grupo, categoria, grouping(ano) = 1 AS all_years,
       grouping(grupo) = 1 AS all_regions, grouping(categoria) = 1 AS all_categories,
       {_ORDER_COUNT} AS total_pedidos, count(DISTINCT customer_id) AS total_clientes,
       {_TOTAL_UNITS} AS qtd_itens, {_TOTAL_REVENUE} AS receita_total
FROM {SALES} LEFT JOIN {territories_at()} ON nk_territorio = territory_id
GROUP BY CUBE (ano, grupo, categoria) HAVING count(*) > 0
"""

DAILY_REVENUE_CALENDAR = f"""
SELECT *,
       {cast_amount("sum(receita_total) OVER this_year")} AS revenue_ytd,
       {cast_amount("sum(receita_total) OVER four_weeks")} AS revenue_28d
FROM (SELECT nk_territorio, data_completa, isodow(data_completa) > 5 AS eh_fim_semana,
             {_ORDER_COUNT} AS total_pedidos, {cast_amount("ifnull(sum(line_total), 0)")} AS receita_total
      FROM (SELECT nk_territorio, DATE '2011-01-01' + unnest(range(1461))::INT AS data_completa
            FROM {territories_at()})
      LEFT JOIN {SALES} ON territory_id = nk_territorio AND day = data_completa
      GROUP BY ALL)
WINDOW this_year AS (PARTITION BY nk_territorio, year(data_completa) ORDER BY data_completa),
       four_weeks AS (PARTITION BY nk_territorio ORDER BY data_completa
                      RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW)
"""

TOP_PRODUCTS_BY_CATEGORY = f"""
WITH ranked AS (
    SELECT ano, categoria, (rank() OVER (peers ORDER BY receita_total DESC))::INT AS ranking,
           product_id AS nk_produto, nome_produto, receita_total,
           {percent("receita_total", "sum(receita_total) OVER peers")} AS share_pct
    FROM (SELECT ano, categoria, product_id, nome_produto, {_TOTAL_REVENUE} AS receita_total
          FROM {SALES} GROUP BY ALL)
    WINDOW peers AS (PARTITION BY ano, categoria))
SELECT ranked.*, earlier.ranking AS previous_ranking
FROM ranked
LEFT JOIN ranked earlier ON earlier.nk_produto = ranked.nk_produto AND earlier.ano = ranked.ano - 1
WHERE ranked.ranking <= 10
"""

CUSTOMER_REVENUE_CONCENTRATION = f"""
SELECT *, row_number() OVER listing AS list_position,
       rank() OVER (ORDER BY receita_total DESC) AS ranking,
       {cast_amount("sum(receita_total) OVER listing")} AS cumulative_revenue,
       {percent("cumulative_revenue", "sum(receita_total) OVER ()")} AS cumulative_pct
FROM (SELECT customer_id AS nk_cliente, {_TOTAL_REVENUE} AS receita_total FROM {SALES} GROUP BY ALL)
WINDOW listing AS (ORDER BY receita_total DESC, nk_cliente)
"""

RFM_SEGMENT_MIGRATION = f"""
SELECT ifnull(earlier.segmento_cliente, 'Novo') AS segment_before,
       later.segmento_cliente AS segment_after, count(*) AS total_clientes,
       {cast_amount("sum(later.valor_total - ifnull(earlier.valor_total, 0))")} AS revenue_2014
FROM {customer_activity("2015-01-01")} later
LEFT JOIN {customer_activity("2014-01-01")} earlier USING (nk_cliente)
GROUP BY ALL
"""

PRODUCT_VALIDITY_HISTORY = """
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY committed_at)
            - row_number() OVER (
                  PARTITION BY product_id, list_price, standard_cost, product_subcategory_id
                  ORDER BY committed_at) AS island
    FROM (SELECT DISTINCT * FROM products))
SELECT product_id AS nk_produto, (row_number() OVER periods)::INT AS period_no, list_price,
       standard_cost, product_subcategory_id, min(committed_at) AS valid_from,
       lead(min(committed_at)) OVER periods AS valid_to, valid_to IS NULL AS registro_atual,
       count(*) AS state_count
FROM islands GROUP BY product_id, list_price, standard_cost, product_subcategory_id, island
WINDOW periods AS (PARTITION BY product_id ORDER BY min(committed_at))
"""

MARGIN_AT_SALE_DATE = f"""
WITH costs AS (
    SELECT product_id, standard_cost,
           if(row_number() OVER states = 1, DATE '-infinity', committed_at::DATE) AS first_day,
           lead(committed_at::DATE, 1, DATE 'infinity') OVER states AS replaced_on
    FROM (SELECT DISTINCT * FROM products)
    WINDOW states AS (PARTITION BY product_id ORDER BY committed_at))
SELECT *, {percent("current_profit", "receita_total")} AS current_margin_pct,
       {percent("historic_profit", "receita_total")} AS historic_margin_pct
FROM (SELECT ano, categoria, {_TOTAL_REVENUE} AS receita_total,
             {cast_amount("sum(line_total - cost)")} AS current_profit,
             {cast_amount("sum(line_total - order_qty * standard_cost)")} AS historic_profit
      FROM {SALES} JOIN costs USING (product_id)
      WHERE day >= first_day AND day < replaced_on GROUP BY ALL)
"""
