"""DuckDB reference SQL that the tests use to compute expected results for this package's queries."""

from starloom.functions.sql import (
    MONTH_NAME,
    cast_amount,
    prorate,
    rounded_quotient,
    units,
)
from starloom.sources.sql import snapshot_sql

IS_AFTER_INITIAL_WATERMARK = "modified_date > TIMESTAMP '1900-01-01'"

REFRESHED_MEASURES = (
    "quantidade",
    "preco_unitario",
    "receita_bruta",
    "receita_liquida",
    "custo_total",
    "lucro_bruto",
    "margem_percentual",
)
MEASURES = """quantidade, preco_unitario, desconto_unitario, custo_padrao, receita_bruta,
    receita_liquida, custo_total, lucro_bruto, margem_percentual, frete_rateado, imposto_rateado"""


def territories_at(moment: str = "infinity") -> str:
    return f"""(
    SELECT territory_id AS nk_territorio, territory_name AS nome_territorio,
           country_region_code AS pais, territory_group AS grupo, modified_date
    FROM {snapshot_sql("territories", moment)})"""


def promotions_at(moment: str = "infinity") -> str:
    return f"""(
    SELECT special_offer_id AS nk_promocao, description AS descricao, offer_type AS tipo_desconto,
           category AS categoria, discount_pct AS percentual_desconto, min_qty AS quantidade_min,
           max_qty AS quantidade_max, start_date AS data_inicio, end_date AS data_fim, modified_date
    FROM {snapshot_sql("special_offers", moment)})"""


def products_at(moment: str = "infinity") -> str:
    return f"""(
    SELECT product_id AS nk_produto, product_name AS nome_produto, product_number AS numero_produto,
           ifnull(color, 'N/A') AS cor, ifnull(product_size, 'N/A') AS tamanho, weight AS peso,
           list_price AS preco_lista, standard_cost AS custo_padrao,
           ifnull(subcategory_name, 'Sem Subcategoria') AS subcategoria,
           ifnull(category_name, 'Sem Categoria') AS categoria,
           ifnull(product_class, 'N/A') AS classe, ifnull(product_line, 'N/A') AS linha_produto,
           sell_start_date AS data_inicio, sell_end_date AS data_fim, modified_date
    FROM {snapshot_sql("products", moment)} LEFT JOIN subcategories USING (product_subcategory_id))"""


def customer_profiles_at(moment: str = "infinity") -> str:
    return f"""(
    SELECT customer_id AS nk_cliente,
           coalesce(first_name || ' ' || last_name, store_name, 'Desconhecido') AS nome_completo,
           if(person_id IS NULL, 'Loja', 'Individual') AS tipo_cliente,
           ifnull(store_name, '') AS nome_loja, nome_territorio AS territorio, grupo AS regiao,
           pais, person.business_entity_id AS known_person,
           greatest(account.modified_date, person.modified_date, shop.modified_date)
               AS modified_date
    FROM {snapshot_sql("customer_accounts", moment)} account
    LEFT JOIN {snapshot_sql("persons", moment)} person ON person.business_entity_id = person_id
    LEFT JOIN {snapshot_sql("stores", moment)} shop ON shop.business_entity_id = store_id
    LEFT JOIN {territories_at(moment)} ON nk_territorio = territory_id)"""


def customers_at(moment: str = "infinity") -> str:
    return f"""(
    SELECT nk_cliente, nome_completo, tipo_cliente, nome_loja, mail.contact AS email,
           phone.contact AS telefone, territorio, regiao, pais, ifnull(state_name, '') AS estado,
           city AS cidade, postal_code AS cep, modified_date
    FROM {customer_profiles_at(moment)}
    LEFT JOIN (SELECT DISTINCT * FROM person_contacts WHERE kind = 'email') mail
           ON mail.business_entity_id = known_person
    LEFT JOIN (SELECT DISTINCT * FROM person_contacts WHERE kind = 'phone') phone
           ON phone.business_entity_id = known_person
    LEFT JOIN (SELECT DISTINCT * FROM entity_addresses) home
        ON home.business_entity_id = nk_cliente)"""


def salespeople_at(moment: str = "infinity") -> str:
    return f"""(
    SELECT business_entity_id AS nk_vendedor, first_name || ' ' || last_name AS nome_completo,
           job_title AS cargo, nome_territorio AS territorio, grupo AS regiao, pais,
           sales_quota AS cota_anual, bonus AS bonus_ytd, commission_pct AS comissao_pct,
           greatest(seller.modified_date, person.modified_date) AS modified_date
    FROM {snapshot_sql("salespeople", moment)} seller
    JOIN {snapshot_sql("persons", moment)} person USING (business_entity_id)
    LEFT JOIN {territories_at(moment)} ON nk_territorio = territory_id
    WHERE is_employee)"""


def extract_order_lines(details_sql: str, moment: str = "infinity") -> str:
    """Build a subquery that applies the sales extract to the order lines in ``details_sql``."""
    profit = "line_total - order_qty * standard_cost"
    margin = rounded_quotient(f"10000 * {units(profit)}", units("line_total"), 10, 4)
    return f"""(
    SELECT sales_order_id AS nk_pedido, sales_order_detail_id AS nk_detalhe,
           order_date::DATE AS data_venda, product_id AS nk_produto, customer_id AS nk_cliente,
           sales_person_id AS nk_vendedor, territory_id AS nk_territorio,
           special_offer_id AS nk_promocao, order_qty AS quantidade, unit_price AS preco_unitario,
           unit_price_discount AS desconto_unitario, standard_cost AS custo_padrao,
           TRY_CAST(order_qty * unit_price AS DECIMAL(19,4)) AS receita_bruta,
           line_total AS receita_liquida,
           TRY_CAST(order_qty * standard_cost AS DECIMAL(19,4)) AS custo_total,
           TRY_CAST({profit} AS DECIMAL(19,4)) AS lucro_bruto,
           if(line_total > 0, {margin}, 0)::DECIMAL(10,4) AS margem_percentual,
           {prorate("freight")} AS frete_rateado, {prorate("tax_amt")} AS imposto_rateado,
           greatest(line.modified_date, head.modified_date) AS modified_date,
           line.committed_at AS line_commit, head.committed_at AS order_commit
    FROM {details_sql} line
    JOIN {snapshot_sql("order_headers", moment)} head USING (sales_order_id)
    JOIN {snapshot_sql("products", moment)} USING (product_id))"""


def order_lines_at(moment: str = "infinity") -> str:
    return extract_order_lines(snapshot_sql("order_details", moment), moment)


IS_LOADABLE = """year(data_venda) BETWEEN 2011 AND 2014
    AND nk_cliente IN (SELECT customer_id FROM customer_accounts)"""

# Order lines accepted by a full load, with their original source columns.
SALES = f"""(
    SELECT line.*, order_date::DATE AS day, year(order_date)::INT AS ano,
           month(order_date)::INT AS mes, customer_id, sales_person_id, head.territory_id,
           if(person_id IS NULL, 'Loja', 'Individual') AS tipo_cliente, nome_produto, categoria,
           subcategoria, order_qty * custo_padrao AS cost
    FROM {snapshot_sql("order_details")} line
    JOIN {snapshot_sql("order_headers")} head USING (sales_order_id)
    JOIN {snapshot_sql("customer_accounts")} USING (customer_id)
    JOIN {products_at()} ON nk_produto = product_id
    WHERE year(order_date) BETWEEN 2011 AND 2014)"""


def date_dimension_at(moment: str = "infinity") -> str:
    return f"""(
    SELECT day::DATE AS data_completa, year(day)::INT AS ano, quarter(day)::INT AS trimestre,
           month(day)::INT AS mes, {MONTH_NAME} AS nome_mes, week(day)::INT AS semana_ano,
           day(day)::INT AS dia,
           (['Segunda', 'Terça', 'Quarta', 'Quinta', 'Sexta', 'Sábado', 'Domingo'])[isodow(day)]
               AS dia_semana,
           isodow(day) > 5 AS eh_fim_semana
    FROM (SELECT unnest(range(date_trunc('year', min(order_date)),
                              date_trunc('year', max(order_date)) + INTERVAL 1 YEAR,
                              INTERVAL 1 DAY)) AS day
          FROM {snapshot_sql("order_headers", moment)} WHERE year(order_date) BETWEEN 1900 AND 2099))"""


DATE_DIMENSION = f"SELECT * FROM {date_dimension_at()}"

EXTRACT_PRODUCT = f"SELECT * FROM {products_at()} WHERE {IS_AFTER_INITIAL_WATERMARK}"
EXTRACT_CUSTOMER = f"SELECT * FROM {customers_at()} WHERE {IS_AFTER_INITIAL_WATERMARK}"
EXTRACT_SALESPERSON = (
    f"SELECT * FROM {salespeople_at()} WHERE {IS_AFTER_INITIAL_WATERMARK}"
)
EXTRACT_SALES = f"SELECT * EXCLUDE (line_commit, order_commit) FROM {order_lines_at()} WHERE {IS_AFTER_INITIAL_WATERMARK}"

JDBC_SINK = (
    f"SELECT * EXCLUDE (modified_date) FROM ({EXTRACT_SALES}) WHERE {IS_LOADABLE}"
)

LAYOUT_FACT = f"""
SELECT year(data_venda)::INT AS ano, data_venda, count(*) AS line_count,
       count(DISTINCT nk_pedido) AS order_count, min(nk_pedido) AS first_order,
       max(nk_pedido) AS last_order, {cast_amount("sum(receita_liquida)")} AS receita_total
FROM ({JDBC_SINK}) GROUP BY data_venda
"""
