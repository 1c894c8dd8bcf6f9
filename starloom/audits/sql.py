"""DuckDB reference SQL that the tests use to compute expected results for this package's queries."""

from itertools import pairwise

from starloom.functions.sql import cast_amount, percent
from starloom.plans import sql as loads
from starloom.reports.sql import current_version_join_sql
from starloom.sources.sql import PRIMARY_KEYS, snapshot_sql
from starloom.warehouse import sql as extracts
from starloom.warehouse.sql import EXTRACT_SALES, SALES

CHECK_UNIQUE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{key_name}' AS key_name, {key} AS id, {modified_expr} AS modified_date,
           count(*) AS row_count, count(DISTINCT {table}) AS distinct_rows
    FROM {table} GROUP BY 3, 4 HAVING count(*) > 1"""
    for table, key in PRIMARY_KEYS.items()
    if table not in ("persons", "stores")
    for key_name, modified_expr in (
        ("id", "NULL::TIMESTAMP"),
        ("id_stamp", "modified_date"),
    )
)

CHECK_NOT_NULL = f"""
SELECT column_name,
       column_name IN ('nk_pedido', 'nk_detalhe', 'data_venda', 'nk_produto', 'nk_cliente',
                       'quantidade', 'preco_unitario', 'desconto_unitario', 'receita_bruta',
                       'receita_liquida') AS mandatory,
       row_count, row_count - filled AS null_count, mandatory AND null_count > 0 AS violated
FROM (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM ({EXTRACT_SALES}))
      ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE filled)
"""

CHECK_FOREIGN_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS missing_id,
           count(*) AS row_count
    FROM {snapshot_sql(table)} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT #1 FROM {parent_table})
    GROUP BY {column}"""
    for table, column, parent_table in (
        ("order_details", "sales_order_id", "order_headers"),
        ("order_details", "product_id", "products"),
        ("order_details", "special_offer_id", "special_offers"),
        ("order_headers", "customer_id", "customer_accounts"),
        ("order_headers", "sales_person_id", "salespeople"),
        ("order_headers", "territory_id", "territories"),
        ("customer_accounts", "person_id", "persons"),
        ("customer_accounts", "store_id", "stores"),
        ("customer_accounts", "territory_id", "territories"),
        ("salespeople", "business_entity_id", "persons"),
        ("salespeople", "territory_id", "territories"),
        ("products", "product_subcategory_id", "subcategories"),
    )
)


def _too_long_values_sql(table: str, subquery: str, key: str) -> str:
    return f"""(
    SELECT '{table}' AS table_name, natural_key, column_name, 'too_long' AS problem, text
    FROM (UNPIVOT (SELECT {key} AS natural_key, COLUMNS(*)::VARCHAR FROM ({subquery}))
          ON COLUMNS(* EXCLUDE natural_key) INTO NAME column_name VALUE text)
    WHERE length(text) > CASE
        WHEN column_name IN ('tamanho', 'classe', 'linha_produto', 'pais') THEN 10
        WHEN column_name IN ('cep', 'tipo_cliente') THEN 20 WHEN column_name = 'telefone' THEN 25
        WHEN column_name = 'cor' THEN 30 WHEN column_name = 'numero_produto' THEN 50
        WHEN column_name = 'nome_completo' THEN 200 WHEN column_name = 'descricao' THEN 255
        ELSE 100 END)"""


def _length_violations_sql(table: str, subquery: str, key: str) -> str:
    return f"""
    SELECT * EXCLUDE (text), max(length(text))::INT AS max_length
    FROM {_too_long_values_sql(table, subquery, key)} GROUP BY ALL"""


def _overflow_violations_sql(measure: str, operands_present: str) -> str:
    return f"""
    SELECT 'fato_vendas', nk_detalhe, '{measure}', 'overflow', NULL
    FROM lines JOIN {snapshot_sql("order_headers")} ON sales_order_id = nk_pedido
    WHERE {measure} IS NULL AND {operands_present}"""


CONFORM_SCHEMA = f"WITH lines AS MATERIALIZED ({EXTRACT_SALES}) " + " UNION ALL ".join(
    [
        _length_violations_sql("dim_produto", extracts.EXTRACT_PRODUCT, "nk_produto"),
        _length_violations_sql("dim_cliente", extracts.EXTRACT_CUSTOMER, "nk_cliente"),
        _length_violations_sql(
            "dim_vendedor", extracts.EXTRACT_SALESPERSON, "nk_vendedor"
        ),
        _length_violations_sql(
            "dim_territorio", extracts.territories_at(), "nk_territorio"
        ),
        _length_violations_sql("dim_promocao", extracts.promotions_at(), "nk_promocao"),
        _overflow_violations_sql("receita_bruta", "true"),
        _overflow_violations_sql("custo_total", "custo_padrao IS NOT NULL"),
        _overflow_violations_sql("lucro_bruto", "custo_padrao IS NOT NULL"),
        _overflow_violations_sql("margem_percentual", "custo_padrao IS NOT NULL"),
        _overflow_violations_sql(
            "frete_rateado", "freight IS NOT NULL AND sub_total <> 0"
        ),
        _overflow_violations_sql(
            "imposto_rateado", "tax_amt IS NOT NULL AND sub_total <> 0"
        ),
    ]
)

CHECK_WAREHOUSE = f"""
WITH {loads.warehouse(loads.YEARLY_RUNS[-1:])}
SELECT 'fato_vendas' AS table_name, 'receita_bruta' AS column_name, 'missing_value' AS problem,
       count(*) AS row_count
FROM facts WHERE receita_bruta IS NULL HAVING count(*) > 0
""" + "".join(
    f"""
    UNION ALL SELECT table_name, column_name, problem, count(*)
    FROM {_too_long_values_sql(name, f"FROM {name}_log", key)} GROUP BY ALL"""
    for name, (_, key) in loads.DIMENSIONS.items()
)

CUSTOMER_FANOUT_AUDIT = f"""
WITH contacts AS (SELECT DISTINCT * FROM person_contacts
       SEMI JOIN persons USING (business_entity_id))
SELECT *, greatest(emails, 1) * greatest(phones, 1) * greatest(addresses, 1) AS copies
FROM (SELECT customer_id AS nk_cliente,
             (SELECT count(*) FROM contacts
              WHERE business_entity_id = person_id AND kind = 'email') AS emails,
             (SELECT count(*) FROM contacts
              WHERE business_entity_id = person_id AND kind = 'phone') AS phones,
             (SELECT count(DISTINCT address_id) FROM entity_addresses
              WHERE business_entity_id = customer_id) AS addresses
      FROM {snapshot_sql("customer_accounts")})
WHERE copies > 1
"""

CUSTOMER_OWN_ADDRESS = f"""
WITH lists AS (
    SELECT business_entity_id, list(DISTINCT address_id) AS ids FROM entity_addresses GROUP BY ALL)
SELECT nk_cliente, owner_id, ifnull(len(own.ids), 0) AS address_count, address_id, city AS cidade,
       postal_code AS cep, ifnull(state_name, '') AS estado,
       NOT list_has_all(ifnull(own.ids, []), ifnull(matched.ids, [])) AS mismatch
FROM (SELECT customer_id AS nk_cliente, coalesce(person_id, store_id) AS owner_id
      FROM {snapshot_sql("customer_accounts")})
LEFT JOIN lists own ON own.business_entity_id = owner_id
LEFT JOIN lists matched ON matched.business_entity_id = nk_cliente
LEFT JOIN (SELECT DISTINCT * FROM entity_addresses) home
       ON home.business_entity_id = owner_id AND address_id = list_min(own.ids)
"""

ORDER_CHARGE_RECONCILIATION = f"""
SELECT sales_order_id AS nk_pedido, count(nk_detalhe) AS line_count,
       {cast_amount("ifnull(sum(receita_liquida), 0)")} AS lines_total,
       {cast_amount("ifnull(sum(frete_rateado), 0)")} AS freight_allocated,
       {cast_amount("ifnull(sum(imposto_rateado), 0)")} AS tax_allocated,
       {cast_amount("sub_total - lines_total")} AS subtotal_gap,
       {cast_amount("freight - freight_allocated")} AS freight_gap,
       {cast_amount("tax_amt - tax_allocated")} AS tax_gap
FROM {snapshot_sql("order_headers")} LEFT JOIN ({EXTRACT_SALES}) line ON line.nk_pedido = sales_order_id
GROUP BY sales_order_id, sub_total, freight, tax_amt
"""

PROMOTION_TERMS_AUDIT = f"""
SELECT special_offer_id AS nk_promocao, count(*) AS line_count,
       count(*) FILTER (bad_day) AS outside_period, count(*) FILTER (bad_qty) AS outside_quantity,
       count(*) FILTER (bad_rate) AS wrong_rate, count(*) FILTER (bad) AS breaking_lines,
       {cast_amount("sum(if(bad, order_qty * unit_price - line_total, 0))")} AS breaking_discount
FROM (SELECT *, day < start_date::DATE OR day > end_date::DATE AS bad_day,
             order_qty < min_qty OR order_qty > max_qty AS bad_qty,
             unit_price_discount <> discount_pct AS bad_rate, bad_day OR bad_qty OR bad_rate AS bad
      FROM {SALES} JOIN {snapshot_sql("special_offers")} USING (special_offer_id))
GROUP BY special_offer_id
"""

STALE_CUSTOMER_ATTRIBUTES = f"""
WITH stored AS MATERIALIZED (FROM ({loads.LOAD_DIM_CUSTOMER}) WHERE registro_atual),
profiles AS MATERIALIZED (FROM {extracts.customer_profiles_at()} WHERE {extracts.IS_AFTER_INITIAL_WATERMARK})
SELECT nk_cliente, 'missing' AS column_name, NULL::VARCHAR AS stored_value,
       NULL::VARCHAR AS source_value
FROM profiles ANTI JOIN stored USING (nk_cliente)
""" + "".join(
    f"""
    UNION ALL SELECT nk_cliente, '{name}', stored.{name}, profiles.{name}
    FROM profiles JOIN stored USING (nk_cliente)
    WHERE stored.{name} IS DISTINCT FROM profiles.{name}"""
    for name in (
        "nome_completo",
        "tipo_cliente",
        "nome_loja",
        "territorio",
        "regiao",
        "pais",
    )
)

RECONCILE_SOURCE_TO_FACT = f"""
WITH {loads.warehouse()}, sales AS MATERIALIZED {SALES},
in_source AS (
    SELECT ano, mes, count(*) AS n, sum(line_total) AS revenue, count(*) - count(sk_venda) AS alone,
           count(*) FILTER (day <> data_venda OR line_total <> receita_liquida) AS differing
    FROM sales LEFT JOIN facts ON nk_detalhe = sales_order_detail_id GROUP BY ALL),
in_fact AS (
    SELECT year(data_venda)::INT AS ano, month(data_venda)::INT AS mes, count(*) AS n,
           sum(receita_liquida) AS revenue, count(*) - count(day) AS alone
    FROM facts LEFT JOIN sales ON nk_detalhe = sales_order_detail_id GROUP BY 1, 2)
SELECT ano, mes, ifnull(in_source.n, 0) AS source_lines, ifnull(in_fact.n, 0) AS fact_lines,
       {cast_amount("ifnull(in_source.revenue, 0)")} AS source_revenue,
       {cast_amount("ifnull(in_fact.revenue, 0)")} AS fact_revenue,
       {cast_amount("source_revenue - fact_revenue")} AS revenue_gap,
       ifnull(in_source.alone, 0) AS missing_lines, ifnull(in_fact.alone, 0) AS extra_lines,
       ifnull(differing, 0) AS differing_lines
FROM in_source FULL JOIN in_fact USING (ano, mes)
"""

MISSED_LATE_CHANGES = f"WITH {loads.warehouse()} " + " UNION ALL ".join(
    f"""
    SELECT * FROM (
        SELECT TIMESTAMP '{run_ts}' AS run_ts, nk_detalhe, nk_pedido, modified_date,
               greatest(line_commit, order_commit) AS committed_at,
               (SELECT {loads.MAX_MODIFIED_DATE} FROM fato_vendas_{run_number} WHERE accepted) AS fact_mark,
               receita_liquida,
               nk_detalhe IN (SELECT nk_detalhe FROM fato_vendas_{run_number} WHERE accepted) AS in_fact
        FROM {extracts.order_lines_at(run_ts)})
    WHERE committed_at > TIMESTAMP '{previous_run_ts}' AND modified_date <= fact_mark"""
    for run_number, (previous_run_ts, run_ts) in enumerate(
        pairwise(loads.YEARLY_RUNS), start=1
    )
)

FROZEN_FACT_DRIFT = f"""
WITH {loads.warehouse()},
lines AS MATERIALIZED ({loads.linked_lines_sql(extracts.order_lines_at(), loads.DAY_AFTER_LAST_RUN, loads.INITIAL_WATERMARK)})
""" + " UNION ALL ".join(
    f"""
    SELECT nk_detalhe, '{name}' AS column_name, facts.receita_liquida, data_carga
    FROM facts JOIN lines USING (nk_detalhe) WHERE facts.{name} IS DISTINCT FROM lines.{name}"""
    for name in (
        "nk_pedido",
        "data_venda",
        "nk_produto",
        "nk_cliente",
        "nk_vendedor",
        "nk_territorio",
        "nk_promocao",
        "desconto_unitario",
        "custo_padrao",
        "frete_rateado",
        "imposto_rateado",
    )
)

CLOSED_VERSION_REVENUE = f"WITH {loads.warehouse()} " + " UNION ALL ".join(
    f"""
    SELECT 'dim_{entity}' AS dimension, year(data_venda)::INT AS ano,
           count(run_ts) AS current_lines, count(*) - count(run_ts) AS closed_lines,
           {cast_amount("sum(if(run_ts IS NULL, 0, receita_liquida))")} AS current_revenue,
           {cast_amount("sum(if(run_ts IS NULL, receita_liquida, 0))")} AS closed_revenue,
           {percent("closed_revenue", "sum(receita_liquida)")} AS hidden_pct
    FROM facts LEFT {current_version_join_sql(entity)}
    WHERE facts.nk_{entity} IS NOT NULL GROUP BY ano"""
    for entity in ("produto", "cliente", "vendedor")
)
