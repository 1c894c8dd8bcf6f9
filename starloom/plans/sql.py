"""Reference DuckDB SQL that computes the expected results of this package's queries for tests.

These queries are read-only. Each loader is modeled as a log of all rows extracted by its runs,
and the stored tables and counters are derived from those logs.
"""

from collections.abc import Callable, Sequence

from starloom.functions.sql import cast_amount
from starloom.sources.sql import snapshot_sql
from starloom.warehouse import sql as extracts
from starloom.warehouse.sql import MEASURES, REFRESHED_MEASURES, order_lines_at

YEARLY_RUNS = ("2013-01-01", "2014-01-01", "2015-01-01")
DAY_AFTER_LAST_RUN = "2015-01-02"
INITIAL_WATERMARK = "TIMESTAMP '1900-01-01'"
MAX_MODIFIED_DATE = f"ifnull(max(modified_date), {INITIAL_WATERMARK})"

# Each dimension's extract and natural key.
DIMENSIONS = {
    "dim_territorio": (extracts.territories_at, "nk_territorio"),
    "dim_promocao": (extracts.promotions_at, "nk_promocao"),
    "dim_produto": (extracts.products_at, "nk_produto"),
    "dim_cliente": (extracts.customers_at, "nk_cliente"),
    "dim_vendedor": (extracts.salespeople_at, "nk_vendedor"),
}
SCD1_DIMENSIONS = ("dim_territorio", "dim_promocao")


def _log(name: str, clocks: Sequence[str], run: Callable[[str, str], str]) -> str:
    """Build CTEs ending in ``<name>_log``; ``run(clock, watermark)`` returns one run's SQL."""
    ctes = [f"{name}_1 AS MATERIALIZED ({run(clocks[0], INITIAL_WATERMARK)})"]
    for i, clock in enumerate(clocks[1:], start=1):
        watermark = f"(SELECT {MAX_MODIFIED_DATE} FROM {name}_{i} WHERE accepted)"
        if name in SCD1_DIMENSIONS:
            watermark = f"TIMESTAMP '{clocks[i - 1]}'"
        query = f"FROM {name}_{i} UNION ALL {run(clock, watermark)}"
        ctes.append(f"{name}_{i + 1} AS MATERIALIZED ({query})")
    return ",\n".join([*ctes, f"{name}_log AS (FROM {name}_{len(clocks)})"])


def dimension_log_sql(name: str, clocks: Sequence[str] = YEARLY_RUNS) -> str:
    def build_extract_sql(clock: str, watermark: str) -> str:
        return f"""SELECT *, TIMESTAMP '{clock}' AS run_ts, true AS accepted
            FROM {DIMENSIONS[name][0](clock)} WHERE modified_date > {watermark}"""

    return _log(name, clocks, build_extract_sql)


def linked_lines_sql(
    lines: str, clock: str, watermark: str, years: str = "2011 AND 2014"
) -> str:
    """Build SQL validating ``lines`` after ``watermark`` against the dimensions as of ``clock``."""
    joins = "\n".join(
        f"""LEFT JOIN (SELECT {key}, arg_max(modified_date, run_ts)
            AS {key.removeprefix("nk_")}_stamp
            FROM {name}_log WHERE run_ts <= TIMESTAMP '{clock}' GROUP BY {key}) USING ({key})"""
        for name, (_, key) in DIMENSIONS.items()
    )
    return f"""
    SELECT * REPLACE (if(vendedor_stamp IS NULL, NULL, nk_vendedor) AS nk_vendedor,
                      if(territorio_stamp IS NULL, NULL, nk_territorio) AS nk_territorio,
                      if(promocao_stamp IS NULL, NULL, nk_promocao) AS nk_promocao),
           TIMESTAMP '{clock}' AS run_ts,
           (year(data_venda) BETWEEN {years}) IS NOT TRUE AS missing_date,
           produto_stamp IS NULL AS missing_product, cliente_stamp IS NULL AS missing_customer,
           NOT (missing_date OR missing_product OR missing_customer) AS accepted
    FROM {lines} {joins} WHERE modified_date > {watermark}"""


def fact_table_sql(log: str) -> str:
    """Build SQL that derives the fact table from a log of extracted lines."""
    refreshed = ", ".join(
        f"last({name}) OVER loads AS {name}" for name in REFRESHED_MEASURES
    )
    return f"""
    SELECT row_number() OVER (ORDER BY run_ts, modified_date, nk_detalhe) AS sk_venda, nk_pedido,
           nk_detalhe, data_venda, nk_produto, produto_stamp, nk_cliente, cliente_stamp,
           nk_vendedor, vendedor_stamp, nk_territorio, nk_promocao, {MEASURES},
           run_ts AS data_carga, data_atualizacao
    FROM (SELECT * REPLACE ({refreshed}), max(run_ts) OVER loads AS data_atualizacao
          FROM {log} WHERE accepted
          WINDOW loads AS (PARTITION BY nk_detalhe ORDER BY run_ts
                           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
          QUALIFY run_ts = min(run_ts) OVER loads)"""


def warehouse(clocks: Sequence[str] = YEARLY_RUNS, failed: str | None = None) -> str:
    """Build CTEs for all logs and ``facts``. The ``failed`` run stops after loading products."""
    completed = [clock for clock in clocks if clock != failed]
    logs = [
        dimension_log_sql(
            name, completed if name in ("dim_cliente", "dim_vendedor") else clocks
        )
        for name in DIMENSIONS
    ]
    logs.append(
        _log(
            "fato_vendas",
            completed,
            lambda clock, watermark: linked_lines_sql(
                order_lines_at(clock), clock, watermark
            ),
        )
    )
    return ",\n".join(
        [*logs, f"facts AS MATERIALIZED ({fact_table_sql('fato_vendas_log')})"]
    )


def control_table_sql(clock: str) -> str:
    """Build SQL for the control table and table row counts after the run at ``clock``."""
    selects = [
        f"""SELECT 'dim_tempo' AS nome_processo, {INITIAL_WATERMARK} AS ultima_execucao,
            {INITIAL_WATERMARK} AS ultimo_registro, 0::BIGINT AS registros_inseridos,
            0::BIGINT AS registros_atualizados, 'OK' AS status, 1461::BIGINT AS table_rows"""
    ]
    keys = {name: key for name, (_, key) in DIMENSIONS.items()} | {
        "fato_vendas": "nk_detalhe"
    }
    for name, key in keys.items():
        run_ts = f"TIMESTAMP '{clock}'"
        watermark = run_ts if name in SCD1_DIMENSIONS else MAX_MODIFIED_DATE
        row_count = (
            f"count(DISTINCT {key})"
            if name in (*SCD1_DIMENSIONS, "fato_vendas")
            else "count(*)"
        )
        selects.append(
            f"""SELECT '{name}', {run_ts}, {watermark}, {row_count}, count(*) - count(DISTINCT {key}), 'OK',
                {row_count} FROM {name}_log WHERE accepted AND run_ts <= {run_ts}"""
        )
    return f"({' UNION ALL '.join(selects)})"


def scd2_dimension_sql(
    name: str, start_col: str = "run_ts", tie_break: Sequence[str] = ()
) -> str:
    """Build SQL that derives an SCD2 dimension from its log."""
    key = DIMENSIONS[name][1]
    order_by = ", ".join(
        f"{column} NULLS FIRST"
        for column in ("run_ts", "modified_date", key, *tie_break)
    )
    return f"""
    SELECT row_number() OVER (ORDER BY {order_by}) AS {key.replace("nk_", "sk_")},
           COLUMNS(lambda c: c NOT IN ('data_inicio', 'data_fim', 'modified_date', 'run_ts',
               'accepted')),
           {start_col}::DATE AS data_inicio, (lead(run_ts) OVER history)::DATE AS data_fim,
           lead(run_ts) OVER history IS NULL AS registro_atual, modified_date
    FROM {name}_log WINDOW history AS (PARTITION BY {key} ORDER BY {order_by})"""


CUSTOMER_VERSIONS = scd2_dimension_sql(
    "dim_cliente", tie_break=("email", "telefone", "estado", "cidade", "cep")
)

LOAD_DIM_PRODUCT = f"WITH {dimension_log_sql('dim_produto')} {scd2_dimension_sql('dim_produto', 'data_inicio')}"
LOAD_DIM_SALESPERSON = (
    f"WITH {dimension_log_sql('dim_vendedor')} {scd2_dimension_sql('dim_vendedor')}"
)
LOAD_DIM_CUSTOMER = f"""
WITH {dimension_log_sql("dim_cliente")}
SELECT *, (row_number() OVER (PARTITION BY nk_cliente ORDER BY sk_cliente))::INT AS version_no
FROM ({CUSTOMER_VERSIONS})
"""


def _scd1_dimension_sql(name: str, update_cols: Sequence[str]) -> str:
    key = DIMENSIONS[name][1]
    return f"""
    WITH {dimension_log_sql(name)}
    SELECT row_number() OVER (ORDER BY oldest.run_ts, oldest.modified_date, {key})
               AS {key.replace("nk_", "sk_")},
           oldest.* EXCLUDE (modified_date, run_ts, accepted)
                    REPLACE ({", ".join(f"newest.{column} AS {column}" for column in update_cols)})
    FROM (SELECT DISTINCT ON ({key}) * FROM {name}_log ORDER BY run_ts) oldest
    JOIN (SELECT DISTINCT ON ({key}) * FROM {name}_log ORDER BY run_ts DESC) newest USING ({key})"""


LOAD_DIM_TERRITORY = _scd1_dimension_sql(
    "dim_territorio", ("nome_territorio", "pais", "grupo")
)
LOAD_DIM_PROMOTION = _scd1_dimension_sql(
    "dim_promocao", ("descricao", "percentual_desconto")
)

LOAD_FACT_SALES = f"WITH {warehouse()} SELECT * FROM facts"

FACT_UPSERT = f"""
WITH {warehouse(["2014-12-01", YEARLY_RUNS[2]])}
SELECT * FROM facts WHERE data_atualizacao = TIMESTAMP '{YEARLY_RUNS[2]}'
"""

INCREMENTAL_SCAN_MULTI = (
    f"{extracts.EXTRACT_SALES} AND modified_date > TIMESTAMP '2014-12-01'"
)

_REQUIRED_DATES = " UNION ALL ".join(
    f"SELECT *, DATE '{clock}' AS run_date FROM {extracts.date_dimension_at(clock)}"
    for clock in YEARLY_RUNS
)
LOAD_DIM_DATE = f"""
SELECT row_number() OVER (ORDER BY run_date, data_completa) AS sk_tempo, * EXCLUDE (run_date)
FROM (SELECT DISTINCT ON (data_completa) * FROM ({_REQUIRED_DATES}) ORDER BY run_date)
"""

REJECT_ORPHANS = f"""
WITH {warehouse()}
SELECT run_ts, nk_detalhe, nk_pedido, data_venda, nk_produto, nk_cliente, receita_liquida,
       modified_date, missing_date, missing_product, missing_customer
FROM fato_vendas_log WHERE NOT accepted
"""

RUN_INCREMENTAL_ETL = (
    f"WITH {warehouse([*YEARLY_RUNS, DAY_AFTER_LAST_RUN])} "
    + " UNION ALL ".join(
        f"SELECT TIMESTAMP '{clock}' AS run_ts, * FROM {control_table_sql(clock)}"
        for clock in (*YEARLY_RUNS, DAY_AFTER_LAST_RUN)
    )
)

RUN_INITIAL_LOAD = f"""
WITH {warehouse(YEARLY_RUNS[-1:])}
SELECT sk_venda, nk_pedido, nk_detalhe, data_venda - DATE '2010-12-31' AS sk_tempo,
       data_venda AS data_completa, nome_produto, categoria, cliente, email, cidade, vendedor,
       nome_territorio, promocao, {MEASURES}
FROM facts
JOIN (SELECT nk_produto, nome_produto, categoria FROM dim_produto_log) USING (nk_produto)
JOIN (SELECT nk_cliente, nome_completo AS cliente, email, cidade
      FROM ({CUSTOMER_VERSIONS}) WHERE registro_atual) USING (nk_cliente)
LEFT JOIN (SELECT nk_vendedor, nome_completo AS vendedor FROM dim_vendedor_log) USING (nk_vendedor)
LEFT JOIN (SELECT nk_territorio, nome_territorio FROM dim_territorio_log) USING (nk_territorio)
LEFT JOIN (SELECT nk_promocao, descricao AS promocao FROM dim_promocao_log) USING (nk_promocao)
"""

RESUME_AFTER_FAILED_LOADER = f"""
WITH {warehouse(failed=YEARLY_RUNS[1])}
SELECT * EXCLUDE (ultima_execucao, status),
       (phase, nome_processo) <> ('failed', 'dim_cliente') AS is_ok
FROM (SELECT 'failed' AS phase, * FROM {control_table_sql(YEARLY_RUNS[1])}
      UNION ALL SELECT 'resumed', * FROM {control_table_sql(YEARLY_RUNS[2])})
"""


def _initial_row_counts_sql(clock: str) -> str:
    return f"""(WITH {warehouse([clock])}
    SELECT nome_processo AS table_name, table_rows FROM {control_table_sql(clock)}
    UNION ALL SELECT 'etl_controle', 7)"""


RESET_WAREHOUSE = f"""
SELECT table_name, earlier.table_rows AS rows_before,
       if(table_name = 'etl_controle', 7, 0)::BIGINT AS rows_after_reset,
       later.table_rows AS rows_after_reload, later.table_rows AS max_key
FROM {_initial_row_counts_sql(YEARLY_RUNS[1])} earlier
JOIN {_initial_row_counts_sql(YEARLY_RUNS[2])} later USING (table_name)
"""

PREVIEW_FACT_MERGE = f"""
WITH {warehouse()}
SELECT nk_detalhe, modified_date,
       CASE WHEN NOT accepted THEN 'reject' WHEN sk_venda IS NULL THEN 'insert' ELSE 'update' END
           AS merge_action,
       if(merge_action = 'update',
          {" OR ".join(f"line.{name} IS DISTINCT FROM fact.{name}" for name in REFRESHED_MEASURES)}, NULL)
           AS measures_differ,
       {cast_amount("if(accepted, line.receita_liquida - ifnull(fact.receita_liquida, 0), 0)")}
           AS revenue_change
FROM fato_vendas_log line LEFT JOIN ({fact_table_sql("fato_vendas_2")}) fact USING (nk_detalhe)
WHERE run_ts = TIMESTAMP '{YEARLY_RUNS[2]}'
"""

BACKFILL_FACT_YEAR = f"""
WITH {warehouse()},
reloaded AS ({linked_lines_sql(order_lines_at(), DAY_AFTER_LAST_RUN, INITIAL_WATERMARK)} AND year(data_venda) = 2013)
{fact_table_sql("(FROM fato_vendas_log UNION ALL FROM reloaded)")}
"""

RETRY_REJECTED_LINES = f"""
WITH {warehouse()},
waiting AS (SELECT nk_detalhe, count(*)::INT AS times_rejected FROM fato_vendas_log
            GROUP BY nk_detalhe HAVING NOT bool_or(accepted)),
retried AS ({linked_lines_sql(order_lines_at(), DAY_AFTER_LAST_RUN, INITIAL_WATERMARK, "2010 AND 2015")}
            AND nk_detalhe IN (SELECT nk_detalhe FROM waiting))
SELECT nk_detalhe, times_rejected,
       CASE WHEN accepted THEN 'loaded' WHEN NOT accepted THEN 'rejected' ELSE 'gone' END
       AS outcome,
       sk_venda, fact.data_venda, fact.receita_liquida
FROM waiting LEFT JOIN retried USING (nk_detalhe)
LEFT JOIN ({fact_table_sql("(FROM fato_vendas_log UNION ALL FROM retried)")}) fact USING (nk_detalhe)
"""

_RUN_DATE = (
    "if(committed_at <= TIMESTAMP '2014-01-01', DATE '2014-01-01', DATE '2015-01-01')"
)

SCD2_APPLY = f"""
SELECT *, lead(data_inicio) OVER (PARTITION BY customer_id ORDER BY sk) AS data_fim,
       data_fim IS NULL AS registro_atual
FROM (SELECT row_number() OVER (ORDER BY data_inicio, modified_date, customer_id,
       committed_at) AS sk, *
      FROM (SELECT DISTINCT *, {_RUN_DATE} AS data_inicio FROM customer_accounts))
"""

PARTIAL_UPSERT = f"""
WITH steps AS (
    SELECT *, row_number() OVER (
        ORDER BY {_RUN_DATE}, modified_date, sales_order_detail_id, committed_at) AS step
    FROM (SELECT DISTINCT * FROM order_details))
SELECT row_number() OVER (ORDER BY min(step)) AS sk, sales_order_detail_id,
       first(sales_order_id ORDER BY step) AS sales_order_id,
       first(product_id ORDER BY step) AS product_id,
       first(special_offer_id ORDER BY step) AS special_offer_id,
       last(order_qty ORDER BY step) AS order_qty, last(unit_price ORDER BY step) AS unit_price,
       first(unit_price_discount ORDER BY step) AS unit_price_discount,
       last(line_total ORDER BY step) AS line_total, count(*) - 1 AS updates
FROM steps GROUP BY sales_order_detail_id
"""

SCD1_UPSERT = f"""
WITH steps AS (
    SELECT * EXCLUDE (modified_date, committed_at),
           row_number() OVER (ORDER BY {_RUN_DATE}, modified_date, sales_order_id, committed_at)
               AS step
    FROM (SELECT DISTINCT * FROM order_headers))
SELECT row_number() OVER (ORDER BY min(step)) AS sk, last(COLUMNS(* EXCLUDE step) ORDER BY step)
FROM steps GROUP BY sales_order_id
"""

SURROGATE_KEYS = f"""
SELECT modified_date, sales_order_detail_id,
       row_number() OVER (ORDER BY modified_date, sales_order_detail_id) AS sk
FROM {snapshot_sql("order_details")}
"""

COMPACT_WAREHOUSE = f"""
WITH {warehouse(["2014-12-26", "2014-12-30", "2014-12-31", YEARLY_RUNS[2]])} SELECT * FROM facts
"""

DRILL_THROUGH_SALES = f"""
WITH {warehouse()}
SELECT request, nk_detalhe, sk_venda, nk_pedido, data_venda, nome_produto, cliente, quantidade,
       preco_unitario, receita_liquida, lucro_bruto, data_atualizacao
FROM (SELECT 'dates' AS request, * FROM facts WHERE data_venda BETWEEN '2013-12-29' AND '2014-01-04'
      UNION ALL SELECT 'orders', * FROM facts WHERE nk_pedido IN
          (SELECT sales_order_id FROM order_headers WHERE committed_at > '2014-12-29')
      UNION ALL SELECT 'lines', * FROM facts WHERE nk_detalhe IN
          (SELECT sales_order_detail_id FROM order_details WHERE committed_at > '2014-12-29'))
JOIN (SELECT DISTINCT nk_produto, modified_date AS produto_stamp, nome_produto
      FROM dim_produto_log) USING (nk_produto, produto_stamp)
JOIN (SELECT DISTINCT nk_cliente, modified_date AS cliente_stamp, nome_completo AS cliente
      FROM dim_cliente_log) USING (nk_cliente, cliente_stamp)
"""

_COMPARED_COLUMNS = f"""(nk_pedido, data_venda, nk_produto, nk_cliente, nk_vendedor, nk_territorio,
    nk_promocao, {MEASURES})"""
_RESOLVED_VERSION_COLUMNS = ", ".join(
    f"if(old.nk_{name} = new.nk_{name}, old.{name}_stamp, new.{name}_stamp) AS {name}_stamp"
    for name in ("produto", "cliente", "vendedor")
)
RESYNC_FACT_SALES = f"""
WITH {warehouse()},
extracted AS ({linked_lines_sql(order_lines_at(), DAY_AFTER_LAST_RUN, INITIAL_WATERMARK)}),
new AS MATERIALIZED (SELECT *, {_COMPARED_COLUMNS} AS compared FROM ({fact_table_sql("extracted")})),
old AS (SELECT *, {_COMPARED_COLUMNS} AS compared FROM facts)
SELECT 'insert' AS merge_action, * EXCLUDE (compared)
       REPLACE ((SELECT count(*) FROM facts) + row_number() OVER (ORDER BY sk_venda) AS sk_venda)
FROM new ANTI JOIN old USING (nk_detalhe)
UNION ALL SELECT 'delete', * FROM facts ANTI JOIN new USING (nk_detalhe)
UNION ALL SELECT 'keep', old.* EXCLUDE (compared)
FROM old JOIN new USING (nk_detalhe) WHERE old.compared IS NOT DISTINCT FROM new.compared
UNION ALL SELECT 'update', new.* EXCLUDE (compared)
       REPLACE (old.sk_venda AS sk_venda, old.data_carga AS data_carga, {_RESOLVED_VERSION_COLUMNS})
FROM new JOIN old USING (nk_detalhe) WHERE old.compared IS DISTINCT FROM new.compared
"""
