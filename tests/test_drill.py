"""Check that drill-through joins only the dimension rows and tombstones for the matching facts."""

from datetime import date
from unittest.mock import patch

import pytest

from starloom.operators import joins
from starloom.operators.joins import KeyFilter
from starloom.warehouse import drill
from starloom.warehouse.schema import DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT, FACT_SALES
from starloom.warehouse.state import Warehouse
from tests.support import at, has_same_rows


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    """Build a warehouse of 50 facts, each updated once, with distinct orders, products and customers."""
    key_exprs = [f"id AS {name}" for name in ("nk_pedido", "sk_produto", "sk_cliente")]
    exprs_by_table = {
        DIM_DATE: ["id AS sk_tempo", "DATE'2012-01-01' + int(id) AS data_completa"],
        DIM_PRODUCT: ["id AS sk_produto", "'Kettle ' || id AS nome_produto"],
        DIM_CUSTOMER: ["id AS sk_cliente", "'Shop ' || id AS nome_completo"],
        FACT_SALES: [
            *key_exprs,
            "id + 100 AS nk_detalhe",
            "0 AS sk_tempo",
            "201201 AS ano_mes",
        ],
    }
    seeded_warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    for table, exprs in exprs_by_table.items():
        seeded_warehouse.append(
            table, spark.range(50).selectExpr(*exprs), at("2013-01-01")
        )
    facts_df = seeded_warehouse.read(FACT_SALES)
    seeded_warehouse.publish(
        seeded_warehouse.revise(
            FACT_SALES, facts_df.fillna({"quantidade": 2}), facts_df
        )
    )
    return seeded_warehouse


def test_joins_only_referenced_dimension_rows(spark, warehouse):
    with patch.object(joins, "lookup", wraps=joins.lookup) as lookup_spy:
        sales_df = drill.get_sales_by_ids(warehouse, "nk_pedido", spark.range(7, 8))
    actual_df = sales_df.select(
        "nk_detalhe", "data_venda", "nome_produto", "cliente", "quantidade"
    )
    assert has_same_rows(actual_df, [(107, date(2012, 1, 1), "Kettle 7", "Shop 7", 2)])
    assert [call.args[1].count() for call in lookup_spy.call_args_list] == [1, 1]


def test_read_by_order_prefilters_tombstones(spark, warehouse, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    facts_df = warehouse.read_near(
        FACT_SALES, KeyFilter(spark.range(2), "id"), "nk_pedido"
    )
    assert has_same_rows(
        facts_df.select("nk_detalhe", "quantidade"), [(100, 2), (101, 2)]
    )
    facts_df.explain()
    plan_lines = capsys.readouterr().out.splitlines()
    assert any(
        "LeftSemi" in plan_line and "nk_detalhe" in plan_line
        for plan_line in plan_lines
    )
