"""End-to-end CLI tests against a warehouse built with the `load` command."""

import json
import shutil

import pytest

from starloom.cli import main
from starloom.sources.order_system import ORDER_DETAILS
from starloom.warehouse.schema import DIM_CUSTOMER, DIM_TERRITORY, FACT_SALES
from starloom.warehouse.star import facts_by_natural_key
from starloom.warehouse.state import STATUS_FAILED, Warehouse
from tests.support import line, values, write_rows


@pytest.fixture(scope="module")
def location(spark, sample_dir, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("cli") / "warehouse")
    assert (
        main(["load", warehouse_dir, "--source", sample_dir, "--clock", "2013-01-01"])
        == 0
    )
    return warehouse_dir


def test_kpi_prints_report(location, capsys):
    assert main(["kpi", location, "yoy_growth"]) == 0
    stdout = capsys.readouterr().out
    assert "|2012|" in stdout and "crescimento_yoy_pct" in stdout


def test_drill_prints_order_lines(spark, location, capsys):
    fact = Warehouse(spark, location).read(FACT_SALES).first()
    assert main(["drill", location, "--orders", str(fact.nk_pedido), "1"]) == 0
    assert f"|{fact.nk_detalhe}" in capsys.readouterr().out


def test_audit_writes_output_and_reconciles_initial_load(
    spark, location, sample_dir, tmp_path
):
    output_dir = str(tmp_path / "months")
    source_args = ["--source", sample_dir, "--clock", "2013-01-01"]
    assert (
        main(["audit", location, "reconcile", *source_args, "--output", output_dir])
        == 0
    )
    assert set(
        values(spark.read.parquet(output_dir), "revenue_gap", "missing_lines")
    ) == {(0, 0)}


def test_stream_updates_batch_loaded_facts(spark, location, sample_dir, tmp_path):
    copy_dir = shutil.copytree(location, str(tmp_path / "warehouse"))
    before = (
        facts_by_natural_key(Warehouse(spark, copy_dir)).orderBy("nk_detalhe").first()
    )
    changed_line = line(
        before.nk_detalhe, 77, before.nk_pedido, before.nk_produto, on="2013-02-01"
    )
    (tmp_path / "landing").mkdir()
    write_rows(tmp_path / "landing" / "a.parquet", ORDER_DETAILS, [changed_line])

    stream_dirs = [str(tmp_path / name) for name in ("landing", "checkpoint")]
    assert (
        main(
            [
                "stream",
                copy_dir,
                *stream_dirs,
                "--source",
                sample_dir,
                "--clock",
                "2013-02-02",
            ]
        )
        == 0
    )
    updated_df = (
        Warehouse(spark, copy_dir)
        .read(FACT_SALES)
        .where(f"nk_detalhe = {before.nk_detalhe}")
    )
    assert values(updated_df, "sk_venda", "receita_liquida", "frete_rateado") == [
        (before.sk_venda, 77, before.frete_rateado)
    ]


def test_failures_return_nonzero_exit_code(spark, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    assert main(["status", warehouse_dir]) == 1
    assert main(["load", warehouse_dir, "--source", str(tmp_path / "nowhere")]) == 1
    assert (
        Warehouse(spark, warehouse_dir).control[DIM_TERRITORY.name].status
        == STATUS_FAILED
    )
