"""Test loads of hand-built source histories: SCD and upsert rules, replays, failures and repairs."""

import shutil
from datetime import date
from unittest.mock import patch

import pytest
from starloom.audits.integrity import check_star_schema
from starloom.functions.dates import DateRange
from starloom.operators.checks import TOO_LONG
from starloom.plans import batches, dimensions
from starloom.plans.dimensions import load_dimensions
from starloom.plans.facts import load_facts, preview_facts
from starloom.plans.refresh import refresh_warehouse, start_run
from starloom.plans.repairs import (
    backfill_year,
    get_quarantined_lines,
    retry_quarantined,
)
from starloom.plans.run import LoadError, LoadOptions, Run
from starloom.plans.scope import scope_of_changes
from starloom.sources.order_system import (
    INITIAL_WATERMARK,
    ORDER_DETAILS,
    MODIFIED_COL,
    Sources,
)
from starloom.warehouse import drill, schema
from starloom.warehouse.extracts import DEFAULT_CALENDAR, extract_sales
from starloom.warehouse.schema import DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES, QUARANTINE
from starloom.warehouse.star import facts_by_natural_key
from starloom.warehouse.state import STATUS_FAILED, OK, Warehouse
from tests.support import (
    at,
    make_customer,
    line,
    order,
    person,
    product,
    has_same_rows,
    make_source_row,
    make_territory,
    values,
    write_source_tables,
)

FIRST = at("2013-01-01")
EDITED = "2013-06-01"
SECOND = at("2014-01-01")
LATER = at("2014-01-02")

# The contact details are synthetic test data.
SOURCE_HISTORY = {
    "products": [product(cost=10), product(name="K" * 101, cost=20, on=EDITED)],
    "customer_accounts": [make_customer(1, person_id=7), make_customer(2)],
    "persons": [person(7)],
    "person_contacts": [
        {"business_entity_id": 7, "kind": kind, "contact": contact}
        for kind, contact in [
            ("email", "b"),
            ("email", "a"),
            ("phone", "2"),
            ("phone", None),
        ]
    ],
    "territories": [
        make_territory(1, "Sul", territory_group="BR"),
        make_territory(1, "Sul II", on=EDITED),
    ],
    "special_offers": [
        make_source_row(special_offer_id=1, description="old", offer_type="old"),
        make_source_row(
            special_offer_id=1, description="new", offer_type="new", on=EDITED
        ),
    ],
    "order_headers": [
        order(1, "2012-01-10", sub_total=100, freight=10, sales_person_id=99),
        order(1, "2012-05-10", customer=2, sub_total=100, freight=50, on=EDITED),
        order(2, "2012-02-10"),
        order(3, "2013-06-01", on=EDITED),
        order(4, "2010-12-31", on="2013-12-01"),
    ],
    "order_details": [
        line(1, 100),
        line(1, 200, quantity=2, on=EDITED),
        line(2, 30, order=2),
        line(3, 50, order=3, on=EDITED),
        line(4, 70, order=4, on="2013-12-01"),
        line(5, 5, order=2, on=EDITED, stamp="2012-01-01"),
    ],
}


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory):
    return Sources.from_parquet(
        spark, write_source_tables(tmp_path_factory.mktemp("history"), SOURCE_HISTORY)
    )


@pytest.fixture(scope="module")
def loaded(sources, tmp_path_factory):
    """Run two loads and return a snapshot of the warehouse directory after each, keyed by run time."""
    base_dir = tmp_path_factory.mktemp("loaded")
    snapshots = {}
    for run_time in (FIRST, SECOND):
        refresh_warehouse(sources, str(base_dir / "live"), DEFAULT_CALENDAR, run_time)
        snapshots[run_time] = shutil.copytree(
            base_dir / "live", base_dir / str(run_time.year)
        )
    return snapshots


@pytest.fixture
def after(spark, loaded, tmp_path):
    """Return a factory that opens an isolated copy of the warehouse snapshot for a run time."""
    return lambda run_time: Warehouse(
        spark, shutil.copytree(loaded[run_time], tmp_path / str(run_time.year))
    )


def counters(warehouse, table):
    control_row = warehouse.control[table.name]
    return control_row.registros_inseridos, control_row.registros_atualizados


def test_scd1_overwrites_all_or_only_listed_columns(after):
    warehouse = after(SECOND)
    assert values(warehouse.read(schema.DIM_TERRITORY)) == [
        (1, 1, "Sul II", None, None)
    ]
    assert values(
        warehouse.read(schema.DIM_PROMOTION), "descricao", "tipo_desconto"
    ) == [("new", "old")]
    assert warehouse.mark(schema.DIM_TERRITORY) == SECOND


def test_duplicate_customer_rows_become_scd2_versions_with_last_current(after):
    warehouse = after(FIRST)
    versions_df = (
        warehouse.read(DIM_CUSTOMER).where("nk_cliente = 1").orderBy("sk_cliente")
    )
    assert values(versions_df, "email", "telefone", "registro_atual") == [
        ("a", None, False),
        ("a", "2", False),
        ("b", None, False),
        ("b", "2", True),
    ]
    assert counters(warehouse, DIM_CUSTOMER) == (5, 3)


def test_fact_upsert_updates_measures_and_preserves_other_columns(after):
    warehouse = after(SECOND)
    fact = facts_by_natural_key(warehouse).where("nk_detalhe = 1").first()
    assert (fact.quantidade, fact.custo_total, fact.data_atualizacao) == (2, 40, SECOND)
    assert (fact.sk_venda, fact.data_venda, fact.nk_cliente) == (
        1,
        date(2012, 1, 10),
        1,
    )
    assert (fact.custo_padrao, fact.frete_rateado, fact.data_carga) == (10, 10, FIRST)
    assert counters(warehouse, FACT_SALES) == (3, 1)


def test_orphan_fact_is_quarantined_and_does_not_advance_watermark(after):
    warehouse = after(SECOND)
    columns = ["nk_detalhe", "missing_date", "missing_product", "missing_customer"]
    assert values(warehouse.read(QUARANTINE), *columns) == [(4, True, False, False)]
    assert warehouse.mark(FACT_SALES) == at(EDITED)


def test_nonfatal_violations_are_loaded_and_recorded_in_control_table(after):
    assert (
        "unknown_key in nk_vendedor (1 rows"
        in after(FIRST).control[FACT_SALES.name].mensagem
    )
    warehouse = after(SECOND)
    assert "too_long in nome_produto" in warehouse.control[DIM_PRODUCT.name].mensagem
    assert values(check_star_schema(warehouse)) == [
        ("dim_produto", "nome_produto", TOO_LONG, 1)
    ]


def test_replaying_a_run_is_idempotent(after, sources):
    before = after(SECOND)
    replayed = refresh_warehouse(sources, before.location, DEFAULT_CALENDAR, SECOND)
    for table in (*schema.LOADED_TABLES, QUARANTINE):
        assert replayed.partitions(table) == before.partitions(table)
    assert counters(replayed, FACT_SALES) == counters(before, FACT_SALES)


def test_loader_failure_keeps_earlier_tables_and_does_not_publish_later_tables(
    spark, after, sources
):
    before = after(FIRST)
    options = LoadOptions(fatal_problems=frozenset({TOO_LONG}))
    with pytest.raises(LoadError, match="dim_produto"):
        refresh_warehouse(sources, before.location, DEFAULT_CALENDAR, SECOND, options)
    warehouse = Warehouse(spark, before.location)
    control_row = warehouse.control[DIM_PRODUCT.name]
    assert control_row.status == STATUS_FAILED and TOO_LONG in control_row.mensagem
    assert warehouse.partitions(DIM_PRODUCT) == before.partitions(DIM_PRODUCT)
    assert warehouse.mark(DIM_PRODUCT) == before.mark(DIM_PRODUCT)
    assert warehouse.mark(schema.DIM_PROMOTION) == SECOND
    for table in (DIM_CUSTOMER, schema.DIM_SALESPERSON, FACT_SALES):
        assert warehouse.control[table.name] == before.control[table.name]


def test_line_change_detection_error_fails_only_fact_load(spark, after, sources):
    before = after(FIRST)
    with (
        patch(
            "starloom.plans.facts.scope_of_changes", side_effect=OSError("unreadable")
        ),
        pytest.raises(LoadError, match=FACT_SALES.name),
    ):
        refresh_warehouse(sources, before.location, DEFAULT_CALENDAR, SECOND)
    warehouse = Warehouse(spark, before.location)
    assert warehouse.control[FACT_SALES.name].status == STATUS_FAILED
    assert warehouse.mark(FACT_SALES) == before.mark(FACT_SALES)
    assert warehouse.last_run(schema.DIM_SALESPERSON) == SECOND


def test_interrupted_fact_load_keeps_first_batch_and_previous_watermark(
    spark, after, sources
):
    warehouse, published_batches = after(FIRST), []

    def fail_on_second_batch(staged_batch):
        if published_batches:
            raise OSError("the cluster went away")
        published_batches.append(staged_batch)

    options = LoadOptions(months_per_batch=1, before_publish=fail_on_second_batch)
    with pytest.raises(LoadError):
        load_facts(Run(warehouse, SECOND, options), sources)
    reopened = Warehouse(spark, warehouse.location)
    assert has_same_rows(
        reopened.read(FACT_SALES).select("sk_venda", "receita_liquida"),
        [(1, 200), (2, 30)],
    )
    assert reopened.mark(FACT_SALES) == at("2012-01-01")

    load_facts(Run(reopened, SECOND), sources)
    assert has_same_rows(
        reopened.read(FACT_SALES).select("sk_venda", "nk_detalhe"),
        [(1, 1), (2, 2), (3, 3)],
    )
    assert reopened.control[FACT_SALES.name].status == OK


@pytest.mark.parametrize("published", [1, 2])
def test_resumed_fact_load_counters_match_uninterrupted_load(
    spark, after, sources, published
):
    warehouse = after(FIRST)
    allowed_batches = list(range(published))
    options = LoadOptions(
        months_per_batch=1, before_publish=lambda _: allowed_batches.pop()
    )
    with pytest.raises(LoadError):
        load_facts(Run(warehouse, SECOND, options), sources)
    resumed = Warehouse(spark, warehouse.location)
    assert resumed.read(FACT_SALES).count() == 1 + published
    for run_time in (SECOND, LATER):
        load_facts(Run(resumed, run_time), sources)
        assert counters(resumed, FACT_SALES) == (3, 1)


def test_duplicate_dimension_keys_are_detected_and_do_not_fan_out_facts(after, sources):
    warehouse = after(FIRST)
    warehouse.publish(warehouse.write(DIM_PRODUCT, warehouse.read(DIM_PRODUCT)))
    assert ("dim_produto", "nk_produto", "duplicate_key", 2) in values(
        check_star_schema(warehouse)
    )
    with pytest.raises(LoadError, match="duplicate_key in nk_detalhe"):
        load_facts(Run(warehouse, SECOND), sources)
    assert warehouse.read(FACT_SALES).count() == 2


def test_watermark_reset_does_not_duplicate_scd2_versions(after, sources):
    warehouse = after(SECOND)
    warehouse.forget_mark(DIM_PRODUCT)
    assert warehouse.mark(DIM_PRODUCT) == INITIAL_WATERMARK
    load_dimensions(Run(warehouse, LATER), sources, [dimensions.PRODUCT_LOADER])
    assert (warehouse.read(DIM_PRODUCT).count(), warehouse.mark(DIM_PRODUCT)) == (
        2,
        at(EDITED),
    )


def test_preview_reports_planned_actions_without_modifying_warehouse(
    spark, after, sources
):
    warehouse = after(FIRST)
    preview_df = preview_facts(Run(warehouse, SECOND), sources).drop(MODIFIED_COL)
    assert has_same_rows(
        preview_df,
        [(1, "update", True, 100), (3, "insert", None, 50), (4, "reject", None, 0)],
    )
    reopened = Warehouse(spark, warehouse.location)
    assert (reopened.read(FACT_SALES).count(), reopened.mark(FACT_SALES)) == (
        2,
        at("2012-01-01"),
    )


def test_repairs_recover_late_and_quarantined_lines_without_changing_watermarks(
    spark, after, sources
):
    warehouse = after(SECOND)
    control_before = dict(warehouse.control)
    run = Run(warehouse, LATER)
    assert backfill_year(run, sources, 2012)[batches.INSERT] == 1
    outcomes_df = retry_quarantined(run, sources, DateRange.of_years(2010, 2014))
    assert values(outcomes_df) == [(4, 1, "loaded", 5, date(2010, 12, 31), 70)]
    assert (
        get_quarantined_lines(warehouse).isEmpty()
        and warehouse.read(FACT_SALES).count() == 5
    )
    assert Warehouse(spark, warehouse.location).control == control_before


def test_compaction_preserves_rows_and_returns_only_unreferenced_directories(
    spark, after
):
    warehouse = after(SECOND)
    rows_before = {
        table: values(warehouse.read(table)) for table in schema.WAREHOUSE_TABLES
    }
    obsolete_dirs = warehouse.tidy()
    assert obsolete_dirs and warehouse.tidy() == obsolete_dirs
    reopened = Warehouse(spark, warehouse.location)
    for table, rows in rows_before.items():
        assert has_same_rows(reopened.read(table), rows)
        for (partition_dir,) in reopened.partitions(table).values():
            assert (
                f"{reopened.location}/{table.name}/{partition_dir}" not in obsolete_dirs
            )


def test_drill_finds_facts_by_stored_date_and_prunes_month_partitions(spark, after):
    warehouse = after(SECOND)
    january_df = drill.get_sales_by_dates(
        warehouse, DateRange(date(2011, 12, 30), date(2012, 1, 10))
    )
    assert values(
        january_df, "nk_detalhe", "nome_produto", "cliente", "receita_liquida"
    ) == [(1, "Kettle", "Ana Lima", 200)]
    assert all(
        "201201" in file for file in january_df.inputFiles() if FACT_SALES.name in file
    )
    by_order_df = drill.get_sales_by_ids(
        warehouse, "nk_pedido", spark.sql("VALUES 2L, 2L, 4L")
    )
    assert values(by_order_df, "nk_detalhe") == [(2,)]


def test_reset_truncates_loaded_tables_reseeds_control_and_keeps_quarantine(
    spark, after
):
    warehouse = after(SECOND)
    warehouse.reset()
    reopened = Warehouse(spark, warehouse.location)
    assert not any(
        reopened.partitions(t) or reopened.last_key(t) for t in schema.LOADED_TABLES
    )
    control_df = reopened.read(schema.CONTROL).drop("id", "nome_processo")
    assert (
        values(control_df)
        == [(INITIAL_WATERMARK, INITIAL_WATERMARK, 0, 0, OK, None)] * 7
    )
    assert reopened.read(QUARANTINE).count() == 1


def test_surrogate_keys_do_not_depend_on_partition_count(
    spark, odd_dir, tmp_path, configure
):
    def load_customers(dir_name):
        sources = Sources.from_parquet(spark, odd_dir)
        run = start_run(sources, str(tmp_path / dir_name), SECOND)
        load_dimensions(run, sources, [dimensions.CUSTOMER_LOADER])
        return run.warehouse.read(DIM_CUSTOMER)

    expected = values(load_customers("few"))
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert has_same_rows(load_customers("many"), expected)


def test_extract_from_scoped_sources_matches_unscoped_extract(
    make_sources, scratch, capsys
):
    unchanged_ids = range(100, 140)
    sources = make_sources(
        products=[product()],
        order_headers=[
            order(1),
            order(1, on=EDITED),
            order(2),
            *map(order, unchanged_ids),
        ],
        order_details=[
            line(1, 10),
            line(2, 20, order=2, on=EDITED),
            # Backdated updates: line 3 leaves the changed order, 4 joins it, 5 changes only its timestamp.
            *(line(3, 30), line(3, 30, order=2, on=EDITED, stamp="2012-01-01")),
            *(line(4, 40, order=2), line(4, 40, on=EDITED, stamp="2012-01-01")),
            *(
                line(5, 50, 2, on=EDITED),
                line(5, 50, 2, on="2013-07-01", stamp="2012-01-01"),
            ),
            *(line(n, 1, order=n) for n in unchanged_ids),
        ],
    )
    scoped_sources = scope_of_changes(sources, MODIFIED_COL, FIRST, scratch).sources
    assert scoped_sources.history(ORDER_DETAILS).count() == 8
    scoped_sources.at(SECOND).history(ORDER_DETAILS).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "LessThanOrEqual(committed_at" in plan
        and "OrEqual(sales_order_detail_id,5)" in plan
    )
    assert has_same_rows(
        extract_sales(scoped_sources, FIRST), values(extract_sales(sources, FIRST))
    )
    assert has_same_rows(
        extract_sales(scoped_sources, FIRST).select("nk_detalhe"), [(1,), (2,), (4,)]
    )
