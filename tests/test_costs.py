"""Cost checks for small incremental loads: rows written, predicate pushdown and shuffles."""

import re
from datetime import date
from functools import partial
from types import SimpleNamespace
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from starloom.audits.integrity import check_star_schema
from starloom.operators import checks
from starloom.operators.joins import KeyFilter, lookup_by_id
from starloom.plans.refresh import refresh_warehouse
from starloom.plans.scope import build_scope_from_predicates
from starloom.sources.narrowing import filter_to_changed_customers
from starloom.sources.order_system import ORDER_DETAILS, PERSONS, MODIFIED_COL, Sources
from starloom.sources.queries import incremental_scan
from starloom.warehouse import extracts
from starloom.warehouse.schema import DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES
from starloom.warehouse.star import facts_by_name, facts_by_natural_key
from tests.support import (
    at,
    make_customer,
    line,
    order,
    person,
    product,
    has_same_rows,
    count_written_rows,
    values,
    write_source_tables,
)

EDITED_AT = "2013-01-01 12:00"
IDS = range(1, 301)
TABLES = (FACT_SALES, DIM_CUSTOMER, DIM_PRODUCT)


def get_plan(df, capsys, mode="simple"):
    capsys.readouterr()
    df.explain(mode)
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def nightly(spark, tmp_path_factory):
    """Run a small incremental load and return the warehouse and the written row count per table."""
    tables = {
        "products": [*map(product, IDS), product(5, cost=2, on=EDITED_AT)],
        "persons": [*map(person, IDS), person(9, "Rui", on=EDITED_AT)],
        "customer_accounts": [make_customer(n, person_id=n) for n in IDS],
        "order_headers": [order(n, customer=n) for n in IDS],
        "order_details": [line(n, 1, n, n) for n in IDS]
        + [line(n, 2, on=EDITED_AT) for n in (0, 1)],
    }
    sources = Sources.from_parquet(
        spark, write_source_tables(tmp_path_factory.mktemp("source"), tables)
    )
    location = str(tmp_path_factory.mktemp("nightly"))
    calendar = extracts.DEFAULT_CALENDAR
    warehouse = refresh_warehouse(sources, location, calendar, at("2013-01-01"))
    initial_counts = {table: count_written_rows(warehouse, table) for table in TABLES}
    warehouse = refresh_warehouse(sources, location, calendar, at("2013-01-02"))
    return warehouse, {
        table: count_written_rows(warehouse, table) - initial_counts[table]
        for table in TABLES
    }


@pytest.fixture
def no_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_load_writes_one_row_per_insert_and_row_plus_tombstone_per_update(nightly):
    warehouse, written_counts = nightly
    assert written_counts == dict.fromkeys(TABLES, 3)
    assert [warehouse.read(table).count() for table in TABLES] == [301, 301, 301]


def test_fact_files_are_sorted_by_line_id(nightly):
    for file in nightly[0].read(FACT_SALES).inputFiles():
        line_ids = (
            pq.ParquetFile(file.removeprefix("file://"))
            .read()["nk_detalhe"]
            .to_pylist()
        )
        assert line_ids == sorted(line_ids)


def test_key_filter_applies_before_tombstone_join(
    spark, nightly, no_broadcasts, capsys
):
    key_filter = KeyFilter(spark.range(3), "id")
    plan = get_plan(nightly[0].read_near(FACT_SALES, key_filter, "nk_detalhe"), capsys)
    shuffle_subplan = plan.partition("Exchange hashpartitioning")[2]
    assert "LeftSemi" in shuffle_subplan.partition("FileScan")[0]


@pytest.mark.parametrize(
    "extract",
    [extracts.extract_product, extracts.extract_customer, extracts.extract_salesperson],
)
def test_dimension_extracts_push_down_watermark_without_losing_rows(
    spark, larger_sample_dir, capsys, extract
):
    sources = Sources.from_parquet(spark, larger_sample_dir).at(at("2014-12-20"))
    changed_df = extract(sources, at("2014-11-01"))
    assert f"GreaterThan({MODIFIED_COL}" in get_plan(changed_df, capsys, "formatted")
    expected = values(extract(sources).where(f"{MODIFIED_COL} > '2014-11-01'"))
    assert expected and has_same_rows(changed_df, expected)


def test_incremental_scan_pushes_down_watermark_and_excludes_backdated_rows(
    run_query, capsys
):
    backdated_line = line(2, 2, on="2014-03-01", stamp="2013-01-01")
    versions = [
        line(1, 1),
        line(2, 1, on="2014-02-01"),
        backdated_line,
        line(3, 3, on="2014-02-01"),
    ]
    changed_df = run_query(incremental_scan, order_details=versions)
    assert f"GreaterThan({MODIFIED_COL}" in get_plan(changed_df, capsys, "formatted")
    assert values(changed_df, "line_total") == [(3,)]


def test_outlier_order_date_does_not_extend_calendar(make_sources):
    sources = make_sources(
        order_headers=[order(1, "2012-05-01"), order(2, "9999-01-01")]
    )
    assert extracts.get_order_year_range(sources).day_count == 366


def test_single_year_reload_excludes_lines_from_other_years(make_sources, scratch):
    years = range(2011, 2015)
    sources = make_sources(
        order_headers=[order(year, f"{year}-05-01") for year in years],
        order_details=[line(year, 1, order=year) for year in years],
    )
    scope = build_scope_from_predicates(
        sources, "year(order_date) = 2013", "false", scratch
    )
    assert values(scope.sources.history(ORDER_DETAILS), ORDER_DETAILS.key) == [(2013,)]


def test_full_read_shuffles_only_facts_that_may_be_tombstoned(
    nightly, no_broadcasts, capsys
):
    facts_df = nightly[0].read(FACT_SALES)
    shuffle_subplan = get_plan(facts_df, capsys).partition("Exchange hashpartitioning")[
        2
    ]
    assert "LeftSemi" in shuffle_subplan.partition("FileScan")[0]
    expected = [(n, 2 if n < 2 else 1) for n in (0, *IDS)]
    assert has_same_rows(facts_df.select("nk_detalhe", "receita_liquida"), expected)


@pytest.mark.parametrize("show", [facts_by_natural_key, facts_by_name])
def test_dimension_joins_do_not_shuffle_facts(nightly, no_broadcasts, capsys, show):
    shuffle_keys = re.findall(
        r"hashpartitioning\(\w+\((\w+)", get_plan(show(nightly[0]), capsys)
    )
    assert not {"sk_produto", "sk_cliente", "sk_vendedor"}.intersection(shuffle_keys)


def test_duplicate_check_counts_only_keys_near_a_duplicate(nightly):
    def read_with_duplicate(table):
        df = nightly[0].read(table)
        return df.union(df.where("nk_detalhe = 7")) if table == FACT_SALES else df

    with patch.object(
        checks, "duplicate_keys", wraps=checks.duplicate_keys
    ) as duplicate_keys_spy:
        violations_df = check_star_schema(
            SimpleNamespace(read=read_with_duplicate)
        ).where("problem = 'duplicate_key'")
    assert has_same_rows(
        violations_df.select("column_name", "row_count"),
        [("nk_detalhe", 2), ("sk_venda", 2)],
    )
    assert duplicate_keys_spy.call_args.args[0].count() <= 2 * 65


def test_changed_customer_filter_excludes_unrelated_persons(make_sources):
    unchanged_customers = [make_customer(2, person_id=1), make_customer(3, person_id=3)]
    sources = make_sources(
        persons=[person(n) for n in (1, 2, 3)],
        customer_accounts=[
            make_customer(1, person_id=2, on=EDITED_AT),
            *unchanged_customers,
        ],
    )
    persons_df = filter_to_changed_customers(sources, at("2013-01-01")).history(PERSONS)
    assert values(persons_df, PERSONS.key) == [(2,)]


def test_fact_files_do_not_use_dictionary_encoding(nightly):
    for file in nightly[0].read(FACT_SALES).inputFiles():
        row_group = pq.read_metadata(file.removeprefix("file://")).row_group(0)
        assert not any(
            row_group.column(n).has_dictionary_page
            for n in range(row_group.num_columns)
        )


def test_name_lookups_too_large_to_broadcast_use_bundled_join(
    nightly, bulk, no_broadcasts, capsys
):
    with patch("starloom.warehouse.star.lookup_by_id", partial(lookup_by_id, limit=0)):
        joined_df = facts_by_name(nightly[0])
    assert "hashpartitioning(greatest(sk_cliente" not in get_plan(joined_df, capsys)
    assert has_same_rows(joined_df, values(facts_by_name(nightly[0])))
