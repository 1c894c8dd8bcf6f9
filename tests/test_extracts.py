"""Tests for the fact and dimension extracts, using hand-built source rows."""

from decimal import Decimal

from starloom.warehouse import extracts
from tests.support import (
    at,
    make_customer,
    line,
    order,
    person,
    product,
    has_same_rows,
    make_source_row,
    values,
)


def test_computes_line_measures_and_prorated_charges(make_sources):
    sources = make_sources(
        products=[product(1, cost=30), product(2, cost=None), product(3, cost=500)],
        order_headers=[
            order(1, sub_total=270, freight=10),
            order(2, sub_total=0, freight=10),
        ],
        order_details=[
            line(1, 90, quantity=2, unit_price=50),
            line(2, 0, order=2, quantity=2, unit_price=50),
            line(3, 90, product=2),
            line(4, -90, product=2),
            line(5, "0.0001", product=3),
        ],
    )
    columns = [
        "receita_bruta",
        "custo_total",
        "lucro_bruto",
        "margem_percentual",
        "frete_rateado",
    ]
    prorated_freight = Decimal("3.3333")
    assert values(extracts.extract_sales(sources).orderBy("nk_detalhe"), *columns) == [
        (100, 60, 30, Decimal("0.3333"), prorated_freight),
        (100, 60, -60, 0, None),
        (90, None, None, None, prorated_freight),
        (-90, None, None, 0, -prorated_freight),
        (Decimal("0.0001"), 500, Decimal("-499.9999"), None, 0),
    ]


def test_extracts_line_if_line_or_order_is_modified_strictly_after_watermark(
    make_sources,
):
    watermark = "2013-01-01"
    after_watermark = "2013-01-01 00:00:00.000001"
    sources = make_sources(
        products=[product()],
        order_headers=[order(1), order(2, on=after_watermark)],
        order_details=[
            line(1, 5, on=watermark),
            line(2, 5, on=after_watermark),
            line(3, 5, order=2),
            line(4, 5, on=after_watermark),
            line(4, 5, on="2013-02-01", stamp="2012-01-01"),
        ],
    )
    assert has_same_rows(
        extracts.extract_sales(sources, at(watermark)).select("nk_detalhe"),
        [(2,), (3,)],
    )


def test_null_product_attributes_get_defaults_but_empty_strings_do_not(make_sources):
    products_df = extracts.extract_product(
        make_sources(products=[product(product_size="")])
    )
    assert values(products_df, "cor", "tamanho", "subcategoria", "categoria") == [
        ("N/A", "", "Sem Subcategoria", "Sem Categoria")
    ]


def test_customer_name_falls_back_from_person_to_store_to_unknown(make_sources):
    sources = make_sources(
        persons=[person(10), person(11, last=None)],
        stores=[make_source_row(business_entity_id=20, store_name="Casa Azul")],
        customer_accounts=[
            make_customer(1, person_id=10, store_id=20),
            make_customer(2, person_id=11, store_id=20),
            make_customer(3, store_id=20),
            make_customer(4),
        ],
    )
    customers_df = extracts.extract_customer(sources).orderBy("nk_cliente")
    assert values(customers_df, "nome_completo", "tipo_cliente", "nome_loja") == [
        ("Ana Lima", "Individual", "Casa Azul"),
        ("Casa Azul", "Individual", "Casa Azul"),
        ("Casa Azul", "Loja", "Casa Azul"),
        ("Desconhecido", "Loja", ""),
    ]


def test_salesperson_requires_person_and_employee_records_but_not_territory(
    make_sources,
):
    sources = make_sources(
        persons=[person(1), person(2)],
        salespeople=[
            make_source_row(business_entity_id=n, is_employee=n != 2) for n in (1, 2, 3)
        ],
    )
    assert values(
        extracts.extract_salesperson(sources), "nk_vendedor", "territorio"
    ) == [(1, None)]
