"""Test audits and source snapshots on hand-computed cases. Contacts and addresses are synthetic."""

from decimal import Decimal

from starloom.audits import queries
from starloom.audits.constraints import conform_extracts
from starloom.sources.queries import source_snapshot
from tests.support import (
    make_customer,
    line,
    order,
    person,
    product,
    has_same_rows,
    make_source_row,
    make_territory,
    values,
)


def contact(entity_id, contact_type, value):
    return {"business_entity_id": entity_id, "kind": contact_type, "contact": value}


def address(entity_id, address_id, city=None):
    return {"business_entity_id": entity_id, "address_id": address_id, "city": city}


def test_join_fanout_is_multiplicative_and_requires_matching_person(run_query):
    emails = [
        contact(entity_id, "email", value)
        for entity_id in (7, 8)
        for value in ("a", "a", None)
    ]
    fanout_df = run_query(
        queries.customer_fanout_audit,
        customer_accounts=[
            make_customer(1, person_id=7),
            make_customer(2, person_id=8),
        ],
        persons=[person(7)],
        person_contacts=emails,
        entity_addresses=[address(1, 1), address(1, 2), address(1, 3), address(2, 1)],
    )
    assert values(fanout_df) == [(1, 2, 0, 3, 6)]


def test_customer_address_prefers_person_and_falls_back_to_store(run_query):
    addresses_df = run_query(
        queries.customer_own_address,
        customer_accounts=[
            make_customer(1, person_id=7, store_id=8),
            make_customer(2, store_id=8),
            make_customer(3),
        ],
        entity_addresses=[
            *(address(7, 5, "Vila"), address(7, 6), address(8, 9, "Porto")),
            *(address(1, 6), address(2, 5)),
        ],
    )
    assert has_same_rows(
        addresses_df,
        [
            (1, 7, 2, 5, "Vila", None, "", False),
            (2, 8, 1, 9, "Porto", None, "", True),
            (3, None, 0, None, None, None, "", False),
        ],
    )


def test_renamed_territory_and_backdated_customer_are_reported_as_stale(run_query):
    stale_df = run_query(
        queries.stale_customer_attributes,
        customer_accounts=[
            make_customer(1, territory_id=1),
            make_customer(2, on="2013-06-01", stamp="2011-01-01"),
        ],
        territories=[
            make_territory(1, "Sul"),
            make_territory(1, "sul", territory_group="", on="2014-06-01"),
        ],
    )
    assert has_same_rows(
        stale_df,
        [
            (1, "territorio", "Sul", "sul"),
            (1, "regiao", None, ""),
            (2, "missing", None, None),
        ],
    )


def test_reconciliation_reports_discrepancies_from_rounding_and_unknown_products(
    run_query,
):
    discrepancies_df = run_query(
        queries.order_charge_reconciliation,
        order_headers=[
            order(1, sub_total=30, freight=1),
            order(2, sub_total=5, tax_amt=2),
        ],
        order_details=[
            line(1, 10),
            line(2, 10),
            line(3, 10),
            line(4, 5, order=2, product=9),
        ],
    )
    assert has_same_rows(
        discrepancies_df,
        [
            (1, 3, 30, Decimal("0.9999"), 0, 0, Decimal("0.0001"), None),
            (2, 0, 0, 0, 0, 5, None, 2),
        ],
    )


def test_line_violating_multiple_promotion_terms_is_counted_once(run_query):
    terms = {"discount_pct": 0, "min_qty": 1, "end_date": "2012-01-31"}
    audit_df = run_query(
        queries.promotion_terms_audit,
        special_offers=[
            make_source_row(special_offer_id=1, **terms),
            make_source_row(special_offer_id=2),
        ],
        order_headers=[order(1, "2012-01-31 23:59"), order(2, "2012-02-01")],
        order_details=[
            line(1, 10, special_offer_id=1),
            line(
                2,
                8,
                order=2,
                special_offer_id=1,
                unit_price=10,
                unit_price_discount=0.2,
            ),
            line(3, -5, quantity=-1, special_offer_id=1, unit_price=4),
            line(4, 1, order=2, quantity=-9, special_offer_id=2),
        ],
    )
    assert has_same_rows(audit_df, [(1, 3, 1, 1, 1, 2, 3), (2, 1, 0, 0, 0, 0, 0)])


def test_rows_violating_constraints_are_cast_without_truncating_strings(make_sources):
    conformed = conform_extracts(
        make_sources(
            products=[product(name="K" * 101)],
            order_headers=[order()],
            order_details=[line(1, 10**14, quantity=10)],
        )
    )
    assert has_same_rows(
        conformed.misfits,
        [
            ("dim_produto", 1, "nome_produto", "too_long", 101),
            ("fato_vendas", 1, "receita_bruta", "overflow", None),
        ],
    )
    assert values(conformed.rows["dim_produto"], "nome_produto") == [("K" * 101,)]
    sales_df = conformed.rows["fato_vendas"].select(
        "receita_bruta", "margem_percentual"
    )
    assert values(sales_df) == [(None, 1)]
    assert [sql_type for _, sql_type in sales_df.dtypes] == [
        "decimal(19,4)",
        "decimal(10,4)",
    ]


def test_snapshot_uses_commit_time_with_inclusive_cutoff(run_query):
    at_cutoff = line(1, 20, on="2014-01-01", stamp="2011-01-01")
    after_cutoff = [
        line(n, 30, on="2014-01-01 00:00:00.000001", stamp="2012-01-01") for n in (1, 2)
    ]
    versions = [line(1, 10, special_offer_id=4), at_cutoff, at_cutoff, *after_cutoff]
    snapshot_df = run_query(source_snapshot, order_details=versions)
    assert values(snapshot_df, "line_total", "special_offer_id", "state_count") == [
        (20, None, 2)
    ]
