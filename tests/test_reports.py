"""Test sales breakdowns and product history reports against hand-computed results."""

from datetime import date
from decimal import Decimal

from starloom.reports import queries
from tests.support import (
    at,
    make_customer,
    line,
    order,
    product,
    has_same_rows,
    make_territory,
    values,
)

KITCHEN_CATEGORY = {
    "product_subcategory_id": 1,
    "product_category_id": 1,
    "category_name": "Cozinha",
}


def make_single_line_orders(*sales):
    """Build order headers, lines and customers from (total, day, customer, product) tuples."""
    return {
        "order_headers": [
            order(n, day, customer_id)
            for n, (_, day, customer_id, _) in enumerate(sales)
        ],
        "order_details": [
            line(n, total, n, product_id)
            for n, (total, _, _, product_id) in enumerate(sales)
        ],
        "customer_accounts": [
            make_customer(customer_id) for _, _, customer_id, _ in sales
        ],
    }


def test_cube_distinguishes_null_region_from_subtotal(run_query):
    cube_df = run_query(
        queries.sales_cube,
        subcategories=[KITCHEN_CATEGORY],
        products=[product(1, product_subcategory_id=1), product(2)],
        territories=[make_territory(1, "Sul", territory_group="BR")],
        order_headers=[order(1, territory_id=1), order(2), order(3, customer=9)],
        order_details=[
            line(1, 10),
            line(2, 20, 1, 2, 2),
            line(3, 40, 2, 1, 4),
            line(4, 80, 3),
        ],
    )
    groups = [
        ("BR", "Cozinha", False, False, 1, 1, 1, 10),
        ("BR", "Sem Categoria", False, False, 1, 1, 2, 20),
        (None, "Cozinha", False, False, 1, 1, 4, 40),
        ("BR", None, False, True, 1, 1, 3, 30),
        (None, None, False, True, 1, 1, 4, 40),
        (None, "Cozinha", True, False, 2, 1, 5, 50),
        (None, "Sem Categoria", True, False, 1, 1, 2, 20),
        (None, None, True, True, 2, 1, 7, 70),
    ]
    assert has_same_rows(
        cube_df,
        [
            (year, *row[:2], year is None, *row[2:])
            for row in groups
            for year in (2012, None)
        ],
    )


def test_ytd_resets_at_year_boundary_but_rolling_four_week_total_does_not(run_query):
    daily_df = run_query(
        queries.daily_revenue_calendar,
        territories=[make_territory(1, "Sul")],
        order_headers=[
            order(1, "2012-12-30 23:00", territory_id=1),
            order(2, "2013-01-02", territory_id=1),
            order(3, "2013-01-02", territory_id=9),
        ],
        order_details=[
            line(1, 10),
            line(2, 5),
            line(3, 7, order=2),
            line(4, 99, order=3),
        ],
    )
    by_day = {row[1]: row[2:] for row in values(daily_df)}
    assert len(by_day) == 1461
    assert by_day[date(2012, 12, 30)] == (True, 1, 15, 15, 15)
    assert by_day[date(2012, 12, 31)] == (False, 0, 0, 15, 15)
    assert by_day[date(2013, 1, 2)] == (False, 1, 7, 7, 22)
    assert by_day[date(2013, 1, 26)] == (True, 0, 0, 7, 22)
    assert by_day[date(2013, 1, 27)] == (True, 0, 0, 7, 7)


def test_top_ten_includes_ties_and_previous_rank_outside_top_ten(run_query):
    totals = [20, 10, 10, 10, 10, 10, 10, 5, 5, 4, 4, 2]
    sales = [
        (total, "2012-05-01", 1, product_id) for product_id, total in enumerate(totals)
    ]
    top_df = run_query(
        queries.top_products_by_category,
        products=[product(product_id) for product_id in range(12)],
        **make_single_line_orders(*sales, (3, "2013-05-01", 1, 11)),
    )
    ranks = [1, 2, 2, 2, 2, 2, 2, 8, 8, 10, 10]
    expected_2012 = [
        (2012, product_id, rank, totals[product_id], None)
        for product_id, rank in enumerate(ranks)
    ]
    actual_df = top_df.select(
        "ano", "nk_produto", "ranking", "share_pct", "previous_ranking"
    )
    assert has_same_rows(actual_df, [*expected_2012, (2013, 11, 1, 100, 12)])


def test_cumulative_revenue_share_exceeds_100_percent_before_refund(run_query):
    sales = [(total, "2012-05-01", n, 1) for n, total in enumerate([30, 50, 50, -10])]
    assert has_same_rows(
        run_query(
            queries.customer_revenue_concentration, **make_single_line_orders(*sales)
        ),
        [
            (1, 50, 1, 1, 50, Decimal("41.67")),
            (2, 50, 2, 1, 100, Decimal("83.33")),
            (0, 30, 3, 3, 130, Decimal("108.33")),
            (3, -10, 4, 4, 120, 100),
        ],
    )


def test_rfm_segment_migration_at_exact_thresholds(run_query):
    sales = [(2000, "2013-01-01", 1, 1)] * 5
    sales += [(7, "2014-01-01", 2, 1), (1, "2011-01-01", 3, 1), (9, "2014-12-31", 3, 1)]
    assert has_same_rows(
        run_query(queries.rfm_segment_migration, **make_single_line_orders(*sales)),
        [
            ("Premium", "Recorrente", 1, 0),
            ("Novo", "Ocasional", 1, 7),
            ("Ocasional", "Recorrente", 1, 9),
        ],
    )


def test_validity_periods_ignore_renames_and_restart_when_cost_reverts(run_query):
    renamed = product(name="Pot", cost=1, on="2012-02-01")
    cost_changes = [
        product(cost=None, on="2012-03-01"),
        product(cost=1, on="2012-04-01"),
    ]
    changes = [product(cost=1), renamed, renamed, *cost_changes]
    assert has_same_rows(
        run_query(queries.product_validity_history, products=changes),
        [
            (1, 1, None, 1, None, at("2012-01-01"), at("2012-03-01"), False, 2),
            (1, 2, None, None, None, at("2012-03-01"), at("2012-04-01"), False, 1),
            (1, 3, None, 1, None, at("2012-04-01"), None, True, 1),
        ],
    )


def test_margin_uses_end_of_day_cost_with_fallback_to_earliest_cost(run_query):
    costs = {"2012-01-01": 10, "2013-06-01 12:00": 20, "2014-01-01": 30}
    changes = [product(cost=cost, on=changed_at) for changed_at, cost in costs.items()]
    sales = [(100, day, 1, 1) for day in ("2011-05-01", "2013-05-31", "2013-06-01")]
    margins_df = run_query(
        queries.margin_at_sale_date,
        products=[*changes, product(2, cost=None)],
        **make_single_line_orders(*sales, (100, "2013-06-01", 1, 2)),
    )
    assert has_same_rows(
        margins_df.drop("categoria"),
        [
            (2011, 100, 70, 90, 70, 90),
            (2013, 300, 140, 170, Decimal("46.67"), Decimal("56.67")),
        ],
    )
