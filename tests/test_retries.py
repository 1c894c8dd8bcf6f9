"""Test that retrying quarantined order lines reports outcomes from the persisted rows."""

from datetime import date

from starloom.functions.dates import DateRange
from starloom.plans.refresh import refresh_warehouse
from starloom.plans.repairs import retry_quarantined
from starloom.plans.run import Run
from starloom.warehouse.extracts import DEFAULT_CALENDAR
from tests.support import (
    at,
    make_customer,
    get_final_plan,
    line,
    order,
    product,
    has_same_rows,
)


def test_bulk_retry_does_not_recompute_surrogate_keys(
    make_sources, tmp_path, bulk, capsys
):
    sources = make_sources(
        products=[product()],
        customer_accounts=[make_customer()],
        order_headers=[order(), order(2, "2010-12-31"), order(3, customer=9)],
        order_details=[line(n, 10 * n, order=n) for n in (1, 2, 3)],
    )
    warehouse = refresh_warehouse(
        sources, str(tmp_path), DEFAULT_CALENDAR, at("2013-01-01")
    )
    run = Run(warehouse, at("2013-01-02"))
    outcomes_df = retry_quarantined(run, sources, DateRange.of_years(2010, 2014))
    expected = [
        (2, 1, "loaded", 2, date(2010, 12, 31), 20),
        (3, 1, "rejected", None, None, None),
    ]
    assert has_same_rows(outcomes_df, expected)
    assert "MapInArrow" not in get_final_plan(outcomes_df, capsys)
