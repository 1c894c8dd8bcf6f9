"""Compare the sketch-based approximate reports with exact results from DuckDB."""

from bisect import bisect_left, bisect_right
from decimal import ROUND_HALF_UP, Decimal

import pytest

from starloom.reports import estimates, queries
from starloom.warehouse.sql import SALES
from tests.support import connect_duckdb, values


@pytest.fixture(params=["larger_sample_dir", "odd_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def run_reference_query(source_dir, sql):
    with connect_duckdb(source_dir) as connection:
        return connection.sql(f"WITH sales AS {SALES} {sql}").fetchall()


def is_close_count(estimate, exact_count):
    return estimate >= 1 and abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_average_ticket_has_approximate_order_counts_and_exact_totals(
    spark, source_dir
):
    expected = run_reference_query(
        source_dir,
        """SELECT ano, mes, categoria, count(*), sum(line_total), count(DISTINCT sales_order_id)
        FROM sales GROUP BY ALL""",
    )
    actual = values(queries.approx_average_ticket(spark, source_dir))
    for row, expected_row in zip(sorted(actual), sorted(expected), strict=True):
        revenue, order_count, average_ticket = row[4:]
        assert row[:5] == expected_row[:5] and is_close_count(
            order_count, expected_row[5]
        )
        assert average_ticket == (revenue / order_count).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )


def test_customer_reach_counts_distinct_customers_at_every_rollup_level(
    spark, source_dir
):
    expected = run_reference_query(
        source_dir,
        """SELECT MAP {0: 'territory_month', 1: 'territory_year', 5: 'year', 7: 'all'}
                      [grouping(territory_id, ano, mes)::INT],
                  territory_id, ano, mes, count(*), count(DISTINCT customer_id)
        FROM sales SEMI JOIN territories USING (territory_id)
        GROUP BY ROLLUP (ano, territory_id, mes)""",
    )
    actual = {
        row[:5]: row[5]
        for row in values(queries.approx_customer_reach(spark, source_dir))
    }
    assert set(actual) == {row[:5] for row in expected}
    assert all(is_close_count(actual[row[:5]], row[5]) for row in expected)


def test_quantiles_are_observed_order_values_within_rank_tolerance(spark, source_dir):
    groups = run_reference_query(
        source_dir,
        """SELECT (ano, tipo_cliente), list(value ORDER BY value)
        FROM (SELECT ano, tipo_cliente, sales_order_id, sum(line_total) AS value
              FROM sales GROUP BY ALL)
        GROUP BY ALL""",
    )
    actual = values(queries.approx_order_value_quantiles(spark, source_dir))
    assert len({row[:3] for row in actual}) == len(actual) == 5 * len(groups)
    for year, customer_type, percentile, count, value in actual:
        sorted_values = dict(groups)[year, customer_type]
        min_rank = bisect_left(sorted_values, value) + 1
        max_rank = bisect_right(sorted_values, value)
        target_rank = count * percentile / 100
        tolerance = 0.002 * count + 1
        assert count == len(sorted_values) and min_rank <= max_rank
        assert min_rank - tolerance <= target_rank <= max_rank + tolerance


def test_hot_keys_include_all_frequent_keys_and_no_rare_keys(spark, source_dir):
    exact_counts = run_reference_query(
        source_dir,
        f"""SELECT (name, value), count(*)
        FROM (UNPIVOT (SELECT {", ".join(estimates.SALES_KEYS)} FROM sales) ON COLUMNS(*))
        GROUP BY ALL""",
    )
    [(total,)] = run_reference_query(source_dir, "SELECT count(*) FROM sales")
    hot_keys = {
        row[:2]: row[2:] for row in values(queries.approx_hot_keys(spark, source_dir))
    }
    assert {key for key, count in exact_counts if count >= 0.01 * total} <= set(
        hot_keys
    )
    for key, (estimate, total_lines) in hot_keys.items():
        count = dict(exact_counts)[key]
        assert total_lines == total and count >= 0.008 * total
        assert abs(estimate - count) <= 0.002 * total
