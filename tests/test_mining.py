"""Validate the models against NumPy and holdout data, and frequent itemsets against brute force."""

from collections import Counter, defaultdict
from datetime import date
from itertools import combinations
from random import Random

import numpy as np
import pytest

from starloom.mining import baskets, customers, queries, regressions
from starloom.reports.sql import customer_activity
from starloom.warehouse.sql import SALES
from tests.support import (
    make_customer,
    connect_duckdb,
    line,
    order,
    product,
    has_same_rows,
    values,
)


def run_reference_query(source_dir, sql):
    with connect_duckdb(source_dir) as connection:
        return connection.sql(sql).fetchall()


def test_frequent_itemsets_match_brute_force(make_sources):
    rng = Random(2)
    orders = [rng.choices(range(8, 16), k=rng.randint(1, 9)) for _ in range(120)]
    items = [
        (order_id, item) for order_id, basket in enumerate(orders) for item in basket
    ]
    returns = [line(-n, -5, order=n, product=8, quantity=-1) for n in range(1, 60)]
    sources = make_sources(
        products=[product(n) for n in range(8, 16)],
        customer_accounts=[make_customer()],
        order_headers=[order(n) for n in range(len(orders))],
        order_details=[line(n, 5, *order_item) for n, order_item in enumerate(items)]
        + returns,
    )
    counts = Counter(
        ids
        for basket in orders
        for size in (2, 3, 4)
        for ids in combinations(sorted(set(basket)), size)
    )
    expected = [
        (",".join(map(str, ids)), len(ids), n) for ids, n in counts.items() if n >= 10
    ]
    assert {size for _, size, _ in expected} == {2, 3, 4}
    assert has_same_rows(
        baskets.frequent_product_sets(sources).drop("support_pct"), expected
    )


def test_discount_response_matches_least_squares(spark, sample_dir):
    groups = run_reference_query(
        sample_dir,
        f"""SELECT (categoria, tipo_cliente), list([unit_price_discount::DOUBLE, order_qty])
        FROM {SALES} WHERE order_qty > 0 GROUP BY ALL""",
    )
    fits = {
        row[:2]: row[2:]
        for row in values(queries.learn_discount_response(spark, sample_dir))
    }
    assert len(fits) == len(groups)
    for group, points in groups:
        x, y = np.array(points).T
        slope, intercept = np.polyfit(x, y, 1)
        expected = (len(x), intercept, slope, np.corrcoef(x, y)[0, 1] ** 2)
        assert fits[group] == pytest.approx(expected, abs=1e-7)


def test_discount_response_handles_zero_variance(make_sources):
    sources = make_sources(
        products=[product()],
        customer_accounts=[make_customer(1), make_customer(2, person_id=2)],
        order_headers=[order(1), order(2, customer=2)],
        order_details=[
            *(line(n, 5, 1, quantity=n, unit_price_discount=0.1) for n in (1, 2, 3)),
            *(line(n, 5, 2, quantity=3, unit_price_discount=n / 10) for n in (4, 5)),
        ],
    )
    fits_df = regressions.fit_discount_response(sources).drop("categoria")
    assert has_same_rows(
        fits_df, [("Loja", 3, None, None, None), ("Individual", 2, 3, 0, None)]
    )


def test_forecast_matches_least_squares(spark, sample_dir):
    series = defaultdict(lambda: np.zeros(16))
    for key, quarter_number, revenue in run_reference_query(
        sample_dir,
        f"""SELECT (territory_id, categoria), 4 * (ano - 2011) + quarter(day), sum(line_total)
        FROM {SALES} SEMI JOIN territories USING (territory_id) GROUP BY ALL""",
    ):
        series[key][quarter_number - 1] = revenue
    design = np.column_stack([np.tile(np.eye(4), (5, 1)), np.arange(1, 21)])
    forecasts = values(queries.learn_seasonal_forecast(spark, sample_dir))
    assert len(forecasts) == 4 * len(series)
    for territory, category, quarter, *actual in forecasts:
        coefs = np.linalg.lstsq(design[:16], series[territory, category])[0]
        assert actual == pytest.approx(
            [design[15 + quarter] @ coefs, coefs[4]], abs=1e-7
        )


def squared_distances_to_means(points, labels):
    """Return each point's squared distance to its assigned centroid and to the nearest centroid."""
    unique_labels, assignments = np.unique(labels, return_inverse=True)
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in unique_labels]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    return distances[np.arange(len(points)), assignments], distances.min(axis=1)


@pytest.mark.parametrize("folder", ["larger_sample_dir", "odd_dir"])
def test_clusters_converge_with_lower_inertia_than_rule_based_segments(
    spark, request, folder
):
    source_dir = request.getfixturevalue(folder)
    activity_sql = (
        f"SELECT * EXCLUDE (ultima_compra) FROM {customer_activity('2015-01-01')}"
    )
    reference = sorted(run_reference_query(source_dir, activity_sql))
    actual = sorted(values(queries.learn_rfm_clusters(spark, source_dir)))
    assert [row[:4] for row in actual] == [row[:4] for row in reference]

    recency, frequency, monetary = np.array([row[1:4] for row in actual], dtype=float).T
    points = np.column_stack([recency, np.log1p(frequency), np.log1p(monetary.clip(0))])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assigned_dist, min_dist = squared_distances_to_means(
        points, np.array([row[4] for row in actual])
    )
    baseline_dist, _ = squared_distances_to_means(
        points, np.array([row[4] for row in reference])
    )
    assert {row[4] for row in actual} == {0, 1, 2}
    assert (
        np.mean(assigned_dist <= min_dist) >= 0.98
        and assigned_dist.sum() <= baseline_dist.sum()
    )


def fit_logistic_regression(x, y):
    design = np.column_stack([np.ones_like(x), x])
    weights = np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-design @ weights))
        weights += np.linalg.solve(
            design.T * (p * (1 - p)) @ design, design.T @ (y - p)
        )
    return weights


def test_repeat_purchase_model_beats_recency_baseline_on_holdout_year(
    spark, larger_sample_dir
):
    def get_labeled_customers(year):
        return run_reference_query(
            larger_sample_dir,
            f"""SELECT nk_cliente, recencia_dias, total_pedidos, valor_total,
                       nk_cliente IN (SELECT customer_id FROM {SALES} WHERE ano = {year})
            FROM {customer_activity(f"{year}-01-01")} ORDER BY 1""",
        )

    scored = sorted(values(queries.learn_repeat_purchase(spark, larger_sample_dir)))
    assert [row[:5] for row in scored] == get_labeled_customers(2014)
    train = np.array(get_labeled_customers(2013), dtype=float)
    holdout = np.array(scored, dtype=float)
    intercept, slope = fit_logistic_regression(train[:, 1], train[:, 4])
    baseline_probability = 1 / (1 + np.exp(-intercept - slope * holdout[:, 1]))
    label, probability = holdout[:, 4], holdout[:, 5]
    assert np.mean((probability - label) ** 2) < np.mean(
        (baseline_probability - label) ** 2
    )


def test_models_handle_identical_customers(make_sources):
    sources = make_sources(
        products=[product()],
        customer_accounts=[make_customer(n) for n in range(3)],
        order_headers=[order(n, customer=n) for n in range(3)],
        order_details=[line(n, "0.1", order=n) for n in range(3)],
    )
    assert (
        values(customers.fit_rfm_clusters(sources, date(2015, 1, 1)), "cluster_id")
        == [(0,)] * 3
    )
    scores_df = customers.predict_repeat_purchase(
        sources, date(2013, 1, 1), date(2014, 1, 1)
    )
    assert values(scores_df, "probability") == [(0,)] * 3
    with pytest.raises(ValueError, match="training year"):
        customers.predict_repeat_purchase(sources, date(2013, 1, 2), date(2014, 1, 1))
