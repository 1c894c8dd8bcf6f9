"""Compare each predefined query with its DuckDB reference SQL."""

import shutil
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from pathlib import Path
from threading import Lock
from uuid import uuid4

import pytest

from starloom.plans import queries as load_queries
from starloom.plans import replay
from starloom.plans.sql import LOAD_FACT_SALES
from starloom.sources.order_system import ORDER_DETAILS
from tests.support import matches_sql

PACKAGES = ("streaming", "plans", "sources", "warehouse", "reports", "audits", "mining")
NON_SCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def get_sql_comparison_cases():
    """Yield (query, SQL, dataset fixture name) for each query with a matching uppercase constant.

    All queries run on the edge-case dataset; extract and KPI queries also run on the sample tables.
    """
    for package in PACKAGES:
        statements = vars(import_module(f"starloom.{package}.sql"))
        module = import_module(f"starloom.{package}.queries")
        for name, query in vars(module).items():
            if (
                name.upper() in statements
                and getattr(query, "__module__", "") == module.__name__
            ):
                sql = statements[name.upper()]
                yield pytest.param((query, sql, "odd_dir"), id=name)
                if name.startswith(("extract", "kpi")):
                    yield pytest.param((query, sql, "sample_dir"), id=f"{name}-sample")


@pytest.fixture(scope="module")
def shared_runs(tmp_path_factory):
    """Cache the output of warehouse refreshes, since many queries start with identical runs."""
    original_refresh = replay.refresh_warehouse
    cache_dir = tmp_path_factory.mktemp("runs")
    snapshots, locks = {}, defaultdict(Lock)

    def refresh_with_cache(sources, location, calendar, clock, options):
        warehouse_dir = Path(location.removeprefix("file:"))
        catalogs = tuple(
            path.read_text() for path in sorted(warehouse_dir.glob("_catalog/*.json"))
        )
        source_files = tuple(sources.history(ORDER_DETAILS).inputFiles())
        cache_key = (source_files, catalogs, calendar, clock, options)
        with locks[cache_key]:
            if cache_key in snapshots:
                shutil.copytree(snapshots[cache_key], warehouse_dir, dirs_exist_ok=True)
            else:
                original_refresh(sources, location, calendar, clock, options)
                snapshots[cache_key] = shutil.copytree(
                    warehouse_dir, cache_dir / uuid4().hex
                )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(replay, "refresh_warehouse", refresh_with_cache)
        yield


@pytest.fixture(scope="module")
def results(request, spark, shared_runs):
    """Run the selected comparisons in a thread pool, since a single one leaves most cores idle."""

    def run_comparison(query, sql, source_dir):
        result_df = query(spark, source_dir)
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert not [operator for operator in NON_SCALABLE_OPERATORS if operator in plan]
        return matches_sql(result_df, sql, source_dir)

    selected_cases = [
        item.callspec.params["comparison"]
        for item in request.session.items
        if "comparison" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (query, sql, dataset): pool.submit(
            run_comparison, query, sql, request.getfixturevalue(dataset)
        )
        for query, sql, dataset in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("comparison", list(get_sql_comparison_cases()))
def test_query_matches_reference_sql(results, comparison):
    assert results[comparison].result()


def test_resumed_load_matches_uninterrupted_load(spark, odd_dir, shared_runs):
    facts_df = load_queries.resume_interrupted_fact_load(spark, odd_dir)
    expected_sql = f"SELECT * EXCLUDE (sk_venda) FROM ({LOAD_FACT_SALES})"
    assert matches_sql(facts_df.drop("sk_venda"), expected_sql, odd_dir)
    assert facts_df.selectExpr(
        "min(sk_venda) > 0 AND count(DISTINCT sk_venda) = count(*)"
    ).first()[0]
