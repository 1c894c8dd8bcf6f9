"""Compare bundled shuffle operators, and the loads that use them, with unbundled equivalents."""

import pytest
from pyspark.sql.functions import spark_partition_id

from starloom.operators import bundles
from starloom.operators.bundles import (
    lookup_in_bundles,
    join_bundled,
    match_within_groups,
)
from starloom.operators.changes import (
    deduplicate_keys,
    get_latest_per_key,
    find_duplicate_ids,
)
from starloom.operators.ordering import with_bucketed_row_number
from starloom.plans.queries import load_fact_sales
from starloom.plans.refresh import refresh_warehouse
from starloom.plans.run import LoadOptions
from starloom.plans.sql import LOAD_FACT_SALES
from starloom.sources.order_system import ORDER_DETAILS, ORDER_HEADERS
from starloom.warehouse.extracts import DEFAULT_CALENDAR
from starloom.warehouse.schema import FACT_SALES
from tests.support import (
    at,
    make_customer,
    line,
    matches_sql,
    order,
    product,
    has_same_rows,
    values,
)

EXTREME_VALUE_EXPRS = (
    "CAST(if(id % 3 = 0, NULL, -999999999999999.9999 + id) AS decimal(19,4)) AS amount",
    "if(id % 2 = 0, TIMESTAMP_NTZ'0001-01-02', TIMESTAMP_NTZ'9999-12-30 23:59:59.999999') AS stamp",
    "DATE'1582-10-10' AS day",
    "if(id % 5 = 0, NULL, struct(id, repeat('ã', id % 3) AS text)) AS nested",
)


def max_partition_row_count(df):
    return max(row[1] for row in df.groupBy(spark_partition_id()).count().collect())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_bundled_lookup_matches_join_and_splits_hot_key(spark, bulk, monkeypatch, how):
    monkeypatch.setattr(bundles, "_BUFFER_BYTES", 1)
    key_expr = (
        "CASE WHEN id < 800 THEN 7 WHEN id < 990 THEN (id - 900) * 1000 END AS key"
    )
    df = spark.range(1000).selectExpr(key_expr, *EXTREME_VALUE_EXPRS)
    lookup_df = spark.range(120).selectExpr(
        "if(id = 0, 7, nullif(id % 80 - 40, 3) * 1000) key", "id"
    )
    joined_df = lookup_in_bundles(df, lookup_df, "key", how)
    assert has_same_rows(joined_df, values(df.join(lookup_df, "key", how)))
    assert max_partition_row_count(joined_df) < 200


def test_bundled_full_outer_join_keeps_rows_from_both_sides(spark, bulk):
    left_df = spark.range(0, 60).selectExpr("id * 300 AS key", *EXTREME_VALUE_EXPRS)
    right_df = spark.range(40, 90).selectExpr("id * 300 AS key", "id")
    for input_df in (left_df, left_df.where("false")):
        expected = values(input_df.join(right_df, "key", "full"))
        assert has_same_rows(
            join_bundled(input_df, right_df, "key", "full", 60), expected
        )


def test_match_within_groups_splits_only_large_groups(spark, bulk):
    df = spark.range(1000).selectExpr(
        "id * 300 AS key", "string(if(id < 900, 99, id % 10)) kind"
    )
    matched_df = match_within_groups(df, df.toDF("key", "home"), "key", "kind", "home")
    assert has_same_rows(matched_df, values(df))
    assert max_partition_row_count(matched_df) < 200
    assert matched_df.select("kind", spark_partition_id()).distinct().count() <= 21


def test_bucketed_row_number_follows_sort_order_with_ties_and_nulls(spark, bulk):
    timestamp_expr = (
        "if(id < 990, TIMESTAMP_NTZ'2014-10-19 00:30:00.000001', NULL) AS stamp"
    )
    df = spark.range(1000).selectExpr(timestamp_expr, "-id AS key")
    numbered_df = with_bucketed_row_number(df, ["stamp", "key"], "n", 1000, after=5)
    assert has_same_rows(
        numbered_df.select("key", "n"), [(-n, 1005 - n) for n in range(1000)]
    )
    assert max_partition_row_count(numbered_df) < 200


def test_deduplicate_keys_keeps_unique_rows_and_latest_duplicates(spark):
    df = spark.range(30).selectExpr("nullif(id % 20, 3) AS key", "id")
    latest_df = deduplicate_keys(df, "key", "id", find_duplicate_ids(df, "key"))
    assert has_same_rows(latest_df, values(get_latest_per_key(df, "key", "id")))


def test_bulk_load_matches_reference_sql(spark, odd_dir, bulk):
    assert matches_sql(load_fact_sales(spark, odd_dir), LOAD_FACT_SALES, odd_dir)


def test_batched_bulk_reload_upserts_lines_without_duplicates(
    make_sources, tmp_path, bulk
):
    changed_lines = [line(2, 5, order=2, on="2013-06-01"), line(3, 3, on="2013-06-01")]
    sources = make_sources(
        products=[product(cost=1)],
        customer_accounts=[make_customer()],
        order_headers=[order(), order(2, "2012-02-01")],
        order_details=[line(1, 1), line(2, 2, order=2), *changed_lines],
    )
    refresh_args = sources, str(tmp_path), DEFAULT_CALENDAR
    refresh_warehouse(*refresh_args, at("2013-01-01")).forget_mark(FACT_SALES)
    warehouse = refresh_warehouse(
        *refresh_args, at("2014-01-01"), LoadOptions(months_per_batch=1)
    )
    facts_df = warehouse.read(FACT_SALES).select(
        "sk_venda", "nk_pedido", "lucro_bruto", "ano_mes"
    )
    assert has_same_rows(
        facts_df, [(1, 1, 0, 201201), (2, 2, 4, 201202), (3, 1, 2, 201201)]
    )
    control_row = warehouse.control[FACT_SALES.name]
    assert (control_row.registros_inseridos, control_row.registros_atualizados) == (
        3,
        2,
    )


def test_bulk_source_finds_duplicate_ids_with_bundled_shuffle(
    spark, make_sources, bulk, capsys
):
    key_expr = "CASE WHEN id < 500 THEN -7 WHEN id < 990 THEN id % 400 * 1000 END"
    lines_df = spark.range(1000, numPartitions=7).selectExpr(
        f"{key_expr} AS {ORDER_DETAILS.key}"
    )
    sources = make_sources().with_rows({ORDER_DETAILS: lines_df}).measured()
    duplicate_ids_df = sources.repeated(ORDER_DETAILS)
    assert has_same_rows(
        duplicate_ids_df, [(-7,), *((n * 1000,) for n in range(100, 190))]
    )
    duplicate_ids_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert sources.repeated(ORDER_HEADERS).isEmpty()
