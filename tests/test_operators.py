"""Test the generic operators against native window functions, Python and hand-computed results."""

from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, input_file_name

from starloom.operators import checks, ordering
from starloom.operators.changes import get_latest_per_key, compute_net_changes
from starloom.operators.components import connected_components
from starloom.operators.joins import (
    KeyBitmap,
    KeyFilter,
    lookup,
    lookup_by_id,
    skew_safe_left_join,
    with_matched_key,
)
from starloom.operators.merges import (
    find_new_rows,
    overwrite_matches,
    close_superseded_versions,
)
from starloom.sources.tables import Field, Table, text
from tests.support import get_final_plan, has_same_rows, values


@pytest.fixture
def skewed(spark, many_partitions):
    """Return skewed rows: half share a group key, a third tie on score, and some keys are null."""
    return spark.range(3000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 > 0 THEN id % 41 END AS team",
        "if(id % 3 = 0, 50, pmod(hash(id), 100) - 10) AS score",
    )


def test_row_numbers_follow_sort_order_across_range_partitions(skewed, scratch):
    numbered_df = ordering.with_row_number(
        skewed, ["score", "id"], "n", scratch, after=2**40
    )
    expected_df = skewed.selectExpr(
        "*", f"{2**40} + row_number() OVER (ORDER BY score, id)"
    )
    assert numbered_df.select(input_file_name()).distinct().count() > 1
    assert has_same_rows(numbered_df, values(expected_df))


def test_row_number_handles_empty_input(skewed, scratch):
    assert ordering.with_row_number(
        skewed.where("id < 0"), ["id"], "n", scratch
    ).isEmpty()


@pytest.mark.parametrize("group", [["team"], []])
def test_ranks_and_running_sums_match_window_functions(skewed, scratch, group):
    order_by = [desc("score"), "id"]
    ranged_df = ordering.assign_range_ids(skewed, [*group, *order_by], scratch)
    ranked_df = ordering.with_rank(
        ranged_df, group, order_by, "score", "rank", {"so_far": "score"}
    )
    window = f"{'PARTITION BY team' if group else ''} ORDER BY score DESC"
    expected_df = skewed.selectExpr(
        "id", f"rank() OVER ({window})", f"sum(score) OVER ({window}, id)"
    )
    assert (
        max(
            size for _, size in values(ranged_df.groupBy(ordering.RANGE_ID_COL).count())
        )
        < 750
    )
    assert has_same_rows(ranked_df.select("id", "rank", "so_far"), values(expected_df))


def test_lag_and_lead_match_window_functions(skewed, scratch):
    ranged_df = ordering.assign_range_ids(skewed, ["team", "id"], scratch)
    actual_df = ordering.with_lag_lead(
        ranged_df, ["team"], "id", {"earlier": "score"}, {"later": "id"}
    )
    window = "OVER (PARTITION BY team ORDER BY id)"
    expected_df = skewed.selectExpr("id", f"lag(score) {window}", f"lead(id) {window}")
    assert has_same_rows(
        actual_df.select("id", "earlier", "later"), values(expected_df)
    )


def test_latest_per_key_applies_group_limit_before_shuffle(skewed, capsys):
    plan = get_final_plan(get_latest_per_key(skewed, "team", "id"), capsys)
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


@pytest.fixture
def shuffled_joins(configure):
    """Disable auto-broadcast and lower the AQE skew thresholds to simulate large joins."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
            "spark.sql.shuffle.partitions": "40",
        }
    )


def test_lookup_splits_skewed_partition_unlike_plain_join(
    spark, shuffled_joins, capsys
):
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 7, id % 1000) AS key", "hash(id) AS value"
    )
    lookup_df = get_latest_per_key(
        spark.range(3000).selectExpr("id % 1000 AS key", "id"), "key", "id"
    )

    def sum_by_key(joined_df):
        return joined_df.groupBy("key").agg(F.sum("value"), F.sum("id"))

    assert "skew=true" not in get_final_plan(
        sum_by_key(df.join(lookup_df, "key", "left")), capsys
    )
    assert "skew=true" in get_final_plan(
        sum_by_key(lookup(df, lookup_df, "key")), capsys
    )
    assert has_same_rows(
        sum_by_key(lookup(df, lookup_df, "key")),
        values(sum_by_key(df.join(lookup_df, "key"))),
    )


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize(
    ("limit", "sign"),
    [(2**28, "BroadcastHashJoin"), (100_000, "_held"), (100, "SortMergeJoin")],
)
def test_lookup_by_id_matches_join_for_each_strategy(
    spark, shuffled_joins, capsys, how, limit, sign
):
    ids = [None, -(2**63), 2**63 - 1, *range(-300, 300)]
    keys_df = spark.createDataFrame([(n,) for n in ids], "key bigint")
    lookup_df = keys_df.where("key IS NULL OR key % 5 <> 0").selectExpr(
        "key", "nullif(key % 7, 0) AS number", "string(key) AS text"
    )
    df = keys_df.union(keys_df)
    lookup_df = lookup_df.union(lookup_df.where("key % 11 = 0"))
    actual_df = lookup_by_id(df, lookup_df, "key", how, limit)
    assert sign in get_final_plan(actual_df, capsys)
    assert has_same_rows(actual_df, values(df.join(lookup_df, "key", how)))


def test_skew_safe_left_join_splits_skewed_right_side(spark, shuffled_joins, capsys):
    left_df = spark.range(1200).selectExpr("nullif(id, 5) AS key")
    right_df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 7, nullif(id % 1000, 9)) AS key",
        "if(id % 7 = 0, NULL, hash(id)) AS value",
    )
    plain_join_df = left_df.join(right_df, "key", "left")
    assert "skew=true" not in get_final_plan(plain_join_df, capsys)
    joined_df = skew_safe_left_join(
        with_matched_key(left_df, right_df, "key", "owner"), right_df, "key", "owner"
    )
    assert "skew=true" in get_final_plan(joined_df, capsys)
    assert has_same_rows(joined_df, values(plain_join_df))


@pytest.mark.parametrize(("limit", "most_passed"), [(1000, 300), (50, 2500)])
def test_key_filter_has_no_false_negatives(spark, limit, most_passed):
    df = spark.range(-10_000, 10_000)
    keys_df = df.where("id BETWEEN -9000 AND -8901 OR id BETWEEN 9000 AND 9199")
    candidates = values(KeyFilter(keys_df, "id", limit).near(df, "id"))
    assert set(values(keys_df)) <= set(candidates) and len(candidates) <= most_passed


def test_key_filter_has_no_false_positives_for_many_sparse_keys(spark):
    df = spark.range(-10_000, 10_000)
    keys_df = df.where("id % 10 = 0")
    assert has_same_rows(KeyFilter(keys_df, "id", 400).near(df, "id"), values(keys_df))


def test_key_bitmap_splits_rows_without_loss_or_overlap(spark):
    ids = [None, -(2**63), 2**63 - 1, 7, *range(-200, 200)]
    df = spark.createDataFrame([(n,) for n in ids], "id bigint")
    bitmap = KeyBitmap(
        df.where("id IS NULL OR id = 7 OR id NOT BETWEEN -200 AND 200"), "id", 2
    )
    candidates_df = bitmap.near(df, "id")
    assert {(7,), (-(2**63),), (2**63 - 1,)} <= set(values(candidates_df))
    assert has_same_rows(candidates_df.union(bitmap.apart(df, "id")), values(df))


def test_empty_key_filter_returns_no_rows(spark):
    assert KeyFilter(spark.range(0), "id").near(spark.range(5), "id").isEmpty()


def test_net_changes_keep_first_and_last_values_even_if_null(spark):
    changes_df = spark.sql(
        "VALUES (1, 2, 'b', 20), (1, 1, NULL, 10), (1, 3, 'c', NULL) t(k, at, a, b)"
    )
    assert values(compute_net_changes(changes_df, "k", ["at"], ["b"])) == [
        (1, 1, None, None, 3)
    ]


def test_overwrite_updates_only_listed_columns_of_matched_rows(spark):
    target_df = spark.sql(
        "VALUES (1, 'a', 'x', 5), (2, 'b', 'y', 0) t(k, listed, other, tally)"
    )
    updates_df = spark.sql(
        "VALUES (1, string(NULL), 'z', 2), (3, 'c', 'z', 1) t(k, listed, other, tally)"
    )
    merged_df = overwrite_matches(target_df, updates_df, "k", ["listed"], ["tally"])
    assert has_same_rows(merged_df, [(1, None, "x", 7)])


def test_insert_only_merge_deduplicates_new_keys(spark):
    source_df = spark.sql("VALUES (1), (5), (5) t(id)")
    assert values(find_new_rows(spark.range(3), source_df, ["id"])) == [(5,)]


def test_only_latest_scd2_version_stays_current(spark):
    current_df = spark.sql("VALUES (1, 'changed'), (2, 'untouched') t(sk, k)")
    new_versions_df = spark.sql(
        "VALUES (3, 'changed'), (4, 'changed'), (5, 'new') t(sk, k)"
    )
    end_date = date(2014, 1, 1)
    history_df = close_superseded_versions(
        current_df, new_versions_df, "k", "sk", end_date
    )
    closed_rows = [(1, False, end_date), (3, False, end_date)]
    open_rows = [(sk, True, None) for sk in (4, 5)]
    assert has_same_rows(
        history_df.select("sk", "registro_atual", "data_fim"), closed_rows + open_rows
    )


def test_checks_detect_each_violation_type(spark):
    table = Table(
        "t",
        (Field("id", "bigint"), text("size", 3, True), Field("rate", "decimal(5,4)")),
    )
    df = spark.sql(
        "VALUES (1, 'ab  ', 1.5), (1, NULL, NULL), (2, 'ção', 9.99995) t(id, size, rate)"
    )
    rules = (
        checks.not_null_rules(table)
        + checks.length_rules(table)
        + checks.overflow_rules(table)
    )
    assert has_same_rows(
        checks.find_violations(df, "id", rules),
        [
            (1, "size", "too_long", 4),
            (1, "size", "missing_value", None),
            (2, "rate", "overflow", None),
        ],
    )
    assert values(checks.conform_to_schema(df, table)) == [
        (1, "ab  ", 1.5),
        (1, None, None),
        (2, "ção", None),
    ]
    assert values(checks.duplicate_keys(df, ["id"])) == [(1, 2, 2)]
    assert values(checks.dangling_keys(df, {"id": spark.range(2, 9)})) == [("id", 1, 2)]
    assert ("size", True, 3, 1, True) in values(checks.count_nulls(df, ["size"]))


def test_connected_components_of_chain_star_and_cycle(spark, scratch):
    nodes = Random(3).sample(range(-500, 500), 603)
    chain = nodes[:300]
    star = nodes[300:600]
    cycle = nodes[600:]
    edges = [*zip(chain, chain[1:], strict=False), *((star[0], node) for node in star)]
    edges += [(a, b) for a in cycle for b in cycle]
    actual_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), scratch
    )
    components = (chain, star, cycle)
    assert has_same_rows(
        actual_df,
        [(n, min(comp)) for comp in components for n in comp if n != min(comp)],
    )
