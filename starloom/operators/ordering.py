"""Row numbers, running sums, ranks and lag/lead over groups too large for one task.

A window function processes each group, or the whole table if unpartitioned, in a single task.
These operators instead range-partition the rows, compute within each range, and adjust the result
using a summary with at most one row per range. The ranges are materialized to scratch first
because Spark resamples the range bounds for every job.
"""

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    from_json,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from starloom.operators.bundles import (
    BUCKET_COLUMN,
    choose_bucket_count,
    repartition_by_bucket,
)
from starloom.sources.scratch import Scratch

Order = Sequence[Column | str]

RANGE_ID_COL = "_range"

_SAMPLES_PER_RANGE = 100
# The lower 33 bits of this id hold the row's offset within its partition.
_PARTITION_OFFSET_SQL = f"(monotonically_increasing_id() & {(1 << 33) - 1}L)"


def with_row_number(
    df: DataFrame, order_by: Order, output_col: str, scratch: Scratch, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers as ``output_col``, from ``after + 1`` in ``order_by`` order.

    The result is read from scratch storage, so it is cheap to reuse and the numbers are stable.
    """
    return positions_to_row_numbers(
        scratch.keep(with_range_positions(df, order_by, output_col)), output_col, after
    )


def with_bucketed_row_number(
    stored_df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    row_count: int,
    after: int = 0,
) -> DataFrame:
    """Like :func:`with_row_number`, for about ``row_count`` stored rows unique on ``order_by``.

    The range bounds and sizes are computed from the ``order_by`` columns up front, so nothing is
    written, and each use of the result runs one bundled shuffle.
    """
    num_buckets = choose_bucket_count(stored_df.sparkSession, row_count)
    bounds = _sample_range_bounds(stored_df.select(*order_by), num_buckets, row_count)
    ranged_df = stored_df.withColumn(BUCKET_COLUMN, lit(0))
    # Binary search over the bounds, resolving one bit of the range id per step.
    for step in (1 << bit for bit in reversed(range((num_buckets - 1).bit_length()))):
        reaches_bound = get(bounds, col(BUCKET_COLUMN) + (step - 1)) <= struct(
            *order_by
        )
        ranged_df = ranged_df.withColumn(
            BUCKET_COLUMN, col(BUCKET_COLUMN) + when(reaches_bound, step).otherwise(0)
        )
    bucket_sizes = dict(ranged_df.groupBy(BUCKET_COLUMN).count().collect())
    offsets = accumulate(
        (bucket_sizes.get(n, 0) for n in range(num_buckets - 1)), initial=after + 1
    )
    offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
    row_number = F.expr(
        f"array({offsets_sql})[{BUCKET_COLUMN}] + {_PARTITION_OFFSET_SQL}"
    )
    return (
        repartition_by_bucket(ranged_df, num_buckets)
        .sortWithinPartitions(*order_by)
        .withColumn(output_col, row_number)
        .drop(BUCKET_COLUMN)
    )


def _sample_range_bounds(keys: DataFrame, num_ranges: int, row_count: int) -> Column:
    """Return a constant array of sampled bounds splitting ``keys`` evenly into ``num_ranges``."""
    fraction = min(1.0, _SAMPLES_PER_RANGE * num_ranges / max(row_count, 1))
    sorted_sample = keys.sample(fraction, seed=0).orderBy(*keys.columns)
    string_sample = sorted_sample.selectExpr(
        *(f"string({name}) AS {name}" for name in keys.columns)
    )
    sample_rows = string_sample.collect()
    bounds = [
        sample_rows[len(sample_rows) * n // num_ranges].asDict()
        for n in range(1, num_ranges)
        if sample_rows
    ]
    parsed_bounds = from_json(
        lit(json.dumps(bounds)), f"array<{string_sample.schema.simpleString()}>"
    )
    return parsed_bounds.cast(f"array<{keys.schema.simpleString()}>")


def with_range_positions(
    df: DataFrame, order_by: Order, output_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Range-partition and sort by ``order_by``, adding each row's position as ``output_col``.

    Within a range, rows with the same values in ``group_cols`` get consecutive positions.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    position_cols = {
        RANGE_ID_COL: spark_partition_id(),
        output_col: monotonically_increasing_id(),
    }
    return sorted_df.withColumns(position_cols)


def positions_to_row_numbers(
    staged_df: DataFrame, position_col: str, after: int = 0
) -> DataFrame:
    """Convert one group's stored :func:`with_range_positions` output to consecutive row numbers."""
    range_stats = sorted(
        staged_df.groupBy(RANGE_ID_COL).agg(F.min(position_col), count("*")).collect()
    )

    offsets, next_number = {}, after + 1
    for range_id, first_position, size in range_stats:
        offsets[range_id] = next_number - first_position
        next_number += size
    offsets_sql = ", ".join(
        f"{offsets.get(i, 0)}L" for i in range(max(offsets, default=0) + 1)
    )
    return staged_df.withColumn(
        position_col, F.expr(f"{position_col} + array({offsets_sql})[{RANGE_ID_COL}]")
    ).drop(RANGE_ID_COL)


def assign_range_ids(df: DataFrame, order_by: Order, scratch: Scratch) -> DataFrame:
    """Range-partition evenly by ``order_by`` and add the range id the operators below require.

    ``order_by`` lists the group columns first, followed by the sort order within a group.
    """
    return scratch.keep(
        df.repartitionByRange(*order_by).withColumn(RANGE_ID_COL, spark_partition_id())
    )


def with_running_sums(
    ranged_df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    sum_exprs: Mapping[str, str],
) -> DataFrame:
    """Add an inclusive running sum for each column name and SQL expression in ``sum_exprs``."""
    subtotals = ranged_df.groupBy(*group_cols, RANGE_ID_COL).agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items())
    )
    prior_ranges_window = (
        Window.partitionBy(*group_cols)
        .orderBy(RANGE_ID_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = Window.partitionBy(RANGE_ID_COL, *group_cols).orderBy(*order_by)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    carryover_cols = {name: F.sum(name).over(prior_ranges_window) for name in sum_exprs}
    running_sums = {
        name: F.sum(F.expr(expr)).over(running_window) + zeroifnull(f"_carried.{name}")
        for name, expr in sum_exprs.items()
    }
    return (
        _with_carryover(ranged_df, group_cols, subtotals, carryover_cols)
        .withColumns(running_sums)
        .drop("_carried")
    )


def with_rank(
    ranged_df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    score_col: str,
    output_col: str,
    sum_exprs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add each row's rank by ``score_col`` within its group, with ties handled as in SQL ``RANK``.

    ``order_by`` must start with the score, followed by tiebreakers so that large ties are also
    split across ranges. Any ``sum_exprs`` are computed by :func:`with_running_sums` in the same pass.
    """
    numbered_df = with_running_sums(
        ranged_df, group_cols, order_by, {"_place": "1", **(sum_exprs or {})}
    )
    numbered_df = with_running_sums(
        numbered_df, [*group_cols, score_col], order_by, {"_place_in_tie": "1"}
    )
    rank = F.expr("_place - _place_in_tie + 1")
    return numbered_df.withColumn(output_col, rank).drop("_place", "_place_in_tie")


def with_lag_lead(
    ranged_df: DataFrame,
    group_cols: Sequence[str],
    order_by: str,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add lag (``previous``) and lead (``following``) columns, given as name-to-SQL mappings.

    The new columns are null at group boundaries. The expressions themselves must not be null;
    wrap a nullable one in a struct.
    """
    cross_range_window = Window.partitionBy(*group_cols).orderBy(RANGE_ID_COL)
    in_range_window = Window.partitionBy(RANGE_ID_COL, *group_cols).orderBy(order_by)
    boundary_aggs = []
    carryover_cols = {}
    lag_lead_cols = {}
    for exprs, boundary_fn, shift_fn in (
        (previous, max_by, lag),
        (following, min_by, lead),
    ):
        for name, expr in (exprs or {}).items():
            boundary_aggs.append(boundary_fn(F.expr(expr), order_by).alias(name))
            carryover_cols[name] = shift_fn(name).over(cross_range_window)
            lag_lead_cols[name] = coalesce(
                shift_fn(F.expr(expr)).over(in_range_window), f"_carried.{name}"
            )
    summary = ranged_df.groupBy(*group_cols, RANGE_ID_COL).agg(*boundary_aggs)
    return (
        _with_carryover(ranged_df, group_cols, summary, carryover_cols)
        .withColumns(lag_lead_cols)
        .drop("_carried")
    )


def _with_carryover(
    ranged_df: DataFrame,
    group_cols: Sequence[str],
    summary: DataFrame,
    carryover_cols: Mapping[str, Column],
) -> DataFrame:
    """Add the struct ``_carried`` with each group's carryover values from other ranges.

    Only the first and last group of a range can span other ranges, so at most two rows per range
    are broadcast.
    """
    join_key = struct(RANGE_ID_COL, *group_cols)
    carryover_df = summary.withColumns(dict(carryover_cols)).dropna(
        how="all", subset=list(carryover_cols)
    )
    carryover_df = carryover_df.select(
        join_key.alias("_carried_to"), struct(*carryover_cols).alias("_carried")
    )
    joined_df = ranged_df.join(
        broadcast(carryover_df), join_key == col("_carried_to"), "left"
    )
    return joined_df.drop("_carried_to")
