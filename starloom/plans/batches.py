"""Merge a batch of changes into a target table.

A batch is first staged: each change is assigned a ``merge_action`` and written to scratch storage
in load order, which determines the surrogate keys of the inserts. The same pass counts and
validates the rows. The write then appends new and updated rows and retires the rows they replace,
so its cost is proportional to the size of the change.

A bulk batch is staged unsorted. Only its inserts are sorted, when they are written to the table,
and all its rows are shuffled in bundles.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr

from starloom.functions.dates import literal
from starloom.operators.bundles import match_within_groups
from starloom.operators.changes import CHANGE_COUNT, compute_net_changes
from starloom.operators.checks import DUPLICATE_KEY, Rule, Violation, duplicate_keys
from starloom.operators.joins import (
    KeyFilter,
    KeyStats,
    bit_mask_sql,
    lookup,
    lookup_by_id,
)
from starloom.operators.merges import (
    IS_CURRENT_COL,
    VALID_FROM_COL,
    overwrite_matches,
    close_superseded_versions,
)
from starloom.operators.ordering import (
    RANGE_ID_COL,
    with_bucketed_row_number,
    positions_to_row_numbers,
    with_range_positions,
)
from starloom.session import run_concurrently
from starloom.sources.scratch import (
    COMPACT_PARQUET_OPTIONS,
    Scratch,
    limit_rows_per_task,
)
from starloom.sources.store import Draft, TableStore, repartition_for_write
from starloom.sources.tables import Table

ACTION_COL = "merge_action"
INSERT = "insert"
UPDATE = "update"
REJECT = "reject"
SKIP = "skip"
ACTIONS = (INSERT, UPDATE, REJECT, SKIP)

STORED_PARTITION_COL = "stored_in"

# Below this many versions, a shuffle is cheaper than the extra jobs needed to avoid it.
MIN_UNSHUFFLED_VERSIONS = 20_000

_ROW_ID_COL = "row_id"
_CURRENT_PARTITION = "true"
_LAST_BATCH_KEY = "last_batch"


@dataclass(frozen=True)
class Batch:
    """Staged changes to ``table``.

    ``inserts`` is the subset of ``rows`` to insert, with surrogate keys assigned. ``spans`` holds
    the row count and the min and max key per action, ``newest`` the latest timestamp among
    non-rejected rows and ``updated_partitions`` the partitions that contain a row to update.
    ``violations`` lists the validation failures among the inserts and updates. If ``is_bulk`` is
    set, each use of ``inserts`` triggers a shuffle.
    """

    table: Table
    rows: DataFrame
    inserts: DataFrame
    spans: dict[str, KeyStats]
    newest: datetime | None
    updated_partitions: frozenset[str]
    violations: tuple[Violation, ...]
    is_bulk: bool = False

    @property
    def counts(self) -> dict[str, int]:
        return {action: count for action, (count, _, _) in self.spans.items()}

    def key_filter(self, action: str) -> KeyFilter:
        """Return a filter for the keys of the rows with the given action."""
        return KeyFilter(self.marked(action), self.table.key, span=self.spans[action])

    def count(self, *actions: str) -> int:
        """Return the number of rows with one of the given actions."""
        return sum(self.counts[action] for action in actions)

    def marked(self, *actions: str) -> DataFrame:
        """Return the rows with one of the given actions."""
        return self.rows.where(f"{ACTION_COL} IN ({', '.join(map(repr, actions))})")

    def advance(self, watermark: datetime, limit: datetime) -> datetime:
        """Return the watermark after this batch. It never decreases or advances past ``limit``."""
        return max(watermark, min(self.newest or watermark, limit))

    def split(self, max_partitions: int) -> list["Batch"]:
        """Split into sub-batches that cover disjoint sets of up to ``max_partitions`` partitions."""
        target_partition = expr(
            f"coalesce({STORED_PARTITION_COL}, {self.table.partition_label})"
        )
        accepted_df = self.marked(INSERT, UPDATE)
        partitions = sorted(accepted_df.agg(collect_set(target_partition)).first()[0])
        groups = (
            partitions[start : start + max_partitions]
            for start in range(0, len(partitions), max_partitions)
        )
        return [
            replace(
                self,
                rows=accepted_df.where(target_partition.isin(group)),
                inserts=self.inserts.where(target_partition.isin(group)),
                updated_partitions=self.updated_partitions.intersection(group),
            )
            for group in groups
        ]


def get_key_partitions(target_df: DataFrame, table: Table) -> DataFrame:
    """Return each existing key with its partition as ``stored_in``."""
    return target_df.selectExpr(
        table.key, f"{table.partition_label} AS {STORED_PARTITION_COL}"
    )


def with_stored_partition(
    changes_df: DataFrame, target_df: DataFrame, table: Table
) -> DataFrame:
    """Add ``stored_in``: the partition that contains each change's key, or null for a new key."""
    return changes_df.join(get_key_partitions(target_df, table), table.key, "left")


def classify_upserts(changes_df: DataFrame, reject_when: str = "false") -> DataFrame:
    """Classify each change as a reject, insert or update. Requires the ``stored_in`` column."""
    upsert_action_sql = f"if({STORED_PARTITION_COL} IS NULL, '{INSERT}', '{UPDATE}')"
    return changes_df.withColumn(
        ACTION_COL, expr(f"if({reject_when}, '{REJECT}', {upsert_action_sql})")
    )


def classify_versions(
    changes_df: DataFrame, target_df: DataFrame, identity_cols: Sequence[str]
) -> DataFrame:
    """Classify each change as an insert, or as a skip if ``identity_cols`` match an existing row.

    This makes an SCD Type 2 load idempotent.
    """
    identity_sql = f"struct({', '.join(identity_cols)}) AS _change"
    applied_df = target_df.selectExpr(
        identity_sql, f"'' AS {STORED_PARTITION_COL}"
    ).distinct()
    joined_df = lookup(
        changes_df.selectExpr("*", identity_sql), applied_df, "_change"
    ).drop("_change")
    return joined_df.withColumn(
        ACTION_COL, expr(f"if({STORED_PARTITION_COL} IS NULL, '{INSERT}', '{SKIP}')")
    )


def stage(
    store: TableStore,
    table: Table,
    classified_df: DataFrame,
    order: Sequence[str],
    scratch: Scratch,
    rules: Sequence[Rule] = (),
    check_keys: bool = False,
    derived: Mapping[str, Column] | None = None,
    insert_only: Sequence[str] = (),
    is_bulk: bool = False,
    reject_only: Sequence[str] = (),
) -> Batch:
    """Stage, count and validate the changes, and assign surrogate keys to inserts in ``order``.

    The first column of ``order`` is the change timestamp. ``check_keys`` also checks for duplicate
    keys. ``derived`` maps columns to expressions over the rest of the row; these are computed where
    they are used, instead of being shuffled and staged. Validation sees complete rows, but the
    ``insert_only`` columns are staged as null for updates, and the ``reject_only`` columns as null
    for all but rejects. ``is_bulk`` requires an integer key as the last column of ``order``.
    """
    derived = dict(derived or {})
    observation = Observation()
    metric_exprs = _build_observed_metrics(table.key, order[0], rules)
    base_df = classified_df.drop(*derived)
    if not is_bulk:
        base_df = with_range_positions(base_df, order, _ROW_ID_COL, [ACTION_COL])
    observed_df = base_df.withColumns(derived).observe(
        observation, *map(expr, metric_exprs)
    )
    masked_cols = {
        name: expr(f"if({ACTION_COL} = '{UPDATE}', NULL, {name})")
        for name in insert_only
    }
    masked_cols |= {
        name: expr(f"if({ACTION_COL} = '{REJECT}', {name}, NULL)")
        for name in reject_only
    }
    staged_df = scratch.keep(
        observed_df.drop(*derived).withColumns(masked_cols), COMPACT_PARQUET_OPTIONS
    )
    metrics = observation.get
    rows_df = limit_rows_per_task(
        staged_df, sum(stats[0] for stats in metrics["spans"])
    ).withColumns(derived)

    rule_results = zip(rules, metrics["breaches"], strict=True)
    violations = [
        Violation(rule.column, rule.problem, *result) for rule, result in rule_results
    ]
    batch = Batch(
        table,
        rows_df,
        rows_df.where("false").withColumn(table.surrogate, expr("bigint(NULL)")),
        dict(zip(ACTIONS, metrics["spans"], strict=True)),
        metrics["newest"],
        frozenset(metrics["updated_partitions"]),
        tuple(violation for violation in violations if violation.row_count),
        is_bulk,
    )
    pruned_batch = replace(
        batch, rows=rows_df.drop(*reject_only), inserts=batch.inserts.drop(*reject_only)
    )
    assign_keys = partial(
        _assign_surrogate_keys, pruned_batch, order, derived, store.last_key(table)
    )
    find_duplicates = (
        partial(_find_duplicate_key_violations, batch) if check_keys else list
    )
    inserts_df, duplicate_violations = run_concurrently(
        store.spark, [assign_keys, find_duplicates]
    )
    return replace(
        batch, inserts=inserts_df, violations=(*duplicate_violations, *batch.violations)
    )


def _assign_surrogate_keys(
    batch: Batch, order: Sequence[str], derived: dict[str, Column], last_key: int
) -> DataFrame:
    """Assign surrogate keys to the inserts, using their row positions if they were staged sorted."""
    if not batch.count(INSERT):
        return batch.inserts.drop(RANGE_ID_COL)
    surrogate_col = batch.table.surrogate
    if batch.is_bulk:
        inserts_df = batch.marked(INSERT).drop(*derived)
        numbered_df = with_bucketed_row_number(
            inserts_df, order, surrogate_col, batch.count(INSERT), last_key
        )
        return numbered_df.withColumns(derived)
    inserts_df = batch.marked(INSERT).withColumn(surrogate_col, col(_ROW_ID_COL))
    return positions_to_row_numbers(inserts_df, surrogate_col, last_key)


def _find_duplicate_key_violations(batch: Batch) -> list[Violation]:
    """Return a violation if the inserts and updates contain duplicate natural keys."""
    if batch.count(INSERT, UPDATE) < 2:
        return []
    key = batch.table.key
    keys_df = batch.marked(INSERT, UPDATE).selectExpr(key)
    if batch.is_bulk and _count_distinct(keys_df, key) == batch.count(INSERT, UPDATE):
        return []
    duplicates_df = duplicate_keys(keys_df, [key])
    row_count, min_key = duplicates_df.selectExpr(
        "sum(row_count)", f"min({key})"
    ).first()
    return [Violation(key, DUPLICATE_KEY, row_count, min_key)] if row_count else []


def _count_distinct(df: DataFrame, key: str) -> int:
    """Return the exact distinct count of an integer column, using a bitmap of 64-bit words."""
    bit_count = expr(f"bit_count(bit_or({bit_mask_sql(key)})) AS held")
    bit_counts_df = df.groupBy(expr(f"shiftright({key}, 6)")).agg(bit_count)
    return bit_counts_df.agg(F.sum("held")).first()[0] or 0


def _build_observed_metrics(
    key: str, timestamp_col: str, rules: Sequence[Rule]
) -> list[str]:
    """Build the aggregate expressions to observe while a batch is staged."""
    key_stats_sql = ", ".join(
        f"struct(count_if({condition}), min(if({condition}, {key}, NULL)), max(if({condition}, {key}, NULL)))"
        for condition in (f"{ACTION_COL} = '{action}'" for action in ACTIONS)
    )
    violation_conditions = (
        f"{ACTION_COL} IN ('{INSERT}', '{UPDATE}') AND ({rule.broken_when})"
        for rule in rules
    )
    violation_stats_sql = ", ".join(
        f"struct(count_if({condition}), min(if({condition}, {key}, NULL)))"
        for condition in violation_conditions
    )
    return [
        f"array({key_stats_sql}) AS spans",
        f"array({violation_stats_sql}) AS breaches",
        f"max(if({ACTION_COL} <> '{REJECT}', {timestamp_col}, NULL)) AS newest",
        f"collect_set(if({ACTION_COL} = '{UPDATE}', {STORED_PARTITION_COL}, NULL)) AS updated_partitions",
    ]


def write_upserts(
    store: TableStore,
    batch: Batch,
    update_fn: Callable[[DataFrame, DataFrame], DataFrame],
    as_spread: bool = False,
) -> Draft:
    """Write a batch; ``update_fn`` returns the matched target rows with the updates applied.

    Surrogate key assignment has already partitioned the inserts evenly, so they are written without
    another shuffle. With ``as_spread``, so are the rows from ``update_fn``.
    """
    table = batch.table
    inserts_df = batch.inserts.selectExpr(*table.columns)
    if not batch.updated_partitions:
        return (
            store.write(table, inserts_df, as_spread=True)
            if batch.count(INSERT)
            else Draft(table)
        )
    updates_df = batch.marked(UPDATE)
    key_filter = batch.key_filter(UPDATE)
    updated_df = update_fn(
        store.read_near(table, key_filter, table.key, batch.updated_partitions),
        updates_df,
    )
    partition_cols = {
        field.name: col(STORED_PARTITION_COL).cast(field.type)
        for field in table.fields
        if field.name == table.partition
    }
    output_df = inserts_df.unionByName(
        updated_df if as_spread else repartition_for_write(updated_df, table)
    )
    return store.revise(
        table, output_df, updates_df.withColumns(partition_cols), as_spread=True
    )


def write_overwrites(
    store: TableStore,
    batch: Batch,
    columns: Sequence[str],
    counters: Sequence[str] = (),
) -> Draft:
    """Write a batch whose updates overwrite ``columns`` and add to ``counters``."""
    update_fn = partial(
        overwrite_matches, key=batch.table.key, columns=columns, counters=counters
    )
    if batch.is_bulk:
        partition_label = batch.table.partition_label
        match_fn = partial(
            match_within_groups,
            left_group=partition_label,
            right_group=STORED_PARTITION_COL,
        )
        update_fn = partial(
            update_fn, match=match_fn, matched_with=[STORED_PARTITION_COL]
        )
    return write_upserts(store, batch, update_fn, as_spread=batch.is_bulk)


def write_versions(
    store: TableStore, batch: Batch, run_date: date
) -> tuple[Draft, int]:
    """Write a batch of SCD Type 2 versions; return the draft and the number of versions closed."""
    table = batch.table
    if table.partition != IS_CURRENT_COL:
        raise ValueError(f"{table.name} must be partitioned by {IS_CURRENT_COL}")
    if not batch.count(INSERT):
        return Draft(table), 0
    current_df = store.read_near(
        table, batch.key_filter(INSERT), table.key, [_CURRENT_PARTITION]
    )
    lookup_fn = (
        lookup_by_id if batch.count(INSERT) >= MIN_UNSHUFFLED_VERSIONS else lookup
    )
    versions_df = close_superseded_versions(
        current_df, batch.inserts, table.key, table.surrogate, run_date, lookup_fn
    )
    observation = Observation()
    versions_df = versions_df.observe(
        observation, expr(f"count_if(NOT {IS_CURRENT_COL}) AS closed")
    )
    superseded_df = current_df.join(batch.marked(INSERT), table.key, "left_semi")
    is_initial_load = not store.partitions(table)
    draft = (
        store.write(table, versions_df)
        if is_initial_load
        else store.revise(table, versions_df, superseded_df)
    )
    return draft, observation.get["closed"]


def upsert_changes(
    store: TableStore,
    table: Table,
    changes_df: DataFrame,
    order: Sequence[str],
    updatable_cols: Sequence[str],
    update_counter: str | None = None,
    *,
    batch_id: int,
) -> dict[str, int]:
    """Upsert changes, any number per key, as if applied sequentially in ``order``, and publish.

    A key's first change inserts its row; each later one overwrites ``updatable_cols`` and
    increments ``update_counter``. Returns the number of changes applied as inserts and as updates.

    ``batch_id`` must increase from batch to batch. It is published with the rows, so a replayed
    batch is skipped.
    """
    if batch_id <= store.notes(table).get(_LAST_BATCH_KEY, batch_id - 1):
        return {INSERT: 0, UPDATE: 0}
    net_changes_df = compute_net_changes(changes_df, table.key, order, updatable_cols)
    target_df = store.read_near(table, KeyFilter(changes_df, table.key), table.key)
    classified_df = classify_upserts(
        with_stored_partition(net_changes_df, target_df, table)
    )
    counters = [update_counter] if update_counter else []
    updates_per_key = expr(f"{CHANGE_COUNT} - int({ACTION_COL} = '{INSERT}')")
    classified_df = classified_df.withColumns(dict.fromkeys(counters, updates_per_key))
    with Scratch(store.spark) as scratch:
        batch = stage(store, table, classified_df, order, scratch)
        update_count = batch.rows.agg(F.sum(updates_per_key)).first()[0] or 0
        draft = write_overwrites(store, batch, updatable_cols, counters)
        store.publish(replace(draft, notes={_LAST_BATCH_KEY: batch_id}))
    return {INSERT: batch.count(INSERT), UPDATE: update_count}


def apply_versions(
    store: TableStore,
    table: Table,
    changes_df: DataFrame,
    order: Sequence[str],
    identity_cols: Sequence[str],
    run_date: date,
) -> dict[str, int]:
    """Add one version per change, in ``order``, to an SCD Type 2 table, and publish it.

    A change whose ``identity_cols`` match an existing row is skipped. Returns the number of
    versions added and closed.
    """
    versions_df = changes_df.withColumn(VALID_FROM_COL, literal(run_date))
    classified_df = classify_versions(versions_df, store.read(table), identity_cols)
    with Scratch(store.spark) as scratch:
        batch = stage(store, table, classified_df, order, scratch)
        draft, closed_count = write_versions(store, batch, run_date)
        store.publish(draft)
    return {INSERT: batch.count(INSERT), UPDATE: closed_count}
