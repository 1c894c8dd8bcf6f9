"""Insert-only, update and SCD type 2 merge logic as DataFrame transformations."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starloom.functions.dates import sql_literal
from starloom.operators.joins import LookupFn, lookup

# SCD type 2 validity columns.
VALID_FROM_COL = "data_inicio"
VALID_TO_COL = "data_fim"
IS_CURRENT_COL = "registro_atual"


def find_new_rows(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return one ``incoming`` row for each key not in ``stored``, for an insert-only merge."""
    return incoming.dropDuplicates(list(key)).join(stored, list(key), "left_anti")


def overwrite_matches(
    stored: DataFrame,
    updates: DataFrame,
    key: str,
    columns: Sequence[str],
    counters: Sequence[str] = (),
    match: Callable[[DataFrame, DataFrame, str], DataFrame] | None = None,
    matched_with: Sequence[str] = (),
) -> DataFrame:
    """Return the matched stored rows with ``columns`` overwritten and ``counters`` incremented.

    Nulls overwrite like any other value. Both sides must have one row per key. ``match`` replaces
    the default inner join and also receives the ``matched_with`` columns of ``updates``.
    """
    struct_fields = ", ".join([*columns, *counters])
    new_values = updates.selectExpr(
        key, f"struct({struct_fields}) AS _new", *matched_with
    )
    matched = match(stored, new_values, key) if match else stored.join(new_values, key)
    update_exprs = {name: f"_new.{name}" for name in columns}
    update_exprs |= {name: f"{name} + _new.{name}" for name in counters}
    return matched.selectExpr(
        *(f"{update_exprs.get(name, name)} AS {name}" for name in stored.columns)
    )


def close_superseded_versions(
    current: DataFrame,
    new_versions: DataFrame,
    key: str,
    surrogate_key: str,
    run_date: date,
    lookup_fn: LookupFn = lookup,
) -> DataFrame:
    """Apply SCD type 2 expiry so that only the latest version of each key remains current.

    All other versions are closed on ``run_date``. The surrogate keys of ``new_versions`` must
    increase in the order the versions apply. The result contains the new versions and the current
    rows they supersede. ``lookup_fn`` joins each row to the maximum surrogate key for its ``key``.
    """
    max_surrogate_keys = new_versions.groupBy(key).agg(
        expr(f"max({surrogate_key}) AS _newest")
    )
    all_versions = current.unionByName(new_versions, allowMissingColumns=True)
    is_latest = f"_newest = {surrogate_key}"
    validity_cols = {
        IS_CURRENT_COL: expr(is_latest),
        VALID_TO_COL: expr(f"if({is_latest}, NULL, {sql_literal(run_date)})"),
    }
    return (
        lookup_fn(all_versions, max_surrogate_keys, key, "inner")
        .withColumns(validity_cols)
        .drop("_newest")
    )
