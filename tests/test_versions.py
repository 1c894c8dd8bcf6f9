"""Test that a large SCD Type 2 batch sets its current flags without shuffling the new versions."""

from datetime import date
from unittest.mock import patch

from starloom.plans import batches
from starloom.sources.tables import Table, fields
from starloom.warehouse.schema import VALIDITY_FIELDS
from tests.support import has_same_rows

HISTORY_TABLE = Table(
    "history",
    (*fields(sk="bigint", key="bigint", step="bigint"), *VALIDITY_FIELDS),
    key="key",
    surrogate="sk",
    partition="registro_atual",
)


def test_large_batch_closes_versions_with_broadcast_join(
    spark, store, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def apply_batch(ids_df, key_expr):
        changes_df = ids_df.selectExpr(f"{key_expr} AS key", "id AS step")
        return batches.apply_versions(
            store, HISTORY_TABLE, changes_df, ["step"], ["step"], date(2013, 1, 1)
        )

    apply_batch(spark.range(-2, 0), "id + 1")
    with patch.object(store, "revise", wraps=store.revise) as revise_spy:
        assert apply_batch(spark.range(30_000), "id % 20000") == {
            "insert": 30_000,
            "update": 10_001,
        }
    current_df = store.read(HISTORY_TABLE).where("registro_atual").select("key", "step")
    assert has_same_rows(
        current_df, [(-1, -2), *((n % 20_000, n) for n in range(10_000, 30_000))]
    )
    revise_spy.call_args.args[1].explain()
    assert "SortMergeJoin" not in capsys.readouterr().out
