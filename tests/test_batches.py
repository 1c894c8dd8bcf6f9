"""Test merging batches into stored tables with arbitrary schemas, including under task retries."""

from datetime import date

from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id, udf

from starloom.plans import batches
from starloom.sources.scratch import limit_rows_per_task
from starloom.sources.store import TableStore
from starloom.sources.tables import Table, fields
from starloom.warehouse.schema import VALIDITY_FIELDS
from tests.support import get_final_plan, has_same_rows

COLUMNS = fields(sk="bigint", key="bigint", step="bigint", value="bigint")
MERGED_TABLE = Table("merged", COLUMNS, "key", "sk")
HISTORY_TABLE = Table(
    "history", (*COLUMNS, *VALIDITY_FIELDS), "key", "sk", partition="registro_atual"
)


def make_changes(spark, start, end):
    return spark.range(start, end).selectExpr(
        "id % 3 AS key", "id AS step", "id * 10 AS value"
    )


def test_task_retries_do_not_affect_counts_or_surrogate_keys(
    spark, store, scratch, many_partitions
):
    @udf("bigint")
    def fail_on_first_attempt(key):
        if key % 250 == 249 and TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor was lost")
        return key

    source_df = spark.range(1000).select("id", -col("id"), fail_on_first_attempt("id"))
    joined_df = batches.with_stored_partition(
        source_df.toDF("key", "step", "value"), store.read(MERGED_TABLE), MERGED_TABLE
    )
    batch = batches.stage(
        store, MERGED_TABLE, batches.classify_upserts(joined_df), ["step"], scratch
    )
    store.publish(batches.write_overwrites(store, batch, ["value"]))
    assert batch.count(batches.INSERT) == store.last_key(MERGED_TABLE) == 1000
    assert has_same_rows(
        store.read(MERGED_TABLE), [(1000 - n, n, -n, n) for n in range(1000)]
    )


def test_upsert_counts_every_change_and_skips_replayed_batches(spark, store):
    counts = [
        batches.upsert_changes(
            TableStore(spark, store.location),
            MERGED_TABLE,
            make_changes(spark, *step_range),
            ["step"],
            ["value"],
            batch_id=batch_id,
        )
        for batch_id, step_range in ((0, (0, 2)), (1, (2, 7)), (1, (2, 7)), (0, (0, 2)))
    ]
    assert [tuple(count.values()) for count in counts] == [
        (2, 0),
        (1, 4),
        (0, 0),
        (0, 0),
    ]
    merged_df = TableStore(spark, store.location).read(MERGED_TABLE)
    assert has_same_rows(merged_df, [(1, 0, 0, 60), (2, 1, 1, 40), (3, 2, 2, 50)])


def test_scd2_keeps_full_history_and_skips_already_applied_changes(spark, store):
    counts = [
        batches.apply_versions(
            store,
            HISTORY_TABLE,
            make_changes(spark, *step_range),
            ["step"],
            ["step"],
            effective_date,
        )
        for step_range, effective_date in (
            ((0, 4), date(2013, 1, 1)),
            ((2, 7), date(2014, 1, 1)),
        )
    ]
    assert counts == [{"insert": 4, "update": 1}, {"insert": 3, "update": 3}]
    versions_df = store.read(HISTORY_TABLE).where("key = 0").select("sk", "data_fim")
    assert has_same_rows(
        versions_df, [(1, date(2013, 1, 1)), (4, date(2014, 1, 1)), (7, None)]
    )


def test_assigns_surrogate_keys_to_staged_inserts_without_shuffle(
    spark, store, scratch, many_partitions, capsys
):
    source_df = spark.range(900).selectExpr(
        "id AS key", "-id AS step", "id * 10 AS value"
    )
    joined_df = batches.with_stored_partition(
        source_df, store.read(MERGED_TABLE), MERGED_TABLE
    )
    classified_df = batches.classify_upserts(joined_df, reject_when="key % 2 = 1")
    batch = batches.stage(store, MERGED_TABLE, classified_df, ["step"], scratch)
    inserts_df = batch.inserts.select(*MERGED_TABLE.columns)
    assert "Exchange" not in get_final_plan(inserts_df, capsys)
    assert has_same_rows(
        inserts_df, [(450 - n // 2, n, -n, n * 10) for n in range(0, 900, 2)]
    )


def test_derived_columns_are_written_but_not_staged(spark, store, scratch):
    joined_df = batches.with_stored_partition(
        make_changes(spark, 0, 3), store.read(MERGED_TABLE), MERGED_TABLE
    )
    classified_df = batches.classify_upserts(joined_df)
    derived_columns = {"value": expr("step * 10")}
    batch = batches.stage(
        store, MERGED_TABLE, classified_df, ["step"], scratch, derived=derived_columns
    )
    store.publish(batches.write_overwrites(store, batch, ["value"]))
    assert "value" not in spark.read.parquet(*batch.rows.inputFiles()).columns
    assert has_same_rows(
        store.read(MERGED_TABLE), [(n + 1, n, n, n * 10) for n in range(3)]
    )


def test_limits_rows_per_task_for_large_batch(spark, scratch):
    df = limit_rows_per_task(
        scratch.keep(spark.range(3200, numPartitions=32)), 3200, limit=100
    )
    assert (
        df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0] == 100
    )
    assert has_same_rows(df, [(n,) for n in range(3200)])
