"""Test the table store and scratch directories."""

from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from starloom.operators.joins import KeyFilter
from starloom.sources.scratch import Scratch, get_checkpoint_dir
from starloom.sources.store import ConcurrentWriteError, Draft, TableStore
from starloom.sources.tables import RUN_TIMESTAMP_DEFAULT, Field, Table, fields
from tests.support import at, has_same_rows, values

PARTITIONED_TABLE = Table(
    "parts", fields(sk="bigint", part="int"), surrogate="sk", partition="part"
)
PLAIN = Table("plain", fields(id="bigint"))


def local(path):
    return Path(path.removeprefix("file:"))


def parts(spark, *rows):
    return spark.sql(
        f"VALUES {', '.join(f'({sk}L, {part})' for sk, part in rows)} t(sk, part)"
    )


def test_drafts_become_visible_atomically_on_publish(spark, store):
    drafts = [
        store.write(PARTITIONED_TABLE, parts(spark, (1, 1))),
        store.write(PLAIN, spark.range(2)),
    ]
    before = TableStore(spark, store.location)
    assert (
        before.read(PARTITIONED_TABLE).isEmpty()
        and before.read(PARTITIONED_TABLE).dtypes == parts(spark, (1, 1)).dtypes
    )
    store.publish(*drafts)
    after = TableStore(spark, store.location)
    assert (
        values(after.read(after.table("parts"))) == [(1, 1)]
        and after.read(PLAIN).count() == 2
    )


def test_write_overwrites_listed_partitions_and_appends_to_others(spark, store):
    store.publish(
        store.write(PARTITIONED_TABLE, parts(spark, (1, 1), (2, 2), (9, 3), (4, 4)))
    )
    snapshot_df = store.read(PARTITIONED_TABLE)
    partition_dirs = store.partitions(PARTITIONED_TABLE)
    store.publish(
        store.write(
            PARTITIONED_TABLE, parts(spark, (5, 1), (6, 2)), replaces=["1", "3"]
        )
    )
    assert has_same_rows(
        store.read(PARTITIONED_TABLE), [(5, 1), (2, 2), (6, 2), (4, 4)]
    )
    assert store.partitions(PARTITIONED_TABLE)["4"] == partition_dirs["4"]
    assert store.last_key(PARTITIONED_TABLE) == 9
    assert snapshot_df.count() == 4
    assert [local(path).name for path in store.obsolete_folders(PARTITIONED_TABLE)] == [
        "part=1",
        "part=3",
    ]


def test_compaction_reduces_file_count_and_preserves_rows(spark, store):
    for sk in (1, 2, 3):
        store.publish(store.write(PARTITIONED_TABLE, parts(spark, (sk, 1))))
    store.compact(PARTITIONED_TABLE)
    assert len(store.read(PARTITIONED_TABLE).inputFiles()) == 1
    assert has_same_rows(store.read(PARTITIONED_TABLE), [(1, 1), (2, 1), (3, 1)])


def test_partition_moves_deletes_and_reinserts_survive_compaction(spark, store):
    table = replace(PARTITIONED_TABLE, key="sk")
    store.publish(store.write(table, parts(spark, (1, 1), (2, 1), (3, 2), (4, 3))))
    store.publish(
        store.revise(table, parts(spark, (1, 2)), parts(spark, (1, 1), (3, 2)))
    )
    assert has_same_rows(store.read(table), [(1, 2), (2, 1), (4, 3)])
    store.publish(
        store.revise(table, parts(spark, (1, 1), (3, 2)), parts(spark, (1, 2)))
    )
    reader = TableStore(spark, store.location)
    expected = [(1, 1), (2, 1), (3, 2), (4, 3)]
    assert has_same_rows(reader.read(reader.table("parts")), expected)

    store.compact(table)
    assert (
        has_same_rows(store.read(table), expected)
        and len(store.read(table).inputFiles()) == 3
    )
    assert store.partitions(table)["3"] == reader.partitions(table)["3"]


def test_filtered_read_pushes_key_filter_down_to_tombstones(spark, store):
    table = Table("counters", fields(id="bigint", value="bigint"), key="id")
    initial_df, updated_df = (
        spark.range(500).selectExpr("id", f"id + {n} AS value") for n in (0, 1000)
    )
    store.publish(store.write(table, initial_df))
    store.publish(store.revise(table, updated_df.where("id > 0"), retired=initial_df))

    key_filter = Mock(wraps=KeyFilter(spark.sql("VALUES 0L, 7L, 499L t(id)"), "id"))
    assert has_same_rows(
        store.read_near(table, key_filter, "id"), [(7, 1007), (499, 1499)]
    )
    assert any(
        "retired_at" in call.args[0].columns for call in key_filter.near.call_args_list
    )

    by_value_df = store.read_keys(
        table, spark.sql("VALUES 7L, 1008L t(value)"), "value"
    )
    assert has_same_rows(by_value_df, [(8, 1008)])
    with pytest.raises(ValueError, match="no column colour"):
        store.read_near(table, key_filter, "colour")


def test_store_loads_latest_catalog_after_each_publish(spark, store):
    for version in range(1, 19):
        store.publish(Draft(PARTITIONED_TABLE, last_key=version))
        assert TableStore(spark, store.location).last_key(PARTITIONED_TABLE) == version


def test_concurrent_write_is_rejected(spark, store):
    stale_writer = TableStore(spark, store.location)
    store.publish(store.write(PLAIN, spark.range(1)))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.publish(stale_writer.emptied(PLAIN))
    assert TableStore(spark, store.location).read(PLAIN).count() == 1


def test_append_resolves_columns_by_name_and_fills_defaults(spark, store):
    rate_field = Field("rate", "int", default="0")
    loaded_at_field = Field("at", "timestamp_ntz", default=RUN_TIMESTAMP_DEFAULT)
    table = Table(
        "appended",
        (Field("id", "bigint"), rate_field, Field("note", "string"), loaded_at_field),
    )
    first_ts = at("2015-01-01")
    second_ts = at("2015-01-02")
    store.append(table, spark.sql("SELECT int(NULL) AS rate, 1 AS id"), first_ts)
    store.append(table, spark.sql("SELECT 'x' AS note, 2 AS id"), second_ts)
    with pytest.raises(ValueError, match="no column colour"):
        store.append(table, spark.sql("SELECT 3 AS id, 'red' AS colour"), second_ts)
    assert has_same_rows(
        store.read(table), [(1, None, None, first_ts), (2, 0, "x", second_ts)]
    )


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_directory(spark):
    other_scratch = Scratch(spark)
    with Scratch(spark) as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
        assert local(scratch.location).parent == local(get_checkpoint_dir(spark))
    assert (
        not local(scratch.location).exists() and local(other_scratch.location).exists()
    )


def test_checkpoint_dir_is_required_on_a_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)
