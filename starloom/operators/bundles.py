"""Shuffle rows as compressed, columnar bundles.

In a row-based shuffle, ids, timestamps and amounts take about three times their Parquet size.
Instead, each task serializes the rows of each bucket into a binary value (a bundle), which Spark
shuffles to that bucket's partition, where it is deserialized. Data types are preserved exactly.
"""

import sys
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit, map_from_arrays
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.operators.joins import lookup

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUCKET_COLUMN = "_bucket"
ROWS_PER_BUCKET = 300_000

# Fewer rows do not justify the extra jobs; more buckets make bundles too small to compress well.
MIN_BUNDLED_ROWS = 500_000
_MAX_BUCKETS = 4096

_BUFFER_BYTES = 128 << 20
_ROWS_PER_BATCH = 10_000
_ENCODING_SAMPLE_ROWS = 4096
_DICTIONARY_ENCODING = "RLE_DICTIONARY"
_JOIN_TYPES = {"inner": "inner", "left": "left outer", "full": "full outer"}

Batches = Iterator[pa.RecordBatch]


def should_bundle(row_count: int) -> bool:
    """Return whether a bundled shuffle suits this row count. Affects only performance."""
    return MIN_BUNDLED_ROWS <= row_count <= _MAX_BUCKETS * ROWS_PER_BUCKET


def choose_bucket_count(spark: SparkSession, row_count: int) -> int:
    """Return a bucket count that keeps buckets small and uses every core."""
    return max(ceil(row_count / ROWS_PER_BUCKET), spark.sparkContext.defaultParallelism)


def repartition_by_bucket(rows: DataFrame, num_buckets: int) -> DataFrame:
    """Repartition the rows into ``num_buckets`` partitions, one per ``_bucket`` value."""
    shuffled = _to_bundles(rows).repartitionById(num_buckets, BUCKET_COLUMN)
    return shuffled.mapInArrow(_unpack_bundles, rows.schema.toNullable())


def lookup_in_bundles(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Run a bundled left or inner :func:`~starloom.operators.joins.lookup` on an integer ``key``.

    The keys of both sides are counted first; pass ``keys`` if they, or a superset, are cheaper to
    read elsewhere. Skewed buckets are salted, with their ``table`` rows replicated to each split.
    """
    keys = rows.select(key).union(table.select(key)) if keys is None else keys.toDF(key)
    total_rows = keys.count()
    if not should_bundle(total_rows):
        return lookup(rows, table, key, how)
    num_buckets = choose_bucket_count(rows.sparkSession, total_rows)
    base_bucket = f"int({_bucket_id_sql(key, num_buckets)})"
    bucket_sizes = dict(keys.groupBy(expr(base_bucket)).count().collect())
    split_counts = (
        max(1, round(bucket_sizes.get(n, 0) / ROWS_PER_BUCKET))
        for n in range(num_buckets)
    )
    offsets = list(accumulate(split_counts, initial=0))
    start, end = (
        f"array({', '.join(map(str, offsets))})[{base_bucket} + {n}]" for n in (0, 1)
    )
    rows = rows.withColumn(
        BUCKET_COLUMN, expr(f"{start} + pmod(xxhash64(*), {end} - {start})")
    )
    table = table.withColumn(
        BUCKET_COLUMN, explode(expr(f"sequence({start}, {end} - 1)"))
    )
    return _join_buckets(rows, table, key, how, offsets[-1])


def join_bundled(
    left: DataFrame, right: DataFrame, key: str, how: str, row_count: int
) -> DataFrame:
    """Join two DataFrames of up to ``row_count`` rows each on an integer ``key`` unique in both."""
    if not should_bundle(row_count):
        return left.join(right, key, how)
    num_buckets = choose_bucket_count(left.sparkSession, row_count)
    sides = (
        side.withColumn(BUCKET_COLUMN, expr(_bucket_id_sql(key, num_buckets)))
        for side in (left, right)
    )
    return _join_buckets(*sides, key, how, num_buckets)


def match_within_groups(
    left: DataFrame, right: DataFrame, key: str, left_group: str, right_group: str
) -> DataFrame:
    """Inner join on a unique integer ``key``, clustering each group into few partitions.

    Matching rows must have the same string value for the SQL expression ``left_group`` and the
    column ``right_group``, which is dropped. ``right`` must be non-empty and have few groups. It
    is read twice.
    """
    group_sizes = dict(sorted(right.groupBy(right_group).count().collect()))
    total_rows = sum(group_sizes.values())
    num_buckets = choose_bucket_count(left.sparkSession, total_rows)
    offsets = list(accumulate(group_sizes.values(), initial=0))[:-1]
    offset_by_group, size_by_group = (
        map_from_arrays(lit(list(group_sizes)), lit(values).cast("array<bigint>"))
        for values in (offsets, list(group_sizes.values()))
    )

    def assign_buckets(rows: DataFrame, group_expr: str) -> DataFrame:
        range_cols = {
            "_start": offset_by_group[expr(group_expr)],
            "_size": size_by_group[expr(group_expr)],
        }
        bucket = expr(
            f"(_start + {_bucket_id_sql(key, '_size')}) * {num_buckets} div {total_rows}"
        )
        matched = rows.withColumns(range_cols).where("_size IS NOT NULL")
        return matched.withColumn(BUCKET_COLUMN, bucket).drop(*range_cols)

    sides = assign_buckets(left, left_group), assign_buckets(right, right_group).drop(
        right_group
    )
    return _join_buckets(*sides, key, "inner", num_buckets)


def find_duplicate_keys_bundled(rows: DataFrame, key: str, row_count: int) -> DataFrame:
    """Return the duplicated values of an integer ``key`` among about ``row_count`` rows."""
    num_buckets = choose_bucket_count(rows.sparkSession, row_count)
    keys = rows.select(key).dropna()
    bucketed = keys.withColumn(BUCKET_COLUMN, expr(_bucket_id_sql(key, num_buckets)))
    shuffled = _to_bundles(
        bucketed, partial(_pack_with_capped_duplicates, key=key)
    ).repartitionById(num_buckets, BUCKET_COLUMN)
    return shuffled.mapInArrow(
        partial(_unpack_duplicate_keys, key=key), keys.schema.toNullable()
    )


def _bucket_id_sql(key: str, num_buckets: int | str) -> str:
    """Build SQL for a key's bucket id. Adjacent keys share a bucket to improve compression."""
    return f"pmod(xxhash64(shiftright(bigint({key}), 8)), {num_buckets})"


def _to_bundles(
    rows: DataFrame, pack_fn: Callable[..., Batches] | None = None
) -> DataFrame:
    pack = partial(
        pack_fn or _pack_bundles, schema=to_arrow_schema(rows.schema.toNullable())
    )
    return rows.mapInArrow(pack, f"{BUCKET_COLUMN} int, bundle binary")


def _join_buckets(
    left: DataFrame, right: DataFrame, key: str, how: str, num_buckets: int
) -> DataFrame:
    """Join two DataFrames whose matching rows have the same ``_bucket``."""
    input_schemas = [
        side.drop(BUCKET_COLUMN).schema.toNullable() for side in (left, right)
    ]
    output_schema = StructType(
        [*input_schemas[0], *(field for field in input_schemas[1] if field.name != key)]
    )
    bundles = _to_bundles(left).withColumn("side", lit(0))
    bundles = bundles.union(_to_bundles(right).withColumn("side", lit(1)))
    arrow_schemas = [to_arrow_schema(schema) for schema in input_schemas]
    join_fn = partial(
        _unpack_and_join, schemas=arrow_schemas, key=key, join_type=_JOIN_TYPES[how]
    )
    return bundles.repartitionById(num_buckets, BUCKET_COLUMN).mapInArrow(
        join_fn, output_schema
    )


def _pack_bundles(batches: Batches, schema: pa.Schema) -> Batches:
    """Yield one bundle per bucket each time the buffer is flushed."""
    for rows in _buffer_batches(batch.cast(schema) for batch in batches):
        bucket_ids = rows[BUCKET_COLUMN].to_numpy()
        sorted_indices = np.argsort(bucket_ids, kind="stable")
        indices_per_bucket = np.split(
            sorted_indices, np.flatnonzero(np.diff(bucket_ids[sorted_indices])) + 1
        )
        encodings = _choose_encodings(
            rows.take(max(indices_per_bucket, key=len)[:_ENCODING_SAMPLE_ROWS])
        )
        for indices in indices_per_bucket:
            bucket_id = pa.array(bucket_ids[indices[:1]], pa.int32())
            yield pa.record_batch(
                {
                    BUCKET_COLUMN: bucket_id,
                    "bundle": [_serialize_bundle(rows.take(indices), encodings)],
                }
            )


def _pack_with_capped_duplicates(
    batches: Batches, schema: pa.Schema, key: str
) -> Batches:
    """Pack at most two rows per key and batch, enough to detect duplicates while limiting skew."""

    def cap_duplicates(batch: pa.RecordBatch) -> pa.RecordBatch:
        _, first_indices, counts = np.unique(
            batch[key].to_numpy(), return_index=True, return_counts=True
        )
        return batch.take(np.repeat(first_indices, np.minimum(counts, 2)))

    return _pack_bundles(map(cap_duplicates, batches), schema)


def _choose_encodings(sample: pa.Table) -> dict[str, str]:
    """Choose the most compact encoding for each column of ``sample``. All are lossless.

    No single encoding suits every numeric column: ids ascend, order amounts repeat across an
    order's lines, and prices vary widely.
    """
    flattened, best_encodings = sample.flatten(), {}
    for field in flattened.schema:
        column = flattened.select([field.name])
        sizes = {
            encoding: len(_serialize_bundle(column, {field.name: encoding}))
            for encoding in _candidate_encodings(field.type)
        }
        if sizes:
            best_encodings[field.name] = min(sizes, key=sizes.get)
    return best_encodings


def _candidate_encodings(kind: pa.DataType) -> tuple[str, ...]:
    """Return the Parquet encodings to try for an Arrow data type."""
    if pa.types.is_integer(kind) or pa.types.is_temporal(kind):
        return "PLAIN", _DICTIONARY_ENCODING, "BYTE_STREAM_SPLIT", "DELTA_BINARY_PACKED"
    if pa.types.is_decimal(kind):
        return "PLAIN", _DICTIONARY_ENCODING, "BYTE_STREAM_SPLIT"
    return ("PLAIN", _DICTIONARY_ENCODING) if pa.types.is_string(kind) else ()


def _serialize_bundle(rows: pa.Table, encodings: dict[str, str]) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(
        rows,
        sink,
        compression="zstd",
        use_dictionary=[
            name
            for name, encoding in encodings.items()
            if encoding == _DICTIONARY_ENCODING
        ],
        column_encoding={
            name: encoding
            for name, encoding in encodings.items()
            if encoding != _DICTIONARY_ENCODING
        },
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def _buffer_batches(batches: Batches) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BUFFER_BYTES:
            rows, buffer, buffered_bytes = (
                pa.Table.from_batches(buffer).combine_chunks(),
                [],
                0,
            )
            yield rows
    if any(batch.num_rows for batch in buffer):
        yield pa.Table.from_batches(buffer).combine_chunks()


def _deserialize_bundle(bundle: pa.BinaryScalar) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(bundle.as_buffer())).read(use_threads=False)


def _unpack_bundles(batches: Batches) -> Batches:
    for batch in batches:
        rows = pa.concat_tables(
            map(_deserialize_bundle, batch["bundle"])
        ).combine_chunks()
        yield from rows.to_batches(_ROWS_PER_BATCH)


def _unpack_duplicate_keys(batches: Batches, key: str) -> Batches:
    if key_arrays := [batch[key].to_numpy() for batch in _unpack_bundles(batches)]:
        keys, counts = np.unique(np.concatenate(key_arrays), return_counts=True)
        yield pa.record_batch({key: keys[counts > 1]})


def _unpack_and_join(
    batches: Batches, schemas: list[pa.Schema], key: str, join_type: str
) -> Batches:
    """Deserialize and join both sides of one bucket, preserving the order of the left rows."""
    tables_by_side = [[schema.empty_table()] for schema in schemas]
    for batch in batches:
        for side, bundle in zip(
            batch["side"].to_pylist(), batch["bundle"], strict=True
        ):
            tables_by_side[side].append(
                _deserialize_bundle(bundle)
                .drop_columns(BUCKET_COLUMN)
                .cast(schemas[side])
            )
    left, right = (
        pa.concat_tables(tables_by_side.pop(0)).combine_chunks() for _ in schemas
    )
    left_index = pa.table(
        {"key": left[key].cast("int64"), "left": np.arange(len(left))}
    )
    right_index = pa.table(
        {"key": right[key].cast("int64"), "right": np.arange(len(right))}
    )
    index_pairs = left_index.join(
        right_index, "key", join_type=join_type, use_threads=False
    ).sort_by("left")
    for pair_batch in index_pairs.to_batches(_ROWS_PER_BATCH):
        columns = {
            name: left[name].take(pair_batch["left"]) for name in left.column_names
        }
        columns |= {
            name: right[name].take(pair_batch["right"]) for name in right.column_names
        }
        columns[key] = pair_batch["key"].cast(left[key].type)
        yield from pa.table(columns).to_batches()
