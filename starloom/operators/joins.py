"""Skew-tolerant joins, and key filters that prune a large table without shuffling it."""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, collect_list, expr, sort_array, struct

# Maximum number of values a key filter broadcasts: about 64 MB as a hash table of longs.
MAX_BROADCAST_KEYS = 2_000_000

# Maximum number of bytes that lookup_by_id broadcasts.
MAX_BROADCAST_BYTES = 256 << 20

_NULL_PADDING_ROWS = 4096
# Approximate hash table overhead per row, excluding the row's values.
_ROW_OVERHEAD_BYTES = 64

KeyStats = tuple[int, int | None, int | None]
LookupFn = Callable[[DataFrame, DataFrame, str, str], DataFrame]


def bit_mask_sql(key: str) -> str:
    """Return SQL for an integer key's bit mask within the 64-bit word at ``shiftright(key, 6)``."""
    return f"shiftleft(1L, int({key} & 63))"


def lookup(rows: DataFrame, table: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Perform ``rows.join(table, key, how)`` on a join key that may be heavily skewed.

    Spark broadcasts ``table`` if it measures it as small, and otherwise splits skewed
    partitions adaptively. However, it only splits a join that has its own shuffles, and a
    table just deduplicated by ``key`` (or a later aggregation by ``key``) would share its
    shuffle with the join. Comparing ``greatest(key, key)`` with ``least(key, key)`` stops the
    optimizer from recognizing the same key. Two consecutive lookups on one key still share a
    shuffle, so join their tables to each other first.
    """
    right_key = f"_looked_up_{key}"
    join_condition = expr(f"greatest({key}, {key}) = least({right_key}, {right_key})")
    return rows.join(table.withColumnRenamed(key, right_key), join_condition, how).drop(
        right_key
    )


def lookup_by_id(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    limit: int = MAX_BROADCAST_BYTES,
    otherwise: LookupFn = lookup,
) -> DataFrame:
    """Perform a left or inner :func:`lookup` on an integer ``key`` in a ``table`` of scalar columns.

    Shuffling wide rows costs far more than broadcasting a narrow table, so the table's size is
    estimated first. A small table is broadcast as is. A larger one is packed and broadcast if
    its packed size fits in ``limit`` bytes. Anything larger falls back to ``otherwise``.
    """
    value_types = {name: sql_type for name, sql_type in table.dtypes if name != key}
    row_size_sql = " + ".join(
        [
            "0L",
            *(
                _estimated_size_sql(name, sql_type)
                for name, sql_type in value_types.items()
            ),
        ]
    )
    row_count, size_bytes, page_count = table.selectExpr(
        "count(*)",
        f"coalesce(sum({row_size_sql}), 0)",
        f"approx_count_distinct(shiftright({key}, 6))",
    ).first()
    if size_bytes + row_count * _ROW_OVERHEAD_BYTES <= limit // 16:
        return lookup(rows, broadcast(table), key, how)
    if size_bytes + page_count * _ROW_OVERHEAD_BYTES * (1 + len(value_types)) <= limit:
        return _packed_broadcast_join(rows, table, key, how)
    return otherwise(rows, table, key, how)


def _estimated_size_sql(name: str, sql_type: str) -> str:
    """Return SQL that estimates the in-memory size of a column value in bytes."""
    if sql_type == "string":
        return f"coalesce(octet_length({name}), 0) + 16"
    return "24" if sql_type.startswith("decimal") else "8"


def _packed_broadcast_join(
    rows: DataFrame, table: DataFrame, key: str, how: str
) -> DataFrame:
    """Broadcast join ``table`` packed into one row per 64 keys: a key bitmap and an array per column.

    Duplicate keys go into additional rows, so they match as many times as in a regular join.
    """
    value_columns = [name for name in table.columns if name != key]
    bit_mask = bit_mask_sql(key)
    paged_df = table.where(f"{key} IS NOT NULL").selectExpr(
        "*", f"shiftright({key}, 6) AS _page"
    )
    duplicate_rank = expr(
        f"row_number() OVER (PARTITION BY _page, {key} ORDER BY {key})"
    )
    page_groups = (
        paged_df.repartition("_page")
        .withColumn("_copy", duplicate_rank)
        .groupBy("_page", "_copy")
    )
    packed_df = page_groups.agg(
        expr(f"bit_or({bit_mask}) AS _held"),
        sort_array(collect_list(struct(key, *value_columns))).alias("_entries"),
    ).selectExpr(
        "_page", "_held", *(f"_entries.{name} AS _all_{name}" for name in value_columns)
    )
    join_condition = expr(f"shiftright({key}, 6) = _page AND (_held & {bit_mask}) <> 0")
    array_index_sql = f"bit_count(_held & ~shiftleft(-1L, int({key} & 63)))"
    value_exprs = (
        f"get(_all_{name}, {array_index_sql}) AS {name}" for name in value_columns
    )
    return rows.join(broadcast(packed_df), join_condition, how).selectExpr(
        *rows.columns, *value_exprs
    )


def with_matched_key(
    rows: DataFrame, table: DataFrame, key: str, name: str
) -> DataFrame:
    """Add column ``name``, holding the row's ``key`` if it has a match in ``table`` and null otherwise.

    The key is unique in ``rows``, so this is a regular join that can reuse their partitioning.
    """
    return rows.join(
        table.select(key).distinct().withColumn(name, col(key)), key, "left"
    )


def skew_safe_left_join(
    rows: DataFrame, table: DataFrame, key: str, matched_key: str
) -> DataFrame:
    """Left join the output of :func:`with_matched_key` on an integer ``key`` that may be skewed on both sides.

    Spark splits a skewed right side only in an inner join. Rows with a null ``matched_key`` are
    therefore salted across null padding rows added to the table, so an inner join drops no rows.
    """
    salt_sql = f"if({matched_key} IS NULL, pmod(xxhash64(*), {_NULL_PADDING_ROWS}), 0)"
    salted_df = rows.selectExpr(
        "*", f"struct({matched_key} AS id, {salt_sql} AS spare) AS _route"
    ).drop(matched_key)
    right_df = table.where(f"{key} IS NOT NULL")
    right_df = right_df.selectExpr(
        f"* EXCEPT ({key})", f"struct({key} AS id, 0L AS spare) AS _route"
    )
    padding_df = rows.sparkSession.range(_NULL_PADDING_ROWS, numPartitions=1)
    padding_df = padding_df.selectExpr(
        "struct(bigint(NULL) AS id, id AS spare) AS _route"
    )
    padded_right_df = right_df.unionByName(padding_df, allowMissingColumns=True)
    return salted_df.join(padded_right_df, "_route").drop("_route")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


class KeyBitmap:
    """Splits rows, without shuffling them, into possible matches for a set of integer keys and the rest.

    Each key sets one bit, at the key modulo the bitmap size, in a broadcast bitmap of at most
    ``max_words`` longs. Matching is exact while all keys lie within a range of 64 times
    ``max_words``; beyond that, keys can collide and cause false positives.
    """

    def __init__(self, keys: DataFrame, key: str, max_words: int = MAX_BROADCAST_KEYS):
        # Use an odd modulus so that keys with the same low bits are also distributed evenly.
        self._size = max_words * 64 - 1
        word_index, bit_mask = self._place(key)
        keys_by_word = keys.where(f"{key} IS NOT NULL").groupBy(
            expr(f"{word_index} AS _word")
        )
        self._words = broadcast(keys_by_word.agg(expr(f"bit_or({bit_mask}) AS _bits")))

    def near(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the rows that may match one of the keys."""
        return rows.join(self._words, self._is_set(key), "left_semi")

    def apart(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the rows that :meth:`near` excludes, which match none of the keys."""
        return rows.join(self._words, self._is_set(key), "left_anti")

    def _place(self, key: str) -> tuple[str, str]:
        bit_position = f"pmod({key}, {self._size}L)"
        return f"shiftright({bit_position}, 6)", bit_mask_sql(bit_position)

    def _is_set(self, key: str) -> Column:
        word_index, bit_mask = self._place(key)
        return expr(f"{word_index} = _word AND (_bits & {bit_mask}) <> 0")


class KeyFilter:
    """Prefilters a large table by a set of integer keys without shuffling it.

    Up to ``limit`` keys are broadcast directly; larger sets use a :class:`KeyBitmap` of ``limit``
    words. The filter never drops a matching row but may return false positives, so it must be
    followed by an exact join or filter.

    Pass ``span`` as the keys' ``(count, min, max)``, if known, to save a Spark job.
    """

    def __init__(
        self,
        keys: DataFrame,
        key: str,
        limit: int = MAX_BROADCAST_KEYS,
        span: KeyStats | None = None,
    ):
        span = (
            span
            or keys.selectExpr(f"count({key})", f"min({key})", f"max({key})").first()
        )
        key_count, self._low, self._high = (value or 0 for value in span)
        self.count = key_count
        self._bitmap = KeyBitmap(keys, key, limit) if key_count > limit else None
        self._keys = keys.selectExpr(f"{key} AS _wanted").dropna()

    def near(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the rows that may match one of the keys. The key range is pushed down to the scan."""
        if not self.count:
            return rows.where("false")
        in_range_df = rows.where(f"{key} >= {self._low} AND {key} <= {self._high}")
        if self._bitmap:
            return self._bitmap.near(in_range_df, key)
        return in_range_df.join(
            broadcast(self._keys), expr(f"{key} = _wanted"), "left_semi"
        )
