"""Near-duplicate detection using SimHash and bit-sliced Hamming distance.

When two fingerprints within Hamming distance ``radius`` are split into bands, at most ``radius``
bands differ. Only fingerprints that share a bucket of bands therefore need comparing (Manku et al.,
"Detecting Near-Duplicates for Web Crawling", 2007). Fingerprints are deduplicated first, skewed
buckets are split into tiles for separate tasks, and tasks return spanning forest edges rather than
all pairs.

Within a task, fingerprints are transposed into 64 bit planes, so one machine word holds the same
bit for a block of 64 fingerprints. Carry-save adders then compute 64 distances at once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    xxhash64,
)
from xxhash import xxh64_intdigest

from starloom.llm.batches import map_batches, map_texts, concat_ranges, iter_slices
from starloom.llm.corpus import row_key, with_rows
from starloom.llm.grouping import (
    spanning_forest_edges,
    with_component_id,
    with_component_root,
)
from starloom.operators.joins import lookup
from starloom.sources.scratch import Scratch

_ALL_LANES_MASK = ~np.uint64(0)
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_BYTE_TO_VOTES = 2.0 * _BYTE_TO_BITS - 1


@dataclass(frozen=True)
class SimHashConfig:
    """Fingerprinting and matching parameters. ``tile_size`` affects task size, not results."""

    shingle_words: int = 3
    radius: int = 3
    seed: int = 42
    tile_size: int = 2048


def fingerprint(
    text: Column | str, settings: SimHashConfig = SimHashConfig()
) -> Column:
    """Return a text's SimHash as a long: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and only A to Z are lowercased. A text with too few words
    is a single shingle; a null text or one without words has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        values = [
            _compute_fingerprint(text, settings)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        return pa.array(np.frombuffer(b"".join(values), "<i8"))

    return map_texts(fingerprint_batch, text, "long")


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id in the row's connected component. Texts without words match
    each other. Rows with duplicate ids are each matched on their own text. Rows with null ids are
    matched as usual, and a group with only null ids has a null ``component_id``. Other columns are
    ignored, and empty input returns an empty result.
    """
    scratch = Scratch(docs.sparkSession)
    nodes = scratch.keep(
        docs.select("doc_id", fingerprint("text", settings).alias("node"))
    )
    edges = find_near_duplicate_edges(nodes.select("node"), settings, scratch)
    components = with_component_id(nodes, "doc_id", edges, scratch)
    return components.selectExpr("doc_id", "node AS fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest ``doc_id`` is kept; ties are broken deterministically.
    """
    scratch = Scratch(docs.sparkSession)
    nodes = scratch.keep(
        docs.select(row_key(), fingerprint("text", settings).alias("node"))
    )
    edges = find_near_duplicate_edges(nodes.select("node"), settings, scratch)
    min_keys = (
        with_component_root(nodes, edges, scratch)
        .groupBy("root")
        .agg(F.min("row_key").alias("row_key"))
    )
    return with_rows(min_keys.select("row_key"), docs).select("row.*")


def find_near_duplicate_edges(
    fingerprints: DataFrame, settings: SimHashConfig, scratch: Scratch
) -> DataFrame:
    """Return edges with the same connected components as all fingerprint pairs within the radius.

    ``fingerprints`` must have a single column.
    """
    masks = build_bucket_masks(fingerprints.count(), settings)
    buckets = [xxhash64(lit(mask), col("node").bitwiseAND(mask)) for mask in masks]
    bucketed = (
        fingerprints.toDF("node")
        .distinct()
        .withColumn("bucket", explode(array(buckets)))
    )
    num_splits = ceil(count("*") / settings.tile_size).alias("strips")
    skewed_buckets = scratch.keep(
        bucketed.groupBy("bucket").agg(num_splits).where("strips > 1")
    )

    salted = lookup(bucketed, skewed_buckets, "bucket").selectExpr(
        "node",
        "bucket",
        "pmod(xxhash64(node), coalesce(strips, 1)) AS own",
        "explode(sequence(0, coalesce(strips, 1) - 1)) AS other",
    )
    tiles = salted.groupBy(
        "bucket", least("own", "other"), greatest("own", "other")
    ).agg(
        expr("collect_list(node) FILTER (WHERE own < other) AS queries"),
        expr("collect_list(node) FILTER (WHERE own >= other) AS stored"),
        expr("bool_or(own = other) AS with_itself"),
    )
    tiles = tiles.where(
        "if(with_itself, size(stored) > 1, size(queries) > 0 AND size(stored) > 0)"
    )
    tiles = tiles.selectExpr(
        "concat(queries, stored) AS members", "size(queries) AS queries"
    )
    return map_batches(
        tiles, partial(_compare_tiles, settings), "node long, other long"
    )


def build_bucket_masks(num_fingerprints: int, settings: SimHashConfig) -> list[int]:
    """Return signed long masks such that fingerprints within the radius match under at least one.

    Larger inputs get more and wider masks, so that random collisions do not overfill a bucket.
    """
    num_bands = settings.radius + 1
    while num_bands < 2 * settings.radius and (
        num_fingerprints >> 64 * (num_bands - settings.radius) // num_bands
        > settings.tile_size
    ):
        num_bands += 1
    band_masks = [
        sum(1 << bit for bit in range(band, 64, num_bands)) for band in range(num_bands)
    ]
    bucket_masks = map(sum, combinations(band_masks, num_bands - settings.radius))
    return np.fromiter(bucket_masks, np.uint64).view(np.int64).tolist()


def find_pairs_within_radius(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray, radius: int
) -> np.ndarray:
    """Return index pairs ``(i, j)`` whose values are within Hamming distance ``radius``.

    Only pairs with ``starts[i] <= j < stops[i]`` are considered.
    """
    values = values.view(np.uint64)
    block_counts = np.where(starts < stops, (stops - 1) // 64 - starts // 64 + 1, 0)
    queries = np.repeat(np.arange(len(values)), block_counts)
    blocks = concat_ranges(starts // 64, block_counts)
    unused_low = np.maximum(starts[queries] - 64 * blocks, 0).astype(np.uint64)
    unused_high = np.maximum(64 * (blocks + 1) - stops[queries], 0).astype(np.uint64)
    lanes = (_ALL_LANES_MASK << unused_low) & (_ALL_LANES_MASK >> unused_high)

    # Bias the counters so that they overflow when a distance exceeds the radius.
    counter_bits = max(radius.bit_length(), 1)
    bias = np.uint64((1 << counter_bits) - 1 - radius)
    counters = np.outer(bias >> np.arange(counter_bits, dtype=np.uint64) & 1, lanes)
    planes = _to_bit_planes(values)
    for bit in range(0, 64, 2):
        query_values = values[queries]
        first_diff, second_diff = (
            planes[pos][blocks] ^ -(query_values >> pos & 1) for pos in (bit, bit + 1)
        )
        partial_sum = first_diff ^ second_diff
        carry = first_diff & second_diff | partial_sum & counters[0]
        counters[0] ^= partial_sum
        for counter in counters[1:]:
            counter[:], carry = counter ^ carry, counter & carry
        lanes &= ~carry
        if not lanes.all():
            active = np.flatnonzero(lanes)
            queries, blocks, lanes = queries[active], blocks[active], lanes[active]
            counters = counters[:, active]

    match_rows, match_lanes = np.nonzero(_unpack_bits(lanes))
    return np.column_stack([queries[match_rows], 64 * blocks[match_rows] + match_lanes])


def _compare_tiles(
    settings: SimHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each tile's queries with its other members, or all pairs if it has no queries."""
    for batch in batches:
        for row_slice in iter_slices(
            batch["members"].offsets.to_numpy(), 2 * settings.tile_size
        ):
            members = batch["members"][row_slice]
            values = members.flatten().to_numpy()
            sizes = members.value_lengths().to_numpy()
            stops = np.repeat(np.cumsum(sizes), sizes)
            query_counts = np.repeat(batch["queries"][row_slice].to_numpy(), sizes)
            stored_starts = stops - np.repeat(sizes, sizes) + query_counts
            indices = np.arange(len(values))
            cross_starts = np.where(indices < stored_starts, stored_starts, stops)
            starts = np.where(query_counts > 0, cross_starts, indices + 1)
            edges = spanning_forest_edges(
                values[find_pairs_within_radius(values, starts, stops, settings.radius)]
            )
            yield pa.record_batch({"node": edges[:, 0], "other": edges[:, 1]})


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    octets = values.astype("<u8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(octets, axis=1, bitorder="little")


def _to_bit_planes(values: np.ndarray) -> np.ndarray:
    """Transpose so lane ``k`` of ``planes[bit][block]`` is that bit of ``values[64 * block + k]``."""
    padded = np.pad(values, (0, -len(values) % 64))
    return np.ascontiguousarray(
        np.packbits(_unpack_bits(padded).T, axis=1, bitorder="little")
    ).view("<u8")


def _compute_fingerprint(text: bytes, settings: SimHashConfig) -> bytes:
    words = text.lower().split()
    shifted = (
        words[shift:] for shift in range(min(settings.shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(settings.seed)), "<u8")
    octets = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 8 * 256, 256)
    votes = (
        np.bincount(octets.ravel(), minlength=8 * 256).reshape(8, 256) @ _BYTE_TO_VOTES
    )
    return np.packbits(votes > 0, bitorder="little").tobytes()
