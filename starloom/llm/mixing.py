"""Mix sources according to target weights and produce shuffled shards.

Each source is treated as a cyclic stream of its documents in a fixed random order. Its quota is a
prefix of that stream, divided into blocks with equal word counts. A splitting tree assigns the
blocks to shards: each node splits its per-source block counts between its two children with one
multivariate hypergeometric draw, so totals are exact and each shard has the composition it would
have after a global shuffle of the blocks. Each shard takes its own range of a permutation of each
source's blocks, which keeps shards disjoint, and then shuffles its documents locally.

Each draw is seeded by its position in the tree, so task retries are deterministic.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_count,
    xxhash64,
)

from starloom.llm.batches import map_batches, concat_ranges, sanitize_text
from starloom.llm.corpus import row_key, with_rows
from starloom.operators.ordering import assign_range_ids, with_running_sums
from starloom.sources.scratch import Scratch

WeightFunction = Callable[[Sequence[str | None]], Sequence[float]]

# Quotas are computed on the driver and broadcast, so inputs with more sources are rejected.
MAX_SOURCES = 1_000_000
# NumPy's hypergeometric sampler needs fewer than a billion items; larger mixes use larger blocks.
_MAX_BLOCKS = 900_000_000


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0
) -> WeightFunction:
    """Look up each source's weight by name, using ``default`` for unlisted sources."""
    return lambda sources: [weights.get(source, default) for source in sources]


def round_robin_weights(*weights: float) -> WeightFunction:
    """Assign ``weights`` round-robin to the sources in code point order, with null last."""
    return lambda sources: list(islice(cycle(weights), len(sources)))


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``volume`` times the corpus word count, up to ``max_epochs`` per source.

    ``most_partitions`` only affects task size: beyond that many shards, shards share partitions.
    """

    weigh: WeightFunction
    volume: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    shard_words: int = 1 << 20
    seed: int = 0
    most_partitions: int = 200_000


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(sanitize_text(text), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def allocate_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: Fraction, max_epochs: int
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a source's epoch cap likewise."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights cannot be negative")
    active_weights = {
        index: Fraction(weight) for index, weight in enumerate(weights) if weight
    }
    targets = [Fraction(0)] * len(sizes)
    remaining_weight = sum(active_weights.values())
    for index in sorted(
        active_weights, key=lambda index: sizes[index] / active_weights[index]
    ):
        capacity = Fraction(max_epochs * sizes[index])
        targets[index] = min(total * active_weights[index] / remaining_weight, capacity)
        total -= targets[index]
        remaining_weight -= active_weights[index]
    return targets


class CorpusMix:
    """A weighted mix of a DataFrame with ``doc_id``, ``text`` and ``source`` columns.

    Null is treated as a separate source. Texts without words are never sampled, duplicate rows
    count as separate documents, and empty input produces an empty mix. Other columns do not affect
    sampling.
    """

    def __init__(self, docs: DataFrame, config: MixConfig):
        spark = docs.sparkSession
        scratch = Scratch(docs.sparkSession)
        self._docs = docs
        self._sized = scratch.keep(
            docs.select(
                row_key(),
                col("source").cast("string"),
                word_count("text").alias("size"),
                xxhash64(lit(config.seed), "doc_id", "text").alias("lot"),
                monotonically_increasing_id().alias("serial"),
            )
        )
        quotas = _quotas(self._sized, config)
        self._quotas = broadcast(spark.createDataFrame(quotas))

        quota_words = quotas["quota"].to_numpy()
        block_words = max(config.block_words, -(-int(quota_words.sum()) // _MAX_BLOCKS))
        self._shards = -(-int(quota_words.sum()) // config.shard_words)
        self._shards_per_partition = max(-(-self._shards // config.most_partitions), 1)
        tree = SplittingTree(-(-quota_words // block_words), self._shards, config.seed)
        sampled = self._streams(scratch).withColumn(
            "block", expr(f"position DIV {block_words}")
        )
        self._draws = sampled.join(tree.blocks(spark), ["stream", "block"]).select(
            "row_key",
            "serial",
            "shard",
            xxhash64("lot", "position").alias("slot"),
            "size",
            expr("least(size, quota - position) AS words"),
        )

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` per input row.

        All amounts are in words. A source's last sampled document counts only up to the quota, so
        ``taken`` sums to the source's rounded ``target``.
        """
        words_taken = self._draws.groupBy("serial").agg(F.sum("words").alias("taken"))
        return self._with_quota(
            self._sized.join(words_taken, "serial", "left")
        ).selectExpr(
            "row_key.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
        )

    def shards(self) -> DataFrame:
        """Return each sampled document's ``shard``, ``words`` to use, full ``size`` and ``row``.

        Each partition holds one shard (or consecutive shards in a very large mix), in read order.
        """
        num_partitions = max(-(-self._shards // self._shards_per_partition), 1)
        partition_id = expr(f"int(shard DIV {self._shards_per_partition})")
        partitioned = with_rows(self._draws, self._docs).repartitionById(
            num_partitions, partition_id
        )
        return partitioned.sortWithinPartitions("shard", "slot").select(
            "shard", "words", "size", "row"
        )

    def documents(self) -> DataFrame:
        """Return the sampled input rows unchanged, including repeats, in shard order.

        Texts are never truncated: a source's last sampled document is kept if at least half of it
        fits in the quota.
        """
        return self.shards().where("2 * words >= size").select("row.*")

    def _streams(self, scratch: Scratch) -> DataFrame:
        """Return one row per document occurrence whose start ``position`` is within the quota."""
        order_cols = ["lot", "row_key", "serial"]
        with_range_ids = assign_range_ids(
            self._sized.where("size > 0"), ["source", *order_cols], scratch
        )
        with_offsets = with_running_sums(
            with_range_ids, ["source"], order_cols, {"reached": "size"}
        )
        within_quota = self._with_quota(with_offsets).where("reached - size < quota")
        positions = expr("explode(sequence(reached - size, quota - 1, source_size))")
        return within_quota.withColumn("position", positions)

    def _with_quota(self, df: DataFrame) -> DataFrame:
        return df.join(self._quotas, expr("source <=> quota_source"))


def _quotas(doc_sizes: DataFrame, config: MixConfig) -> pa.Table:
    totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("size"))
    totals = totals.limit(MAX_SOURCES + 1).toArrow().sort_by("source")
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"a mix takes at most {MAX_SOURCES:,} sources")
    sizes = totals["size"].to_pylist()
    weights = config.weigh(totals["source"].to_pylist())
    word_budget = Fraction(config.volume) * sum(sizes)
    targets = allocate_capped_targets(sizes, weights, word_budget, config.max_epochs)
    return pa.table(
        {
            "quota_source": totals["source"].combine_chunks(),
            "stream": np.arange(len(totals)),
            "source_size": pa.array(sizes, pa.int64()),
            "target": pa.array(map(float, targets), pa.float64()),
            "quota": pa.array(map(round, targets), pa.int64()),
        }
    )


@dataclass(frozen=True)
class SplittingTree:
    """Distributes ``counts[stream]`` blocks of each stream across ``shards`` equal-sized shards."""

    counts: np.ndarray
    shards: int
    seed: int

    def blocks(self, spark: SparkSession) -> DataFrame:
        """Map each ``stream`` and ``block`` to a ``shard``. Each task traverses its own subtree."""
        schema = "shard long, stream long, block long"
        # Without the hint, Spark would estimate the size from the small input and broadcast it.
        return map_batches(spark.range(self.shards), self._deal, schema).hint("merge")

    def leaves(
        self, shard_range: range
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each shard in ``shard_range`` with its per-stream block offsets and counts."""
        total_blocks = int(self.counts.sum())
        stack = [(0, self.shards, np.zeros_like(self.counts), self.counts)]
        while stack:
            low, high, offsets, counts = stack.pop()
            if high <= shard_range.start or low >= shard_range.stop:
                continue
            if high - low == 1:
                yield low, offsets, counts
                continue
            middle = (low + high) // 2
            left_size = (
                total_blocks * middle // self.shards - total_blocks * low // self.shards
            )
            rng = np.random.default_rng([self.seed, low, high])
            left_counts = rng.multivariate_hypergeometric(counts, left_size)
            stack += [
                (middle, high, offsets + left_counts, counts - left_counts),
                (low, middle, offsets, left_counts),
            ]

    def _deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = np.random.default_rng(self.seed).integers(1 << 63, size=len(self.counts))
        for batch in batches:
            shard_ids = batch["id"].to_pylist()
            for shard, offsets, counts in self.leaves(
                range(shard_ids[0], shard_ids[-1] + 1)
            ):
                streams = np.repeat(np.arange(len(counts)), counts)
                blocks = feistel_permute(
                    concat_ranges(offsets, counts), self.counts[streams], keys[streams]
                )
                shards = np.full(len(blocks), shard)
                yield pa.record_batch(
                    {"shard": shards, "stream": streams, "block": blocks}
                )


def feistel_permute(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(size)`` given by its key.

    Uses a Feistel network over the next power of four, cycle-walking until the value is in range.
    """
    values, sizes, keys = (array.astype(np.uint64) for array in (indices, sizes, keys))
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits = half_bits[pending]
        left, right = np.divmod(values[pending], np.uint64(1) << bits)
        for round_num in range(1, 7):
            round_hash = (right + keys[pending] * np.uint64(round_num)) * np.uint64(
                0x9E3779B97F4A7C15
            )
            round_hash = (round_hash ^ round_hash >> np.uint64(31)) * np.uint64(
                0xBF58476D1CE4E5B9
            )
            left, right = right, left ^ round_hash >> np.uint64(64) - bits
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)
