"""Tests for target allocation, the splitting tree and corpus mixing."""

import re
from collections import Counter
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pytest

from starloom.llm import queries
from starloom.llm.mixing import (
    CorpusMix,
    MixConfig,
    SplittingTree,
    weights_by_name,
    allocate_capped_targets,
    feistel_permute,
)
from tests.llm.corpora import (
    make_edge_case_documents,
    generate_text,
    read_rows,
    table,
    to_sorted_tuples,
    with_conflicting_columns,
)


def count_words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_targets(sizes):
    """Allocate by cyclic weights 5, 2, 1; cap sources at three epochs and redistribute the excess."""
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    capped = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        shares = {
            s: remaining * weight / sum(weights.values())
            for s, weight in weights.items()
        }
        over_cap = [source for source in shares if shares[source] > 3 * sizes[source]]
        if not over_cap:
            return shares | capped
        for source in over_cap:
            capped[source] = 3 * sizes[source]
            del weights[source]


def test_excess_is_redistributed_until_no_source_exceeds_cap():
    assert allocate_capped_targets([1, 20, 79, 0], [5, 2, 1, 5], Fraction(100), 3) == [
        3,
        60,
        37,
        0,
    ]
    assert allocate_capped_targets([10, 10], [1, 0], Fraction(100), 3) == [30, 0]
    with pytest.raises(ValueError, match="negative"):
        allocate_capped_targets([1], [-1], Fraction(1), 3)


@pytest.mark.parametrize("size", [1, 2, 3, 4, 17, 1000, 4096])
def test_permutation_uses_every_block_once(size):
    blocks = feistel_permute(np.arange(size), np.full(size, size), np.full(size, 12345))
    assert sorted(blocks) == list(range(size))
    assert size < 1000 or abs(np.corrcoef(blocks, np.arange(size))[0, 1]) < 0.1


def test_splitting_tree_allocates_exact_quotas_with_full_shuffle_variance():
    tree = SplittingTree(np.array([60_000, 30_000, 10_001, 0]), shards=1000, seed=1)
    shards, offsets, counts = map(np.array, zip(*tree.leaves(range(1000))))
    assert shards.tolist() == list(range(1000))
    assert counts.sum(axis=0).tolist() == tree.counts.tolist()
    assert set(counts.sum(axis=1)) == {100, 101}
    assert (offsets == np.cumsum(counts, axis=0) - counts).all()
    assert counts[:, 0].var() == pytest.approx(100 * 0.6 * 0.4, rel=0.15)
    assert [leaf[2].tolist() for leaf in tree.leaves(range(617, 620))] == counts[
        617:620
    ].tolist()


def test_query_meets_every_target_on_sample_data(spark, sample_dir):
    docs = {doc["doc_id"]: doc for doc in read_rows(sample_dir, "documents")}
    sizes, sampled_words = Counter(), Counter()
    for doc in docs.values():
        sizes[doc["source"]] += count_words(doc["text"])
    targets = reference_targets(sizes)
    rows = queries.source_mix(spark, sample_dir).collect()

    assert sorted(row.doc_id for row in rows) == sorted(docs)
    for row in rows:
        source = docs[row.doc_id]["source"]
        assert (row.size, row.source_size) == (
            count_words(docs[row.doc_id]["text"]),
            sizes[source],
        )
        assert row.target == pytest.approx(targets[source])
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_mix_is_independent_of_input_order_and_partitioning_and_balances_shards(
    spark, many_partitions
):
    rows = [
        (n, generate_text(n, 5 + n % 11), None, "hot" if n % 4 else "rare")
        for n in range(600)
    ]
    config = MixConfig(
        weights_by_name({"hot": 1, "rare": 1}), block_words=20, shard_words=1000
    )
    mix = CorpusMix(table(spark, rows), config)
    reordered_mix = CorpusMix(
        with_conflicting_columns(table(spark, rows[::-1], partitions=7)), config
    )
    sampled_rows = (
        mix.shards().select("shard", "row.doc_id", "row.source", "words").collect()
    )
    assert (
        sampled_rows
        == reordered_mix.shards()
        .select("shard", "row.doc_id", "row.source", "words")
        .collect()
    )
    assert mix.shards().where("shard <> spark_partition_id()").collect() == []

    packed_df = CorpusMix(
        table(spark, rows), replace(config, most_partitions=2)
    ).shards()
    assert (
        sampled_rows
        == packed_df.select("shard", "row.doc_id", "row.source", "words").collect()
    )
    assert packed_df.where("shard DIV 3 <> spark_partition_id()").collect() == []

    word_counts = Counter()
    for row in sampled_rows:
        word_counts[row.shard, row.source] += row.words
    assert len(word_counts) == 12 and all(
        250 < count < 750 for count in word_counts.values()
    )


def test_edge_case_rows_count_as_documents(spark):
    rows = make_edge_case_documents()
    docs_df = with_conflicting_columns(table(spark, rows))
    mix = CorpusMix(docs_df, queries.MIX_CONFIG)
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += count_words(text)
    targets = reference_targets(sizes)
    usage = mix.usage().collect()
    assert to_sorted_tuples([row[:4] for row in usage]) == to_sorted_tuples(
        [
            (id_, count_words(text), sizes[s], float(targets[s]))
            for id_, text, _, s in rows
        ]
    )
    assert sum(row.taken for row in usage) == sum(sizes.values())

    mixed_df = mix.documents()
    assert mixed_df.columns == docs_df.columns
    small_source_rows = [row for row in rows if row[3] != "z" and count_words(row[1])]
    small_source_df = mixed_df.where("NOT source <=> 'z'").select(
        "doc_id", "text", "lang", "source"
    )
    assert to_sorted_tuples(small_source_df) == to_sorted_tuples(3 * small_source_rows)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_mix_is_empty_when_corpus_has_no_words(spark, rows):
    mix = CorpusMix(table(spark, rows), queries.MIX_CONFIG)
    assert to_sorted_tuples(mix.usage()) == [(row[0], 0, 0, 0.0, 0) for row in rows]
    assert mix.documents().collect() == []
