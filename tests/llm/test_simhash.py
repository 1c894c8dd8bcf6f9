"""Test SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from starloom.llm import queries, simhash
from starloom.llm.grouping import with_component_root
from starloom.llm.simhash import SimHashConfig
from tests.llm.corpora import (
    make_edge_case_documents,
    generate_text,
    read_rows,
    replace_random_words,
    brute_force_components,
    table,
    to_sorted_tuples,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_groups(rows):
    ids = [row[0] for row in rows]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    groups = brute_force_components(
        ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    return list(zip(ids, fingerprints, groups))


def make_clustered_values(count, seed=0):
    rng = random.Random(seed)
    values = [rng.getrandbits(64) for _ in range(4)]
    while len(values) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        values.append(rng.choice(values) ^ flip_mask)
    return values


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 9])
def test_bit_sliced_pairs_match_brute_force_hamming_distance(radius):
    values = make_clustered_values(300)
    starts, stops = np.random.default_rng(radius).integers(0, 301, size=(2, 300))
    pairs = simhash.find_pairs_within_radius(
        np.array(values, np.uint64), starts, stops, radius
    )
    assert sorted(pairs.tolist()) == [
        [i, j]
        for i in range(300)
        for j in range(starts[i], stops[i])
        if (values[i] ^ values[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize(("count", "tables"), [(0, 4), (10**9, 10), (10**13, 20)])
def test_at_least_one_bucket_mask_excludes_any_three_flipped_bits(count, tables):
    masks = simhash.build_bucket_masks(count, SimHashConfig())
    rng = random.Random(0)
    assert len(masks) == tables
    for _ in range(2_000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(mask & flip_mask == 0 for mask in masks)


def test_tiling_oversized_buckets_preserves_connected_components(spark, scratch):
    values = make_clustered_values(400)
    signed_values = np.array(values, np.uint64).view(np.int64).tolist()
    nodes_df = spark.createDataFrame([(value,) for value in signed_values], "node long")
    edges_df = simhash.find_near_duplicate_edges(
        nodes_df, SimHashConfig(tile_size=4), scratch
    )
    roots = brute_force_components(
        signed_values, lambda a, b: (values[a] ^ values[b]).bit_count() <= 3
    )
    assert to_sorted_tuples(
        with_component_root(nodes_df, edges_df, scratch)
    ) == to_sorted_tuples(list(zip(signed_values, roots)))


def test_query_matches_brute_force_on_sample(spark, sample_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_rows(sample_dir, "documents")]
    expected = [
        (id_, f"{fingerprint:016x}", group)
        for id_, fingerprint, group in reference_groups(rows)
    ]
    assert to_sorted_tuples(
        queries.simhash_groups(spark, sample_dir)
    ) == to_sorted_tuples(expected)


def test_groups_and_deduplicates_edge_case_rows(spark):
    rows = make_edge_case_documents() + [
        (100 + n, replace_random_words(generate_text(9, 900), n)) for n in range(12)
    ]
    docs_df = with_conflicting_columns(table(spark, rows))
    actual = simhash.find_near_duplicate_groups(docs_df).collect()
    expected = reference_groups(rows)
    assert to_sorted_tuples(
        [(id_, fingerprint % 2**64, group) for id_, fingerprint, group in actual]
    ) == to_sorted_tuples(expected)

    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    # ID 1 is expected twice because two different texts share it.
    expected_ids = [1, *{group for _, _, group in expected}]
    assert to_sorted_tuples(deduplicated_df.select("doc_id")) == to_sorted_tuples(
        [(id_,) for id_ in expected_ids]
    )
    assert len(expected_ids) < 14


def test_empty_table_has_no_groups(spark):
    assert simhash.find_near_duplicate_groups(table(spark, [])).collect() == []
