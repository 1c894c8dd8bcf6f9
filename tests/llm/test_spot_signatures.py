"""Test SpotSigs signatures and pruned matching against a brute-force reference."""

import pytest
import regex

from starloom.llm.corpus import COMMON_WORDS
from starloom.llm.spot_signatures import (
    SpotSigsConfig,
    compare_texts,
    find_matching_groups,
)
from tests.llm.corpora import (
    make_edge_case_documents,
    generate_text,
    replace_random_words,
    brute_force_components,
    table,
    to_sorted_tuples,
    with_conflicting_columns,
)


def reference_signatures(text, chain_length=2, spacing=1):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    signatures = set()
    for position, word in enumerate(words):
        content_words = [
            token
            for token in words[position : position + 40]
            if token not in COMMON_WORDS
        ]
        if word in COMMON_WORDS and content_words:
            signatures.add(
                (word, *content_words[spacing - 1 :: spacing][:chain_length])
            )
    if signatures:
        return signatures
    fallback_shingles = {
        tuple(words[i::spacing][: chain_length + 1]) for i in range(len(words))
    }
    return fallback_shingles or {text or ""}


def reference_jaccard(a, b):
    return len(a & b) / len(a | b)


@pytest.mark.parametrize(("chain_words", "spacing"), [(2, 1), (3, 2)])
def test_jaccard_similarity_matches_brute_force(spark, chain_words, spacing):
    pairs = [
        ("The cat sat on the mat", "the CAT sat, on the mat!"),
        ("the cat sat on the mat", "the cat sat on the hat"),
        ("home news sport weather", "home news sport travel"),
        ("cat the", "dog the"),
        (None, ""),
        ("?!", "..."),
        (generate_text(1), generate_text(1, 60)),
        *(
            (generate_text(1), replace_random_words(generate_text(1), 0, num_changes))
            for num_changes in (1, 5, 40)
        ),
    ]
    pairs_df = with_conflicting_columns(
        spark.createDataFrame(pairs, "text string, other string")
    )
    compared_df = compare_texts(
        pairs_df, "text", ["other"], SpotSigsConfig(COMMON_WORDS, chain_words, spacing)
    )
    assert "Python" not in compared_df._jdf.queryExecution().executedPlan().toString()
    for row, fingerprint, _, (comparison,) in compared_df.collect():
        left_signatures, right_signatures = (
            reference_signatures(t, chain_words, spacing) for t in (row.text, row.other)
        )
        assert len(fingerprint) == 16 * len(left_signatures)
        assert (fingerprint == comparison.fingerprint) == (
            left_signatures == right_signatures
        )
        assert comparison.likeness == reference_jaccard(
            left_signatures, right_signatures
        )
        assert comparison.match == (comparison.likeness >= 0.8)


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_groups_match_brute_force(spark, threshold):
    texts = [generate_text(20)]
    for step in range(25):
        texts.append(replace_random_words(texts[-1], step, 1 + step % 9))
    texts += [
        generate_text(21, num_words) for num_words in (12, 15, 24, 30, 36, 60, 75, 150)
    ]
    texts += [
        f"{generate_text(22, 60)} {generate_text(seed, 3 * seed)}"
        for seed in range(1, 20)
    ]
    rows = make_edge_case_documents() + list(enumerate(texts, 100))

    ids = [row[0] for row in rows]
    signatures = [reference_signatures(row[1]) for row in rows]
    expected_groups = brute_force_components(
        ids, lambda a, b: reference_jaccard(signatures[a], signatures[b]) >= threshold
    )
    docs_df = with_conflicting_columns(table(spark, rows))
    groups_df = find_matching_groups(docs_df, SpotSigsConfig(threshold=threshold))
    assert to_sorted_tuples(groups_df) == to_sorted_tuples(
        list(zip(ids, expected_groups))
    )


def test_empty_table_has_no_groups(spark):
    assert find_matching_groups(table(spark, [])).collect() == []
