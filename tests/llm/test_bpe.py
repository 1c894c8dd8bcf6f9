"""Tests comparing the backtracking BPE encoder and the decoder with the tokenizers library."""

from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm import queries
from starloom.llm.batches import WordCache
from starloom.llm.bpe import BytePairCodec, MergeRules, Vocabulary
from starloom.llm.token_ids import tokenizer_path, unpack_ids
from tests.llm.corpora import (
    make_edge_case_documents,
    read_rows,
    table,
    to_sorted_tuples,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \t\n\r\v\f\x1c\x1f\x85\xa0\0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}\N{OGHAM SPACE MARK}",
    *"a e th ing A 0 00 7 's 'll ' . ... = == - é ß 漢 😀 … < <|endoftext|> <|end".split(),
    "  ",
    "\n\n",
]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map(
    "".join
) | st.text(st.characters(exclude_categories=["Cs"]))
HYPOTHESIS_SETTINGS = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path())


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(Path(tokenizer_path()).read_text("utf-8"))


def reference_token_bytes(tokenizer, text):
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


@HYPOTHESIS_SETTINGS
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=8))
def test_encode_matches_reference(library, vocabulary, texts):
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        reference_token_bytes(library, t) for t in texts
    ]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(94, 255) | st.integers(0, 50_300), max_size=12))
def test_decode_matches_reference_for_arbitrary_ids(library, vocabulary, ids):
    decoded = vocabulary.decode(pa.array([np.array(ids, "<u4").tobytes()]))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_encode_matches_reference_for_all_tokens_and_long_runs(library, vocabulary):
    tokens = [library.decode([id_]) for id_ in range(library.get_vocab_size())]
    texts = [
        *tokens,
        "".join(tokens).replace(" ", ""),
        "=" * 20_001,
        "ab" * 20_000,
        "0" * 9_999,
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        reference_token_bytes(library, t) for t in texts
    ]


def test_pretokenization_matches_reference_for_new_and_unassigned_code_points(
    library, vocabulary
):
    code_points = [
        *range(0, 0xD800, 5),
        *range(0xE000, 0x40000, 11),
        *range(0x40000, 0x110000, 997),
    ]
    # The apostrophe is grouped with the preceding character unless that is a letter, number or space.
    texts = [f"{chr(code_point)}'s" for code_point in code_points]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        reference_token_bytes(library, t) for t in texts
    ]


def test_earlier_merge_rule_takes_priority_over_longest_match():
    merges = MergeRules(
        {"a": 0, "b": 1, "c": 2, "bc": 3, "ab": 4}, [("b", "c"), ("a", "b")]
    )
    assert merges.encode("abc") == [0, 3]
    assert merges.encode("abab") == [4, 4]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(Path(tokenizer_path("word_bpe_49k.json")).read_text("utf-8"))


def test_word_cache_stays_correct_when_capacity_is_exceeded():
    cache = WordCache(pc.utf8_upper, pa.large_string(), capacity=80)
    for letters in ("abcdef", "afgh", "bxyzg"):
        assert cache(pa.array(letters, pa.large_string())).to_pylist() == list(
            letters.upper()
        )


def test_edge_case_documents_round_trip(spark, library):
    codec = BytePairCodec(spark, tokenizer_path())
    rows = make_edge_case_documents()
    encoded_df = with_conflicting_columns(table(spark, rows)).withColumn(
        "ids", codec.encode("text")
    )
    actual_df = encoded_df.select("doc_id", unpack_ids("ids"), codec.decode("ids"))
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(
        [(id_, library.encode(text or "").ids, text or "") for id_, text, *_ in rows]
    )
    assert queries.encode_with_digests(table(spark, [])).collect() == []


def test_query_matches_reference_on_sample_data(spark, sample_dir, library):
    expected = []
    for doc in read_rows(sample_dir, "documents"):
        token_bytes = reference_token_bytes(library, doc["text"])
        digests = (
            sha256(token_bytes).hexdigest(),
            sha256(doc["text"].encode()).hexdigest(),
        )
        expected.append((doc["doc_id"], len(token_bytes) // 4, *digests))
    assert to_sorted_tuples(
        queries.bpe_round_trip(spark, sample_dir)
    ) == to_sorted_tuples(expected)
