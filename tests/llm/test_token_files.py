"""Test token files against the tokenizers library, including memory-mapped reads for training."""

import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from starloom.llm import queries, token_files
from starloom.llm.token_files import LibraryEncoder, read_token_files, write_token_files
from starloom.llm.token_ids import tokenizer_path, unpack_ids
from tests.llm.corpora import (
    make_edge_case_documents,
    generate_text,
    read_rows,
    table,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tests.llm.test_bpe import HYPOTHESIS_SETTINGS, TEXT_STRATEGY


@cache
def library(name):
    return Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(texts, name="byte_bpe_50k.json", eos_id=0):
    tokenizer = library(name)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, eos_id] for encoding in encodings]


def stored(spark, path):
    tokens_df = read_token_files(spark, str(path)).withColumn("ids", unpack_ids("ids"))
    return sorted(tokens_df.collect(), key=lambda row: row.start)


@pytest.fixture(scope="module")
def encoder():
    return LibraryEncoder(Path(tokenizer_path()).read_text("utf-8"))


@HYPOTHESIS_SETTINGS
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=8))
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [
        [*token_ids, 0] for token_ids in np.split(ids, offsets[1:-1])
    ] == reference_token_ids(texts)


def test_query_matches_reference_tokenizer_on_sample(spark, sample_dir):
    docs = sorted(read_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"])
    token_id_lists = reference_token_ids(doc["text"] for doc in docs)
    expected = [
        (doc["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc, ids, start in zip(
            docs, token_id_lists, accumulate(map(len, token_id_lists), initial=0)
        )
    ]
    assert to_sorted_tuples(queries.token_files(spark, sample_dir)) == to_sorted_tuples(
        expected
    )


def test_writes_all_edge_case_rows_in_id_order(spark, tmp_path, many_partitions):
    rows = make_edge_case_documents()
    output_dir = tmp_path / "with space"
    docs_df = with_conflicting_columns(table(spark, rows))
    write_token_files(docs_df, str(output_dir), tokenizer_path(), 0)

    actual = stored(spark, output_dir)
    non_null_ids = sorted(row[0] for row in rows if row[0] is not None)
    assert [row.doc_id for row in actual] == [None, None, *non_null_ids]
    expected = list(
        zip([row[0] for row in rows], reference_token_ids(row[1] for row in rows))
    )
    assert to_sorted_tuples(
        [(row.doc_id, row.ids) for row in actual]
    ) == to_sorted_tuples(expected)
    assert [row.start for row in actual[1:]] == list(
        accumulate(r.n_tokens for r in actual[:-1])
    )


@pytest.mark.parametrize(
    ("name", "end_id", "dtype"),
    [("byte_bpe_50k.json", 70_000, "<u4"), ("word_bpe_49k.json", 49_407, "<u2")],
)
def test_shards_can_be_memory_mapped(
    spark, tmp_path, many_partitions, name, end_id, dtype
):
    texts = [generate_text(seed, 20) for seed in range(40)]
    write_token_files(
        table(spark, enumerate(texts)), str(tmp_path), tokenizer_path(name), end_id
    )

    shards = pq.read_table(tmp_path / "manifest").sort_by("shard").to_pylist()
    documents = []
    for shard in shards:
        assert (shard["dtype"], shard["base"]) == (dtype, sum(map(len, documents)))
        tokens = np.memmap(tmp_path / f"{shard['name']}.tokens", dtype, "r")
        offsets = np.memmap(tmp_path / f"{shard['name']}.offsets", "<u8", "r")
        documents += [
            tokens[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ]
    assert len(shards) > 1
    assert documents == reference_token_ids(texts, name, end_id)


class FailOnceTokenizer(LibraryEncoder):
    def encode(self, texts):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost while its files were open")
        return super().encode(texts)


def test_ignores_files_from_failed_task_attempts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "LibraryEncoder", FailOnceTokenizer)
    write_token_files(
        table(spark, [(2, "b c"), (1, "a")]), str(tmp_path), tokenizer_path(), 0
    )
    assert len(list(tmp_path.glob("*.tokens"))) == 2
    assert [row.ids for row in stored(spark, tmp_path)] == reference_token_ids(
        ["a", "b c"]
    )


def test_empty_table_writes_empty_dataset_that_cannot_be_overwritten(spark, tmp_path):
    write_token_files(table(spark, []), str(tmp_path), tokenizer_path(), 0)
    assert stored(spark, tmp_path) == []
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(table(spark, [(1, "a")]), str(tmp_path), tokenizer_path(), 0)
