"""End-to-end tests of the corpus pipeline. All toxic text and email addresses are synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from starloom.llm.corpus import read_table, row_key, with_rows
from starloom.llm.token_ids import tokenizer_path
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
    generate_text,
    table,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tests.llm.test_toxicity import make_labeled_examples, generate_toxic_text
from tests.support import get_final_plan


def write_corpus(folder, rows, labels):
    records = [
        dict(zip(DOCUMENT_SCHEMA.names, row), n_chars=len(row[1] or "")) for row in rows
    ]
    schema = DOCUMENT_SCHEMA.append(pa.field("n_chars", pa.int64()))
    pq.write_table(pa.Table.from_pylist(records, schema), folder / "documents.parquet")
    columns = [pa.array(labels, pa.int64()), pa.array(labels.values(), pa.int32())]
    pq.write_table(pa.table(columns, ["doc_id", "toxic"]), folder / "labels.parquet")
    return str(folder)


def test_each_stage_produces_expected_output(spark, tmp_path, scratch):
    rows = [
        (100 + n, text, "en", f"s{n % 3}")
        for n, text, _ in make_labeled_examples()[10:]
    ]
    labels = {100 + n: int(toxic) for n, _, toxic in make_labeled_examples()[10:]}
    rows += make_edge_case_documents() + [
        (500, generate_toxic_text(500), "en", "a"),
        (501, generate_text(501, 2_000), "en", "a"),
        (502, generate_text(501, 2_000).upper() + " end", "en", "a"),
        (503, "write to someone@example.com today", "en", "a"),
    ]
    folder = write_corpus(tmp_path, rows, labels)

    docs_df = with_conflicting_columns(read_table(spark, folder, "documents"))
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            scratch.keep(stage(spark, results[-1] if results else docs_df, folder))
        )
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    filtered, deduplicated, redacted, mixed, encoded = (
        result.collect() for result in results
    )

    def get_ids(records):
        return {row[0] for row in records}

    assert get_ids(rows) - get_ids(filtered) == {
        500,
        *(id_ for id_, toxic in labels.items() if toxic),
    }
    assert get_ids(filtered) - get_ids(deduplicated) == {2, 4, 5, 502}
    changed = [(row.text, row.n_chars) for row in redacted if row not in deduplicated]
    assert len(redacted) == len(deduplicated) and changed == [
        ("write to [EMAIL] today", 22)
    ]
    assert [row.doc_id for row in mixed].count(503) == 3
    assert all(row in redacted for row in mixed)
    tokenizer = Tokenizer.from_file(tokenizer_path())
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in encoded]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        [(row.doc_id, tokenizer.encode(row.text).ids) for row in mixed]
    )


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_corpus(tmp_path, [], {}))
    assert result.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "ids",
    ]
    assert result.collect() == []


def test_fetching_selected_rows_shuffles_texts_once(spark, scratch, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs_df = scratch.keep(table(spark, make_edge_case_documents()))
    keys_df = scratch.keep(docs_df.select(row_key()))
    assert get_final_plan(with_rows(keys_df, docs_df), capsys).count("Exchange") == 2
