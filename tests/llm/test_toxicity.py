"""Test toxicity scoring on held-out documents. The insults are invented words."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import queries
from starloom.llm.corpus import SampleLimits, collect_stratified_sample
from starloom.llm.toxicity import DEFAULT_THRESHOLD, ToxicityModel, drop_toxic
from tests.llm.corpora import (
    make_edge_case_documents,
    generate_text,
    read_rows,
    table,
    to_sorted_tuples,
    with_conflicting_columns,
)

INSULTS = ["grobnitz", "flurg", "wazzuck", "snorfle"]


def generate_toxic_text(seed):
    rng = random.Random(seed)
    words = generate_text(seed).split()
    for _ in range(4):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def make_labeled_examples():
    return [
        (n, generate_toxic_text(n) if n % 5 == 0 else generate_text(n), n % 5 == 0)
        for n in range(200)
    ]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model():
    _, texts, is_toxic = zip(*make_labeled_examples())
    return ToxicityModel.from_examples(pa.array(texts), np.array(is_toxic))


def test_query_meets_f1_threshold_on_held_out_sample(spark, larger_sample_dir):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(larger_sample_dir, "labels")
    }
    rows = queries.toxicity_scores(spark, larger_sample_dir).collect()
    assert len(rows) == len(read_rows(larger_sample_dir, "documents"))
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)

    label_pairs = [
        (r.predicted, true_labels[r.doc_id])
        for r in rows
        if r.held_out and r.doc_id in true_labels
    ]
    assert 2 * label_pairs.count((1, 1)) / sum(map(sum, label_pairs)) >= 0.85


def test_detects_insults_in_uppercase_and_at_end_of_long_text(model):
    uppercase_text = generate_toxic_text(1000).upper().replace(" ", "!! ")
    toxic_suffix_text = f"{generate_text(1001, 30_000)} {generate_toxic_text(1002)} {generate_toxic_text(1003)}"
    scores = model.score_batch(
        pa.array(
            [
                uppercase_text,
                toxic_suffix_text,
                generate_text(1001, 30_000),
                generate_text(1004),
            ]
        )
    )
    assert (scores >= DEFAULT_THRESHOLD).tolist() == [True, True, False, False]


def test_held_out_labels_do_not_leak_into_training(spark):
    docs_df = table(spark, [row[:2] for row in make_labeled_examples()])
    held_out_ids = {n for n in range(200) if zlib.crc32(str(n).encode()) % 3 == 1}
    true_labels = [(n, int(toxic)) for n, _, toxic in make_labeled_examples()]
    flipped_labels = [(n, toxic ^ (n in held_out_ids)) for n, toxic in true_labels]
    baseline_model, flipped_model = (
        queries.train_toxicity_model(docs_df, make_labels_df(spark, labels))
        for labels in (true_labels, flipped_labels)
    )
    assert (baseline_model.toxic, baseline_model.slope) == (
        flipped_model.toxic,
        flipped_model.slope,
    )


def test_drop_toxic_preserves_edge_case_rows_and_columns(spark, model):
    rows = make_edge_case_documents()
    docs_df = with_conflicting_columns(
        table(
            spark, [*rows, (None, generate_toxic_text(7)), (1, generate_toxic_text(8))]
        )
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert to_sorted_tuples(
        filtered_df.select("doc_id", "text", "lang", "source")
    ) == to_sorted_tuples(rows)
    assert drop_toxic(table(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 1), (1, 0), (2, None), (None, 0), (3, 0)]])
def test_scores_are_neutral_when_training_data_lacks_a_class(spark, labels):
    docs_df = with_conflicting_columns(table(spark, make_edge_case_documents()))
    neutral_model = ToxicityModel.fit(docs_df, make_labels_df(spark, labels))
    assert {
        row[0] for row in docs_df.select(neutral_model.score("text")).collect()
    } == {0.5}


def test_fit_and_score_handle_invalid_utf8(spark):
    # The bytes are deliberately invalid UTF-8.
    docs_df = spark.sql(
        "VALUES (1L, string(X'61FF20C3')), (2L, 'fine') t(doc_id, text)"
    )
    fitted_model = ToxicityModel.fit(docs_df, make_labels_df(spark, [(1, 1), (2, 0)]))
    assert all(
        0 <= row[0] <= 1 for row in docs_df.select(fitted_model.score("text")).collect()
    )


def test_fits_with_only_two_examples():
    texts = pa.array(["you grobnitz", "good morning"])
    fitted_model = ToxicityModel.from_examples(texts, np.array([True, False]))
    assert fitted_model.score_batch(texts)[0] >= fitted_model.score_batch(texts)[1]


def test_stratified_sample_respects_limits_and_favors_minority_class(spark):
    docs_df = table(spark, [(n, "x" * 100) for n in range(1000)])
    labels_df = docs_df.selectExpr("doc_id", "doc_id % 50 = 0 AS label")
    row_limited_sample = collect_stratified_sample(
        docs_df, labels_df, SampleLimits(rows=60, size=10**6)
    )
    assert (len(row_limited_sample), sum(row_limited_sample["label"].to_pylist())) == (
        60,
        20,
    )
    assert (
        len(
            collect_stratified_sample(
                docs_df, labels_df, SampleLimits(rows=60, size=1050)
            )
        )
        == 10
    )
