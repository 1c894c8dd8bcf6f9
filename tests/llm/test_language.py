"""Tests for language identification on held-out documents. The languages are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import queries
from starloom.llm.language import LanguageModel, TrainingConfig
from tests.llm.corpora import (
    make_edge_case_documents,
    generate_text,
    read_rows,
    table,
    with_conflicting_columns,
)

SYLLABLES = {
    "north": "ka lo mi ne su ta".split(),
    "south": "ka lo mi ré sö ty".split(),
    "east": "да не ко ми ру".split(),
}


def make_labeled_examples(docs_per_language, num_words, first_seed=0):
    labels = list(SYLLABLES) * docs_per_language
    texts = [
        generate_text(seed, num_words, SYLLABLES[lang])
        for seed, lang in enumerate(labels, first_seed)
    ]
    return pa.array(texts), labels


@pytest.fixture(scope="module")
def model():
    return LanguageModel.from_examples(
        *make_labeled_examples(50, 80), TrainingConfig(steps=4_000)
    )


def test_held_out_accuracy_on_sample_data(spark, larger_sample_dir):
    true_labels = {
        doc["doc_id"]: doc["lang"] for doc in read_rows(larger_sample_dir, "documents")
    }
    rows = queries.document_languages(spark, larger_sample_dir).collect()
    assert len(rows) == len(true_labels)
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.97
    )


def test_short_text_scores_are_calibrated_and_rejection_improves_accuracy(model):
    texts, labels = make_labeled_examples(400, 2, first_seed=1000)
    predictions = model.identify_batch(texts).to_pylist()
    is_correct = np.array(
        [pred["lang"] == label for pred, label in zip(predictions, labels)]
    )
    is_accepted = np.array([not pred["rejected"] for pred in predictions])
    assert np.mean([pred["score"] for pred in predictions]) == pytest.approx(
        is_correct.mean(), abs=0.05
    )
    assert is_correct[is_accepted].mean() > 0.98 > is_correct.mean()


def test_unknown_script_is_assigned_a_known_language_but_rejected(model):
    (pred,) = model.identify_batch(pa.array(["λόγος και έργο"])).to_pylist()
    assert pred["lang"] in SYLLABLES and pred["rejected"]


def test_prediction_uses_full_text(model):
    text = f"{generate_text(1, 3_000, SYLLABLES['north'])} {generate_text(2, 30_000, SYLLABLES['east'])}"
    assert model.identify_batch(pa.array([text])).field("lang").to_pylist() == ["east"]


def test_scripts_without_whitespace_are_learned_and_not_truncated():
    scripts = {"one": "天地人山川", "two": "天地あいう"}
    labels = list(scripts) * 10
    texts = [
        generate_text(n, 400, scripts[lang]).replace(" ", "")
        for n, lang in enumerate(labels)
    ]
    fitted_model = LanguageModel.from_examples(
        pa.array(texts), labels, TrainingConfig(steps=500)
    )
    predictions = fitted_model.identify_batch(
        pa.array([texts[0] + 500 * texts[1], "山川"])
    )
    assert predictions.field("lang").to_pylist() == ["two", "one"]


def test_fit_and_identify_handle_edge_case_documents(spark):
    docs_df = with_conflicting_columns(table(spark, make_edge_case_documents()))
    fitted_model = LanguageModel.fit(docs_df, TrainingConfig(steps=500))
    rows = docs_df.select("text", fitted_model.identify("text")).collect()
    assert len(rows) == len(make_edge_case_documents())
    for text, pred in rows:
        if any(map(str.isalpha, text or "")):
            assert pred.lang in ("en", "de") and 0.5 <= pred.score <= 1
        else:
            assert tuple(pred) == ("und", 0, True)


def test_empty_training_set_predicts_undetermined(spark):
    empty_df = table(spark, [])
    fitted_model = LanguageModel.fit(empty_df)
    assert empty_df.select(fitted_model.identify("text")).collect() == []
    assert fitted_model.identify_batch(pa.array(["word"])).field(
        "lang"
    ).to_pylist() == ["und"]
