"""Test strict PII detection against reference regexes, and bootstrapped pattern learning.

All addresses and numbers are synthetic.
"""

import re
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import queries
from starloom.llm.personal_data import (
    PII_TYPES,
    find_personal_data,
    redact,
    find_strict_spans,
)
from tests.llm.corpora import (
    make_edge_case_documents,
    read_rows,
    table,
    to_sorted_tuples,
    with_conflicting_columns,
)

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a_@.+- ()é😀07",
    "b.c",
    "x@y.z",
    "1.2.",
    "255",
    "256",
    "0004",
    "4111 ",
    "1111",
    "+1",
]


def is_valid(pii_type, value):
    digits = [int(character) for character in value if character.isdigit()]
    luhn_digits = [
        d * 2 - 9 * (d > 4) if i % 2 else d for i, d in enumerate(reversed(digits))
    ]
    if pii_type == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if pii_type == "card":
        return 16 <= len(digits) <= 19 and sum(luhn_digits) % 10 == 0
    return pii_type == "email" or 8 <= len(digits) <= 15


def reference_spans(text):
    return [
        (pii_type, *match.span())
        for pii_type, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(pii_type, match[0])
    ]


def collect_learned_values(texts, spans_df):
    return {
        (texts[row.doc_id][span.start : span.end], span.kind)
        for row in spans_df.collect()
        for span in row.spans
        if span.learned
    }


@settings(max_examples=2_000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=4, max_size=40).map("".join))
def test_strict_spans_match_reference_regexes(text):
    assert find_strict_spans(text) == reference_spans(text)


def test_strict_spans_skip_invalid_matches_and_handle_long_inputs():
    assert find_strict_spans("999.1.2.3.4 and 4111 1111 1111 1111 7 and +1 234") == []
    assert find_strict_spans("é 4111-1111-1111-1111") == [("card", 2, 21)]
    assert (
        find_strict_spans("7" * 500_000 + " " + "a" * 500_000 + " @b.c" * 50_000) == []
    )


def test_query_includes_all_strict_spans_on_sample(spark, larger_sample_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_rows(larger_sample_dir, "documents")
    }
    rows = queries.personal_data_spans(spark, larger_sample_dir).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == pii_type for span in spans) for pii_type in PII_TYPES
        )
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_bootstrapping_learns_new_patterns_from_discovered_identifiers(spark):
    texts = [f"Please ring +44 20 7946 0{n:03d}" for n in range(200)]
    texts += [f"Please ring 555-01{n:02d}" for n in range(40)]
    texts += [f"Fax: 555-01{n:02d}" for n in range(40)]
    texts += [
        "Fax: (020) 7946 0999",
        "Seen again: (020) 7946 0999.",
        "Order 123-4567 has left",
    ]
    spans_df = find_personal_data(table(spark, enumerate(texts)))
    expected = ["(020) 7946 0999", *(f"555-01{n:02d}" for n in range(40))]
    assert collect_learned_values(texts, spans_df) == {
        (value, "phone") for value in expected
    }
    assert spans_df.where("size(spans) = 0").count() == 1


def test_bootstrapping_ignores_duplicates_stopwords_and_ambiguous_contexts(spark):
    texts = 50 * ["Dial +1 202 555 0100"] + ["Dial 1234567"]
    texts += [f"the +1 202 555 01{n:02d}" for n in range(50)] + ["the 2345678"]
    texts += [f"see +1 202 555 01{n:02d}" for n in range(30)]
    texts += [f"see 192.0.2.{n}" for n in range(30)] + ["see 3456789"]
    assert (
        collect_learned_values(
            texts, find_personal_data(table(spark, enumerate(texts)))
        )
        == set()
    )


def test_custom_seeds_bootstrap_new_pii_type(spark):
    texts = [f"Passport XK{n:06d} was shown" for n in range(30)]
    seed_rows = [(f"XK{n:06d}", "passport") for n in range(25)]
    seeds_df = spark.createDataFrame(seed_rows, "identifier string, kind string")
    spans_df = find_personal_data(table(spark, enumerate(texts)), seeds=seeds_df)
    assert collect_learned_values(texts, spans_df) == {
        (f"XK{n:06d}", "passport") for n in range(30)
    }


def test_redact_masks_only_pii_spans_in_edge_case_rows(spark):
    pii_text = "😀 a@example.com, 192.0.2.1@example.org or +1 (202) 555-0100."
    rows = make_edge_case_documents()
    docs_df = table(spark, [*rows, (1, pii_text), (1, pii_text), (None, pii_text)])
    docs_df = with_conflicting_columns(docs_df)
    redacted_df = redact(docs_df)
    masked_rows = [
        (id_, "😀 [EMAIL], [EMAIL] or [PHONE].", None, None) for id_ in (1, 1, None)
    ]
    assert redacted_df.columns == docs_df.columns
    assert to_sorted_tuples(
        redacted_df.select("doc_id", "text", "lang", "source")
    ) == to_sorted_tuples(rows + masked_rows)
    span_counts = [len(row.spans) for row in find_personal_data(docs_df).collect()]
    assert sorted(span_counts) == [0] * len(rows) + [4, 4, 4]


def test_empty_table_has_no_spans(spark):
    assert find_personal_data(table(spark, [])).collect() == []
