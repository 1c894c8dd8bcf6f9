"""PII detection and redaction using strict formats and bootstrapped context patterns.

Emails, IP addresses, card numbers and phone numbers that match a strict format are the seeds. The
words around them become patterns, and Spark iteratively scores the bipartite graph of patterns
and identifiers, following Agichtein and Gravano, "Snowball" (2000). A trusted pattern labels the
other identifiers it matches, such as a phone number without its country code. Those in turn
support further patterns, until no new identifiers are found.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from starloom.llm.batches import make_arrow_udf, map_texts, sanitize_text
from starloom.llm.corpus import COMMON_WORDS
from starloom.operators.joins import lookup
from starloom.sources.scratch import Scratch

PII_TYPES = ("email", "ip", "card", "phone")

# Strict formats. Emails are matched backwards from the domain, and IP addresses only from the
# start of a number, which gives the leftmost matches without quadratic time on long runs.
_EMAIL_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+")
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_IP_OCTET = re.compile(r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Candidate identifiers: a long number with separators, or a word containing a digit, an at sign
# or an obfuscated at sign such as "[at]".
_IDENTIFIER = re.compile(
    r"""(?<![\w.%+@-])(?:
        [(+]?[0-9][0-9\ ()./-]{5,30}[0-9](?![\w@])
      | (?=[\w.%+-]*?(?:[0-9@]|\ ?[\[(]at[\])]))
        [\w.%+@-]*\w(?:\ ?[\[(](?:at|dot)[\])]\ ?[\w.-]*\w)*
    )""",
    re.VERBOSE,
)
_IDENTIFIER_PREFILTER = re.compile(r"[0-9@(\[]")
_AT_SIGN = re.compile(r"@|[\[(]at[\])]")
_WORD = re.compile(r"[^\W\d_]+")
_NON_DIGITS = re.compile(r"[^0-9]+")
_MIN_IDENTIFIER_LENGTH = 6
_CONTEXT_CHARACTERS = 48

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_MENTION_TYPE = pa.struct(
    [*_SPAN_TYPE, ("identifier", pa.string()), ("patterns", pa.list_(pa.string()))]
)
_MENTIONS_DDL = (
    "array<struct<kind: string, start: long, end: long, identifier: string, "
    "patterns: array<string>>>"
)


class Span(NamedTuple):
    """A half-open range ``[start, end)`` of a text, in code points."""

    kind: str | None
    start: int
    end: int


@dataclass(frozen=True)
class BootstrapConfig:
    """Scoring parameters for patterns. A pattern is trusted at ``least_confidence`` or above.

    A pattern's confidence is the summed confidence of its distinct identifiers of the dominant
    kind, divided by ``known_count + unknown_weight * unknown_count + doubt``, where ``doubt`` is a
    smoothing term.
    """

    least_confidence: float = 0.8
    unknown_weight: float = 0.25
    doubt: float = 2.0


def find_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``doc_id`` and the PII ``spans`` found in its full ``text``.

    A span has ``kind``, ``start``, ``end`` and ``learned``, which is false for strict matches.
    Spans are sorted by kind, with :data:`PII_TYPES` first, and then by start. ``seeds`` optionally
    supplies known ``identifier`` values of any ``kind``.

    A null or empty text has no spans. Duplicate rows, duplicate ids and null ids each get the spans
    of their own text, and duplicates add no weight to a pattern. Other columns are ignored, and
    empty input returns an empty result.
    """
    return _with_spans(docs, col("doc_id"), config, seeds)


def redact(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Replace the spans found by :func:`find_personal_data` with tags such as ``[EMAIL]``.

    All rows are returned. Overlapping spans are merged into one tag. Texts without spans, including
    nulls, are unchanged.
    """

    def redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_spans, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    annotated = _with_spans(docs, struct("*").alias("row"), config, seeds)
    text_to_redact = when(size("spans") > 0, sanitize_text("row.text"))
    text = coalesce(
        make_arrow_udf(redact_batch, "string")(text_to_redact, "spans"), "row.text"
    )
    return annotated.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def bootstrap_identifiers(
    graph: DataFrame, seeds: DataFrame, config: BootstrapConfig, scratch: Scratch
) -> DataFrame:
    """Return the seeds and each ``identifier`` learned from them, with ``kind`` and ``confidence``.

    ``graph`` holds the distinct (``pattern``, ``identifier``) pairs.
    """
    known = seeds.groupBy("identifier").agg(F.min("kind").alias("kind"))
    known = scratch.keep(known.withColumn("confidence", lit(1.0)))
    while True:
        labelled_edges = lookup(graph, known, "identifier")
        trusted_patterns = scratch.keep(
            _select_trusted_patterns(labelled_edges, config)
        )
        candidates = lookup(
            labelled_edges.where("kind IS NULL"), trusted_patterns, "pattern", "inner"
        )
        new_identifiers = candidates.groupBy("identifier").agg(
            F.max("finding").alias("finding")
        )
        new_identifiers = scratch.keep(
            new_identifiers.select("identifier", "finding.*")
        )
        if new_identifiers.isEmpty():
            return known
        known = scratch.keep(known.unionByName(new_identifiers))


def find_strict_spans(text: str) -> list[Span]:
    """Return the leftmost, non-overlapping matches of each strict format that pass validation."""
    spans, last_end = [], 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        prefix = text[
            max(last_end, text.rfind("@", 0, domain.start())) : domain.start()
        ]
        if local_part := _EMAIL_LOCAL_PART.match(prefix[::-1]):
            spans.append(Span("email", domain.start() - local_part.end(), domain.end()))
            last_end = domain.end()
    for kind, pattern, is_valid in (
        ("ip", _IP, lambda value: all(map(_IP_OCTET.fullmatch, value.split(".")))),
        ("card", _CARD, _is_valid_card_number),
        ("phone", _PHONE, lambda value: 8 <= len(_NON_DIGITS.sub("", value)) <= 15),
    ):
        matches = pattern.finditer(text)
        spans += (Span(kind, *match.span()) for match in matches if is_valid(match[0]))
    return spans


def _with_spans(
    docs: DataFrame,
    passthrough_col: Column,
    config: BootstrapConfig,
    seeds: DataFrame | None,
) -> DataFrame:
    """Return ``passthrough_col`` and the PII ``spans`` for each row."""
    scratch = Scratch(docs.sparkSession)
    text_key = expr("struct(doc_id, xxhash64(text) AS content) AS text_key")
    # Explode the UDF result directly. With a named column, Spark would infer a filter and
    # evaluate the UDF twice.
    mention_cols = inline(map_texts(_find_mentions, "text", _MENTIONS_DDL))
    mentions = scratch.keep(docs.select(text_key, mention_cols))

    strict_mentions = mentions.where("kind IS NOT NULL")
    all_seeds = strict_mentions.select("identifier", "kind")
    if seeds is not None:
        user_seeds = seeds.selectExpr(
            "lower(identifier) AS identifier", "kind"
        ).dropna()
        all_seeds = all_seeds.unionByName(user_seeds)
    graph = mentions.select(
        "identifier", explode("patterns").alias("pattern")
    ).distinct()
    known = bootstrap_identifiers(scratch.keep(graph), all_seeds, config, scratch)
    learned_mentions = lookup(
        mentions.where("kind IS NULL").drop("kind"), known, "identifier", "inner"
    )

    spans = strict_mentions.unionByName(learned_mentions, allowMissingColumns=True)
    kind_rank = array_position(
        array_append(lit(list(PII_TYPES)), col("kind")), col("kind")
    )
    span = expr("struct(kind, start, end, confidence IS NOT NULL AS learned) AS span")
    sorted_spans = sort_array(collect_set(struct(kind_rank, span)))["span"]
    spans_by_text = scratch.keep(
        spans.groupBy("text_key").agg(sorted_spans.alias("spans"))
    )
    joined = lookup(
        docs.select(text_key, passthrough_col), spans_by_text, "text_key"
    ).drop("text_key")
    return joined.withColumn("spans", coalesce("spans", array()))


def _select_trusted_patterns(
    labelled_edges: DataFrame, config: BootstrapConfig
) -> DataFrame:
    by_kind = labelled_edges.groupBy("pattern", "kind").agg(
        F.sum("confidence").alias("support"),
        expr(f"count(*) * if(kind IS NULL, {config.unknown_weight}D, 1) AS weight"),
    )
    confidence = F.max("support") / (F.sum("weight") + config.doubt)
    dominant_kind = F.max(struct("support", "kind"))["kind"]
    prediction = struct(
        F.round(confidence, 9).alias("confidence"), dominant_kind.alias("kind")
    )
    scored = by_kind.groupBy("pattern").agg(prediction.alias("finding"))
    return scored.where(col("finding.confidence") >= config.least_confidence)


def _find_mentions(texts: pa.Array) -> pa.Array:
    return pa.array(
        [list(_iter_mentions(text)) for text in texts.to_pylist()],
        pa.list_(_MENTION_TYPE),
    )


def _iter_mentions(text: str) -> Iterator[tuple]:
    """Yield strict matches and other candidate identifiers, each with its value and patterns."""
    if not _IDENTIFIER_PREFILTER.search(text):
        return
    spans = sorted(find_strict_spans(text), key=lambda span: span.start)
    starts = [span.start for span in spans]
    running_max_end = list(accumulate((span.end for span in spans), max, initial=0))
    for match in _IDENTIFIER.finditer(text):
        start, end = match.span()
        if (
            end - start >= _MIN_IDENTIFIER_LENGTH
            and running_max_end[bisect_left(starts, end)] <= start
        ):
            spans.append(Span(None, start, end))
    for span in spans:
        yield *span, text[span.start : span.end].lower(), _extract_context_patterns(
            text, span
        )


def _extract_context_patterns(text: str, span: Span) -> list[str]:
    """Build patterns from a span's shape and surrounding words, skipping stopword-only contexts."""
    value = text[span.start : span.end]
    shape = "@" if _AT_SIGN.search(value) else "a9" if _WORD.search(value) else "9"
    before = _WORD.findall(
        text[max(span.start - _CONTEXT_CHARACTERS, 0) : span.start].lower()
    )
    after = _WORD.findall(text[span.end : span.end + _CONTEXT_CHARACTERS].lower())
    contexts = [
        (before[-1:], []),
        (before[-2:], []),
        (before[-1:], after[:1]),
        ([], after[:2]),
    ]
    return [
        " ".join([*left, f"<{shape}>", *right])
        for left, right in contexts
        if not COMMON_WORDS.issuperset(left + right)
    ]


def _is_valid_card_number(value: str) -> bool:
    digits = [int(digit) for digit in reversed(_NON_DIGITS.sub("", value))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _redact_spans(text: str | None, spans: list[dict]) -> str | None:
    if text is None:
        return None
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
