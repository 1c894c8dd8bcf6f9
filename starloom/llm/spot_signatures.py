"""Document fingerprinting with spot signatures, using only built-in DataFrame functions.

A spot signature is an anchor (a stop word) plus the chain of content words that follows it. These
are common in prose but rare in menus or lists, so they capture a document's main content. The
method is from Theobald et al., "SpotSigs" (2008): signature sets are partitioned by size, and only
pairs that can still reach the similarity threshold are compared.
"""

import math
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    lpad,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from starloom.llm.corpus import COMMON_WORDS
from starloom.llm.grouping import with_component_id, with_component_root
from starloom.operators.joins import lookup
from starloom.sources.scratch import Scratch


@dataclass(frozen=True)
class SpotSigsConfig:
    """Settings for signature extraction and matching.

    Chains use every ``spacing``-th content word. Two sets match when their Jaccard similarity is
    at least ``threshold``.
    """

    anchors: Collection[str] = COMMON_WORDS
    chain_words: int = 2
    spacing: int = 1
    threshold: float = 0.8


def compute_signatures(
    text: Column | str, config: SpotSigsConfig = SpotSigsConfig()
) -> Column:
    """Return the sorted, distinct 64-bit hashes of all spot signatures in a text.

    Case and punctuation are ignored. If no anchor is followed by a content word, every word
    starts a chain. A text without words is hashed as a single signature, and null is treated as
    an empty string.
    """
    text = coalesce(text, lit(""))
    chain_offsets = [config.spacing * i - 1 for i in range(1, config.chain_words + 1)]

    def is_anchor(word: Column) -> Column:
        return word.isin(sorted(config.anchors))

    def hash_anchored_chains(words: Column) -> Column:
        anchor_positions = array_compact(
            transform(words, lambda word, pos: when(is_anchor(word), pos))
        )

        def hash_chains(content_words: Column) -> Column:
            # The n-th anchor, at position p, is preceded by p - n content words.
            def hash_chain(pos: Column, anchor_idx: Column) -> Column:
                chain = [
                    get(content_words, pos - anchor_idx + offset)
                    for offset in chain_offsets
                ]
                return when(
                    pos - anchor_idx < F.size(content_words),
                    xxhash64(words[pos], *chain),
                )

            return array_compact(transform(anchor_positions, hash_chain))

        return _evaluate_once(
            F.filter(words, lambda word: ~is_anchor(word)), hash_chains
        )

    def hash_with_fallback(words: Column) -> Column:
        unanchored = transform(
            words,
            lambda word, pos: xxhash64(
                word, *(get(words, pos + 1 + offset) for offset in chain_offsets)
            ),
        )
        fallback = when(F.size(words) > 0, unanchored).otherwise(array(xxhash64(text)))
        return _evaluate_once(
            hash_anchored_chains(words),
            lambda x: when(F.size(x) > 0, x).otherwise(fallback),
        )

    words = regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return sort_array(array_distinct(_evaluate_once(words, hash_with_fallback)))


def signatures_to_hex(signature_set: Column | str) -> Column:
    """Encode a signature set as a single string, with 16 hex digits per signature."""
    hex_strings = transform(
        signature_set, lambda signature: lpad(F.hex(signature), 16, "0")
    )
    return lower(array_join(hex_strings, ""))


def length_class(size: Column, threshold: float) -> Column:
    """Return the length class of a set size. Matching sets are in the same or adjacent classes."""
    return floor(log(size) / (1e-9 - math.log(threshold)))


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two signature sets."""
    intersection_size = F.size(array_intersect(left, right))
    return _evaluate_once(
        intersection_size,
        lambda overlap: overlap / (F.size(left) + F.size(right) - overlap),
    )


def is_match(left: Column, right: Column, threshold: float) -> Column:
    """Check whether the Jaccard similarity of two sets is at least ``threshold``.

    The intersection is computed only for pairs that pass the size filter.
    """
    is_candidate = _passes_size_filter(F.size(left), F.size(right), threshold)
    return when(is_candidate, jaccard(left, right) >= threshold).otherwise(False)


def compare_texts(
    df: DataFrame,
    text_col: str,
    other_cols: Sequence[str],
    config: SpotSigsConfig = SpotSigsConfig(),
) -> DataFrame:
    """Fingerprint ``text_col`` and compare it with each of ``other_cols`` in the same row.

    The result contains the input as the struct ``row``, the ``fingerprint``, its ``length_class``
    and the struct ``compared``. That struct has one field per compared column, holding its
    ``fingerprint``, the Jaccard similarity (``likeness``, 0 to 1) and a ``match`` flag. Identical
    texts have similarity 1, including empty and null ones. Rows are processed independently.
    """
    signature_cols = [
        compute_signatures(name, config).alias(f"set_{i}")
        for i, name in enumerate([text_col, *other_cols])
    ]
    reference = col("set_0")

    def build_comparison(other: Column) -> Column:
        return struct(
            signatures_to_hex(other).alias("fingerprint"),
            jaccard(reference, other).alias("likeness"),
            is_match(reference, other, config.threshold).alias("match"),
        )

    comparisons = [
        build_comparison(col(f"set_{i}")).alias(name)
        for i, name in enumerate(other_cols, 1)
    ]
    return df.select(struct("*").alias("row"), *signature_cols).select(
        "row",
        signatures_to_hex(reference).alias("fingerprint"),
        length_class(F.size(reference), config.threshold).alias("length_class"),
        struct(*comparisons).alias("compared"),
    )


def find_matching_groups(
    docs: DataFrame, config: SpotSigsConfig = SpotSigsConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``component_id``, the smallest id connected to it by matches.

    Identical signature sets are deduplicated first. Each set is compared with its bucket's
    representative, and then only with the sets in that bucket that are still in another
    component. No match is missed, and a large group of near-duplicates costs about one comparison
    per document.

    Null and empty texts match each other. Rows with duplicate ids are each matched on their own
    text, and a group containing only null ids has a null ``component_id``. Other columns are
    ignored, and empty input gives an empty result.
    """
    scratch = Scratch(docs.sparkSession)
    doc_signatures = docs.select(
        "doc_id", compute_signatures("text", config).alias("members")
    )
    doc_signatures = scratch.keep(
        doc_signatures.withColumn("node", expr("unhex(md5(string(members)))"))
    )
    signature_sets = scratch.keep(
        doc_signatures.select("node", "members").dropDuplicates(["node"])
    )
    bucketed = scratch.keep(_assign_buckets(signature_sets, config.threshold))

    representatives = bucketed.groupBy("bucket").agg(
        F.min(struct("node", "size")).alias("other")
    )
    initial_candidates = lookup(bucketed, representatives, "bucket", "inner")
    initial_edges = scratch.keep(
        _verify_candidates(initial_candidates, signature_sets, config.threshold)
    )

    with_roots = scratch.keep(with_component_root(bucketed, initial_edges, scratch))
    bucket_components = with_roots.selectExpr(
        "bucket", "struct(bucket, root) AS rival"
    ).distinct()
    members = with_roots.selectExpr(
        "struct(bucket, root) AS rival", "struct(node, size) AS other"
    )
    cross_component = lookup(with_roots, bucket_components, "bucket", "inner").where(
        "rival.root < root"
    )
    extra_edges = _verify_candidates(
        lookup(cross_component, members, "rival", "inner"),
        signature_sets,
        config.threshold,
    )

    edges = initial_edges.unionByName(extra_edges)
    return with_component_id(
        doc_signatures.select("doc_id", "node"), "doc_id", edges, scratch
    ).drop("node")


def _assign_buckets(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Bucket sets by signature and length class, so that matching sets share at least one bucket.

    Uses prefix filtering: if at most k of a set's signatures can be missing from a match, it is
    enough to index its k + 1 rarest.
    """
    postings = signature_sets.selectExpr(
        "node", "size(members) AS size", "explode(members) AS signature"
    )
    shared_signatures = postings.groupBy("signature").count().where("count > 1")
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "signature")
    ranked = lookup(postings, shared_signatures, "signature", "inner")
    ranked = ranked.withColumn("rank", row_number().over(frequency_window))
    rarest = ranked.where(col("rank") >= col("size") * threshold - 1e-9)
    base_class = length_class(col("size"), threshold)
    buckets = array(*(xxhash64("signature", base_class + offset) for offset in (0, 1)))
    return rarest.select("node", "size", explode(buckets).alias("bucket"))


def _verify_candidates(
    candidates: DataFrame, signature_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the distinct (``node``, ``other.node``) pairs whose signature sets match."""
    size_filtered = candidates.where(
        _passes_size_filter(col("size"), col("other.size"), threshold)
    )
    pairs = (
        size_filtered.selectExpr("node", "other.node AS other")
        .where("node <> other")
        .distinct()
    )
    pairs = lookup(pairs, signature_sets, "node", "inner")
    pairs = lookup(
        pairs, signature_sets.toDF("other", "other_members"), "other", "inner"
    )
    similarity = jaccard(col("members"), col("other_members"))
    return pairs.where(similarity >= threshold).select("node", "other")


def _passes_size_filter(
    left_size: Column, right_size: Column, threshold: float
) -> Column:
    is_adjacent = (
        F.abs(length_class(left_size, threshold) - length_class(right_size, threshold))
        <= 1
    )
    return is_adjacent & (
        least(left_size, right_size) / greatest(left_size, right_size) >= threshold
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of at every reference in a lambda."""
    return transform(array(value), func)[0]
