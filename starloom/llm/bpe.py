"""Byte-level BPE without a merge loop: a backtracking encoder and a table-driven decoder.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the encoding
of its own text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The encoder
therefore takes the longest matching token that is compatible with the previous one, falls back to
shorter matches, and backtracks when none fits. Each position can fail at most once, so encoding
time is linear in the text length.
"""

import json
import re
from functools import cache, cached_property, lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from tokenizers import Regex, normalizers

from starloom.llm.batches import (
    make_arrow_udf,
    to_binary_array,
    flatten_bytes,
    map_texts,
    sizes_to_offsets,
    to_string_list,
)
from starloom.llm.token_ids import (
    WordwiseEncoder,
    flatten_ids,
    flatten,
    supports_wordwise_encoding,
)

# Byte-level pre-tokenizer regex (L: letters, N: numbers, S: whitespace). Merges never span pieces.
_PRETOKENIZER_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)

_PAIR_CACHE_SIZE = 200_000


@cache
def _character_ranges(name: str) -> str:
    """Expand a character class, as defined by the tokenizers library, into ranges for ``re``.

    Regex engines use different Unicode versions and would otherwise split new letters differently.
    """
    # The four Unicode planes that contain scripts, excluding surrogates.
    characters = (
        np.r_[:0xD800, 0xE000:0x40000].astype("<u4").tobytes().decode("utf-32-le")
    )
    matched_chars = normalizers.Replace(Regex(f"[^{name}]+"), "").normalize_str(
        characters
    )
    code_points = np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)


def _build_unicode_to_byte_map() -> dict[int, int]:
    """Map the vocabulary's placeholders (U+0100 onwards) back to space and non-printable bytes."""
    escaped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return dict(enumerate(escaped_bytes, start=0x100))


class MergeRules:
    """A vocabulary's BPE merge rules, indexed for the backtracking encoder.

    Tokens and pieces are strings with one Latin-1 character per byte.
    """

    def __init__(self, ids: dict[str, int], merges: list[tuple[str, str]]):
        self._rule_of_pair = {
            (ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)
        }
        self._made_from = {
            ids[a + b]: (rank, ids[a], ids[b]) for rank, (a, b) in enumerate(merges)
        }
        self._never = len(merges)
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

        vocab = {
            text: id_
            for text, id_ in ids.items()
            if len(text) == 1 or id_ in self._made_from
        }
        self._matcher = ahocorasick.Automaton()
        for text in vocab:
            prefixes = (text[:length] for length in range(len(text), 0, -1))
            candidates = tuple(
                (vocab[prefix], len(prefix)) for prefix in prefixes if prefix in vocab
            )
            self._matcher.add_word(text, (len(text) - 1, candidates))
        self._matcher.make_automaton()

    def encode(self, piece: str) -> list[int]:
        """Return the token IDs that applying the merges in rank order would produce."""
        # A later match at the same start is longer, and its candidates include the shorter ones.
        candidates = [()] * len(piece) + [None]
        for end_index, (end_offset, tokens) in self._matcher.iter(piece):
            candidates[end_index - end_offset] = tokens

        ids, starts, position = [], [], 0
        while position < len(piece):
            for token, length in candidates[position]:
                if candidates[position + length] != () and (
                    not ids or self._compatible(ids[-1], token)
                ):
                    ids.append(token)
                    starts.append(position)
                    position += length
                    break
            else:
                candidates[position] = ()
                ids.pop()
                position = starts.pop()
        return ids

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE keeps two adjacent tokens separate, with no merge across them.

        Undoes their merges in reverse rank order and checks each pair at the token boundary.
        """
        rank_limit = self._never
        while self._rule_of_pair.get((left, right), self._never) >= rank_limit:
            left_rank, _, left_suffix = self._made_from.get(left, (-1, left, left))
            right_rank, right_prefix, _ = self._made_from.get(right, (-1, right, right))
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False


class Vocabulary:
    """Encodes and decodes batches according to a byte-level BPE tokenizer's JSON definition."""

    def __init__(self, description: str):
        config = json.loads(description)
        model = config["model"]
        unicode_to_byte = _build_unicode_to_byte_map()
        if not supports_wordwise_encoding(config) or model.get("ignore_merges"):
            raise ValueError("the tokenizer is not plain byte-level BPE")
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        self._rules = [
            (a.translate(unicode_to_byte), b.translate(unicode_to_byte))
            for a, b in pairs
        ]
        self._pieces = _PRETOKENIZER_PATTERN.format(
            L=_character_ranges(r"\p{L}"),
            N=_character_ranges(r"\p{N}"),
            S=_character_ranges(r"\s"),
        )
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._ids = {
            text.translate(unicode_to_byte): id_
            for text, id_ in model["vocab"].items()
            if text not in self._added
        }

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token IDs."""
        return to_binary_array(*self._wordwise(texts)).cast(pa.binary())

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each sequence of packed token IDs to text."""
        ids, id_offsets = flatten_ids(packed_ids)
        data, byte_offsets = flatten_bytes(
            self._table.take(np.minimum(ids, len(self._table) - 1))
        )
        texts = to_binary_array(data, byte_offsets[id_offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def round_trip(self, texts: pa.Array) -> pa.Array:
        """Encode and decode each text, returning a struct of ``ids`` and ``decoded``."""
        packed_ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [packed_ids, self.decode(packed_ids)], ["ids", "decoded"]
        )

    @cached_property
    def _table(self) -> pa.Array:
        """Lookup table from token ID to bytes, with a trailing empty entry for out-of-range IDs."""
        tokens = {id_: text.encode("latin-1") for text, id_ in self._ids.items()}
        tokens |= {id_: text.encode() for text, id_ in self._added.items()}
        tokens_by_id = [tokens.get(id_, b"") for id_ in range(max(tokens) + 2)]
        offsets = sizes_to_offsets(np.array([len(token) for token in tokens_by_id]))
        return to_binary_array(np.frombuffer(b"".join(tokens_by_id), np.uint8), offsets)

    @cached_property
    def _wordwise(self) -> WordwiseEncoder:
        merges = MergeRules(self._ids, self._rules)
        pretokenizer = re.compile(self._pieces)
        added_token_pattern = regex.compile(r"(\L<tokens>)", tokens=list(self._added))

        def encode_ordinary(text: str) -> list[int]:
            ids = []
            for piece in pretokenizer.findall(text):
                ids += merges.encode(piece.encode().decode("latin-1"))
            return ids

        def encode_with_added_tokens(word: str) -> list[int]:
            ids = []
            for part in added_token_pattern.split(word):
                ids += (
                    [self._added[part]]
                    if part in self._added
                    else encode_ordinary(part)
                )
            return ids

        def encode_words(words: pa.Array) -> pa.Array:
            words = to_string_list(words)
            has_added_tokens = self._added and added_token_pattern.search(
                "".join(words)
            )
            encode = encode_with_added_tokens if has_added_tokens else encode_ordinary
            return to_binary_array(*flatten(list(map(encode, words))))

        return WordwiseEncoder(encode_words, self._added)


class BytePairCodec:
    """Column functions for a tokenizer file, which only needs to be readable on the driver.

    Token IDs are packed (see :mod:`starloom.llm.token_ids`). Each row is processed independently,
    regardless of length, and nulls are treated as empty.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        tokenizer_json = Path(tokenizer_file).read_text("utf-8")
        self._vocabulary = spark.sparkContext.broadcast(Vocabulary(tokenizer_json))

    def encode(self, text: Column | str) -> Column:
        """Encode text as token IDs. Added tokens that appear in the text map to their own IDs."""
        return map_texts(
            lambda texts: self._vocabulary.value.encode(texts), text, "binary"
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token IDs to text. Unknown IDs are skipped and invalid UTF-8 becomes U+FFFD."""

        def decode(packed_ids: pa.Array) -> pa.Array:
            return self._vocabulary.value.decode(packed_ids)

        return make_arrow_udf(decode, "string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in one pass, returning a struct of ``ids`` and ``decoded``."""
        return_type = "struct<ids: binary, decoded: string>"
        return map_texts(
            lambda texts: self._vocabulary.value.round_trip(texts), text, return_type
        )
