"""Helpers for token id columns, and batch encoding with a per-word cache.

A text's token ids are stored *packed*: as one binary value of little-endian unsigned 32-bit
integers. Spark can hash this format, and ``numpy.frombuffer`` reads it without copying.
"""

import os
from collections.abc import Callable, Iterable, Mapping
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import octet_length, shiftright

from starloom.llm.batches import (
    IS_WHITESPACE_BYTE,
    WordCache,
    Words,
    make_arrow_udf,
    flatten_bytes,
    sizes_to_offsets,
)

PACKED_ID_DTYPE = np.dtype("<u4")

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def tokenizer_path(
    name: str = "byte_bpe_50k.json", directory: str | None = None
) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def count_ids(packed: Column | str) -> Column:
    """Return the number of token ids in a packed value."""
    return shiftright(octet_length(packed), 2).cast("long")


def unpack_ids(packed: Column | str) -> Column:
    """Unpack token ids into an integer array. Null gives an empty array."""

    def unpack(values: pa.Array) -> pa.Array:
        ids, offsets = flatten_ids(values)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))

    return make_arrow_udf(unpack, "array<int>")(packed)


def flatten_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of a batch of packed values and the per-value offsets."""
    data, offsets = flatten_bytes(packed)
    return data.view(PACKED_ID_DTYPE), offsets // PACKED_ID_DTYPE.itemsize


def supports_wordwise_encoding(config: Mapping[str, Any]) -> bool:
    """Check whether a tokenizer config is plain byte-level BPE, whose tokens never span words."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["model"]["type"] == "BPE"
        and not config["model"].get("dropout")
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or any(map(str.isspace, token["content"]))
            for token in config["added_tokens"]
        )
    )


class WordwiseEncoder:
    """Encodes texts from cached per-word token ids. Requires :func:`supports_wordwise_encoding`.

    Byte-level pre-tokenisation always splits before the last whitespace character preceding a
    visible character, and handles the two sides independently. The only exception is an added
    token, which terminates the text segment before it, so texts are never split before a
    possible added token.
    """

    def __init__(
        self, encode_words: Callable[[pa.Array], pa.Array], added_tokens: Iterable[str]
    ):
        self._packed = WordCache(encode_words, pa.large_binary())
        self._first_bytes = np.arange(256) > ord(" ")
        self._first_bytes[
            [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in added_tokens)]
        ] = False

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        words = Words.of(texts, self._first_bytes)
        ids, offsets = flatten_ids(self._packed(words.distinct).take(words.codes))
        return ids, offsets[words.bounds]

    def can_follow(self, words: pa.Array) -> np.ndarray:
        """Flag words that start at a split point, and so encode the same after any other word."""
        data, offsets = flatten_bytes(words)
        first_byte, second_byte = (
            data.take(offsets[:-1] + i, mode="clip") for i in (0, 1)
        )
        return (
            (np.diff(offsets) > 1)
            & IS_WHITESPACE_BYTE[first_byte]
            & self._first_bytes[second_byte]
        )


def flatten(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate lists of token ids and return them with the per-list offsets."""
    sizes = np.fromiter(map(len, id_lists), np.int64)
    return np.fromiter(
        chain.from_iterable(id_lists), PACKED_ID_DTYPE
    ), sizes_to_offsets(sizes)
