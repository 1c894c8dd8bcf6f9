"""Utilities for running NumPy code over Arrow text batches in slices of bounded size."""

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Target slice size. Working memory is a small multiple of this, or of a single text if larger.
SLICE_BYTES = 2 << 20

# Lookup table marking the ASCII whitespace byte values.
IS_WHITESPACE_BYTE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls count as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at ``offsets``, given in elements, not bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_string_list(values: pa.Array) -> list[str]:
    """Convert strings to a list, avoiding the per-value scalar objects of ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` per segment, with 0 for empty segments. ``offsets`` must span all values."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def iter_slices(offsets: np.ndarray, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Group consecutive segments into slices exceeding ``target_size`` by at most the last segment."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // target_size, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(offsets) - 1]))


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch of texts by byte size using :func:`iter_slices`."""
    return iter_slices(flatten_bytes(texts)[1])


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to batch slices of sanitized text. Texts are never split."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in iter_text_slices(texts):
                yield func(texts[batch_slice])

    return make_arrow_udf(process_batches, return_type)(sanitize_text(text))


def make_arrow_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create an ``arrow_udf`` after adding this package to the workers' import path."""
    _add_package_to_worker_path()
    return arrow_udf(func, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Call ``mapInArrow`` after adding this package to the workers' import path."""
    _add_package_to_worker_path()
    return df.mapInArrow(func, schema)


def _add_package_to_worker_path() -> None:
    """Add this checkout to the workers' PYTHONPATH. Those without access need the package installed."""
    environment = SparkSession.active().sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


@dataclass(frozen=True)
class Words:
    """Texts split into dictionary-encoded words, so expensive work runs once per distinct word.

    Text ``i`` is the concatenation of ``distinct[codes[bounds[i] : bounds[i + 1]]]``. Each word
    keeps its leading whitespace character, so the split is lossless.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, word_start_mask: np.ndarray = ~IS_WHITESPACE_BYTE
    ) -> "Words":
        """Split before each whitespace byte followed by a byte value set in ``word_start_mask``."""
        data, offsets = flatten_bytes(texts)
        candidates = np.flatnonzero(data[:-1] <= ord(" "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[candidates] = (
            IS_WHITESPACE_BYTE[data[candidates]] & word_start_mask[data[candidates + 1]]
        )
        # Trailing whitespace must not trigger a split based on the first byte of the next text.
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = (
            to_binary_array(data, word_offsets)
            .view(pa.large_string())
            .dictionary_encode()
        )
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            np.searchsorted(word_offsets, offsets),
        )

    def folded(self, strip_pattern: str) -> "Words":
        """Lowercase the words and remove all matches of the RE2 pattern ``strip_pattern``."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(self.distinct), strip_pattern, ""
        )
        normalized = normalized.dictionary_encode()
        return Words(
            normalized.dictionary,
            normalized.indices.to_numpy()[self.codes],
            self.bounds,
        )


class WordCache:
    """Caches the results of ``compute`` for arrays of distinct words, up to about ``capacity`` bytes.

    When full, it evicts the newest quarter of its entries, since frequent words tend to appear early.
    """

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        value_type: pa.DataType,
        capacity: int = 40 << 20,
    ):
        self._compute = compute
        self._capacity = capacity
        self._words = pa.array([], pa.large_string())
        self._values = pa.array([], value_type)

    def __call__(self, words: pa.Array) -> pa.Array:
        # Build the hash table on the input words, the smaller side, so it stays in the CPU cache.
        input_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null()] = pc.indices_nonzero(
            input_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        self._values = pa.concat_arrays(
            [self._values, self._compute(words.take(misses))]
        )
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        values = self._values.take(cache_indices)
        while (
            len(self._words)
            and self._words.nbytes + self._values.nbytes > self._capacity
        ):
            num_retained = len(self._words) * 3 // 4
            self._words, self._values = (
                self._words[:num_retained],
                self._values[:num_retained],
            )
        return values
