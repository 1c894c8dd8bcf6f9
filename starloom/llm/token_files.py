"""Read and write a corpus as flat binary token files that a trainer can memory-map.

A dataset is a directory of shards in ascending ``doc_id`` order. Each shard has three little-endian
files: ``NAME.tokens`` (unsigned 16-bit ids, or 32-bit for a larger vocabulary), ``NAME.offsets``
(unsigned 64-bit: each document's start offset in the shard, then the final end offset) and
``NAME.docs`` (signed 64-bit document ids). The Parquet table ``manifest`` lists the shards, each
with its ``base``: the total number of tokens in all preceding shards.

Every task attempt writes to a unique file name, and a shard is committed only once the manifest
lists it. A lost executor or a speculative task therefore leaves, at worst, orphaned files.
"""

import json
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import chain
from pathlib import Path
from typing import Any
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer

from starloom.llm.batches import (
    to_binary_array,
    flatten_bytes,
    map_batches,
    sizes_to_offsets,
    iter_slices,
    iter_text_slices,
    sanitize_text,
)
from starloom.llm.token_ids import (
    PACKED_ID_DTYPE,
    WordwiseEncoder,
    flatten,
    supports_wordwise_encoding,
)
from starloom.sources.folders import HadoopDirectory

_MANIFEST_SCHEMA = (
    "shard int, name string, dtype string, documents long, null_ids long, tokens long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_LINE_WORDS = 24


class LibraryEncoder:
    """Wrapper around ``tokenizers`` that caches ids per word when this gives identical output."""

    def __init__(self, description: str):
        self._description = description

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._description)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _wordwise(self) -> WordwiseEncoder | None:
        config = json.loads(self._description)
        added_tokens = [token["content"] for token in config["added_tokens"]]
        return (
            WordwiseEncoder(self._encode_words, added_tokens)
            if supports_wordwise_encoding(config)
            else None
        )

    @cached_property
    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The length in bytes of each byte-level token, indexed by token id."""
        vocabulary = self._tokenizer.get_vocab()
        byte_lengths = np.zeros(self.largest_id + 1, np.int64)
        byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            byte_lengths[token_id] = len(token.content.encode())
        return byte_lengths

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if self._wordwise:
            return self._wordwise(texts)
        return flatten(self._encode_each(texts.to_pylist()))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Join words into lines, encode the lines, then split the ids back out per word.

        This amortises the per-call overhead, which is as large as the cost of encoding a word.
        """
        data, offsets = flatten_bytes(words)
        starts_line = ~self._wordwise.can_follow(words)
        starts_line[::_LINE_WORDS] = True
        lines = to_binary_array(data, offsets[np.append(starts_line, True)]).view(
            pa.large_string()
        )
        ids, _ = flatten(self._encode_each(lines.to_pylist()))
        return to_binary_array(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        # Avoid the batch API, which would start one thread per machine core in every task.
        return [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def write_token_files(
    docs: DataFrame, location: str, tokenizer_file: str, end_id: int
) -> None:
    """Tokenise each ``text``, append ``end_id``, and write the token ids as a new dataset.

    A null or empty text is stored as just ``end_id``. Null document ids sort first. Rows with a
    duplicate ``doc_id`` are all written, in a deterministic order based on their text. Empty input
    gives an empty manifest, and other columns are ignored. Fails if ``location`` already contains
    a dataset.
    """
    spark = docs.sparkSession
    directory = HadoopDirectory(spark, location)
    encoder = spark.sparkContext.broadcast(
        LibraryEncoder(Path(tokenizer_file).read_text("utf-8"))
    )
    sort_keys = ["doc_id", xxhash64("text")]
    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)

    shards = map_batches(
        texts,
        partial(_write_shard, directory.location, encoder, end_id),
        _MANIFEST_SCHEMA,
    )
    base_offset = F.sum("tokens").over(Window.orderBy("shard")) - col("tokens")
    shards.withColumn("base", base_offset).write.parquet(directory.path("manifest"))


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Read one row per document: ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    The ids are packed (see :mod:`starloom.llm.token_ids`) and include the end id.
    """
    directory = HadoopDirectory(spark, location)
    manifest = spark.read.schema(f"{_MANIFEST_SCHEMA}, base long").parquet(
        directory.path("manifest")
    )
    max_shard_id = manifest.agg(F.max("shard")).first()[0] or 0
    partitioned_by_shard = manifest.repartitionById(max_shard_id + 1, "shard")
    return map_batches(
        partitioned_by_shard,
        partial(_read_shards, directory.location),
        _DOCUMENT_SCHEMA,
    )


def _write_shard(
    location: str, encoder: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream one sorted partition to its shard files and yield its manifest row."""
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    shard_name = f"shard-{partition_id:06d}-{uuid4().hex}"
    dtype = "<u2" if max(encoder.value.largest_id, end_id) < 1 << 16 else "<u4"
    file_system, root = _resolve_file_system(location)
    file_system.create_dir(root)

    doc_count = null_id_count = token_count = 0
    with (
        file_system.open_output_stream(f"{root}/{shard_name}.tokens") as token_file,
        file_system.open_output_stream(f"{root}/{shard_name}.offsets") as offset_file,
        file_system.open_output_stream(f"{root}/{shard_name}.docs") as doc_file,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for chunk in chain([first_chunk], chunks):
            ids, offsets = encoder.value.encode(chunk["text"])
            end_offsets = token_count + np.cumsum(np.diff(offsets) + 1)
            token_file.write(np.insert(ids.astype(dtype), offsets[1:], end_id))
            offset_file.write(end_offsets.astype("<u8"))
            doc_file.write(chunk["doc_id"].fill_null(0).to_numpy().astype("<i8"))
            doc_count += len(chunk)
            null_id_count += chunk["doc_id"].null_count
            token_count = int(end_offsets[-1])
    yield pa.record_batch(
        {
            "shard": pa.array([partition_id], pa.int32()),
            "name": [shard_name],
            "dtype": [dtype],
            "documents": [doc_count],
            "null_ids": [null_id_count],
            "tokens": [token_count],
        }
    )


def _read_shards(
    location: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in batch.to_pylist():
            yield from _read_shard(location, shard)


def _read_shard(location: str, shard: dict[str, Any]) -> Iterator[pa.RecordBatch]:
    file_system, root = _resolve_file_system(location)
    with (
        file_system.open_input_file(f"{root}/{shard['name']}.tokens") as token_file,
        file_system.open_input_file(f"{root}/{shard['name']}.offsets") as offset_file,
        file_system.open_input_file(f"{root}/{shard['name']}.docs") as doc_file,
    ):
        offsets = np.frombuffer(offset_file.read_buffer(), "<i8")
        doc_ids = np.frombuffer(doc_file.read_buffer(), "<i8")
        dtype = np.dtype(shard["dtype"])
        for row_slice in iter_slices(offsets):
            bounds = offsets[row_slice.start : row_slice.stop + 1]
            num_bytes = int(bounds[-1] - bounds[0]) * dtype.itemsize
            ids = np.frombuffer(
                token_file.read_buffer(num_bytes), dtype, bounds[-1] - bounds[0]
            )
            is_null = np.arange(row_slice.start, row_slice.stop) < shard["null_ids"]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids[row_slice], mask=is_null),
                    "start": shard["base"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": to_binary_array(
                        ids.astype(PACKED_ID_DTYPE), bounds - bounds[0]
                    ).cast(pa.binary()),
                }
            )


def _resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop URI.

    Local or mounted files are memory-mapped; others are streamed.
    """
    if location.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), location.removeprefix("file:")
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
