"""Utilities for Arrow text batches: UDF application and vectorized word splitting."""

from __future__ import annotations

import pickle
import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from prodrome.llm.arrays import bounded_slices, lengths_to_offsets

BATCH_BYTES = 4 * 2**20

WHITE_SPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


class WorkerCachedBroadcast:
    """A broadcast value that each Python worker deserializes once and caches across tasks."""

    def __init__(self, spark: SparkSession, value: object):
        self._box = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    def get(self):
        cache = self._box.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache.pop("pickled"))
        return cache["value"]


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, in batches of a few megabytes.

    No other column leaves the JVM. The function is broadcast, so any state it captures must be bounded in size.
    """
    broadcast_func = WorkerCachedBroadcast(spark, func)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in bounded_slices(byte_lengths(texts), BATCH_BYTES):
                yield broadcast_func.get()(texts[row_slice])
            pa.default_memory_pool().release_unused()

    return F.arrow_udf(apply, return_type)(sanitized_text())


def text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, in order, into blocks of up to ``block_bytes`` of ``text``. An oversized text gets its own block."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        # The fixed per-row overhead bounds the block size even when all texts are empty.
        blocks = [
            table[rows].to_batches()
            for rows in bounded_slices(byte_lengths(table["text"]) + 16, block_bytes)
        ]
        pending = blocks.pop() if blocks else []
        yield from map(pa.concat_batches, blocks)
    if pending:
        yield pa.concat_batches(pending)


def byte_lengths(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.binary_length(texts).to_numpy()


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes, and the offsets of the texts."""
    _, offset_buffer, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from a byte buffer and offsets. The inverse of `to_byte_buffer`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_python_list(texts: pa.Array) -> list:
    """Convert the texts to a Python list, several times faster than ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def is_in_byte_set(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that are in ``byte_set``."""
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in byte_set for byte in range(256))), bool
    )


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace non-ASCII punctuation, whitespace and symbols with spaces."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\p{L}\p{M}\p{N}]", " "
    )


def hash_texts(texts: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_python_list(texts)), np.uint64, len(texts)
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words of a text batch. Text ``i`` has vocabulary indices ``ids[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.LargeBinaryArray
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.LargeBinaryArray, offsets: np.ndarray) -> TokenizedTexts:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> TokenizedTexts:
        """Split the texts into words: maximal runs of non-separator bytes. Separators must be ASCII."""
        data, text_offsets = to_byte_buffer(texts)
        in_word = ~is_in_byte_set(data, separators)
        continues_word = np.zeros(len(data) + 1, bool)
        np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word > continues_word[:-1])
        ends = np.flatnonzero(in_word > continues_word[1:])
        words = from_bytes(data[in_word], lengths_to_offsets(ends - starts + 1))
        return cls.of(words, np.searchsorted(starts, text_offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word occurrence. Hashes are stable across batches."""
        return hash_texts(self.vocabulary)[self.ids]

    def n_left(self) -> np.ndarray:
        """For each word occurrence, return the number of words remaining in its text, including itself."""
        return np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(
            len(self.ids)
        )
