"""Flat byte-array representation of texts, for NumPy processing inside Spark tasks.

Each task processes its texts one block at a time. A text larger than the block size gets its own
block, so working memory depends on the longest text rather than the partition size.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wattyard.llm.documents import text_bytes

BLOCK_BYTES = 1 << 20
WHITE_SPACE = b" \t\n\v\f\r"


@dataclass(frozen=True)
class WordOffsets:
    """Byte offsets of the words in a block. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    def array(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash over all bytes of each word, deterministic across tasks."""
        chunk_bounds = sizes_to_bounds((self.lengths + 7) // 8)
        word_ids = bounds_to_group_ids(chunk_bounds)
        offsets = self.starts[word_ids] + 8 * (
            np.arange(chunk_bounds[-1]) - chunk_bounds[word_ids]
        )
        remaining = (self.ends[word_ids] - offsets).astype(np.uint64)
        values = sliding_uint64(self.data)[offsets] << 8 * (
            8 - np.minimum(remaining, 8)
        )
        return sum_by_group(splitmix64(splitmix64(values) + remaining), chunk_bounds)


@dataclass(frozen=True)
class Block:
    """Consecutive texts in one buffer. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: bytes
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def texts(self) -> list[bytes]:
        return [self.data[start:end] for start, end in pairwise(self.bounds.tolist())]

    def lower(self) -> "Block":
        """Return a copy of the block with only ASCII letters lowercased."""
        return Block(self.data.lower(), self.bounds)

    def words(self, separators: bytes = WHITE_SPACE) -> WordOffsets:
        """Split each text into words: maximal runs of bytes that are not in ``separators``."""
        table = bytes(code not in separators for code in range(256))
        in_word = np.frombuffer(self.data.translate(table), bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return WordOffsets(
            self.data, starts, ends, np.searchsorted(starts, self.bounds)
        )


def iter_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[slice, Block]]:
    """Split a binary array with no nulls into blocks, yielding each with its row slice."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    start_row = 0
    while start_row < len(texts):
        start = bounds[start_row]
        end_row = max(
            start_row + 1,
            int(np.searchsorted(bounds, start + block_bytes, "right")) - 1,
        )
        content = data[start : bounds[end_row]].to_pybytes()
        yield slice(start_row, end_row), Block(
            content, bounds[start_row : end_row + 1] - start
        )
        start_row = end_row


def apply_block_udf(
    block_fn: Callable[[Block], Sequence],
    schema_ddl: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``block_fn`` to blocks of ``text`` and return its columns as a ``schema_ddl`` struct.

    Only the text column is sent to Python, and null texts are passed as empty bytes.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def to_struct(columns: Sequence) -> pa.Array:
        arrays = [
            pa.array(column, field.type) for column, field in zip(columns, arrow_fields)
        ]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    def evaluate(texts: pa.Array) -> pa.Array:
        results = [
            to_struct(block_fn(block)) for _, block in iter_blocks(texts, block_bytes)
        ]
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic, or the optimizer re-evaluates it for each filter on the result.
    return F.arrow_udf(evaluate, schema).asNondeterministic()(text_bytes())


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of consecutive groups with the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def sum_by_group(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each group, or 0 for an empty group."""
    non_empty = bounds[:-1] < bounds[1:]
    non_empty_sums = np.add.reduceat(values, bounds[:-1][non_empty])
    totals = np.zeros(len(non_empty), non_empty_sums.dtype)
    totals[non_empty] = non_empty_sums
    return totals


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, zero-padded at the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
