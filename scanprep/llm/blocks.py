"""Group consecutive texts into size-limited blocks for vectorized processing with bounded memory."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
ROW_BYTES = 64
SPACE = ord(" ")

SizeFunction = Callable[[pa.Array], pa.Array]


def iter_blocks(
    batches: Iterable[pa.Array],
    block_bytes: int,
    size_fn: SizeFunction = pc.binary_length,
) -> Iterator[pa.Array]:
    """Rebatch rows into blocks, preserving order. Each block ends with the row that reaches ``block_bytes``."""
    buffered, remaining_bytes = [], block_bytes
    for batch in batches:
        offsets = np.cumsum(
            np.append(
                0, size_fn(batch).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
            )
        )
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            buffered.append(batch[start:stop])
            remaining_bytes = remaining_bytes - (offsets[stop] - offsets[start])
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_arrays(buffered)
                buffered, remaining_bytes = [], block_bytes
                pa.default_memory_pool().release_unused()
    if buffered:
        yield pa.concat_arrays(buffered)
    # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def apply_per_block(
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
    block_bytes: int,
    size_fn: SizeFunction = pc.binary_length,
) -> Column:
    """Apply ``func`` to ``column`` block by block in an Arrow UDF, regardless of Spark's batch size."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(func, iter_blocks(batches, block_bytes, size_fn))

    return F.arrow_udf(process_batches, return_type)(column)


def text_or_empty(column: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with the empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def build_normalization_table(word_characters: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ASCII non-letters outside ``word_characters`` to spaces."""
    allowed_bytes = (string.ascii_letters + word_characters).encode()
    return bytes(
        byte if byte in allowed_bytes or byte >= 128 else SPACE for byte in range(256)
    ).lower()


def to_bytes_and_offsets(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def from_bytes(
    data: bytes | np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow array; the inverse of ``to_bytes_and_offsets``. ``data_type`` must use 64-bit offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)
