"""Vectorized NumPy and Arrow helpers for processing batches of rows on executors."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

SLICE_BYTES = 2**18
SLICE_ROWS = 2**13

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text_col: Column | str,
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of a text column. Nulls become empty; bad UTF-8 becomes U+FFFD."""

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, slice_texts(batch, slice_bytes))

    # Mark the UDF nondeterministic so a filter on its result does not evaluate it twice.
    udf = arrow_udf(map_slices, return_type).asNondeterministic()
    return udf(make_valid_utf8(coalesce(text_col, lit(""))))


def slice_texts(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split non-null texts into similarly sized slices of at most ``slice_bytes`` plus one text."""
    texts = texts.cast(pa.string())
    data, offsets = text_bytes(texts)
    target_offsets = np.linspace(
        0, len(data), -(-len(data) // slice_bytes), endpoint=False
    )
    starts = sorted(
        {
            *np.searchsorted(offsets, target_offsets).tolist(),
            *range(0, len(texts), SLICE_ROWS),
        }
    )
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        if start < end:
            yield texts[start:end]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes, and each text's offset into it."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=mask[1:])
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` for integers."""
    values = np.sort(values)
    return values.compress(run_start_mask(values))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of the ASCII-lowercased words, and each text's offset into them."""
    # Padding separates adjacent texts and keeps 8-byte reads of the last word in bounds.
    data, offsets = text_bytes(
        pc.binary_join_element_wise(pc.ascii_lower(texts), " " * 8, "")
    )
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    n_chunks = (ends - starts + 7) >> 3
    first_chunk = np.cumsum(n_chunks) - n_chunks
    positions = np.repeat(starts - 8 * first_chunk, n_chunks) + np.arange(
        0, 8 * n_chunks.sum(), 8
    )
    remaining_bytes = np.repeat(ends, n_chunks) - positions
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=1)[positions]
    chunks &= LOW_BYTE_MASKS.take(remaining_bytes, mode="clip")
    chunks ^= remaining_bytes.view(np.uint64) * GOLDEN_RATIO_64
    prefix_sums = np.cumsum(mix64(chunks)).take(first_chunk + n_chunks - 1)
    return np.diff(prefix_sums, prepend=np.uint64(0)), np.searchsorted(starts, offsets)


def hash_windows(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window (n-gram) of ``window_size`` consecutive word hashes."""
    hashes = word_hashes
    for offset in range(1, window_size):
        hashes = (hashes[:-1] ^ (hashes[:-1] >> 29)) * GOLDEN_RATIO_64 + word_hashes[
            offset:
        ]
    return hashes


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert non-null Arrow lists to matrix rows, truncated or zero-padded to ``width``."""
    lists = pc.list_slice(lists, 0, width)
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = values
    return matrix
