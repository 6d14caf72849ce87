"""Helpers for processing Arrow text arrays with NumPy inside Spark tasks."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

MEGABYTE = 1 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def sending_small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit the Arrow batch size for actions in this block, unless the session already sets a byte limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None):
        yield
        return
    spark.conf.set(_BATCH_BYTES_SETTING, str(8 * MEGABYTE))
    try:
        yield
    finally:
        spark.conf.unset(_BATCH_BYTES_SETTING)


def slice_by_bytes(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Return slices that each cover about ``max_bytes`` of text, to bound memory usage."""
    sizes = pc.binary_length(values).to_numpy().astype(np.int64) + 1
    _, starts = np.unique(sizes_to_offsets(sizes)[:-1] // max_bytes, return_index=True)
    return map(slice, starts.tolist(), [*starts[1:].tolist(), len(values)])


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``max_bytes`` of ``content``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["content"], max_bytes)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Map each element to the index of the offset-delimited segment that contains it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Rebuild a binary array from the output of `flatten_bytes` without copying."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def dictionary_encode_chunks(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split flattened texts between the adjacent bytes marked by ``split_mask``.

    Returns the dictionary-encoded chunks and each text's offset into them.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = split_mask
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return unflatten_bytes(data, chunk_offsets).dictionary_encode(), np.searchsorted(
        chunk_offsets, offsets
    )


def split_words(contents: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat array of words and each text's offset into it."""
    token_lists = pc.ascii_split_whitespace(
        contents.cast(pa.large_binary()).view(pa.large_string())
    )
    tokens = token_lists.flatten().view(pa.large_binary())
    is_word = pc.binary_length(tokens).to_numpy() > 0
    return (
        tokens.filter(is_word),
        sizes_to_offsets(is_word)[token_lists.offsets.to_numpy()],
    )


def join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Join the words between consecutive offsets with single spaces."""
    word_lists = pa.LargeListArray.from_arrays(offsets, words)
    return pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary())).cast(
        pa.binary()
    )
