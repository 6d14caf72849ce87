"""Process Arrow batches of texts in chunks to bound memory use.

Tokenizing a text takes many times its size in memory. A batch can hold thousands of books and a
single book can be very long, so both are tokenized in chunks.
"""

import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

PORTION_BYTES = 1 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * PORTION_BYTES

BatchFunction = Callable[[pa.Array], pa.Array]
LongTextFunction = Callable[[pa.Scalar], pa.Array]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at the size of two chunks, unless the session already sets a limit.

    A worker holds several batches at once, and Spark's default is 64 MB. The setting is read when an
    action runs, possibly long after the DataFrame was built, so it is left set on the session.
    """
    if not spark.conf.get(_BATCH_BYTES_SETTING, None):
        spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))


def map_text_chunks(
    texts: pa.Array, batch_fn: BatchFunction, long_text_fn: LongTextFunction
) -> pa.Array:
    """Concatenate the results of `iter_chunk_results` into one array."""
    return pa.concat_arrays(list(iter_chunk_results(texts, batch_fn, long_text_fn)))


def iter_chunk_results(
    texts: pa.Array, batch_fn: BatchFunction, long_text_fn: LongTextFunction
) -> Iterator[pa.Array]:
    """Yield arrays with one value per text. Short texts are batched; those over the chunk size are processed alone."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    is_long = sizes > PORTION_BYTES
    chunk_ids = np.cumsum(sizes + 1, dtype=np.int64) // PORTION_BYTES
    boundaries = np.flatnonzero((chunk_ids[1:] != chunk_ids[:-1]) | is_long[:-1]) + 1
    for start, stop in pairwise([0, *boundaries.tolist(), len(texts)]):
        yield (
            long_text_fn(texts[start])
            if is_long[start:stop].any()
            else batch_fn(texts[start:stop])
        )


def split_text_into_chunks(text: pa.Scalar, separator: bytes) -> Iterator[pa.Array]:
    """Yield a text's chunks as single-element arrays, splitting at matches of the ASCII regex ``separator``."""
    content = memoryview(text.as_buffer())
    pattern = re.compile(separator)
    start = 0
    while match := pattern.search(content, start + PORTION_BYTES):
        yield _to_string_array(content[start : match.start()])
        start = match.end()
    yield _to_string_array(content[start:])


def _to_string_array(content: memoryview) -> pa.Array:
    return pa.array([bytes(content)], pa.binary()).view(pa.string())
