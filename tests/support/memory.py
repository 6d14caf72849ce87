"""Measure the peak memory that an Arrow UDF's underlying function uses for one batch."""

import tracemalloc
from collections.abc import Callable

import pyarrow as pa

# A memory pool must outlive every buffer allocated from it.
_POOLS = []


def measure_peak_memory(
    func: Callable[[pa.Array], pa.Array], batch: pa.Array
) -> tuple[list, int]:
    """Apply ``func`` to ``batch`` and return its output and the sum of Arrow and Python peak memory in bytes."""
    original_pool = pa.default_memory_pool()
    _POOLS.append(proxy_pool := pa.proxy_memory_pool(original_pool))
    pa.set_memory_pool(proxy_pool)
    tracemalloc.start()
    try:
        values = func(batch)
        peak_bytes = proxy_pool.max_memory() + tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
        pa.set_memory_pool(original_pool)
    return values.to_pylist(), peak_bytes
