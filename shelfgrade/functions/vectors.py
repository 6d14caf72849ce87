"""Sparse vectors, represented as arrays of ``(keyword, weight)`` with distinct keywords.

Spark's ``map_zip_with`` is avoided because it interprets a lambda for every key in either map, though few overlap.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def shared_terms(own: Column | str, other: Column | str) -> Column:
    """Return ``(product, keyword)`` for each shared keyword, in ``own`` order. Null vectors are treated as empty."""
    return arrow_udf(_shared_terms, "array<struct<product double, keyword string>>")(
        own, other
    )


def _shared_terms(own: pa.Array, other: pa.Array) -> pa.Array:
    (words, weights), (other_words, other_weights) = (
        own.flatten().flatten(),
        other.flatten().flatten(),
    )
    rows, other_rows = (
        pc.list_parent_indices(vectors).to_numpy().astype(np.int64)
        for vectors in (own, other)
    )
    codes = (
        pa.concat_arrays([words, other_words]).dictionary_encode().indices.to_numpy()
    )
    other_keys = pd.Index(other_rows * len(codes) + codes[len(words) :])
    other_indices = other_keys.get_indexer(rows * len(codes) + codes[: len(words)])
    matches = np.flatnonzero(other_indices >= 0)
    products = pc.multiply(
        weights.take(matches), other_weights.take(other_indices[matches])
    )
    terms = pa.StructArray.from_arrays(
        [products, words.take(matches)], ["product", "keyword"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(rows[matches], np.arange(len(own) + 1)).astype(np.int32), terms
    )
