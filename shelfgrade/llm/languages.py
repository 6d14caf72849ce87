"""Language identification with hyperdimensional profiles.

See Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016).
"""

import hashlib
import math
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    exists,
    isnotnull,
    posexplode,
    sort_array,
    struct,
)

from shelfgrade.llm.batches import (
    MEGABYTE,
    sizes_to_offsets,
    offsets_to_parent_indices,
    slice_by_bytes,
)
from shelfgrade.llm.documents import text_bytes

UNDETERMINED = "und"
# Exceeds the number of written languages. Bounds the size of the prototype matrix sent to every task.
MAX_LANGUAGES = 8192

_TEXTS_PER_BATCH = 512
_NGRAMS_PER_BATCH = 512
_PREDICTION_SCHEMA = "lang_pred string, score double"


@dataclass(frozen=True)
class Encoder:
    """Encodes texts as vectors. The same settings produce the same vectors on any machine."""

    dimensions: int = 2048
    gram_length: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.dimensions < 8 or self.dimensions % 8 or self.gram_length < 1:
            raise ValueError(
                "dimensions must be a multiple of 8, and gram_length at least 1"
            )

    def letter_bits(self, letter: str) -> np.ndarray:
        """Return a letter's pseudorandom vector, with 0 for +1 and 1 for -1 so that binding is XOR."""
        digest = hashlib.shake_128(f"{self.seed}:{letter}".encode()).digest(
            self.dimensions // 8
        )
        return np.unpackbits(np.frombuffer(digest, np.uint8))

    def bundle(
        self, contents: pa.Array, text_groups: np.ndarray, n_groups: int
    ) -> np.ndarray:
        """Sum the n-gram vectors of the texts in each of ``n_groups`` groups.

        An n-gram's vector is the product of its letters' vectors, each rotated by its position. Texts are
        lowercased and padded with spaces, and characters other than letters and marks are treated as spaces.
        """
        padding = " " * (self.gram_length - 1)
        texts = [
            padding + content.decode(errors="replace").lower()
            for content in contents.to_pylist()
        ]
        alphabet, letter_ids = _index_letters("".join([*texts, padding]))
        ngrams, ngram_ids, group_ids, counts = self._count(
            letter_ids,
            text_groups[
                offsets_to_parent_indices(sizes_to_offsets(list(map(len, texts))))
            ],
        )

        bits = np.array([self.letter_bits(letter) for letter in alphabet])
        rotated = [
            np.packbits(np.roll(bits, position, axis=1), axis=1)
            for position in range(self.gram_length)
        ]
        negative_counts = np.zeros((n_groups, self.dimensions))
        # float32 is faster and represents integers exactly up to 2**24.
        dtype = np.float32 if len(letter_ids) < 2**24 else np.float64
        for start in range(0, len(ngrams), _NGRAMS_PER_BATCH):
            batch = ngrams[start : start + _NGRAMS_PER_BATCH]
            ngram_bits = np.bitwise_xor.reduce(
                [table[batch[:, position]] for position, table in enumerate(rotated)]
            )
            row_slice = slice(*np.searchsorted(ngram_ids, [start, start + len(batch)]))
            weights = np.zeros((n_groups, len(batch)), dtype)
            weights[group_ids[row_slice], ngram_ids[row_slice] - start] = counts[
                row_slice
            ]
            negative_counts += weights @ np.unpackbits(ngram_bits, axis=1).astype(dtype)
        return np.bincount(group_ids, counts, n_groups)[:, None] - 2 * negative_counts

    def _count(
        self, letter_ids: np.ndarray, group_by_position: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the distinct n-grams as rows of letter ids, and ``(ngram_ids, group_ids, counts)`` in n-gram order."""
        shifted = [
            letter_ids[position : position + len(group_by_position)]
            for position in range(self.gram_length)
        ]
        columns, counts = _count_distinct_rows([*shifted, group_by_position])
        # Skip the all-space n-grams, which sort first.
        n_blank = np.count_nonzero(~columns[:-1].any(axis=0))
        ngrams = columns[:-1, n_blank:]
        group_ids = columns[-1, n_blank:]
        is_new_ngram = np.diff(ngrams, prepend=-1).any(axis=0)
        return (
            ngrams[:, is_new_ngram].T,
            np.cumsum(is_new_ngram) - 1,
            group_ids,
            counts[n_blank:],
        )


@dataclass(frozen=True)
class LanguageProfiles:
    """One unit-norm prototype vector per language, in alphabetical order."""

    encoder: Encoder
    languages: tuple[str, ...]
    prototypes: np.ndarray


def fit_language_profiles(
    examples: DataFrame, encoder: Encoder | None = None
) -> LanguageProfiles:
    """Fit one prototype per ``lang`` by summing its text vectors and normalizing the result.

    Each task pre-aggregates its texts, so a language's shuffle size does not grow with its row count. Rows with
    a null language or no letters are ignored, and duplicate rows are counted each time they occur.
    """
    encoder = encoder or Encoder()
    labelled = examples.select(col("lang").cast("string"), text_bytes()).filter(
        isnotnull("lang")
    )
    vector_sums = (
        labelled.mapInArrow(
            partial(_sum_vectors_by_language, encoder),
            "lang string, vector array<long>",
        )
        .select("lang", posexplode("vector").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(
            sort_array(collect_list(struct("dimension", "value")))["value"].alias(
                "vector"
            )
        )
        .filter(exists("vector", lambda value: value != 0))
    )
    rows = vector_sums.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    vectors = np.array([row.vector for row in rows], float).reshape(
        len(rows), encoder.dimensions
    )
    prototypes = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return LanguageProfiles(
        encoder, tuple(row.lang for row in rows), prototypes.astype(np.float32)
    )


def identify_languages(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred``, the language whose prototype is most similar to the full text, and its ``score``.

    ``score`` is the cosine similarity, with negative values clipped to 0. Ties are broken alphabetically.
    Null texts and texts with no letters get ``und`` and 0, as do all texts if the profiles are empty.
    """

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict_language(contents: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _predict_nearest_language(profiles, contents[row_slice])
                for row_slice in _batch_slices(contents)
            ]
        )

    predictions = documents.withColumn("score", predict_language(text_bytes()))
    return predictions.withColumns(
        {name: col("score")[name] for name in ("lang_pred", "score")}
    )


def _batch_slices(contents: pa.Array) -> Iterator[slice]:
    for row_slice in slice_by_bytes(contents, MEGABYTE):
        for start in range(row_slice.start, row_slice.stop, _TEXTS_PER_BATCH):
            yield slice(start, min(start + _TEXTS_PER_BATCH, row_slice.stop))


def _index_letters(text: str) -> tuple[list[str], np.ndarray]:
    """Return the alphabet (a space followed by the text's distinct letters) and the text as indices into it."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    lookup = np.bincount(code_points)
    letter_codes = [
        code
        for code in np.flatnonzero(lookup)
        if unicodedata.category(chr(code))[0] in "LM"
    ]
    lookup[:] = 0
    lookup[letter_codes] = np.arange(1, len(letter_codes) + 1)
    return [" ", *map(chr, letter_codes)], lookup[code_points]


def _count_distinct_rows(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort the rows of integer columns, and count the occurrences of each row."""
    shape = [int(column.max(initial=0)) + 1 for column in columns]
    if math.prod(shape) > np.iinfo(np.intp).max:
        return np.unique(columns, axis=1, return_counts=True)
    # Packing each row into a single integer key makes sorting much faster.
    keys, counts = np.unique(np.ravel_multi_index(columns, shape), return_counts=True)
    return np.array(np.unravel_index(keys, shape)), counts


def _sum_vectors_by_language(
    encoder: Encoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vector_sums = defaultdict(int)
    for batch in batches:
        for row_slice in _batch_slices(batch["content"]):
            languages = batch["lang"][row_slice].dictionary_encode()
            names = languages.dictionary.to_pylist()
            vectors = encoder.bundle(
                batch["content"][row_slice], languages.indices.to_numpy(), len(names)
            )
            for name, vector in zip(names, vectors.astype(np.int64), strict=True):
                vector_sums[name] += vector
    if vector_sums:
        yield pa.record_batch(
            {"lang": list(vector_sums), "vector": list(vector_sums.values())}
        )


def _predict_nearest_language(
    profiles: LanguageProfiles, contents: pa.Array
) -> pa.StructArray:
    vectors = profiles.encoder.bundle(contents, np.arange(len(contents)), len(contents))
    similarities = (
        vectors
        @ profiles.prototypes.T
        / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    )
    has_letter = [
        any(map(str.isalpha, content.decode(errors="replace")))
        for content in contents.to_pylist()
    ]
    is_classifiable = np.array(has_letter) & bool(profiles.languages)
    nearest_indices = np.column_stack(
        [similarities, np.where(is_classifiable, -np.inf, np.inf)]
    ).argmax(axis=1)
    language = pa.array([*profiles.languages, UNDETERMINED]).take(nearest_indices)
    score = np.round(
        similarities.max(axis=1, initial=0).clip(0, 1) * is_classifiable, 9
    )
    return pa.StructArray.from_arrays([language, score], ["lang_pred", "score"])
