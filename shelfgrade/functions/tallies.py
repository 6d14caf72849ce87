"""Per-text token and word frequencies.

Spark has no function that groups within a row. Exploding the text and grouping by its key would
shuffle more data than the text itself, so frequencies are computed locally on each Arrow batch.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from shelfgrade.functions.letters import NON_LETTER_PATTERN
from shelfgrade.functions.portions import (
    map_text_chunks,
    split_text_into_chunks,
    iter_chunk_results,
)

_MERGE_AGGREGATIONS = {"occurrences": "sum", "first_position": "min"}


def token_frequencies(text: Column | str) -> Column:
    """Return ``(word, occurrences, first_position)`` for each distinct token, splitting on single spaces."""
    entry_schema = "word string, occurrences bigint, first_position bigint"
    return arrow_udf(_token_frequencies, f"array<struct<{entry_schema}>>")(text)


def tally_words(text: Column | str) -> Column:
    """Return ``(word, occurrences)`` for each distinct lowercased run of Unicode letters, sorted by word."""
    return arrow_udf(
        _word_frequencies, "array<struct<word string, occurrences bigint>>"
    )(text)


def explode_word_frequencies(texts: DataFrame) -> DataFrame:
    """Return the `tally_words` entries of each ``text`` as rows, streamed out of Python chunk by chunk."""
    return texts.select("text").mapInArrow(
        _word_frequency_batches, "word string, occurrences bigint"
    )


def _word_frequency_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for frequencies in iter_chunk_results(
            batch["text"], _count_chunk_words, _count_long_text_words
        ):
            yield pa.RecordBatch.from_struct_array(frequencies.flatten())


def _token_frequencies(texts: pa.Array) -> pa.Array:
    return map_text_chunks(texts, _count_chunk_tokens, _count_long_text_tokens)


def _word_frequencies(texts: pa.Array) -> pa.Array:
    return map_text_chunks(texts, _count_chunk_words, _count_long_text_words)


def _count_long_text_tokens(text: pa.Scalar) -> pa.Array:
    def iter_chunk_frequencies() -> Iterator[pa.Array]:
        token_offset = 0
        for chunk in split_text_into_chunks(text, b" "):
            yield _count_chunk_tokens(chunk, token_offset)
            token_offset += pc.count_substring(chunk, " ")[0].as_py() + 1

    return _merge_frequencies(iter_chunk_frequencies())


def _count_long_text_words(text: pa.Scalar) -> pa.Array:
    # Splitting on ASCII non-letters is safe because no word contains one.
    return _merge_frequencies(
        map(_count_chunk_words, split_text_into_chunks(text, rb"[^A-Za-z\x80-\xff]"))
    )


def _merge_frequencies(chunk_frequencies: Iterator[pa.Array]) -> pa.Array:
    """Merge the per-chunk frequencies of one text into a single list sorted by word."""

    def merge_tables(tables: list[pa.Table]) -> pa.Table:
        names = tables[0].column_names
        aggregations = [(name, _MERGE_AGGREGATIONS[name]) for name in names[1:]]
        grouped = (
            pa.concat_tables(tables)
            .group_by("word", use_threads=False)
            .aggregate(aggregations)
        )
        return grouped.select(["word", *map("_".join, aggregations)]).rename_columns(
            names
        )

    partials = []
    for frequencies in chunk_frequencies:
        partials.append(pa.Table.from_struct_array(frequencies.flatten()))
        # Merge only when the buffered rows outnumber the merged ones, which keeps the total time linear.
        if sum(map(len, partials[1:])) > len(partials[0]):
            partials = [merge_tables(partials)]
    merged = merge_tables(partials).sort_by("word")
    entries = pa.StructArray.from_arrays(
        [column.combine_chunks() for column in merged.columns], merged.column_names
    )
    return pa.ListArray.from_arrays([0, len(entries)], entries)


def _count_chunk_tokens(texts: pa.Array, before: int = 0) -> pa.Array:
    tokens = pc.split_pattern(texts, " ")
    encoded = tokens.flatten().dictionary_encode()
    keys = _pairs(pc.list_parent_indices(tokens), encoded.indices)
    keys, first_indices, occurrences = np.unique(
        keys, return_index=True, return_counts=True
    )
    positions = first_indices - tokens.offsets.to_numpy()[keys >> 32] + 1 + before
    return _group_by_text(
        texts,
        keys,
        encoded.dictionary,
        occurrences=occurrences,
        first_position=positions,
    )


def _count_chunk_words(texts: pa.Array) -> pa.Array:
    # Dictionary-encode so that the regex runs only on distinct tokens and only distinct spellings are lowercased.
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    runs = pc.split_pattern(
        pc.replace_substring_regex(encoded.dictionary, NON_LETTER_PATTERN, " "), " "
    )
    spellings = runs.flatten().dictionary_encode()
    lowercased = pa.array(
        map(str.lower, spellings.dictionary.to_numpy(zero_copy_only=False)), pa.string()
    )
    # Id 0 is the empty string, which appears when a token starts or ends with a non-letter.
    vocabulary = pa.concat_arrays([pa.array([""]), lowercased]).unique().sort()
    word_ids = pc.index_in(lowercased, vocabulary).take(spellings.indices)
    ids_by_token = pa.ListArray.from_arrays(runs.offsets, word_ids).take(
        encoded.indices
    )
    keys = _pairs(
        pc.list_parent_indices(tokens).take(pc.list_parent_indices(ids_by_token)),
        ids_by_token.flatten(),
    )
    keys, occurrences = np.unique(
        keys[ids_by_token.flatten().to_numpy() > 0], return_counts=True
    )
    return _group_by_text(texts, keys, vocabulary, occurrences=occurrences)


def _pairs(text_indices: pa.Array, word_ids: pa.Array) -> np.ndarray:
    """Pack each text index and word id into a 64-bit composite key that sorts by text first."""
    return text_indices.to_numpy().astype(np.int64) << 32 | word_ids.to_numpy()


def _group_by_text(
    texts: pa.Array, keys: np.ndarray, vocabulary: pa.Array, **counts: np.ndarray
) -> pa.Array:
    """Group sorted `_pairs` keys and their counts into one list per text. Null texts yield null."""
    columns = [vocabulary.take(keys & 0xFFFFFFFF), *counts.values()]
    entries = pa.StructArray.from_arrays(columns, ["word", *counts])
    offsets = np.searchsorted(keys >> 32, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, entries, mask=texts.is_null())
