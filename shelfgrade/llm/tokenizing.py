"""Tokenize texts using a ``tokenizers`` file.

The library's own encoder processes under 2 MB/s. For plain byte-level BPE, this module produces the same ids
several times faster by encoding each distinct word once and vectorizing merges over a batch's ordinary words.
"""

import json
from collections.abc import Iterator
from functools import partial
from itertools import chain, count
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from shelfgrade.llm.batches import (
    MEGABYTE,
    unflatten_bytes,
    dictionary_encode_chunks,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
    split_batches,
)
from shelfgrade.llm.documents import doc_id, text_or_empty

BYTES_PER_ID = 4

_MAX_CACHE_BYTES = 16 * MEGABYTE
# ASCII punctuation, excluding characters commonly used in special tokens.
_PUNCTUATION = "!\"#$%&'()*+,-.:;=?@"
# A word of Latin or Cyrillic letters, which the byte-level pre-tokenizer never splits in any Unicode version.
_ORDINARY_WORD = r"^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+$"
_MAX_ORDINARY_WORD_BYTES = 48


def tokenize(documents: DataFrame, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """Return ``(doc_id, token_ids)``: each whole text's ids plus ``end_id``, as little-endian 32-bit integers.

    ``tokenizer_file`` is read on the driver. A null or empty text yields only ``end_id``.
    Duplicate rows and rows with a null id are encoded like any other.
    """
    source = Path(tokenizer_file).read_text(encoding="utf-8")
    config = json.loads(source)
    merges = _MergeRules(config["model"]) if _is_plain_byte_bpe(config) else None
    texts = documents.select(
        doc_id(), make_valid_utf8(text_or_empty()).cast("binary").alias("content")
    )
    return texts.mapInArrow(
        partial(_tokenize_batches, source, merges, end_id),
        "doc_id long, token_ids binary",
    )


class _MergeRules:
    """The merge rules of a byte-level BPE model, in priority order."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        rules = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        ]
        self._byte_ids = np.array([vocabulary[char] for char in _byte_alphabet()])
        self._pairs = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in rules],
            np.int64,
        )
        self._results = np.array(
            [vocabulary[left + right] for left, right in rules], np.int64
        )

    def apply(self, words: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each word.

        Words are grouped by length, longest first. Each pass merges the highest-priority pair of every word
        in a group, moving the merged words into the next shorter group.
        """
        data, offsets = flatten_bytes(words)
        ids = self._byte_ids[data]
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        for length in range(lengths.max(initial=0), 1, -1):
            rows = np.flatnonzero(lengths == length)
            tokens = ids[starts[rows, None] + np.arange(length)]
            ranks = self._pairs.get_indexer(
                (tokens[:, :-1] << 32 | tokens[:, 1:]).ravel()
            ).reshape(-1, length - 1)
            # Pairs with no merge rule have rank -1, which sorts last when viewed as unsigned.
            merge_pos = ranks.view(np.uint64).argmin(axis=1)
            rule = ranks[np.arange(len(rows)), merge_pos]
            rows, tokens, merge_pos, rule = (
                array[rule >= 0] for array in (rows, tokens, merge_pos, rule)
            )
            positions = np.arange(length - 1)
            ids[starts[rows, None] + positions] = np.where(
                positions < merge_pos[:, None], tokens[:, :-1], tokens[:, 1:]
            )
            ids[starts[rows] + merge_pos] = self._results[rule]
            lengths[rows] -= 1
        return pa.LargeListArray.from_arrays(
            sizes_to_offsets(lengths), ids[concat_ranges(starts, lengths)].astype("<u4")
        )


class _ChunkEncoder:
    """Encodes words, or whole texts if the tokenizer requires it, with a size-bounded cache."""

    def __init__(self, source: str, merges: _MergeRules | None):
        self._tokenizer = Tokenizer.from_str(source)
        self._merges = merges
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, chunks: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each chunk. The chunks must be distinct."""
        if self._known.nbytes > _MAX_CACHE_BYTES:
            self._known, self._ids = self._known[:0], self._ids[:0]
        cache_indices = np.full(len(chunks) + 1, -1)
        cache_indices[pc.index_in(self._known, chunks).fill_null(-1).to_numpy()] = (
            np.arange(len(self._known))
        )
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        uncached = chunks.take(cache_misses).view(pa.large_string())
        is_short = pc.binary_length(uncached).to_numpy() <= (
            _MAX_ORDINARY_WORD_BYTES if self._merges else 0
        )
        is_ordinary = is_short & np.asarray(
            pc.match_substring_regex(uncached, _ORDINARY_WORD)
        )
        ordinary_indices = cache_misses[is_ordinary]
        fallback_indices = cache_misses[~is_ordinary]
        merged = (
            [self._merges.apply(chunks.take(ordinary_indices))]
            if len(ordinary_indices)
            else []
        )

        new_indices = np.concatenate([ordinary_indices, fallback_indices])
        cache_indices[new_indices] = len(self._known) + np.arange(len(new_indices))
        self._known = pa.concat_arrays([self._known, chunks.take(new_indices)])
        self._ids = pa.concat_arrays(
            [self._ids, *merged, self._one_by_one(uncached.filter(~is_ordinary))]
        )
        return self._ids.take(cache_indices[:-1])

    def _one_by_one(self, texts: pa.Array) -> pa.LargeListArray:
        id_lists = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        ids = np.fromiter(chain.from_iterable(id_lists), "<u4")
        return pa.LargeListArray.from_arrays(
            sizes_to_offsets(list(map(len, id_lists))), ids
        )


def _byte_alphabet() -> list[str]:
    """Return the byte-level alphabet: visible bytes map to themselves, the rest to code points from 256 up."""
    substitutes = map(chr, count(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def _is_plain_byte_bpe(config: dict) -> bool:
    """Return whether merge rules alone determine a word's ids, and splitting at `_word_ends` preserves them."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and "merges" in model
        and model["vocab"].keys() >= set(_byte_alphabet())
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        and not any(
            token["rstrip"]
            or token["content"].isalpha()
            or any(char.isspace() or char in _PUNCTUATION for char in token["content"])
            for token in config.get("added_tokens", [])
        )
    )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Mark boundaries before a whitespace run, after a single newline, and between a letter and punctuation."""
    is_non_space = data > 0x20
    # In UTF-8, all non-ASCII whitespace has lead byte C2, E1, E2 or E3.
    is_non_space[1:] &= data[:-1] != 0xC2
    is_non_space[2:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_letter = (data | 0x20) - ord("a") < 26
    # Characters with lead byte C3 are accented letters, except for the multiplication and division signs.
    is_letter_end = is_letter.copy()
    is_letter_end[1:] |= (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
    is_punctuation = np.isin(np.arange(256), list(_PUNCTUATION.encode())).take(data[1:])
    ends = (
        is_non_space[:-1] & ((data[1:] == ord(" ")) | (data[1:] == ord("\n")))
        | is_letter_end[:-1] & is_punctuation
    )
    ends[1:] |= is_non_space[:-2] & (data[1:-1] == ord("\n")) & is_letter[2:]
    return ends


def _tokenize_batches(
    source: str,
    merges: _MergeRules | None,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in split_batches(batches, 2 * MEGABYTE):
        encoder = encoder or _ChunkEncoder(source, merges)
        data, offsets = flatten_bytes(batch["content"])
        chunks, text_offsets = dictionary_encode_chunks(
            data, offsets, _word_ends(data) if merges else False
        )
        id_lists = encoder.encode(chunks.dictionary).take(chunks.indices)
        token_offsets = id_lists.offsets.to_numpy()[text_offsets]
        ids = np.insert(id_lists.values.to_numpy(), token_offsets[1:], end_id)
        packed = unflatten_bytes(
            ids, (token_offsets + np.arange(len(token_offsets))) * BYTES_PER_ID
        ).cast(pa.binary())
        yield pa.record_batch({"doc_id": batch["doc_id"], "token_ids": packed})
        # Workers are reused, and would otherwise hold on to their peak memory during later stages.
        pa.default_memory_pool().release_unused()
