"""Estimate syllable counts from hyphenation pieces, per Arrow batch and without a shuffle."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, StructType

from shelfgrade.functions.portions import map_text_chunks, split_text_into_chunks

# (letters, gap index, weight) tuples.
Patterns = Sequence[tuple[str, int, int]]

# Small enough for the working arrays to fit in the CPU cache.
_WORDS_PER_CHUNK = 8192
# Bounds memory use: matching takes dozens of bytes per character, and a book without spaces is a single token.
_CHARACTERS_PER_STRETCH = 1 << 17
# Each character costs one transition per trie level, so longer patterns are matched individually.
_MAX_TRIE_DEPTH = 32


class Margins(NamedTuple):
    """Minimum number of characters in a token before and after a hyphenation point."""

    left: int
    right: int


TEX_MARGINS = Margins(left=2, right=3)


class PatternTrie:
    """Array-backed trie of Liang's hyphenation patterns, for vectorized matching with NumPy.

    Each pattern prefix has a state holding the weights of all patterns that the prefix starts with.
    When no pattern continues, the match moves to a sink state with the same weights. Symbol 0
    represents any character that appears in no pattern.
    """

    def __init__(
        self,
        patterns: Patterns,
        exceptions: Mapping[str, int],
        margins: Margins = TEX_MARGINS,
    ):
        self.long_patterns = [
            pattern for pattern in patterns if len(pattern[0]) > _MAX_TRIE_DEPTH
        ]
        patterns = [
            pattern for pattern in patterns if len(pattern[0]) <= _MAX_TRIE_DEPTH
        ]
        prefixes = sorted(
            {text[:end] for text, _, _ in patterns for end in range(1, len(text) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(["", *prefixes])}
        parents = np.array([states[prefix[:-1]] for prefix in prefixes], np.int32)
        code_points = np.array([ord(prefix[-1]) for prefix in prefixes], np.int32)
        alphabet = np.unique(code_points)

        self.margins = margins
        self.exception_words = pa.array(list(exceptions), pa.string())
        self.exception_pieces = pa.array(list(exceptions.values()), pa.int64())
        self.longest = max(map(len, prefixes), default=0)
        self.reach = max(
            (len(text) for text, _, _ in self.long_patterns), default=self.longest
        )
        self.symbols = np.zeros(alphabet.max(initial=0) + 2, np.int32)
        self.symbols[alphabet] = np.arange(1, len(alphabet) + 1)

        weights = np.zeros(
            (len(states), max((gap for _, gap, _ in patterns), default=0) + 1), np.int32
        )
        for text, gap, weight in sorted(patterns):
            weights[states[text], gap] = weight
        for _ in range(self.longest):
            weights[1:] = np.maximum(weights[1:], weights[parents])
        sink_weights, sink_ids = np.unique(weights, axis=0, return_inverse=True)
        max_weight = max(
            [weights.max(), *(weight for _, _, weight in self.long_patterns)]
        )
        self.weights = np.vstack([weights, sink_weights]).T.astype(
            np.min_scalar_type(max_weight), order="C"
        )

        sink_states = len(states) + np.concatenate(
            [sink_ids.ravel(), np.arange(len(sink_weights))], dtype=np.int32
        )
        self.steps = np.repeat(sink_states[:, None], len(alphabet) + 1, axis=1)
        self.steps[parents, self.symbols[code_points]] = np.arange(1, len(states))

    @staticmethod
    def most_bytes(patterns: Patterns) -> int:
        """Return an upper bound on the byte size of the arrays, which have at most two rows per prefix."""
        letters = "".join(
            text for text, _, _ in patterns if len(text) <= _MAX_TRIE_DEPTH
        )
        return 8 * (len(letters) + 1) * (len(set(letters)) + _MAX_TRIE_DEPTH + 2)

    def count_texts(self, texts: pa.Array) -> pa.Array:
        """Count the hyphenation pieces in each text, summed over its space-separated tokens."""
        return map_text_chunks(texts, self._count_portion, self._count_long_text)

    def _count_long_text(self, text: pa.Scalar) -> pa.Array:
        return pa.array(
            [
                sum(
                    self._count_portion(chunk)[0].as_py()
                    for chunk in split_text_into_chunks(text, b" ")
                )
            ]
        )

    def _count_portion(self, texts: pa.Array) -> pa.Array:
        tokens = pc.split_pattern(texts, " ")
        encoded = tokens.flatten().dictionary_encode()
        piece_counts = np.empty(len(encoded.dictionary), np.int64)
        for start in range(0, len(piece_counts), _WORDS_PER_CHUNK):
            chunk = slice(start, start + _WORDS_PER_CHUNK)
            piece_counts[chunk] = self._count_words(encoded.dictionary[chunk])
        prefix_sums = np.concatenate(
            [[0], np.cumsum(piece_counts[encoded.indices.to_numpy()])]
        )
        null_mask = texts.is_null().to_numpy(zero_copy_only=False)
        return pa.array(np.diff(prefix_sums[tokens.offsets.to_numpy()]), mask=null_mask)

    def _count_words(self, tokens: pa.Array) -> np.ndarray:
        line = " ".join(tokens.to_numpy(zero_copy_only=False)).lower()
        words = pc.split_pattern(pa.array([line]), " ").flatten()
        lengths = pc.utf8_length(words).to_numpy()
        # Wrap each word in boundary dots and append a space, which terminates any match.
        line = f".{line.replace(' ', '. .')}. "
        word_ends = np.cumsum(lengths + 3) - 2
        before_first_gap = word_ends - np.maximum(lengths - self.margins.left + 1, 0)
        last_gap = np.maximum(word_ends - self.margins.right, before_first_gap)
        overrides = self.exception_pieces.take(pc.index_in(words, self.exception_words))
        return pc.coalesce(
            overrides, 1 + self._count_breaks(line, before_first_gap + 1, last_gap + 1)
        ).to_numpy()

    def _count_breaks(
        self, line: str, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Count the breaks in each range of gaps. Windows overlap by the longest pattern, so no match is missed."""
        break_counts = np.zeros(len(starts), np.int64)
        for offset in range(0, len(line), _CHARACTERS_PER_STRETCH):
            overlap = min(offset, self.reach)
            weights = self._gap_weights(
                line[offset - overlap : offset + _CHARACTERS_PER_STRETCH + self.reach]
                + " "
            )
            is_break = weights[overlap : overlap + _CHARACTERS_PER_STRETCH] & 1
            cumulative = np.concatenate([[0], np.cumsum(is_break, dtype=np.int64)])
            break_counts += cumulative.take(
                stops - offset, mode="clip"
            ) - cumulative.take(starts - offset, mode="clip")
        return break_counts

    def _gap_weights(self, line: str) -> np.ndarray:
        """Return the maximum weight that any pattern assigns to the gap before each character."""
        padded = np.frombuffer((line + " " * self.longest).encode("utf-32-le"), "<i4")
        symbols = self.symbols.take(padded, mode="clip")
        states = np.zeros(len(line), np.int32)
        for depth in range(self.longest):
            states = self.steps.take(
                states * self.steps.shape[1] + symbols[depth : depth + len(line)]
            )
        max_weights = np.zeros(len(padded), self.weights.dtype)
        for gap, weights in enumerate(self.weights):
            shifted_view = max_weights[gap : gap + len(line)]
            np.maximum(shifted_view, weights.take(states), out=shifted_view)
        for text, gap, weight in self.long_patterns:
            start = -1
            while (start := line.find(text, start + 1)) >= 0:
                max_weights[start + gap] = max(max_weights[start + gap], weight)
        return max_weights


def lower_case(word: Column | str) -> Column:
    """Lowercase a token the same way as `PatternTrie`. Spark's built-in uses a different Unicode version."""

    def lower(words: pa.Array) -> pa.Array:
        return pa.array(
            [word and word.lower() for word in words.to_pylist()], pa.string()
        )

    return arrow_udf(lower, "string")(word)


def make_syllable_counter(
    trie: PatternTrie, nested: bool
) -> Callable[[Column | str], Column]:
    """Build a syllable count UDF for texts, or arrays of texts if ``nested``. The trie is serialized with it."""

    def count_pieces(texts: pa.Array) -> pa.Array:
        return trie.count_texts(texts)

    def count_pieces_nested(lists: pa.Array) -> pa.Array:
        return _unflatten_like(trie.count_texts(lists.flatten()), lists)

    if nested:
        return arrow_udf(count_pieces_nested, "array<bigint>")
    return arrow_udf(count_pieces, "bigint")


def make_entry_syllable_counter(
    trie: PatternTrie, entry_schema: StructType
) -> Callable[[Column | str], Column]:
    """Build a UDF that adds a ``syllables`` field, computed from ``word``, to each struct in an array."""

    def count_pieces_of_entries(lists: pa.Array) -> pa.Array:
        entries = pa.RecordBatch.from_struct_array(lists.flatten())
        with_syllables = entries.append_column(
            "syllables", trie.count_texts(entries["word"])
        )
        return _unflatten_like(with_syllables.to_struct_array(), lists)

    return arrow_udf(
        count_pieces_of_entries,
        ArrayType(StructType([*entry_schema]).add("syllables", "long")),
    )


def _unflatten_like(items: pa.Array, template: pa.Array) -> pa.Array:
    """Split ``items`` into lists with the same lengths as those in ``template``."""
    offsets = np.concatenate(
        [[0], np.cumsum(template.value_lengths().fill_null(0).to_numpy())]
    )
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), items, mask=template.is_null()
    )
