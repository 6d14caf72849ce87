"""Locally consistent parsing of word sequences, based on Jeż, "Recompression" (2016).

Each round replaces every run of identical symbols with a new symbol, then does the same for every pair of a
"left" and a "right" symbol. A symbol's ``name`` is a hash of what it replaces, and one bit of that hash
determines its side. All tasks therefore produce the same hashes without sharing a dictionary, and identical
passages are parsed identically except near their boundaries.

Every symbol tracks its context: the range of words inspected to build it. The same words produce the same
symbol at any position, so symbols whose context lies inside a window depend only on that window.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfgrade.llm.batches import flatten_bytes, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB
_BYTE_WEIGHTS = 256
# Each round merges a quarter of adjacent pairs. A context spans about three symbols and should cover half a window.
_GROWTH_PER_ROUND = 4 / 3
_SYMBOLS_PER_WINDOW = 6
_NO_SYMBOL = np.iinfo(np.int64).max


class Symbols(NamedTuple):
    """The symbols of a parse. Positions are word offsets, and each context is the range ``[low, high)``."""

    name: np.ndarray
    start: np.ndarray
    low: np.ndarray
    high: np.ndarray


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share the same anchor symbol."""

    anchor: np.ndarray
    start: np.ndarray
    windows: np.ndarray


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    data, offsets = flatten_bytes(words)
    byte_positions = (
        np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    ).astype(np.uint8)
    weights = _mix_hash(np.arange(_BYTE_WEIGHTS, dtype=np.uint64))
    return _mix_hash(np.add.reduceat(weights[byte_positions] * data, offsets[:-1]))


def recompress(word_hashes: np.ndarray, rounds: int) -> Symbols:
    """Parse a sequence of word hashes with the given number of recompression rounds."""
    start = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, start, start - 1, start + 2)
    for round_index in range(rounds):
        symbols = _compress_pairs(_compress_runs(symbols, word_hashes), round_index)
    return symbols


def anchor_windows(
    word_hashes: np.ndarray, offsets: np.ndarray, window_size: int
) -> AnchorRuns:
    """Assign an anchor hash to every sliding window of every text, so that identical windows share an anchor.

    The anchor identifies a top-level symbol inside the window, together with its context. Adjacent windows
    usually select the same symbol. A window with no such symbol, e.g. inside a long run, is hashed in full.
    """
    window_starts = concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - window_size + 1, 0)
    )
    if not len(window_starts):
        return AnchorRuns(window_starts, window_starts, window_starts)
    rounds = max(
        1, round(math.log(window_size / _SYMBOLS_PER_WINDOW, _GROWTH_PER_ROUND))
    )
    symbols = recompress(word_hashes, rounds)
    selected = _choose_symbols(symbols, len(word_hashes), window_size)[window_starts]

    run_starts = np.flatnonzero((np.diff(selected, prepend=-1) != 0) | (selected < 0))
    start = window_starts[run_starts]
    symbol = selected[run_starts]
    low = np.where(symbol < 0, start, symbols.low[symbol])
    high = np.where(symbol < 0, start + window_size, symbols.high[symbol])
    pair_sums = np.cumsum(_combine_hashes(np.roll(word_hashes, 1), word_hashes))
    anchor = _combine_hashes(
        np.where(symbol < 0, 0, symbols.name[symbol]),
        pair_sums[high - 1] - pair_sums[low],
    )
    return AnchorRuns(
        anchor.view(np.int64), start, np.diff(run_starts, append=len(window_starts))
    )


def _compress_runs(symbols: Symbols, word_hashes: np.ndarray) -> Symbols:
    hashes, start = symbols.name, symbols.start
    run_starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    run_lengths = np.diff(run_starts, append=len(hashes)).astype(np.uint64)
    run_hashes = hashes[run_starts]
    run_hashes[run_lengths > 1] = _combine_hashes(
        run_hashes[run_lengths > 1], run_lengths[run_lengths > 1]
    )
    # One word beyond a symbol's boundary is usually enough to rule out an identical neighbor on that side.
    end = np.append(start[1:], len(word_hashes))
    looks_left = word_hashes[start - 1] == word_hashes[end - 1]
    looks_right = word_hashes.take(end, mode="wrap") == word_hashes[start]
    return _merge_symbols(symbols, run_starts, run_hashes, looks_left, looks_right)


def _compress_pairs(symbols: Symbols, round_index: int) -> Symbols:
    hashes = symbols.name
    is_left = (hashes >> np.uint64(round_index % 64) & np.uint64(1)).astype(bool)
    is_pair_start = is_left & np.append(~is_left[1:], False)
    group_starts = np.flatnonzero(np.append(True, ~is_pair_start[:-1]))
    pair_starts = np.flatnonzero(is_pair_start)
    merged_hashes = hashes.copy()
    merged_hashes[pair_starts] = _combine_hashes(
        hashes[pair_starts], hashes[pair_starts + 1]
    )
    return _merge_symbols(
        symbols,
        group_starts,
        merged_hashes[group_starts],
        looks_left=~is_left,
        looks_right=is_left,
    )


def _merge_symbols(
    symbols: Symbols,
    group_starts: np.ndarray,
    hashes: np.ndarray,
    looks_left: np.ndarray,
    looks_right: np.ndarray,
) -> Symbols:
    """Merge each group of consecutive symbols into one that inherits the contexts of all symbols inspected.

    Both context bounds are non-decreasing along a parse, so the outermost symbols determine the merged range.
    """
    last_indices = np.append(group_starts[1:], len(symbols.name)) - 1
    low = symbols.low.take(group_starts - looks_left[group_starts], mode="clip")
    high = symbols.high.take(last_indices + looks_right[last_indices], mode="clip")
    return Symbols(hashes, symbols.start[group_starts], low, high)


def _choose_symbols(symbols: Symbols, n_words: int, window_size: int) -> np.ndarray:
    """Return the index of the interior symbol with the shortest context for each window position, or -1 if none.

    Ties are broken by hash and then by position, so the selection depends only on the window's contents.
    """
    context_lengths = (symbols.high - symbols.low).astype(np.int64)
    hash_prefixes = (symbols.name >> np.uint64(52)).astype(np.int64)
    sort_keys = (
        context_lengths << 44 | hash_prefixes << 32 | np.arange(len(context_lengths))
    )
    first_window = np.maximum(symbols.high - window_size, 0)
    n_windows = symbols.low - first_window + 1
    # Reverse sparse table: cover each symbol's windows with two power-of-two blocks, then push minimums down.
    min_keys = np.full(n_words, _NO_SYMBOL)
    for level in reversed(range(window_size.bit_length())):
        block_size = 1 << level
        min_keys[block_size:] = np.minimum(
            min_keys[block_size:], min_keys[:-block_size]
        )
        level_symbols = np.flatnonzero(n_windows >> level == 1)
        np.minimum.at(min_keys, first_window[level_symbols], sort_keys[level_symbols])
        np.minimum.at(
            min_keys,
            symbols.low[level_symbols] - block_size + 1,
            sort_keys[level_symbols],
        )
    return np.where(min_keys == _NO_SYMBOL, -1, min_keys & 0xFFFFFFFF)


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _mix_hash(left * np.uint64(_GOLDEN) + right)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = values + np.uint64(_GOLDEN)
    values = (values ^ values >> np.uint64(30)) * np.uint64(_FIRST_MIX)
    values = (values ^ values >> np.uint64(27)) * np.uint64(_SECOND_MIX)
    return values ^ values >> np.uint64(31)
