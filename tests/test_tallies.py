"""Frequency counting uses less memory than its input texts and gives the same results for any chunk size."""

import pyarrow as pa
import pytest

from shelfgrade.functions import tallies
from tests.support.memory import measure_peak_memory


@pytest.mark.parametrize(
    ("books", "lines"),
    [(400, 5000), (1, 2_000_000)],
    ids=["many books", "one long book"],
)
def test_word_frequencies_peak_memory_is_below_input_size(books, lines):
    texts = pa.array(["The whale, the sea. " * lines] * books)
    frequencies, peak_bytes = measure_peak_memory(tallies._word_frequencies, texts)
    expected_counts = {"sea": lines, "the": 2 * lines, "whale": lines}
    assert (
        frequencies
        == [
            [
                {"word": word, "occurrences": count}
                for word, count in expected_counts.items()
            ]
        ]
        * books
    )
    assert peak_bytes < texts.nbytes


@pytest.mark.parametrize("size", [1, 4, 9, 30])
@pytest.mark.parametrize(
    "tally", [tallies._word_frequencies, tallies._token_frequencies]
)
def test_frequencies_are_independent_of_chunk_size(monkeypatch, tally, size):
    texts = pa.array(
        [
            None,
            "",
            " a  b a ",
            "Été ΟΔΟΣ,été\nΟΔΟΣ—x a b a  ",
            None,
            "unbroken" * 5,
            "1 2 3 4 5 6",
            "a",
        ]
    )

    def get_sorted_frequencies(batch: pa.Array) -> list:
        return [
            entries and sorted(tuple(entry.values()) for entry in entries)
            for entries in tally(batch).to_pylist()
        ]

    expected = get_sorted_frequencies(texts)
    monkeypatch.setattr("shelfgrade.functions.portions.PORTION_BYTES", size)
    assert all(
        get_sorted_frequencies(texts[start:]) == expected[start:]
        for start in range(len(texts) + 1)
    )
