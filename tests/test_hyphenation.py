"""Tests that syllable counting uses less memory than its input and is independent of chunk size."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, rpad, struct

from shelfgrade.functions.hyphenation import PatternTrie
from shelfgrade.operators.syllables import Hyphenator
from shelfgrade.sources.schemas import TABLE_SCHEMAS
from tests.support.memory import measure_peak_memory

TRIE = PatternTrie([("ab", 1, 1)], {"ocean": 3})
MEGABYTE = 1 << 20


def test_peak_memory_is_below_input_size_for_many_books():
    texts = pa.array(["a table by the Ocean " * 5000] * 400)
    counts, peak_bytes = measure_peak_memory(TRIE.count_texts, texts)
    assert counts == [8 * 5000 + 1] * 400
    assert peak_bytes < texts.nbytes


def test_peak_memory_is_below_input_size_for_one_long_book():
    texts = pa.array(["table", "a table by the Ocean " * 2_000_000, None])
    counts, peak_bytes = measure_peak_memory(TRIE.count_texts, texts)
    assert counts == [2, 8 * 2_000_000 + 1, None]
    assert peak_bytes < texts.nbytes


@pytest.mark.parametrize("size", [1, 4, 9, 30])
def test_counts_are_independent_of_chunk_size(monkeypatch, size):
    texts = pa.array(
        [None, "", " a  table ", "Été ocean table\ntable  ", None, "table" * 9, "a"]
    )
    expected = TRIE.count_texts(texts).to_pylist()
    monkeypatch.setattr("shelfgrade.functions.portions.PORTION_BYTES", size)
    assert all(
        TRIE.count_texts(texts[start:]).to_pylist() == expected[start:]
        for start in range(len(texts) + 1)
    )


def test_peak_memory_is_bounded_for_book_without_spaces():
    texts = pa.array(["table\n" * 2_000_000])
    counts, peak_bytes = measure_peak_memory(TRIE.count_texts, texts)
    assert counts == [2_000_000 + 1]
    assert peak_bytes < 10 * texts.nbytes


@pytest.mark.parametrize("size", [1, 2, 7, 41])
@pytest.mark.parametrize(
    "short_patterns",
    [[], [("ab", 1, 1), ("table", 5, 3), ("blet", 0, 2), (".ta", 3, 5)]],
)
@pytest.mark.parametrize(
    "long_patterns", [[], [("table" * 8, 40, 7), ("ablet" * 7, 0, 1)]]
)
def test_counts_are_independent_of_character_window_size(
    monkeypatch, size, short_patterns, long_patterns
):
    trie = PatternTrie(short_patterns + long_patterns, {"ocean": 3})
    texts = pa.array(
        [
            None,
            "",
            " a  table ",
            "İTÉ Ocean table\ntable  ",
            "table" * 30,
            "s" + "table" * 8,
        ]
    )
    expected = trie.count_texts(texts).to_pylist()
    monkeypatch.setattr(
        "shelfgrade.functions.hyphenation._CHARACTERS_PER_STRETCH", size
    )
    assert trie.count_texts(texts).to_pylist() == expected


def measure_max_batch_bytes(session, monkeypatch, shape: str) -> int:
    """Return the size in bytes of the largest text batch passed to the hyphenator by a task with 30 MB of books."""

    class BatchSizeProbe(PatternTrie):
        def count_texts(self, texts):
            return pa.array([texts.nbytes] * len(texts))

    monkeypatch.setattr("shelfgrade.operators.syllables.PatternTrie", BatchSizeProbe)
    hyphenator = Hyphenator(
        session.createDataFrame([("ab", 1, 1)], TABLE_SCHEMAS["hyphen_patterns"]),
        session.createDataFrame([], TABLE_SCHEMAS["hyphen_exceptions"]),
    )
    books_df = session.range(300, numPartitions=1).select(
        rpad("id", 100_000, " table").alias("word")
    )
    if shape == "texts":
        return hyphenator.count(books_df, "word", "size").agg(F.max("size")).first()[0]
    counts_df = hyphenator.count_entries(
        books_df.select(array(struct("word")).alias("entries")), "entries"
    )
    return counts_df.agg(F.max(col("entries")[0]["syllables"])).first()[0]


@pytest.mark.parametrize("shape", ["texts", "entries"])
def test_arrow_batch_size_is_capped_by_default(spark, monkeypatch, shape):
    assert (
        measure_max_batch_bytes(spark.newSession(), monkeypatch, shape) < 3 * MEGABYTE
    )


def test_respects_configured_arrow_batch_size(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(10 * MEGABYTE))
    assert (
        9 * MEGABYTE
        < measure_max_batch_bytes(session, monkeypatch, "texts")
        < 11 * MEGABYTE
    )
