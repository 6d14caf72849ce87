"""Example-based and property-based tests for column functions."""

from collections import Counter
from itertools import groupby
from datetime import date

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, transform

from shelfgrade.functions import (
    arrays,
    encoding,
    layout,
    paths,
    scores,
    tallies,
    text,
    titles,
    weeks,
)
from shelfgrade.functions.hyphenation import Margins, PatternTrie
from tests.support import brute_force
from tests.support.odd_archive import HYPHEN_EXCEPTIONS, HYPHEN_PATTERNS
from tests.support.tables import day, settings

few_examples = hypothesis_settings(max_examples=8, deadline=None, database=None)

UTF8_EDGE_BYTES = b"A\x80\xa0\xbf\xc0\xc2\xe0\xed\xf0\xf4\xff"
SENTENCES_AND_WORDS = {
    None: (None, None),
    "": (1, 1),
    "Rain fell.": (1, 2),
    "Rain fell. ": (2, 3),
    "Rain fell. Wind rose.": (2, 4),
    "Stop! Go now.": (1, 3),
    "Why? Nobody knew.": (2, 3),
    "Dr. Vale left.": (1, 3),
    "Mrs. Vale left.": (2, 3),
    "See e.g. this one.": (1, 4),
    "J. Vale left.": (2, 3),
    "No. It stayed.": (1, 3),
    "It cost 3.5. Fine.": (1, 4),
    '"Go." Then quiet.': (1, 3),
    "one\ntwo three": (1, 2),
    "one  two": (1, 3),
    "End.\r\nNext.\r\n": (3, 1),
    "Wait... then go.": (2, 3),
    "End.\u00a0Next.": (1, 1),
    "End.\u000bNext.": (2, 1),
}


def evaluate_expressions(spark, inputs, *columns, kind="string") -> dict:
    """Evaluate expressions over the column ``x`` and return the results keyed by input value."""
    df = spark.createDataFrame([(value,) for value in inputs], f"x {kind}")
    rows = df.select(*columns).collect()
    return {
        value: row[0] if len(row) == 1 else tuple(row)
        for value, row in zip(inputs, rows, strict=True)
    }


def test_sentence_and_word_counts(spark):
    counts = evaluate_expressions(
        spark, SENTENCES_AND_WORDS, text.sentence_count("x"), text.word_count("x")
    )
    assert counts == SENTENCES_AND_WORDS


@few_examples
@given(
    st.lists(
        st.text("aeAB1_..?! \n\r\x0b\u00a0é𝔄", max_size=30), min_size=50, max_size=80
    )
)
def test_counts_match_tokenization(spark, texts):
    token_syllable_sum = arrays.array_sum(
        transform(text.split_words("x"), text.token_vowel_groups)
    )
    functions = (
        text.split_sentences,
        text.sentence_count,
        text.split_words,
        text.word_count,
    )
    columns = [function("x") for function in functions]
    for value, actual in evaluate_expressions(
        spark, texts, *columns, token_syllable_sum == text.vowel_syllables("x")
    ).items():
        sentences = brute_force.sentences(value)
        words = value.split(" ")
        assert actual == (sentences, len(sentences), words, len(words), True)


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ((1, 1, 1), (-3.4, 121.235, 121.22)),
        ((2, 4, 5), (-0.06, 99.085, 99.055)),
        ((2, 3, 5), (4.661667, 64.335, 64.3125)),
        ((10**11, 2 * 10**12, 3 * 10**12), (9.91, 59.935, 59.635)),
        ((0, 0, 0), (None, None, None)),
    ],
)
def test_readability_formulas(spark, counts, expected):
    formulas = (scores.grade_level, scores.reading_ease, scores.reading_ease_standard)
    row = (
        spark.range(1)
        .select(*(formula(*map(lit, counts)) for formula in formulas))
        .first()
    )
    assert tuple(row) == pytest.approx(expected, abs=1e-6)


def test_hyphenation_matches_texbook_example():
    expected = {
        "hyphenation": 3,
        "Hyphenation": 3,
        "hyphen": 2,
        "nation": 2,
        "banana": 2,
        "banana,": 3,
        "hyphen\nnation": 4,
        "cat": 1,
        "": 1,
        "  ": 3,
        "TABLE table,": 3,
        "x.unxxx": 2,
        None: None,
    }
    counts = PatternTrie(HYPHEN_PATTERNS, dict(HYPHEN_EXCEPTIONS)).count_texts(
        pa.array(["skipped", *expected])[1:]
    )
    assert dict(zip(expected, counts.to_pylist(), strict=True)) == expected


@st.composite
def patterns(draw):
    letters = draw(st.text("abi.𝔄σς", min_size=1, max_size=4))
    return letters, draw(st.integers(0, len(letters))), draw(st.integers(1, 300))


@hypothesis_settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(patterns(), max_size=25),
    st.lists(st.text("aabbA.. \n\x00𝔄İΣ", max_size=30), max_size=6),
    st.builds(Margins, st.integers(0, 5), st.integers(0, 5)),
)
def test_hyphenation_matches_brute_force(pattern_rows, texts, margins):
    exceptions = {"ab": 9, "": 2}
    counts = PatternTrie(pattern_rows, exceptions, margins).count_texts(
        pa.array(texts, pa.string())
    )
    scorer = brute_force.Scorer(pattern_rows, exceptions, margins)
    assert counts.to_pylist() == [scorer.syllables(value) for value in texts]


def test_parses_ids_from_file_names(spark):
    expected = {
        "11.txt": (11, "11"),
        "007.txt": (7, "007"),
        "14.old.txt": (14, "14.old"),
        "15.txt.bak": (15, "15"),
        "11-8.txt": (None, "11-8"),
        "+5.txt": (None, "+5"),
        "1_0.txt": (None, "1_0"),
        "5\n.txt": (None, "5\n"),
        f"{2**63}.txt": (None, str(2**63)),
        f"{'0' * 30}1.txt": (1, f"{'0' * 30}1"),
        "readme": (None, "readme"),
    }
    assert (
        evaluate_expressions(
            spark, expected, paths.parse_book_id("x"), paths.id_from_path("x")
        )
        == expected
    )


def test_only_mirror_paths_have_store_keys(spark):
    expected = {
        "./data/./1.txt": "corpus/data/./1.txt",
        "/mnt/data/1.txt": None,
        "": None,
        None: None,
    }
    assert evaluate_expressions(spark, expected, paths.store_key("x")) == expected


@few_examples
@given(st.lists(st.lists(st.sampled_from(UTF8_EDGE_BYTES)).map(bytes), min_size=30))
def test_invalid_utf8_replacement_matches_python(spark, contents):
    decoded = evaluate_expressions(
        spark, contents, encoding.decode_utf8(col("x")), kind="binary"
    )
    assert decoded == {
        content: content.decode(errors="replace") for content in contents
    }


def test_strips_volume_suffix_from_titles(spark):
    expected = {
        "Tides, Volume 2": "Tides",
        "Tides ;— vol. XIV (of 20)": "Tides",
        "Tides, Vol. 1, Vol. 2": "Tides, Vol. 1",
        "Tides, Volume 2: The Ebb": "Tides, Volume 2: The Ebb",
        "Volume 2": "Volume 2",
    }
    assert evaluate_expressions(spark, expected, titles.work_title("x")) == expected


def test_week_start_uses_utc_regardless_of_session_time_zone(spark):
    sunday = date(2024, 1, 7)
    previous_sunday = date(2023, 12, 31)
    expected = {
        day(0): sunday,
        day(0, microseconds=-1): previous_sunday,
        day(6.9): sunday,
    }
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert (
            evaluate_expressions(
                spark, expected, weeks.week_start("x"), kind="timestamp"
            )
            == expected
        )


def test_tally_words_returns_word_frequencies(spark):
    expected = {"b A, a-b c'b": [("a", 2), ("b", 3), ("c", 1)], "42": [], None: None}
    assert evaluate_expressions(spark, expected, tallies.tally_words("x")) == expected


def test_tally_words_composes_with_body_extraction(spark):
    expected = {
        "Head\n*** START OF\nRain, rain\n*** END OF\nFoot": [("rain", 2)],
        "": [],
        None: None,
    }
    assert (
        evaluate_expressions(
            spark, expected, tallies.tally_words(layout.split_at_markers("x")["body"])
        )
        == expected
    )


@few_examples
@given(
    st.lists(
        st.text("abAB1-'.  \n\x00\u00a0\u0301é河𝔄İΣ\u2c5f", max_size=30),
        min_size=50,
        max_size=80,
    )
)
def test_token_and_word_frequencies_match_python_reference(spark, texts):
    columns = (tallies.token_frequencies("x"), tallies.tally_words("x"))
    for value, (token_counts, word_counts) in evaluate_expressions(
        spark, texts, *columns
    ).items():
        tokens = value.split(" ")
        assert sorted(token_counts) == sorted(
            (token, tokens.count(token), tokens.index(token) + 1) for token in {*tokens}
        )
        words = [
            "".join(chars) for is_word, chars in groupby(value, str.isalpha) if is_word
        ]
        assert word_counts == sorted(Counter(map(str.lower, words)).items())
