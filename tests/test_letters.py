"""Test that word counting, abbreviation detection and title normalization classify letters consistently."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, decode, inline, lpad, size, unhex

from shelfgrade.functions.letters import letter_class
from shelfgrade.functions.tallies import tally_words
from shelfgrade.functions.titles import alphanumeric_title
from shelfgrade.operators.formulas import find_abbreviations
from tests.support.tables import assert_same_rows

# Glagolitic and Vithkuqi letters added in Unicode 14, which Java 17 does not support.
RECENT_UNICODE_WORD = "a\u2c5f\U00010597"


def test_jvm_letter_class_matches_all_tokenized_letters(spark):
    code_points = spark.range(0x21, 0x33000).filter(~col("id").between(0xD800, 0xDFFF))
    character = decode(unhex(lpad(F.hex("id"), 8, "0")), "UTF-32")
    characters = code_points.filter(col("id") != 0xFFFE).select(character.alias("text"))
    is_letter = (size(tally_words("text")) > 0) | col("text").rlike(r"\p{L}")
    assert (
        characters.filter(is_letter != col("text").rlike(letter_class())).count() == 0
    )


def test_recent_unicode_letters_are_word_characters(spark):
    texts = spark.createDataFrame(
        [(f"{RECENT_UNICODE_WORD}. 7\U0001fae0",)], "text string"
    )
    assert_same_rows(
        texts.select(inline(tally_words("text"))), [(RECENT_UNICODE_WORD, 1)]
    )
    assert_same_rows(
        find_abbreviations(texts, least_uses=1), [(RECENT_UNICODE_WORD, 1, 1, 1)]
    )
    assert_same_rows(
        texts.select(alphanumeric_title("text")), [(f"{RECENT_UNICODE_WORD}7",)]
    )
