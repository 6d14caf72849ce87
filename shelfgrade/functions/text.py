"""Sentence, word and syllable functions for text columns. Null input returns null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    greatest,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    rlike,
    split,
    transform,
    trim,
)

# A sentence ends at whitespace after "." or "?", except after abbreviations like "e.g." or "Dr.".
SENTENCE_BOUNDARY = r"(?<!\w\.\w.)(?<![A-Z][a-z]\.)(?<=[.?])\s"
# The ASCII whitespace characters matched by \s.
WHITE_SPACE = " \t\n\x0b\f\r"
VOWELS = "aeiouyAEIOUY"


def split_sentences(text: Column | str) -> Column:
    """Split text on sentence boundaries, without trimming or dropping empty strings."""
    # Checking for end punctuation first skips the two abbreviation lookbehinds at most positions.
    return split(text, "(?<=[.?])" + SENTENCE_BOUNDARY)


def sentence_count(text: Column | str) -> Column:
    """Return the size of `split_sentences` without building the array."""
    return _count_matches(text, "[.?]" + SENTENCE_BOUNDARY) + 1


def split_words(text: Column | str) -> Column:
    """Split text on single spaces, preserving case, punctuation and line breaks."""
    return split(text, " ")


def word_count(text: Column | str) -> Column:
    """Return the size of `split_words` without building the array."""
    return count_substring(text, " ") + 1


def count_substring(text: Column | str, substring: str) -> Column:
    """Count non-overlapping occurrences of ``substring``."""
    removed_bytes = octet_length(text) - octet_length(replace(text, lit(substring)))
    return (removed_bytes / len(substring.encode())).cast("long")


def token_vowel_groups(token: Column | str) -> Column:
    """Estimate a token's syllable count as its number of vowel groups, with a minimum of one."""
    return greatest(_count_matches(token, f"[{VOWELS}]+"), lit(1))


def vowel_syllables(text: Column | str) -> Column:
    """Return the sum of `token_vowel_groups` over a text without tokenizing it."""
    # Each token counts as one syllable, plus one for each gap between its vowel groups.
    return word_count(text) + _count_matches(
        text, f"[{VOWELS}][^{VOWELS} ]++(?=[{VOWELS}])"
    )


def count_hyphenated_syllables(hyphenated_word: Column | str) -> Column:
    """Count the syllables in a hyphenated dictionary entry, such as ``ta-ble``."""
    return (count_substring(hyphenated_word, "-") + 1).cast("int")


def sentence_lengths(text: Column | str) -> Column:
    """Count the whitespace-separated words in each non-blank sentence."""
    lengths = transform(
        split_sentences(text), lambda sentence: _count_matches(sentence, r"\S+")
    )
    return array_remove(lengths, 0)


def trim_space(text: Column | str) -> Column:
    """Trim leading and trailing ASCII whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse whitespace, including line breaks and indentation, to single spaces and trim the result."""
    return trim(regexp_replace(text, r"\s{2,}|[\s&&[^ ]]", " "))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or contains only ASCII whitespace."""
    return ~rlike(text, lit(r"\S"))


def _count_matches(text: Column | str, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")
