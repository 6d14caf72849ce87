"""Flesch readability formulas. Scores are neither rounded nor clamped; division by zero yields null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

COUNT_COLUMNS = ("sentence_count", "word_count", "syllables_count")
SCORE_COLUMNS = (*COUNT_COLUMNS, "grade_level", "reading_ease")


def grade_level(sentences: Column, words: Column, syllables: Column) -> Column:
    """Compute the Flesch-Kincaid grade level: the years of schooling a reader needs."""
    return sampled_grade_level(sentences, words, syllables, words)


def sampled_grade_level(
    sentences: Column, words: Column, sample_syllables: Column, sample_words: Column
) -> Column:
    """Estimate the grade level from the syllables counted in a sample of ``sample_words`` words."""
    return (
        try_divide(0.39 * words, sentences)
        + try_divide(11.8 * sample_syllables, sample_words)
        - 15.59
    )


def reading_ease(sentences: Column, words: Column, syllables: Column) -> Column:
    """Compute reading ease as stored in the score tables, with a sentence length coefficient of 1."""
    return 206.835 - try_divide(words, sentences) - try_divide(84.6 * syllables, words)


def reading_ease_standard(
    sentences: Column, words: Column, syllables: Column
) -> Column:
    """Compute standard Flesch (1948) reading ease, with a sentence length coefficient of 1.015."""
    return (
        206.835
        - try_divide(1.015 * words, sentences)
        - try_divide(84.6 * syllables, words)
    )


def counts() -> list[Column]:
    """Return the three count columns in the formulas' argument order."""
    return [col(name) for name in COUNT_COLUMNS]


def summed_counts() -> list[Column]:
    """Return sum aggregates for the three count columns, aliased to their original names."""
    return [F.sum(name).alias(name) for name in COUNT_COLUMNS]


def pooled_grade() -> Column:
    """Return an aggregate that computes a group's grade level from its summed counts."""
    return grade_level(*(F.sum(name) for name in COUNT_COLUMNS))


def readability_ratios() -> dict[str, Column]:
    """Return words per sentence and syllables per word, the ratios used by both formulas."""
    sentences, words, syllables = counts()
    return {
        "words_per_sentence": words / sentences,
        "syllables_per_word": syllables / words,
    }
