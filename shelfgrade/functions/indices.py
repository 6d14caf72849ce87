"""Additional classic readability formulas, with their published coefficients.

They use the columns from `shelfgrade.operators.formulas.compute_text_counts` and are null for texts without words.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, nullif, sqrt, try_divide, when

from shelfgrade.functions.scores import grade_level


def grade_indices() -> dict[str, Column]:
    """Return five grade-level indices (years of schooling a reader needs), keyed by name."""
    sentences = col("sentences")
    words = nullif("words", lit(0))
    letters = col("letters")
    polysyllables = col("polysyllables")
    return {
        "flesch_kincaid": grade_level(sentences, words, col("syllables")),
        "gunning_fog": 0.4 * (words / sentences + 100 * polysyllables / words),
        "smog": when(
            words.isNotNull(), 1.043 * sqrt(30 * polysyllables / sentences) + 3.1291
        ),
        "coleman_liau": 5.88 * letters / words - 29.6 * sentences / words - 15.8,
        "automated_readability": 4.71 * letters / words
        + 0.5 * words / sentences
        - 21.43,
    }


def dale_chall(sentences: Column, words: Column, unfamiliar_words: Column) -> Column:
    """Compute the Dale-Chall (1948) score: below 5 is fourth-grade level, and 9 or more is college level."""
    unfamiliar_pct = try_divide(100 * unfamiliar_words, words)
    return (
        0.1579 * unfamiliar_pct
        + 0.0496 * words / sentences
        + when(unfamiliar_pct > 5, 3.6365).otherwise(0.0)
    )
