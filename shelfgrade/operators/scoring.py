"""Compute sentence, word and syllable counts and readability scores for texts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    timestamp_micros,
    transform,
    unix_micros,
    zip_with,
)

from shelfgrade.functions import scores
from shelfgrade.functions.arrays import evaluate_once, array_sum
from shelfgrade.functions.text import (
    sentence_count,
    split_words,
    normalize_whitespace,
    token_vowel_groups,
    word_count,
)
from shelfgrade.operators.copies import select_preferred_copies, compute_book_metrics
from shelfgrade.operators.syllables import SyllableCounter
from shelfgrade.scaling.addresses import select_with_row_id
from shelfgrade.workspace import materialize


def count_sentences_and_words(texts: DataFrame, column: str = "text") -> DataFrame:
    """Replace a text column with ``sentence_count`` and ``word_count``."""
    count_columns = {
        "sentence_count": sentence_count(column),
        "word_count": word_count(column),
    }
    return texts.withColumns(count_columns).drop(column)


def count_texts(
    texts: DataFrame, syllables: SyllableCounter, column: str = "text"
) -> DataFrame:
    """Replace a text column with its sentence, word and syllable counts, computed in one pass."""
    with_counts = count_sentences_and_words(
        syllables.count(texts, column, "syllables_count"), column
    )
    return with_counts.select(
        *(name for name in texts.columns if name != column), *scores.COUNT_COLUMNS
    )


def add_scores(counts: DataFrame) -> DataFrame:
    """Add ``grade_level`` and ``reading_ease`` to rows that have sentence, word and syllable counts."""
    return counts.withColumns(
        {
            "grade_level": scores.grade_level(*scores.counts()),
            "reading_ease": scores.reading_ease(*scores.counts()),
        }
    )


def score_texts(
    texts: DataFrame, syllables: SyllableCounter, column: str = "text"
) -> DataFrame:
    """Replace a text column with its counts and readability scores, all null for a null text."""
    return add_scores(count_texts(texts, syllables, column))


def score_books(
    copies: DataFrame,
    texts: DataFrame,
    syllables: SyllableCounter,
    inventory: DataFrame | None = None,
) -> DataFrame:
    """Score the preferred copy of each book, selected from the text ``inventory`` if one is given."""
    return compute_book_metrics(
        copies, texts, lambda preferred: score_texts(preferred, syllables), inventory
    )


def update_scores(
    previous_scores: DataFrame,
    copies: DataFrame,
    texts: DataFrame,
    syllables: SyllableCounter,
) -> DataFrame:
    """Run `score_books` incrementally, reusing ``previous_scores`` for books whose text is unchanged.

    A text is identified by its key and ``uploaded_at``. Only the remaining books' texts are read and counted.
    """
    texts = select_with_row_id(texts, "object_key", "uploaded_at", "text")
    join_keys = ["book_id", "object_key", "uploaded_at"]
    score_lookup = previous_scores.select(*join_keys, *scores.SCORE_COLUMNS)
    books = materialize(
        select_preferred_copies(copies, texts).join(score_lookup, join_keys, "left")
    )
    unscored_books = books.filter(isnull("word_count"))
    # Use the earliest unscored upload time as a literal so Parquet predicate pushdown can skip older uploads.
    cutoff_micros = lit(
        unscored_books.agg(F.min(unix_micros("uploaded_at"))).first()[0]
    ).cast("long")
    recent_texts = texts.filter(
        (col("uploaded_at") >= timestamp_micros(cutoff_micros)) | isnull("uploaded_at")
    )
    new_scores = score_books(
        unscored_books.select(*copies.columns), recent_texts, syllables
    )
    return books.filter(isnotnull("word_count")).unionByName(new_scores)


def join_counts(
    sentences: DataFrame, words: DataFrame, syllables: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join the sentence, word and syllable count tables. ``keys`` must be unique in each table."""
    return sentences.join(words, list(keys)).join(syllables, list(keys))


def score_standard(texts: DataFrame, syllables: SyllableCounter) -> DataFrame:
    """Score texts with the published reading-ease formula, after normalizing line breaks and whitespace."""
    with_counts = count_texts(
        texts.withColumn("text", evaluate_once(normalize_whitespace("text"))), syllables
    )
    return with_counts.withColumns(
        {
            "grade_level": scores.grade_level(*scores.counts()),
            "reading_ease_standard": scores.reading_ease_standard(*scores.counts()),
        }
    )


def compare_with_vowel_groups(
    texts: DataFrame, syllables: SyllableCounter
) -> DataFrame:
    """Count and grade each text with both ``syllables`` and vowel groups, and count the tokens where they differ."""
    tokenized = texts.withColumn("tokens", evaluate_once(split_words("text")))
    with_counts = count_sentences_and_words(
        syllables.count(tokenized, "tokens", "by_pattern")
    )
    mismatch_flags = zip_with(
        "by_pattern", "by_vowels", lambda a, b: (a != b).cast("long")
    )
    sentences, words, _ = scores.counts()
    return (
        with_counts.withColumn("by_vowels", transform("tokens", token_vowel_groups))
        .withColumns(
            {
                "pattern_syllables": array_sum("by_pattern"),
                "vowel_syllables": array_sum("by_vowels"),
                "differing_tokens": array_sum(mismatch_flags),
            }
        )
        .withColumns(
            {
                "pattern_grade": scores.grade_level(
                    sentences, words, col("pattern_syllables")
                ),
                "vowel_grade": scores.grade_level(
                    sentences, words, col("vowel_syllables")
                ),
            }
        )
        .drop("tokens", "by_pattern", "by_vowels", "sentence_count")
    )
