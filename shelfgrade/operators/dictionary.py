"""Evaluate a hyphenation dictionary against a corpus, since every score depends on its syllable counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shelfgrade.functions.hyphenation import lower_case
from shelfgrade.functions.text import count_hyphenated_syllables
from shelfgrade.operators.syllables import (
    SyllableCounter,
    filter_valid_patterns,
    match_patterns,
)
from shelfgrade.workspace import materialize


def compute_pattern_usage(
    tokens: DataFrame, patterns: DataFrame, exceptions: DataFrame
) -> DataFrame:
    """Count the inter-letter gaps each pattern ``matched`` and ``decided``, weighted by word frequency.

    ``tokens`` has ``(word, occurrences)`` rows. A pattern decides a gap if no other has a higher weight there.
    Gaps in word margins and in exception words are excluded, because no pattern can affect them.
    """
    pattern_keys = ["letters", "gap", "weight"]
    word_counts = materialize(
        tokens.withColumn("word", lower_case("word"))
        .groupBy("word")
        .agg(F.sum("occurrences").alias("occurrences"))
        .join(exceptions, "word", "left_anti")
    )
    # Window partitions stay small: a gap matches at most one pattern per short substring around it.
    max_weight = F.max("weight").over(Window.partitionBy("word_key", "place"))
    usage = (
        match_patterns(word_counts, filter_valid_patterns(patterns))
        .withColumn("decisive", when(col("weight") == max_weight, col("occurrences")))
        .groupBy(*pattern_keys)
        .agg(F.sum("occurrences").alias("matched"), F.sum("decisive").alias("decided"))
    )
    return patterns.join(usage, pattern_keys, "left").fillna(0, ["matched", "decided"])


def find_miscounted_words(
    words: DataFrame, hyphenations: DataFrame, syllables: SyllableCounter
) -> DataFrame:
    """Return corpus words whose syllable count differs from a manually hyphenated dictionary.

    ``(word, pieces)`` is the exception entry that would correct the count, and ``syllables_gained`` is
    the resulting change in the corpus's syllable total, which may be negative.
    """
    expected = words.join(hyphenations, "word").select(
        "word", count_hyphenated_syllables("divided").alias("pieces"), "occurrences"
    )
    error = col("pieces") - col("counted_pieces")
    with_counts = materialize(syllables.count(expected, "word", "counted_pieces"))
    return with_counts.filter(error != 0).withColumn(
        "syllables_gained", error * col("occurrences")
    )
