"""Jobs that compute token and word statistics for the corpus."""

from pyspark.sql import DataFrame, SparkSession

from shelfgrade.operators import dictionary, vocabulary
from shelfgrade.plans.corpus import Corpus


def text_word_counts(spark: SparkSession, input_root: str) -> DataFrame:
    """Build the token table: each distinct token of each text, with its count and first position."""
    return vocabulary.build_token_table(
        Corpus(spark, input_root).spread("book_texts"), "object_key"
    )


def word_syllables(spark: SparkSession, input_root: str) -> DataFrame:
    """Count the occurrences and hyphenation-based syllables of every distinct token in the store."""
    corpus = Corpus(spark, input_root)
    tokens = vocabulary.build_token_vocabulary(corpus.spread("book_texts"))
    return corpus.syllables.count(tokens, "word", "syllables")


def pattern_usage(spark: SparkSession, input_root: str) -> DataFrame:
    """Show which hyphenation patterns decide the English books' syllables, and which never matter."""
    corpus = Corpus(spark, input_root)
    tokens = vocabulary.build_token_vocabulary(corpus.bare_texts())
    exceptions = corpus.read("hyphen_exceptions", required=False)
    return dictionary.compute_pattern_usage(
        tokens, corpus.read("hyphen_patterns"), exceptions
    )


def propose_hyphen_exceptions(spark: SparkSession, input_root: str) -> DataFrame:
    """List the words in the English books that hyphenation miscounts, with the syllable delta if corrected."""
    corpus = Corpus(spark, input_root)
    words = vocabulary.build_word_vocabulary(corpus.bare_texts())
    return dictionary.find_miscounted_words(
        words, corpus.read("word_divisions"), corpus.syllables
    )


def word_frequencies(spark: SparkSession, input_root: str) -> DataFrame:
    """Rank the words in the English books by frequency and compute their cumulative coverage."""
    return vocabulary.compute_word_frequencies(Corpus(spark, input_root).bare_texts())


def hard_word_glossary(
    spark: SparkSession, input_root: str, size: int = 10
) -> DataFrame:
    """List the most frequent polysyllabic words in each book."""
    return vocabulary.build_hard_word_glossary(
        Corpus(spark, input_root).scored(vocabulary.hard_words), size
    )


def approx_vocabulary_growth(spark: SparkSession, input_root: str) -> DataFrame:
    """Estimate distinct token counts, both per upload week and cumulatively."""
    return vocabulary.estimate_vocabulary_growth(
        Corpus(spark, input_root).spread("book_texts")
    )


def approx_frequent_words(
    spark: SparkSession, input_root: str, one_in: int = 1000
) -> DataFrame:
    """Find the words that account for at least ``1 / one_in`` of all word occurrences in the store."""
    return vocabulary.find_frequent_words(
        Corpus(spark, input_root).spread("book_texts"), one_in
    )
