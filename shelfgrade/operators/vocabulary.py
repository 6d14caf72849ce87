"""Corpus-wide token and word statistics. Counts are partially aggregated in each task before the shuffle."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    posexplode,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from shelfgrade.functions.tallies import (
    token_frequencies,
    tally_words,
    explode_word_frequencies,
)
from shelfgrade.functions.text import split_words
from shelfgrade.functions.weeks import week_start
from shelfgrade.operators.syllables import SyllableCounter, explode_words
from shelfgrade.scaling.joins import lookup_join
from shelfgrade.scaling.windows import (
    group_total,
    count_preceding,
    sliced_window,
    sum_preceding,
)
from shelfgrade.workspace import materialize

HARD_WORD_SYLLABLES = 3

# 2^15 registers give a standard error of 0.6 percent, in 32 KB.
_SKETCH_BITS = 15


def build_token_table(texts: DataFrame, key_col: str) -> DataFrame:
    """Return one row per text and distinct token, with its ``occurrences`` and ``first_position``."""
    return texts.select(key_col, inline(token_frequencies("text")))


def add_word_list(texts: DataFrame, syllables: SyllableCounter) -> DataFrame:
    """Add a ``words`` array with the ``word``, ``occurrences`` and ``syllables`` of each distinct word."""
    return syllables.count_entries(
        texts.withColumn("words", tally_words("text")), "words"
    )


def build_token_vocabulary(texts: DataFrame) -> DataFrame:
    """Return ``(word, occurrences)`` for each distinct token across all texts."""
    tokens = explode_words(texts.select("text"))
    return tokens.groupBy("word").agg(count("*").alias("occurrences"))


def build_word_vocabulary(texts: DataFrame) -> DataFrame:
    """Return ``(word, occurrences)`` for each distinct lowercased sequence of letters."""
    return (
        explode_word_frequencies(texts)
        .groupBy("word")
        .agg(F.sum("occurrences").alias("occurrences"))
    )


def compute_word_frequencies(texts: DataFrame) -> DataFrame:
    """Rank all words by occurrences, with their document frequency and cumulative ``coverage``."""
    word_counts = (
        texts.select(inline(tally_words("text")))
        .groupBy("word")
        .agg(F.sum("occurrences").alias("occurrences"), count("*").alias("books"))
    )
    occurrences = col("occurrences")
    ranked = sliced_window(
        word_counts.withColumn("rarity", -occurrences),
        [],
        ["rarity", "word"],
        commoner=count_preceding(),
        covered=sum_preceding(occurrences),
        total=group_total(occurrences),
    )
    return ranked.select(
        "word",
        "occurrences",
        "books",
        (col("commoner") + 1).alias("word_rank"),
        ((col("covered") + occurrences) / col("total")).alias("coverage"),
    )


def find_frequent_words(texts: DataFrame, support_denominator: int = 1000) -> DataFrame:
    """Return the words with a relative frequency of at least ``1 / support_denominator``.

    The counts are exact: partial aggregation leaves so little to shuffle that a sketch, which needs a
    second pass over the texts, would cost more.
    """
    word_counts = materialize(build_word_vocabulary(texts))
    total = word_counts.agg(F.sum("occurrences")).scalar()
    return word_counts.withColumn("total_words", total).filter(
        col("occurrences") * support_denominator >= col("total_words")
    )


def estimate_vocabulary_growth(texts: DataFrame) -> DataFrame:
    """Count tokens by upload week, with HyperLogLog estimates of weekly and cumulative distinct tokens."""
    tokens = texts.select(week_start("uploaded_at").alias("week_start"), "text").select(
        "week_start", explode(split_words("text")).alias("word")
    )
    # Hash the tokens first: the sketch ignores empty strings, but the empty token must be counted.
    weekly_stats = tokens.groupBy("week_start").agg(
        count("*").alias("tokens"),
        hll_sketch_agg(xxhash64("word"), _SKETCH_BITS).alias("sketch"),
    )
    # An unpartitioned window is safe here: there is one row per week, regardless of corpus size.
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("week_start"))
    return weekly_stats.select(
        "week_start",
        "tokens",
        hll_sketch_estimate("sketch").alias("distinct_tokens"),
        hll_sketch_estimate(cumulative_sketch).alias("distinct_so_far"),
    )


def hard_words(
    texts: DataFrame, syllables: SyllableCounter, hard_from: int = HARD_WORD_SYLLABLES
) -> DataFrame:
    """Replace ``text`` with ``entries``: its words of at least ``hard_from`` syllables, most frequent first."""
    # Negate the counts so that one ascending sort orders by occurrences and syllables descending, then by word.
    entries = transform(
        F.filter("words", lambda entry: entry["syllables"] >= hard_from),
        lambda entry: struct(
            (-entry["occurrences"]).alias("rarity"),
            (-entry["syllables"]).alias("brevity"),
            entry["word"].alias("word"),
        ),
    )
    return (
        add_word_list(texts, syllables)
        .withColumn("entries", sort_array(entries))
        .drop("text", "words")
    )


def build_hard_word_glossary(books: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each book's first ``top_n`` entries from `hard_words`, with each word's document frequency."""
    book_entries = materialize(books.select("book_id", "entries"))
    doc_freqs = (
        book_entries.select(explode("entries.word").alias("word"))
        .groupBy("word")
        .count()
    )
    top_entries = book_entries.select(
        "book_id", posexplode(F.slice("entries", 1, top_n)).alias("index", "entry")
    ).select(
        "book_id",
        (col("index") + 1).alias("place"),
        "entry.word",
        (-col("entry.brevity")).alias("syllables"),
        (-col("entry.rarity")).alias("occurrences"),
    )
    glossary = lookup_join(
        top_entries, materialize(doc_freqs), ["word"], salt_by="book_id"
    )
    return glossary.select(*top_entries.columns, col("count").alias("corpus_books"))
