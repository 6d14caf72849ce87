"""Count syllables using Liang hyphenation, or vowel groups when no patterns are available."""

from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    left,
    length,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import ArrayType

from shelfgrade.functions.encoding import text_digest
from shelfgrade.functions.hyphenation import (
    TEX_MARGINS,
    Margins,
    PatternTrie,
    make_entry_syllable_counter,
    lower_case,
    make_syllable_counter,
)
from shelfgrade.functions.portions import limit_arrow_batch_size
from shelfgrade.functions.text import split_words, vowel_syllables
from shelfgrade.scaling.joins import lookup_join
from shelfgrade.workspace import materialize

# Size limits for collecting a dictionary and sending it to every task. Published pattern sets are far below all three.
MAX_DICTIONARY_ROWS = 500_000
_MAX_DICTIONARY_BYTES = 64 * 1024 * 1024
_MAX_TRIE_BYTES = 256 * 1024 * 1024

_DIGEST_LENGTH = 64


class SyllableCounter(Protocol):
    """Interface for counting the syllables of all space-separated tokens in a text."""

    def count(self, df: DataFrame, input_column: str, output_column: str) -> DataFrame:
        """Add ``output_column``: the syllable count of a text, or an array of counts for an array of texts."""

    def count_entries(self, df: DataFrame, column: str) -> DataFrame:
        """Add a ``syllables`` field to each struct in an array column, computed from its ``word`` field."""

    def fingerprint(self) -> str:
        """Return an identifier that changes whenever the counts could, used to invalidate stored counts."""


class VowelGroups:
    """Counts runs of vowels. It needs no dictionary and runs entirely in the JVM."""

    def count(self, df: DataFrame, input_column: str, output_column: str) -> DataFrame:
        if _is_array(df, input_column):
            return df.withColumn(
                output_column, transform(input_column, vowel_syllables)
            )
        return df.withColumn(output_column, vowel_syllables(input_column))

    def count_entries(self, df: DataFrame, column: str) -> DataFrame:
        return _count_as_array(self, df, column)

    def fingerprint(self) -> str:
        return "vowel-groups"


class Hyphenator:
    """Counts syllables by hyphenating each lower-cased token with Liang's algorithm.

    ``patterns`` has ``(letters, gap, weight)`` rows and ``exceptions`` has ``(word, pieces)`` rows.
    A dictionary within the size limits is sent to every task, so texts are counted map-side with
    no shuffle. A larger one is joined to the tokens, which gives the same counts.
    """

    def __init__(
        self,
        patterns: DataFrame,
        exceptions: DataFrame,
        margins: Margins = TEX_MARGINS,
        max_rows: int = MAX_DICTIONARY_ROWS,
    ):
        self._patterns = filter_valid_patterns(patterns)
        self._exceptions = exceptions
        self._margins = margins
        self._trie = _build_trie_if_small(self._patterns, exceptions, margins, max_rows)

    def count(self, df: DataFrame, input_column: str, output_column: str) -> DataFrame:
        is_array = _is_array(df, input_column)
        if self._trie is None:
            return self._count_by_joins(df, input_column, output_column, is_array)
        limit_arrow_batch_size(df.sparkSession)
        return df.withColumn(
            output_column, make_syllable_counter(self._trie, is_array)(input_column)
        )

    def count_entries(self, df: DataFrame, column: str) -> DataFrame:
        if self._trie is None:
            return _count_as_array(self, df, column)
        limit_arrow_batch_size(df.sparkSession)
        # Entries that come directly from a word-count UDF are processed in the same call, avoiding a JVM round trip.
        entry_type = df.schema[column].dataType.elementType
        return df.withColumn(
            column, make_entry_syllable_counter(self._trie, entry_type)(column)
        )

    def fingerprint(self) -> str:
        entries = _union_dictionary_tables(self._patterns, self._exceptions)
        digest = entries.agg(
            F.sum(xxhash64(*entries.columns).cast("decimal(38, 0)"))
        ).first()[0]
        return f"patterns-{self._margins.left}-{self._margins.right}-{int(digest or 0) % 2**64:016x}"

    def _count_by_joins(
        self, df: DataFrame, input_column: str, output_column: str, is_array: bool
    ) -> DataFrame:
        """Hyphenate each distinct token once, then sum by row and by text within the row."""
        with_row_id = materialize(df.withColumn("_row", monotonically_increasing_id()))
        texts = col(input_column) if is_array else array(input_column)
        exploded_texts = with_row_id.select(
            "_row", posexplode(texts).alias("_part", "text")
        )
        tokens = explode_words(exploded_texts).groupBy("_row", "_part", "word").count()
        tokens = materialize(tokens.withColumnRenamed("count", "occurrences"))
        vocabulary = materialize(
            count_word_syllables(
                tokens, self._patterns, self._exceptions, self._margins
            )
        )
        with_syllables = lookup_join(tokens, vocabulary, ["word"], salt_by="_row")
        counts_by_index = map_from_entries(
            collect_list(struct("_part", "syllables_count"))
        )
        totals = (
            sum_syllables(with_syllables, ["_row", "_part"])
            .groupBy("_row")
            .agg(counts_by_index.alias("_sums"))
        )
        counts = transform(texts, lambda _, index: col("_sums")[index])
        joined = with_row_id.join(totals, "_row", "left")
        return joined.withColumn(output_column, counts if is_array else counts[0]).drop(
            "_row", "_sums"
        )


def filter_valid_patterns(patterns: DataFrame) -> DataFrame:
    """Drop pattern rows that can never affect a hyphenation point in a token."""
    letters = col("letters")
    return patterns.select("letters", "gap", "weight").filter(
        letters.rlike(r"\A[^ ]+\z")
        & col("gap").between(0, length(letters))
        & (col("weight") > 0)
    )


def explode_words(texts: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per token, with the ``word`` and its 1-based ``position``."""
    tokens = texts.select(
        "*", posexplode(split_words("text")).alias("position", "word")
    )
    return tokens.withColumn("position", col("position").cast("long") + 1).drop("text")


def sum_syllables(tokens: DataFrame, keys: list[str]) -> DataFrame:
    """Sum token ``syllables`` by key, weighted by ``occurrences``."""
    total = F.sum(col("syllables") * col("occurrences"))
    return tokens.groupBy(*keys).agg(total.alias("syllables_count"))


def match_patterns(
    words: DataFrame, patterns: DataFrame, margins: Margins = TEX_MARGINS
) -> DataFrame:
    """Join the substrings of each lower-case ``word`` to the patterns.

    Returns one row per match within the margins, with the columns of both sides and ``place``,
    the number of characters before the weighted gap. The word itself is replaced by ``word_key``, so
    that a very long token is not copied once for each of its characters.
    """
    max_pattern_length = patterns.agg(F.max(length("letters"))).first()[0] or 1
    padded_word = concat(lit("."), "word", lit("."))
    # A single regex scan extracts the n-gram starting at each character, regardless of token length.
    ngrams = regexp_extract_all(
        padded_word, lit(f"(?s)(?=(.{{1,{max_pattern_length}}}))."), 1
    )
    substrings = (
        words.withColumns({"word_key": _word_key("word"), "_length": length("word")})
        .select("*", posexplode(ngrams).alias("_start", "_stretch"))
        .withColumn("_size", explode(sequence(lit(1), length("_stretch"))))
        .withColumn("letters", left("_stretch", "_size"))
        .drop("word", "_stretch", "_size")
    )
    return (
        lookup_join(substrings, patterns, ["letters"], salt_by="word_key")
        .withColumn("place", col("_start") + col("gap") - 1)
        .filter(col("place").between(margins.left, col("_length") - margins.right))
        .drop("_start", "_length")
    )


def count_word_syllables(
    words: DataFrame,
    patterns: DataFrame,
    exceptions: DataFrame,
    margins: Margins = TEX_MARGINS,
) -> DataFrame:
    """Return ``(word, syllables)`` for each distinct ``word``, using only joins."""
    normalized_words = (
        words.select("word").distinct().withColumn("form", lower_case("word"))
    )
    break_counts = (
        match_patterns(
            normalized_words.select(col("form").alias("word")).distinct(),
            patterns,
            margins,
        )
        .groupBy("word_key", "place")
        .agg(F.max("weight").alias("weight"))
        .groupBy("word_key")
        .agg(count_if(col("weight") % 2 == 1).alias("breaks"))
    )
    return (
        normalized_words.join(
            exceptions.withColumnRenamed("word", "form"), "form", "left"
        )
        .withColumn("word_key", _word_key("form"))
        .join(break_counts, "word_key", "left")
        .select("word", coalesce("pieces", zeroifnull("breaks") + 1).alias("syllables"))
    )


def _count_as_array(counter: SyllableCounter, df: DataFrame, column: str) -> DataFrame:
    with_counts = counter.count(
        df.withColumn("_words", col(column)["word"]), "_words", "_counts"
    )
    entries = zip_with(
        column, "_counts", lambda entry, count: entry.withField("syllables", count)
    )
    return with_counts.withColumn(column, entries).drop("_words", "_counts")


def _word_key(column: str) -> Column:
    """Return the word as a join key, or its digest if long. Digests are longer than any unhashed word."""
    return when(length(column) < _DIGEST_LENGTH, col(column)).otherwise(
        text_digest(column)
    )


def _is_array(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, ArrayType)


def _union_dictionary_tables(patterns: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Union patterns and exceptions. Exception rows have a null ``gap`` and store ``pieces`` in ``weight``."""
    return patterns.union(exceptions.select("word", lit(None), "pieces"))


def _build_trie_if_small(
    patterns: DataFrame, exceptions: DataFrame, margins: Margins, max_rows: int
) -> PatternTrie | None:
    """Collect a bounded number of rows and bytes and build the trie. Return None if a size limit is exceeded."""
    entries = (
        _union_dictionary_tables(patterns, exceptions).coalesce(1).limit(max_rows + 1)
    )
    is_within_byte_limit = (
        F.sum(octet_length("letters")).over(Window.partitionBy())
        <= _MAX_DICTIONARY_BYTES
    )
    rows = entries.select(
        when(is_within_byte_limit, col("letters")), "gap", "weight"
    ).collect()
    if len(rows) > max_rows or any(text is None for text, _, _ in rows):
        return None
    pattern_rows = [
        (text, gap, weight) for text, gap, weight in rows if gap is not None
    ]
    if PatternTrie.most_bytes(pattern_rows) > _MAX_TRIE_BYTES:
        return None
    return PatternTrie(
        pattern_rows,
        {word: pieces for word, gap, pieces in rows if gap is None},
        margins,
    )
