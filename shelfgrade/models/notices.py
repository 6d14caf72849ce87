"""Detect licence headers and footers in books with missing marker lines.

Books with both markers serve as training data: each word gets a log-odds score for appearing in a
notice versus a body, as in naive Bayes. An unmarked book is then split to maximise the total score of
the lines before and after its body. Scoring words rather than whole lines also detects notices with
different line wrapping.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode_outer,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    when,
)

from shelfgrade.functions.arrays import bind_once, evaluate_once
from shelfgrade.functions.layout import split_at_markers, marker_status
from shelfgrade.functions.scores import SCORE_COLUMNS
from shelfgrade.functions.tallies import tally_words
from shelfgrade.functions.text import trim_space
from shelfgrade.operators.passages import score_part
from shelfgrade.operators.syllables import SyllableCounter
from shelfgrade.scaling.joins import join_wide_rows, lookup_join
from shelfgrade.workspace import materialize

# In a line such as "Title: ...", the label is boilerplate but the value is book-specific.
_LABELLED_LINE = r"(?md)^(\x{FEFF}?\p{Lu}\p{L}*+(?: \p{L}++)?:) .*"
# Penalty added to a line's score for each word that does not recur in notices.
_DEFAULT_WORD_SCORE = -3.0


def compute_notice_word_scores(marked_books: DataFrame) -> DataFrame:
    """Return ``(word, score)`` for words that occur more than once in the headers and footers in ``parts``.

    The score is the log ratio of a word's frequency in notices to that in bodies, so common words are neutral.
    """
    notice = regexp_replace(
        concat_ws("\n", "parts.header", "parts.footer"), _LABELLED_LINE, "$1"
    )
    occurrences = col("occurrences")
    in_notice = col("in_notice")
    word_counts = materialize(
        marked_books.select(
            posexplode(array("parts.body", notice)).alias("in_notice", "text")
        )
        .select("in_notice", inline(tally_words("text")))
        .groupBy("word")
        .agg(
            F.sum(occurrences * in_notice).alias("notices"),
            F.sum(occurrences * (1 - in_notice)).alias("bodies"),
        )
    )
    totals = (
        word_counts.agg(*(F.sum(name).alias(name) for name in ("notices", "bodies")))
        .fillna(0)
        .first()
    )
    notice_count = col("notices")
    body_count = col("bodies")
    score = log((notice_count + 1) / (totals.notices + 1)) - log(
        (body_count + 1) / (totals.bodies + 1)
    )
    return word_counts.filter(notice_count > 1).select("word", score.alias("score"))


def find_notices(books: DataFrame, word_scores: DataFrame) -> DataFrame:
    """Return ``(book_id, header_lines, footer_lines)``: line counts to strip from unmarked ends of ``parts.body``."""
    lines = books.withColumn("lines", evaluate_once(split("parts.body", "\n"))).select(
        "book_id",
        isnull("parts.header").alias("open_start"),
        isnull("parts.footer").alias("open_end"),
        size("lines").alias("length"),
        posexplode("lines").alias("line_no", "line"),
    )
    book_cols = ["book_id", "open_start", "open_end", "length"]
    distinct_words = tally_words(regexp_replace("line", _LABELLED_LINE, "$1"))["word"]
    words = lines.select(
        *book_cols, "line_no", explode_outer(distinct_words).alias("word")
    )
    score = when(isnotnull("word"), coalesce("score", lit(_DEFAULT_WORD_SCORE)))
    scored_line = when(isnotnull("score"), struct("line_no", "score"))
    return (
        lookup_join(words, word_scores, ["word"], salt_by="book_id", how="left")
        .groupBy(*book_cols, "line_no")
        .agg(F.sum(score).alias("score"))
        # collect_list holds at most one entry per line, so the array is smaller than the book's text.
        .groupBy(*book_cols)
        .agg(sort_array(collect_list(scored_line)).alias("evidence"))
        .withColumn("span", evaluate_once(_find_min_score_span()))
        .select(
            "book_id",
            col("span.first").alias("header_lines"),
            (col("length") - col("span.beyond")).alias("footer_lines"),
        )
    )


def rescore_unmarked(books: DataFrame, syllables: SyllableCounter) -> DataFrame:
    """Train on books with both markers, then strip notices from the rest and score them without shuffling text."""
    split_books = _split_book_parts(books)
    is_marked = col("markers") == "both"
    notices = materialize(
        find_notices(
            split_books.filter(~is_marked),
            compute_notice_word_scores(split_books.filter(is_marked)),
        )
    )
    header = col("header_lines")
    footer = col("footer_lines")
    body = bind_once(
        split("parts.body", "\n"),
        lambda lines: trim_space(
            array_join(F.slice(lines, header + 1, size(lines) - header - footer), "\n")
        ),
    )
    return score_part(
        _split_book_parts(join_wide_rows(books, notices, "book_id")), body, syllables
    ).select(
        "book_id",
        "markers",
        "header_lines",
        "footer_lines",
        *SCORE_COLUMNS,
        "full_grade_level"
    )


def _split_book_parts(books: DataFrame) -> DataFrame:
    split_books = books.withColumn("parts", evaluate_once(split_at_markers("text")))
    return split_books.withColumn("markers", marker_status(col("parts")))


def _find_min_score_span() -> Column:
    """Return the contiguous line range ``[first, beyond)`` with the lowest total score.

    Uses Kadane's algorithm: a single pass over ``evidence`` tracks the current span and the best
    completed span. An end of the book that already has a marker is not trimmed.
    """
    num_lines = col("length")

    def make_span(score: Column, start: Column, end: Column) -> Column:
        return struct(score.alias("score"), start.alias("first"), end.alias("beyond"))

    def update_spans(acc: Column, line: Column) -> Column:
        current = acc[0]
        best = acc[1]
        line_no = line["line_no"]
        is_valid_end = col("open_end") | (line_no == num_lines)
        candidate = make_span(current["score"], current["first"], line_no)
        extended = make_span(
            current["score"] + line["score"], current["first"], num_lines
        )
        is_header = col("open_start") & (extended["score"] > 0)
        return array(
            when(is_header, make_span(lit(0.0), line_no + 1, num_lines)).otherwise(
                extended
            ),
            when(
                is_valid_end & (candidate["score"] <= best["score"]), candidate
            ).otherwise(best),
        )

    sentinel = array(struct(num_lines.alias("line_no"), lit(0.0).alias("score")))
    initial_spans = array(
        *(make_span(lit(score), lit(0), num_lines) for score in (0.0, float("inf")))
    )
    return aggregate(concat("evidence", sentinel), initial_spans, update_spans)[1]
