"""Tests that approximate jobs stay within their error bounds."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

from shelfgrade.operators.passages import sampled_grade
from shelfgrade.operators.syllables import VowelGroups
from shelfgrade.plans import passages, reports, vocabulary
from shelfgrade.plans.passages_sql import SENTENCE_LENGTHS
from shelfgrade.plans.scoring_sql import SCORE_CORPUS
from tests.support.tables import run_sql, read_table_rows


def is_within_rank_tolerance(
    value, sorted_values: list, percent: int, tolerance: float
) -> bool:
    target_rank = len(sorted_values) * percent / 100
    ranks = range(
        bisect_left(sorted_values, value) + 1, bisect_right(sorted_values, value) + 1
    )
    return any(
        abs(rank - target_rank) <= len(sorted_values) * tolerance + 1 for rank in ranks
    )


def test_vocabulary_growth_is_within_five_percent(spark, archive):
    tokens_by_week = defaultdict(list)
    for _, _, uploaded_at, text in read_table_rows(archive, "book_texts"):
        if text is not None:
            tokens_by_week[
                uploaded_at.date() - timedelta(days=uploaded_at.isoweekday() % 7)
            ] += text.split(" ")
    rows = sorted(vocabulary.approx_vocabulary_growth(spark, archive).collect())
    assert [row.week_start for row in rows] == sorted(tokens_by_week)
    seen_tokens = set()
    for row in rows:
        tokens = tokens_by_week[row.week_start]
        seen_tokens.update(tokens)
        assert row.tokens == len(tokens)
        for estimate, exact in (
            (row.distinct_tokens, len(set(tokens))),
            (row.distinct_so_far, len(seen_tokens)),
        ):
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_sentence_quantiles_are_within_rank_tolerance(spark, archive):
    lengths = sorted(run_sql(archive, SENTENCE_LENGTHS)["words"].to_pylist())
    rows = sorted(passages.approx_sentence_quantiles(spark, archive).collect())
    assert [row.percent for row in rows] == (
        [10, 25, 50, 75, 90, 95, 99] if lengths else []
    )
    assert [row.words for row in rows] == sorted(row.words for row in rows)
    for row in rows:
        assert row.sentences == len(lengths) and is_within_rank_tolerance(
            row.words, lengths, row.percent, 0.001
        )


def test_score_deciles_are_within_rank_tolerance(spark, archive):
    scores = run_sql(archive, SCORE_CORPUS)
    rows = reports.approx_score_quantiles(spark, archive).collect()
    assert (
        len({(row.measure, row.percent) for row in rows})
        == len(rows)
        == (18 if len(scores) else 0)
    )
    for row in rows:
        assert row.books == len(scores)
        assert is_within_rank_tolerance(
            row.value, sorted(scores[row.measure].to_pylist()), row.percent, 0.005
        )


def test_sampled_grade_is_exact_for_short_books_and_close_for_long_ones(spark, archive):
    expected_by_id = {
        int(book["id"]): book for book in run_sql(archive, SCORE_CORPUS).to_pylist()
    }
    rows = passages.sampled_readability(spark, archive).collect()
    assert sorted(row.book_id for row in rows) == sorted(expected_by_id)
    for row in rows:
        book = expected_by_id[row.book_id]
        assert row.passages == math.ceil(book["word_count"] / 100)
        assert row.sampled_passages == min(row.passages, 25)
        assert abs(row.estimated_grade - book["grade_level"]) <= (
            0 if row.passages <= 25 else 1.5
        )


def test_sampled_grade_is_close_for_books_with_increasing_difficulty(spark):
    rng = random.Random(1)
    books = []
    for word_count in (2501, 2600, 9999, 50_001):
        syllables = [1 + 3 * (rng.random() < i / word_count) for i in range(word_count)]
        grade = 0.39 * word_count + 11.8 * sum(syllables) / word_count - 15.59
        books.append((grade, " ".join("ba" * count for count in syllables)))
    rows = sampled_grade(
        spark.createDataFrame(books, "grade double, text string"), VowelGroups()
    ).collect()
    assert all(
        row.sampled_passages == 25 and abs(row.estimated_grade - row.grade) < 1.5
        for row in rows
    )
