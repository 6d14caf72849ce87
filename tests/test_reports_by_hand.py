"""Tests that reports on five tiny books match manually calculated results."""

import datetime

import pytest

from shelfgrade.plans import recommendations, reports
from tests.support.tables import assert_same_rows, day, write_archive

# The only hyphenation pattern splits before "b", so "aabaa" has two syllables and every other word has one.
# Trailing comments list each book's sentence, word and syllable counts, grade level and reading ease.
BOOKS = {
    1: ("Tides, Volume 1", "A", "en", 0, "a a a a."),  # 1, 4, 4, -2.23, 118.235
    2: ("Tides, Vol. II", "A", "en", 6, "aabaa aabaa a a."),  # 1, 4, 6, 3.67, 75.935
    3: ("Rocks", "B", "en", 7, "aabaa aabaa. aabaa aabaa."),  # 2, 4, 8, 8.79, 35.635
    4: ("Other", None, "en", 8, "a a a a."),  # same as book 1
    5: (" ROCKS ", "B", "en", 9, "Title: Rocks\na a a"),  # same as book 1
    6: ("Mer", "C", "fr", 0, "a. a"),  # 2, 2
}
EMPTY_BANDS = ("easy", "standard", "fairly_difficult", "very_difficult")
EXPECTED = {
    reports.corpus_totals: [(5, 6, 20, 26)],
    reports.language_totals: [("en", 5, 6, 20, 20 / 6), ("fr", 1, 2, 2, 1.0)],
    reports.weekly_corpus_growth: [
        (datetime.date(2024, 1, 7), 2, 8, 2, 8, 0.72),
        (datetime.date(2024, 1, 14), 3, 12, 5, 20, 1.05),
    ],
    reports.difficulty_bands: [
        ("very_easy", 3, 12, 0.6, -2.23),
        ("fairly_easy", 1, 4, 0.2, 3.67),
        ("difficult", 1, 4, 0.2, 8.79),
        *((band, 0, 0, 0.0, None) for band in EMPTY_BANDS),
    ],
    reports.author_readability: [
        ("A", 2, 8, 0.72, 0.72, 0.72, 1, 2),
        ("B", 2, 8, 3.15, 3.28, 3.28, 5, 3),
    ],
    reports.score_works: [
        (1, "Tides", "A", 2, 2, 8, 10, 0.72, 97.085),
        (3, "Rocks", "B", 1, 2, 4, 8, 8.79, 35.635),
        (4, "Other", None, 1, 1, 4, 4, -2.23, 118.235),
        (5, " ROCKS ", "B", 1, 1, 4, 4, -2.23, 118.235),
    ],
    reports.score_outliers: [(3, "words_per_sentence", 2.0, 4.0, 4.0)],
    reports.header_title_check: [
        *((book_id, BOOKS[book_id][0], None, "no_header") for book_id in (1, 2, 3, 4)),
        (5, " ROCKS ", "Rocks", "match"),
    ],
    reports.group_editions: [(1, 1, 2), (4, 1, 2), (2, 2, 1), (3, 3, 2), (5, 3, 2)],
    recommendations.recommend_by_grade: [
        (3, 1, 2, "Tides, Vol. II", "A", 3.67),
        (8, 1, 3, "Rocks", "B", 8.79),
    ],
}


@pytest.fixture(scope="module")
def shelf(tmp_path_factory) -> str:
    return write_archive(
        tmp_path_factory.mktemp("shelf"),
        raw_catalog=[
            (title, author, None, lang, None, n, f"./{n}.txt")
            for n, (title, author, lang, _, _) in BOOKS.items()
        ],
        book_texts=[
            (f"corpus/{n}.txt", f"{n}.txt", day(days), text)
            for n, (*_, days, text) in BOOKS.items()
        ],
        hyphen_patterns=[("b", 0, 1)],
    )


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_report_matches_expected_rows(spark, shelf, job):
    assert_same_rows(job(spark, shelf), EXPECTED[job])


def test_easiest_books_break_ties_by_lowest_id(spark, shelf):
    ranked_df = reports.easiest_hardest_books(spark, shelf, places=2).select(
        "side", "place", "book_id"
    )
    assert_same_rows(
        ranked_df,
        [("easiest", 1, 1), ("easiest", 2, 4), ("hardest", 1, 3), ("hardest", 2, 2)],
    )
