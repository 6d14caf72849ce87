"""Jobs that generate book recommendations for teachers."""

from pyspark.sql import DataFrame, SparkSession

from shelfgrade.operators import recommendations, topics
from shelfgrade.plans.corpus import Corpus


def recommend_by_grade(
    spark: SparkSession, input_root: str, places: int = 10
) -> DataFrame:
    """Build a reading list for each school grade, with at most one book per author."""
    books = (
        Corpus(spark, input_root)
        .report()
        .select("book_id", "book_title", "author", "grade_level")
    )
    return recommendations.recommend_by_grade(books, places)


def next_harder_books(
    spark: SparkSession, input_root: str, places: int = 3
) -> DataFrame:
    """For each book, recommend the easiest books that are at least half a grade harder."""
    return recommendations.find_next_harder_books(
        Corpus(spark, input_root).books(), places
    )


def reading_ladders(spark: SparkSession, input_root: str) -> DataFrame:
    """Build a reading sequence per author, from their easiest book upwards in steps of at least half a grade."""
    return recommendations.build_reading_ladders(Corpus(spark, input_root).report())


def similar_books_at_level(
    spark: SparkSession,
    input_root: str,
    places: int = 5,
    breadth: int = topics.DEFAULT_NUM_CANDIDATES,
    exact: bool = False,
) -> DataFrame:
    """For each book, recommend books on a similar topic that are within one grade of it."""
    return topics.find_similar_books(
        Corpus(spark, input_root).scored(topics.describe_texts), places, breadth, exact
    )
