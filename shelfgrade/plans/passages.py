"""Jobs that analyse parts of books: bodies, chapters, passages and sentences."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from shelfgrade.functions.scores import COUNT_COLUMNS, SCORE_COLUMNS
from shelfgrade.operators import passages
from shelfgrade.operators.reports import approx_percentiles
from shelfgrade.plans.corpus import Corpus

SENTENCE_PERCENTILES = (10, 25, 50, 75, 90, 95, 99)


def split_sentences(spark: SparkSession, input_root: str) -> DataFrame:
    """Split every stored text into numbered sentences."""
    texts = Corpus(spark, input_root).spread("book_texts")
    return passages.explode_sentences(texts.select("object_key", "text"))


def score_book_bodies(spark: SparkSession, input_root: str) -> DataFrame:
    """Score each book without the licence header and footer that distort its readability."""
    books = Corpus(spark, input_root).scored(passages.score_bodies)
    return books.select("book_id", "markers", *SCORE_COLUMNS, "full_grade_level")


def chapter_readability(spark: SparkSession, input_root: str) -> DataFrame:
    """Score each chapter of each book, so that teachers can assign individual chapters."""
    books = Corpus(spark, input_root).scored(passages.count_chapters)
    return passages.score_chapters(books.select("book_id", "counts"))


def hardest_passages(
    spark: SparkSession, input_root: str, sentences: int = 10
) -> DataFrame:
    """Find the hardest window of consecutive sentences (ten by default) in each book."""
    books = Corpus(spark, input_root).scored(
        partial(passages.hardest_passage, sentences=sentences)
    )
    return books.select("book_id", "first_sentence", *COUNT_COLUMNS, "grade_level")


def sampled_readability(spark: SparkSession, input_root: str) -> DataFrame:
    """Estimate the grade level of long books cheaply by sampling 25 passages of 100 words."""
    books = Corpus(spark, input_root).scored(passages.sampled_grade)
    return books.select("book_id", "passages", "sampled_passages", "estimated_grade")


def sentence_length_profile(spark: SparkSession, input_root: str) -> DataFrame:
    """Summarise each book's sentence length distribution, which a single score does not capture."""
    books = Corpus(spark, input_root).measured(passages.sentence_profile)
    return books.filter(col("sentences") > 0).select(
        "book_id",
        "sentences",
        "mean_words",
        "median_words",
        "p90_words",
        "max_words",
        "long_sentences",
    )


def approx_sentence_quantiles(spark: SparkSession, input_root: str) -> DataFrame:
    """Estimate the percentiles of sentence length over all English books."""
    books = Corpus(spark, input_root).measured(passages.measure_sentences)
    lengths = books.select(explode("lengths").alias("value"))
    return approx_percentiles(lengths, [], SENTENCE_PERCENTILES).toDF(
        "percent", "sentences", "words"
    )
