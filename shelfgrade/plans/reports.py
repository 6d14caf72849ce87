"""Reports on the scored corpus."""

from pyspark.sql import DataFrame, SparkSession

from shelfgrade.functions.layout import header_title
from shelfgrade.operators import identities, reports
from shelfgrade.operators.copies import get_catalog_copies, compute_book_metrics
from shelfgrade.operators.metadata import get_text_subjects
from shelfgrade.operators.publishing import UNKNOWN_LANGUAGE
from shelfgrade.operators.scoring import count_sentences_and_words, score_texts
from shelfgrade.operators.validation import profile_columns
from shelfgrade.plans.corpus import Corpus
from shelfgrade.plans.scoring import SCORING_RUN, score_corpus
from shelfgrade.sources.results import (
    create_external_tables,
    with_score_locations,
    register_result_views,
    get_results_writer,
)
from shelfgrade.sources.storage import union_all
from shelfgrade.workspace import new_scratch_path

DECILES = tuple(range(10, 100, 10))


def book_report(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Expose the two result tables to SQL, and list each book with its title and scores.

    An input archive is scored into ``output_root`` first. Results passed as the input, or written to
    ``output_root`` by another type of run, are read without rescoring. The tables are registered as
    temporary views and, if ``database`` is set, as external tables in the metastore.
    """
    results_root = input_root
    if Corpus(spark, input_root).results is None:
        results_root = output_root or new_scratch_path(spark, "results")
        if get_results_writer(spark, results_root) in (None, SCORING_RUN):
            score_corpus(spark, input_root, results_root)
    catalog, scores = register_result_views(spark, results_root)
    if database:
        create_external_tables(spark, results_root, database)
    return reports.build_book_report(
        catalog, with_score_locations(scores, results_root)
    )


def expose_results(
    spark: SparkSession,
    input_root: str,
    query: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Expose an earlier run's results to SQL, then run ``query`` or, if it is omitted, profile their columns.

    Nothing is scored, and nothing is written under ``input_root``. If ``database`` is set, the tables are
    also registered in the metastore.
    """
    tables = register_result_views(spark, input_root).by_name()
    if database:
        create_external_tables(spark, input_root, database)
    if query:
        return spark.sql(query)
    return union_all(profile_columns(table, name) for name, table in tables.items())


def corpus_totals(spark: SparkSession, input_root: str) -> DataFrame:
    """Count the books, sentences, words and syllables in the scored corpus."""
    return reports.compute_corpus_totals(Corpus(spark, input_root).books())


def language_totals(spark: SparkSession, input_root: str) -> DataFrame:
    """Compute per-language totals for the stored corpus, including languages that are not scored."""
    corpus = Corpus(spark, input_root)
    raw_catalog = corpus.read("raw_catalog").fillna({"language": UNKNOWN_LANGUAGE})
    books = compute_book_metrics(
        get_catalog_copies(raw_catalog, "language"),
        corpus.stored(),
        count_sentences_and_words,
    )
    return reports.language_totals(books)


def weekly_corpus_growth(spark: SparkSession, input_root: str) -> DataFrame:
    """Report the weekly growth and cumulative grade level of the scored corpus."""
    return reports.compute_weekly_growth(Corpus(spark, input_root).scored(score_texts))


def easiest_hardest_books(
    spark: SparkSession, input_root: str, places: int = 25
) -> DataFrame:
    """List the easiest and the hardest books by reading ease."""
    columns = (
        "book_id",
        "book_title",
        "author",
        "word_count",
        "grade_level",
        "reading_ease",
    )
    return reports.find_easiest_and_hardest_books(
        Corpus(spark, input_root).report().select(*columns), places
    )


def difficulty_bands(spark: SparkSession, input_root: str) -> DataFrame:
    """Count the books in each of the seven reading-ease bands."""
    return reports.summarize_difficulty_bands(Corpus(spark, input_root).books())


def difficulty_ranks(spark: SparkSession, input_root: str) -> DataFrame:
    """Rank books by grade level, both across the corpus and per author."""
    return reports.rank_by_difficulty(Corpus(spark, input_root).report())


def author_readability(spark: SparkSession, input_root: str) -> DataFrame:
    """Aggregate readability scores by author."""
    return reports.compute_author_readability(Corpus(spark, input_root).report())


def subject_readability(spark: SparkSession, input_root: str) -> DataFrame:
    """Aggregate readability scores by subject, excluding non-text items."""
    corpus = Corpus(spark, input_root)
    return reports.compute_subject_readability(
        corpus.books(), get_text_subjects(corpus.spread("rdf_files"))
    )


def score_works(spark: SparkSession, input_root: str) -> DataFrame:
    """Aggregate the volumes of each work into a single score."""
    return reports.score_works(Corpus(spark, input_root).report())


def score_outliers(spark: SparkSession, input_root: str) -> DataFrame:
    """Flag books whose counts make their scores implausible, such as tables of figures or verse."""
    return reports.find_outliers(Corpus(spark, input_root).books())


def approx_score_quantiles(spark: SparkSession, input_root: str) -> DataFrame:
    """Estimate the deciles of grade level and reading ease, as thresholds for bucketing books by level."""
    books = Corpus(spark, input_root).books()
    scores = books.unpivot([], ["grade_level", "reading_ease"], "measure", "value")
    return reports.approx_percentiles(scores, ["measure"], DECILES).withColumnRenamed(
        "count", "books"
    )


def header_title_check(spark: SparkSession, input_root: str) -> DataFrame:
    """Validate the file-to-metadata mapping by comparing each text's header title with the catalog."""
    corpus = Corpus(spark, input_root)
    headers = corpus.measured(
        lambda texts: texts.withColumn("header_title", header_title("text")).drop(
            "text"
        )
    )
    titles = corpus.titled(headers).select("book_id", "book_title", "header_title")
    return reports.check_header_titles(titles)


def group_editions(spark: SparkSession, input_root: str) -> DataFrame:
    """Group editions of the same title, so that each title is recommended only once."""
    corpus = Corpus(spark, input_root)
    return identities.group_editions(
        corpus.titled(corpus.measured(identities.fingerprint_texts))
    )
