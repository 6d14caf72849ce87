"""Jobs that validate the primary grade level against other formulas, teacher labels and its underlying counts."""

from pyspark.sql import DataFrame, SparkSession

from shelfgrade.functions.indices import grade_indices
from shelfgrade.models.grades import mean_labels
from shelfgrade.operators import formulas
from shelfgrade.plans.corpus import Corpus


def readability_indices(spark: SparkSession, input_root: str) -> DataFrame:
    """Grade each book's body with five classic readability formulas, using their median as the consensus."""
    books = Corpus(spark, input_root).scored(formulas.grade_by_all_indices)
    count_cols = ("sentences", "words", "letters", "syllables", "polysyllables")
    return books.select("book_id", *count_cols, *grade_indices(), "consensus_grade")


def compare_formulas_with_teachers(spark: SparkSession, input_root: str) -> DataFrame:
    """Evaluate each formula against teacher-assigned grades, to help choose one for grading books."""
    labels = mean_labels(Corpus(spark, input_root).read("level_labels"))
    books = readability_indices(spark, input_root)
    return formulas.evaluate_formulas(
        books, labels, [*grade_indices(), "consensus_grade"]
    )


def vocabulary_load(
    spark: SparkSession,
    input_root: str,
    familiar_words: int = formulas.FAMILIAR_WORD_COUNT,
) -> DataFrame:
    """Score each book by its proportion of unfamiliar words, which length-based formulas ignore."""
    return formulas.compute_vocabulary_load(
        Corpus(spark, input_root).measured(formulas.tally_bodies), familiar_words
    )


def find_abbreviations(
    spark: SparkSession, input_root: str, least_uses: int = 5
) -> DataFrame:
    """Find abbreviations in the English books, and count the false sentence boundaries they cause."""
    return formulas.find_abbreviations(
        Corpus(spark, input_root).bare_texts(), least_uses
    )
