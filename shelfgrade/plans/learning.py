"""Jobs that train models on the corpus, teacher-assigned grades or a syllabified dictionary."""

from pyspark.sql import DataFrame, SparkSession

from shelfgrade.models import grades, levels, notices, spoken_syllables
from shelfgrade.operators.vocabulary import build_word_vocabulary
from shelfgrade.plans.corpus import Corpus


def fit_grade_formula(spark: SparkSession, input_root: str) -> DataFrame:
    """Refit the three coefficients of the grade formula to teacher-assigned grades."""
    corpus = Corpus(spark, input_root)
    return grades.fit_formula(corpus.books(), corpus.read("level_labels"))


def predict_reading_level(spark: SparkSession, input_root: str) -> DataFrame:
    """Train on text features and teacher-assigned grades, then predict a grade for every English book."""
    corpus = Corpus(spark, input_root)
    return grades.predict_grades(
        corpus.scored(grades.style_features), corpus.read("level_labels")
    )


def cluster_reading_levels(
    spark: SparkSession, input_root: str, count: int = 5
) -> DataFrame:
    """Cluster books into reading levels by sentence length and word length, without labels."""
    return levels.cluster_levels(Corpus(spark, input_root).books(), count)


def learn_syllable_counts(spark: SparkSession, input_root: str) -> DataFrame:
    """Learn spoken syllable counts from a manually syllabified dictionary, since hyphenation undercounts them."""
    corpus = Corpus(spark, input_root)
    words = build_word_vocabulary(corpus.spread("book_texts"))
    return spoken_syllables.predict_syllables(words, corpus.read("word_divisions"))


def find_unmarked_licence(spark: SparkSession, input_root: str) -> DataFrame:
    """Learn licence notices from books with markers, then strip them from unmarked books and rescore those."""
    corpus = Corpus(spark, input_root)
    return notices.rescore_unmarked(corpus.texts(), corpus.syllables)
