"""Alternative readability formulas that grade a book on different features than the primary formula.

They score only the body and tokenize words as runs of letters, so licence text, line wrapping and
numbers do not affect them.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    covar_pop,
    desc,
    explode,
    inline_outer,
    isnull,
    length,
    lit,
    regexp_extract_all,
    sort_array,
    stddev_pop,
    struct,
    substring_index,
    try_divide,
    when,
    zeroifnull,
)

from shelfgrade.functions.arrays import evaluate_once, array_sum
from shelfgrade.functions.indices import dale_chall, grade_indices
from shelfgrade.functions.layout import split_at_markers
from shelfgrade.functions.letters import letter_class
from shelfgrade.functions.tallies import tally_words
from shelfgrade.functions.text import SENTENCE_BOUNDARY, sentence_count
from shelfgrade.operators.syllables import SyllableCounter
from shelfgrade.operators.vocabulary import HARD_WORD_SYLLABLES, add_word_list
from shelfgrade.scaling.joins import lookup_join
from shelfgrade.workspace import materialize

# Size of the original Dale-Chall familiar word list.
FAMILIAR_WORD_COUNT = 3000


def bodies(texts: DataFrame) -> DataFrame:
    """Replace each ``text`` with its body and add the body's sentence count as ``sentences``."""
    body_texts = texts.withColumn(
        "text", evaluate_once(split_at_markers("text")["body"])
    )
    return body_texts.withColumn("sentences", evaluate_once(sentence_count("text")))


def sum_over_words(value_fn: Callable[[Column], Column]) -> Column:
    """Sum ``value_fn`` over the entries of the ``words`` column, weighted by occurrences."""
    return aggregate(
        "words",
        lit(0).cast("long"),
        lambda acc, word: acc + word["occurrences"] * value_fn(word).cast("long"),
    )


def compute_text_counts(texts: DataFrame, syllables: SyllableCounter) -> DataFrame:
    """Replace ``text`` with counts of ``sentences``, ``words``, ``letters``, ``syllables`` and ``polysyllables``."""
    count_exprs = {
        "letters": sum_over_words(lambda word: length(word["word"])),
        "syllables": sum_over_words(lambda word: word["syllables"]),
        "polysyllables": sum_over_words(
            lambda word: word["syllables"] >= HARD_WORD_SYLLABLES
        ),
        "words": array_sum("words.occurrences"),
    }
    counts_struct = evaluate_once(
        struct(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    with_counts = (
        add_word_list(bodies(texts), syllables)
        .withColumn("counted", counts_struct)
        .drop("text", "words")
    )
    return with_counts.select("*", "counted.*").drop("counted")


def grade_by_all_indices(texts: DataFrame, syllables: SyllableCounter) -> DataFrame:
    """Replace ``text`` with its text counts, five readability grades, and their median as ``consensus_grade``."""
    indices = grade_indices()
    median = sort_array(array(*indices))[len(indices) // 2]
    return (
        compute_text_counts(texts, syllables)
        .withColumns(indices)
        .withColumn("consensus_grade", median)
    )


def evaluate_formulas(
    books: DataFrame, labels: DataFrame, grade_cols: list[str]
) -> DataFrame:
    """Compute accuracy metrics for each column in ``grade_cols`` against the books' ``label``.

    A positive ``bias`` means that the formula rates books harder than teachers do. ``correlation`` is
    null if either side is constant.
    """
    graded = (
        books.join(labels, "book_id")
        .unpivot("label", grade_cols, "formula", "grade")
        .dropna()
    )
    grade, label = col("grade"), col("label")
    stddev_product = stddev_pop(grade) * stddev_pop(label)
    return graded.groupBy("formula").agg(
        count("*").alias("books"),
        avg(grade - label).alias("bias"),
        avg(F.abs(grade - label)).alias("mean_error"),
        avg((F.abs(grade - label) <= 1).cast("int")).alias("share_within_one_grade"),
        try_divide(covar_pop(grade, label), stddev_product).alias("correlation"),
    )


def tally_bodies(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with its body's sentence count (``sentences``) and word frequencies (``words``)."""
    return bodies(texts).withColumn("words", tally_words("text")).drop("text")


def compute_vocabulary_load(
    books: DataFrame, familiar_count: int = FAMILIAR_WORD_COUNT
) -> DataFrame:
    """Compute unfamiliar word counts and the Dale-Chall score for each book from `tally_bodies`.

    Familiar words are those with the highest document frequency. A list derived from the corpus
    fits its language and period better than one compiled for modern schoolchildren.
    """
    book_counts = materialize(books.select("book_id", "sentences", "words"))
    book_words = book_counts.select("book_id", "sentences", inline_outer("words"))
    familiar_words = (
        book_words.dropna()
        .groupBy("word")
        .count()
        .orderBy(desc("count"), "word")
        .limit(familiar_count)
    )
    unfamiliar_occurrences = when(isnull("count"), col("occurrences"))
    vocabulary_stats = (
        lookup_join(
            book_words,
            materialize(familiar_words),
            ["word"],
            salt_by="book_id",
            how="left",
        )
        .groupBy("book_id", "sentences")
        .agg(
            zeroifnull(F.sum("occurrences")).alias("words"),
            zeroifnull(F.sum(unfamiliar_occurrences)).alias("unfamiliar_words"),
            count(unfamiliar_occurrences).alias("distinct_unfamiliar_words"),
        )
    )
    score = dale_chall(col("sentences"), col("words"), col("unfamiliar_words"))
    return vocabulary_stats.withColumn("dale_chall", score)


def find_abbreviations(
    texts: DataFrame, least_uses: int = 5, min_percent: int = 95
) -> DataFrame:
    """Find words almost always followed by a period, and count how often it is parsed as a sentence boundary.

    Such a strong collocation of word and period indicates an abbreviation (Kiss and Strunk, 2006). Its
    ``sentence_breaks`` are then mostly false positives, which make books look easier than they are.
    """
    token_pattern = rf"{letter_class()}++(?:\.(?:{SENTENCE_BOUNDARY})?)?"
    tokens = texts.select(
        explode(regexp_extract_all("text", lit(token_pattern), 0)).alias("found")
    )

    def count_matches(pattern: str) -> Column:
        return zeroifnull(F.sum(when(col("found").rlike(pattern), col("count"))))

    word_stats = (
        tokens.groupBy("found")
        .count()
        .groupBy(substring_index("found", ".", 1).alias("word"))
        .agg(
            F.sum("count").alias("occurrences"),
            count_matches(r"\.").alias("with_dot"),
            count_matches(r"\.\s").alias("sentence_breaks"),
        )
    )
    with_dot = col("with_dot")
    return word_stats.filter(
        (with_dot >= least_uses) & (100 * with_dot >= min_percent * col("occurrences"))
    )
