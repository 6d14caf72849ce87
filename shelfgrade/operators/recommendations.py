"""Build reading lists and reading orders from books with a ``book_id`` and a ``grade_level``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from shelfgrade.functions.arrays import last_element
from shelfgrade.scaling.joins import lookup_join, salted_join
from shelfgrade.scaling.picking import first_per_key, top_per_key
from shelfgrade.scaling.windows import next_non_null, sliced_window, sum_preceding
from shelfgrade.workspace import materialize

# Minimum increase in grade level from one book to the next.
DEFAULT_GRADE_STEP = 0.5
SCHOOL_GRADES = (1, 12)

_STEP_ORDER = ("sought_grade", "is_book", "book_id")


def recommend_by_grade(books: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` books closest to the midpoint of each school ``grade``, at most one per author."""
    min_grade, max_grade = SCHOOL_GRADES
    grade_level = col("grade_level")
    candidates = books.filter(
        (grade_level >= min_grade) & (grade_level < max_grade + 1)
    ).withColumns(
        {
            "grade": floor(grade_level).cast("int"),
            "anonymous_book": when(isnull("author"), col("book_id")),
        }
    )
    order_by = [F.abs(grade_level - (col("grade") + 0.5)), "book_id"]
    best_per_author = first_per_key(
        candidates, ["grade", "author", "anonymous_book"], order_by
    )
    return top_per_key(best_per_author, ["grade"], order_by, top_n).select(
        "grade", "place", *books.columns
    )


def find_next_harder_books(
    books: DataFrame, top_n: int = 3, grade_step: float = DEFAULT_GRADE_STEP
) -> DataFrame:
    """For each book, return the ``top_n`` easiest books that are at least ``grade_step`` harder.

    A single sort indexes all books by grade and gives each book the offset of its first candidate.
    Recommendations are the consecutive indexes from that offset, which avoids a cross join.
    """
    entries = _union_books_and_probes(
        materialize(books.select("book_id", "grade_level")), grade_step
    )
    indexed = materialize(
        sliced_window(entries, [], _STEP_ORDER, number=sum_preceding(col("is_book")))
    )
    candidates = indexed.filter(col("is_book") == 1).select(
        "number",
        col("book_id").alias("next_book_id"),
        col("grade_level").alias("next_grade_level"),
    )
    probes = (
        indexed.filter(col("is_book") == 0)
        .withColumn("place", explode(sequence(lit(1), lit(top_n))))
        .withColumn("number", col("number") + col("place") - 1)
    )
    matches = salted_join(probes, candidates, ["number"], salt_by="book_id")
    return matches.select(
        "book_id", "place", "grade_level", "next_book_id", "next_grade_level"
    )


def build_reading_ladders(
    books: DataFrame,
    grade_step: float = DEFAULT_GRADE_STEP,
    books_per_row: int = 10_000,
) -> DataFrame:
    """Build a reading order of increasing difficulty for each author.

    Each ladder starts at the easiest book and repeatedly adds the easiest one at least ``grade_step`` harder.
    Authors with at most ``books_per_row`` distinct grades are processed as an array in a single row.
    Larger groups stay distributed across the cluster. Both strategies produce the same ladder.
    """
    candidates = materialize(
        books.filter(isnotnull("author"))
        .groupBy("author", "grade_level")
        .agg(F.min("book_id").alias("book_id"))
    )
    prolific_authors = materialize(
        candidates.groupBy("author").count().filter(col("count") > books_per_row)
    )
    if prolific_authors.isEmpty():
        return _build_ladders_from_arrays(candidates, grade_step)
    flagged = lookup_join(
        candidates, prolific_authors, ["author"], salt_by="book_id", how="left"
    )
    small_groups, large_groups = (
        flagged.filter(predicate("count")).drop("count")
        for predicate in (isnull, isnotnull)
    )
    return _build_ladders_from_arrays(small_groups, grade_step).unionByName(
        _build_ladders_by_pointer_doubling(materialize(large_groups), grade_step)
    )


def _union_books_and_probes(books: DataFrame, grade_step: float) -> DataFrame:
    """Emit each book at its own grade, plus a probe row ``grade_step`` higher that sorts just before its matches."""
    grade = col("grade_level")
    entries = books.withColumn("is_book", explode(lit([0, 1])))
    return entries.withColumn(
        "sought_grade", when(col("is_book") == 1, grade).otherwise(grade + grade_step)
    )


def _build_ladders_from_arrays(candidates: DataFrame, grade_step: float) -> DataFrame:
    def append_if_harder(ladder: Column, book: Column) -> Column:
        is_harder = (
            book["grade_level"] >= last_element(ladder)["grade_level"] + grade_step
        )
        return when(is_harder, concat(ladder, array(book))).otherwise(ladder)

    sorted_books = sort_array(collect_list(struct("grade_level", "book_id")))
    books_by_author = candidates.groupBy("author").agg(sorted_books.alias("shelf"))
    steps = books_by_author.select(
        "author",
        posexplode(aggregate("shelf", F.slice("shelf", 1, 1), append_if_harder)),
    )
    step_number = (col("pos") + 1).cast("long").alias("step")
    return steps.select("author", step_number, "col.book_id", "col.grade_level")


def _build_ladders_by_pointer_doubling(
    candidates: DataFrame, grade_step: float
) -> DataFrame:
    """Point each book to its successor, then double the jump distance until every ladder is complete."""
    next_book = next_non_null(when(col("is_book") == 1, col("book_id")))
    with_successors = sliced_window(
        _union_books_and_probes(candidates, grade_step),
        ["author"],
        _STEP_ORDER,
        ahead=next_book,
    )
    pointers = materialize(
        with_successors.filter(col("is_book") == 0).select("book_id", "ahead").dropna()
    )
    easiest_books = first_per_key(candidates, ["author"], ["grade_level"])
    ladder = materialize(
        easiest_books.select("book_id", lit(1).cast("long").alias("step"))
    )
    jump_distance = 1
    while True:
        new_steps = materialize(
            ladder.join(pointers, "book_id").select(
                col("ahead").alias("book_id"),
                (col("step") + jump_distance).alias("step"),
            )
        )
        if new_steps.isEmpty():
            return ladder.join(candidates, "book_id")
        ladder = ladder.unionByName(new_steps)
        doubled_pointers = salted_join(
            pointers, pointers.toDF("ahead", "further"), ["ahead"], salt_by="book_id"
        )
        pointers = materialize(
            doubled_pointers.select("book_id", col("further").alias("ahead"))
        )
        jump_distance *= 2
