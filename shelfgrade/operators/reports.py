"""Reports over scored books, which have a numeric ``book_id``, three counts and two scores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    explode,
    explode_outer,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    percentile_approx,
    posexplode,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from shelfgrade.functions import scores
from shelfgrade.functions.titles import alphanumeric_title, work_title
from shelfgrade.functions.weeks import week_start
from shelfgrade.operators.scoring import add_scores
from shelfgrade.scaling.picking import first_per_key, long_top_per_key, nulls_last
from shelfgrade.scaling.windows import (
    group_size,
    count_preceding,
    sliced_window,
    sum_preceding,
)
from shelfgrade.workspace import materialize

# Flesch difficulty bands, each mapped to its minimum reading ease (inclusive).
EASE_BANDS = {
    "very_easy": 90.0,
    "easy": 80.0,
    "fairly_easy": 70.0,
    "standard": 60.0,
    "fairly_difficult": 50.0,
    "difficult": 30.0,
    "very_difficult": float("-inf"),
}


def build_book_report(catalog: DataFrame, books: DataFrame) -> DataFrame:
    """Add each book's title and author from the catalog dimension, joining on ``book_id`` and ``location``.

    Conflicting catalog rows are deduplicated by keeping the first by title, then author.
    """
    join_keys = ["book_id", "location"]
    entries = catalog.select(
        col("book_id").cast("long"), "book_title", "author", "location"
    )
    titles = first_per_key(entries, join_keys, nulls_last("book_title", "author"))
    non_key_columns = (name for name in books.columns if name not in join_keys)
    return books.join(titles, join_keys).select(*entries.columns, *non_key_columns)


def compute_corpus_totals(books: DataFrame) -> DataFrame:
    """Return one row with the total number of books, sentences, words and syllables."""
    alias_column_pairs = zip(
        ("sentences", "words", "syllables"), scores.COUNT_COLUMNS, strict=True
    )
    return books.agg(
        count("*").alias("books"),
        *(
            zeroifnull(F.sum(column)).alias(alias)
            for alias, column in alias_column_pairs
        ),
    )


def language_totals(books: DataFrame) -> DataFrame:
    """Return book, sentence and word totals and the mean sentence length per ``language``."""
    totals = books.groupBy("language").agg(
        count("*").alias("books"),
        F.sum("sentence_count").alias("sentences"),
        F.sum("word_count").alias("words"),
    )
    return totals.withColumn("words_per_sentence", col("words") / col("sentences"))


def compute_weekly_growth(books: DataFrame) -> DataFrame:
    """Return book and word counts per upload week, with the cumulative corpus size and grade."""
    weekly_totals = books.groupBy(week_start("uploaded_at").alias("week_start")).agg(
        count("*").alias("books"), *scores.summed_counts()
    )
    # An unpartitioned window is safe here: there is one row per week, regardless of corpus size.
    cumulative_window = Window.orderBy("week_start")
    sentences, words, syllables = (
        F.sum(column).over(cumulative_window) for column in scores.COUNT_COLUMNS
    )
    return weekly_totals.select(
        "week_start",
        "books",
        col("word_count").alias("words"),
        F.sum("books").over(cumulative_window).alias("total_books"),
        words.alias("total_words"),
        scores.grade_level(sentences, words, syllables).alias("total_grade"),
    )


def find_easiest_and_hardest_books(books: DataFrame, top_n: int = 25) -> DataFrame:
    """Return the ``top_n`` easiest and hardest books by reading ease, with their ``side`` and ``place``."""
    candidates = books.withColumn("side", explode(lit(["easiest", "hardest"])))
    ease = col("reading_ease")
    candidates = candidates.withColumn(
        "sort_key", when(col("side") == "easiest", -ease).otherwise(ease)
    )
    ranked = long_top_per_key(candidates, ["side"], ["sort_key", "book_id"], top_n)
    return ranked.select("side", "place", *books.columns)


def summarize_difficulty_bands(books: DataFrame) -> DataFrame:
    """Return one summary row per band in `EASE_BANDS`, including empty bands."""
    band = coalesce(
        *(
            when(col("reading_ease") >= min_ease, name)
            for name, min_ease in EASE_BANDS.items()
        )
    )

    def summarize_band(name: str) -> Column:
        is_in_band = col("band") == name
        return struct(
            lit(name).alias("band"),
            count_if(is_in_band).alias("books"),
            zeroifnull(F.sum(when(is_in_band, col("word_count")))).alias("words"),
            try_divide(count_if(is_in_band), count("*")).alias("share"),
            avg(when(is_in_band, col("grade_level"))).alias("mean_grade"),
        )

    summaries = books.withColumn("band", band).agg(
        array(*map(summarize_band, EASE_BANDS)).alias("bands")
    )
    return summaries.select(inline("bands"))


def rank_by_difficulty(books: DataFrame) -> DataFrame:
    """Rank each book by grade in the corpus and among its author's books. Ties share a rank."""
    # Emit a book row and a probe row per ranking scope. The probe sorts before all books of the same
    # grade, so its running count includes only strictly easier books, regardless of ties.
    ranking_scopes = array_distinct(array(lit(None).cast("string"), "author"))
    entries = (
        materialize(books.select("book_id", "author", "grade_level"))
        .withColumn("within_author", explode(ranking_scopes))
        .withColumn("is_book", explode(lit([0, 1])))
    )
    with_counts = sliced_window(
        entries,
        ["within_author"],
        ["grade_level", "is_book", "book_id"],
        easier=sum_preceding(col("is_book")),
        entries=group_size(),
    )
    is_corpus_scope = isnull("within_author")
    easier_count = col("easier")
    return (
        with_counts.filter(col("is_book") == 0)
        .groupBy("book_id", "author", "grade_level")
        .agg(
            F.max(when(is_corpus_scope, easier_count + 1)).alias("corpus_rank"),
            F.max(when(is_corpus_scope, 2 * easier_count / col("entries"))).alias(
                "easier_share"
            ),
            F.max(when(~is_corpus_scope, easier_count + 1)).alias("author_rank"),
        )
    )


def compute_author_readability(books: DataFrame) -> DataFrame:
    """Return each author's pooled, mean and exact median grade, with their easiest and hardest book."""
    books_with_author = books.filter(isnotnull("author")).select(
        "author", "book_id", "grade_level", *scores.COUNT_COLUMNS
    )
    ranked = sliced_window(
        materialize(books_with_author),
        ["author"],
        ["grade_level", "book_id"],
        before=count_preceding(),
        size=group_size(),
    )
    grade = col("grade_level")
    is_median_row = F.abs(2 * col("before") + 1 - col("size")) <= 1
    return ranked.groupBy("author").agg(
        count("*").alias("books"),
        F.sum("word_count").alias("words"),
        scores.pooled_grade().alias("pooled_grade"),
        avg(grade).alias("mean_grade"),
        avg(when(is_median_row, grade)).alias("median_grade"),
        min_by("book_id", "before").alias("easiest_book_id"),
        min_by("book_id", struct(-grade, "book_id")).alias("hardest_book_id"),
    )


def compute_subject_readability(books: DataFrame, subjects: DataFrame) -> DataFrame:
    """Return totals and grade statistics per subject. ``subjects`` lists the distinct subjects of each book."""
    book_subjects = books.join(subjects, "book_id").withColumn(
        "subject", explode_outer("subjects")
    )
    return book_subjects.groupBy("subject").agg(
        count("*").alias("books"),
        F.sum("word_count").alias("words"),
        scores.pooled_grade().alias("pooled_grade"),
        F.min("grade_level").alias("min_grade"),
        F.max("grade_level").alias("max_grade"),
    )


def score_works(books: DataFrame) -> DataFrame:
    """Sum the counts across each work's volumes and score the totals. A standalone book is its own work."""
    with_work_title = books.withColumn("work_title", work_title("book_title"))
    standalone_book_id = when(equal_null("work_title", "book_title"), col("book_id"))
    works = with_work_title.groupBy("work_title", "author", standalone_book_id).agg(
        F.min("book_id").alias("work_id"),
        count("*").alias("books"),
        *scores.summed_counts(),
    )
    return add_scores(
        works.select("work_id", "work_title", "author", "books", *scores.COUNT_COLUMNS)
    )


def find_outliers(books: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Return the books whose sentence or word length lies outside Tukey's fences, using exact quartiles."""
    ratios = scores.readability_ratios()
    values = materialize(
        books.withColumns(ratios).unpivot("book_id", list(ratios), "measure", "value")
    )
    ranked = sliced_window(
        values,
        ["measure"],
        ["value", "book_id"],
        before=count_preceding(),
        size=group_size(),
    )
    q1, q3 = (
        F.max(when(4 * col("before") < quartile * col("size"), col("value")))
        for quartile in (1, 3)
    )
    fences = ranked.groupBy("measure").agg(
        (q1 - iqr_multiplier * (q3 - q1)).alias("low_fence"),
        (q3 + iqr_multiplier * (q3 - q1)).alias("high_fence"),
    )
    # Safe to broadcast: there is one row of fences for each of the two measures.
    with_fences = values.join(broadcast(fences), "measure")
    is_outlier = ~col("value").between(col("low_fence"), col("high_fence"))
    return with_fences.filter(is_outlier).select(
        *values.columns, "low_fence", "high_fence"
    )


def approx_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Return ``(keys..., percent, count, value)`` from mergeable quantile sketches of the ``value`` column.

    Each value occurs in the data, within ``count / accuracy`` ranks of the true percentile.
    """
    quantiles = [percent / 100 for percent in percentiles]
    aggregated = df.groupBy(*keys).agg(
        count("value").alias("count"),
        percentile_approx("value", quantiles, accuracy).alias("values"),
    )
    exploded = aggregated.select("*", posexplode("values").alias("index", "value"))
    percent = get(lit(list(percentiles)), "index").alias("percent")
    return exploded.select(*keys, percent, "count", "value")


def check_header_titles(books: DataFrame) -> DataFrame:
    """Add a ``status`` comparing ``header_title`` with ``book_title`` on alphanumeric characters only."""
    header = alphanumeric_title("header_title")
    title = alphanumeric_title("book_title")
    status = (
        when(header.isNull(), "no_header")
        .when(title.isNull(), "no_title")
        .when(header == title, "match")
        .when(header.startswith(title) | title.startswith(header), "partial")
        .otherwise("mismatch")
    )
    return books.withColumn("status", status)
