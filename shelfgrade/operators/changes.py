"""Process text update and delete events, which may arrive late, duplicated or out of order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, isnotnull, isnull, lit, struct, when

from shelfgrade.functions.paths import copy_sort_key
from shelfgrade.functions.scores import COUNT_COLUMNS, SCORE_COLUMNS
from shelfgrade.operators.copies import select_preferred_copies
from shelfgrade.operators.scoring import score_texts
from shelfgrade.operators.syllables import SyllableCounter
from shelfgrade.scaling.addresses import select_with_row_id
from shelfgrade.scaling.joins import join_wide_rows, lookup_join
from shelfgrade.scaling.picking import first_per_key, last_per_key
from shelfgrade.scaling.windows import previous_non_null, count_preceding, sliced_window
from shelfgrade.sources.storage import union_all
from shelfgrade.workspace import materialize

# Ordering columns that determine the latest change for a location.
CHANGE_ORDER = ("modified", "arrival_id")


def is_put() -> Column:
    """Return whether an event is a put with non-null text."""
    return (col("action") == "put") & isnotnull("text")


def is_valid_change() -> Column:
    """Return whether an event can be applied: a put with non-null text, or a delete."""
    return is_put() | (col("action") == "delete")


def failed_arrivals(events: DataFrame) -> DataFrame:
    """Return the invalid events with a rejection ``reason``."""
    reason = when(col("action") == "put", "put_without_text").otherwise(
        "unknown_action"
    )
    return events.filter(~is_valid_change()).withColumn("reason", reason)


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each location."""
    return last_per_key(changes, ["location"], CHANGE_ORDER)


def compute_revision_drift(events: DataFrame, syllables: SyllableCounter) -> DataFrame:
    """Return each location's numbered revisions with their current and previous word count and grade."""
    puts = events.filter(is_put()).select("arrival_id", "location", "modified", "text")
    # Score first and deduplicate the narrow results, to avoid shuffling the texts.
    revisions = (
        score_texts(puts, syllables)
        .select("location", *CHANGE_ORDER, "word_count", "grade_level")
        .distinct()
    )
    ranked = sliced_window(
        revisions,
        ["location"],
        CHANGE_ORDER,
        earlier=count_preceding(),
        last=previous_non_null(struct("word_count", "grade_level")),
    )
    return ranked.select(
        "arrival_id",
        "location",
        (col("earlier") + 1).alias("revision_no"),
        "word_count",
        "grade_level",
        col("last.word_count").alias("previous_word_count"),
        col("last.grade_level").alias("previous_grade_level"),
    )


def rescore_affected_books(
    scored_copies: DataFrame,
    copies: DataFrame,
    texts: DataFrame,
    events: DataFrame,
    syllables: SyllableCounter,
) -> DataFrame:
    """Incrementally rescore only the books whose preferred text is changed by ``events``.

    ``scored_copies`` holds the ``book_id`` and ``location`` used for the current scores. All copies of an
    affected book are re-ranked by key alone, so deleting the preferred copy promotes the next one. Text is
    fetched only after ranking, from ``events`` or ``texts``. A book with no remaining text gets null scores.
    """
    changes = select_with_row_id(
        events.filter(is_valid_change()), "location", "action", *CHANGE_ORDER, "text"
    )
    latest = latest_changes(changes.select("location", "action", *CHANGE_ORDER)).drop(
        "modified"
    )
    copies_with_changes = materialize(
        copies.distinct().join(latest, "location", "left")
    )
    affected_ids = materialize(
        copies_with_changes.filter(isnotnull("action")).select("book_id").distinct()
    )
    candidates = materialize(
        lookup_join(copies_with_changes, affected_ids, ["book_id"], salt_by="location")
    )
    stored = select_preferred_copies(
        candidates.filter(isnull("action")).select(*copies.columns),
        texts.select("object_key", "text"),
    )
    available = candidates.filter(col("action") == "put").unionByName(
        stored, allowMissingColumns=True
    )
    preferred = materialize(
        first_per_key(available, ["book_id"], [copy_sort_key("location")])
    )

    updated = preferred.filter(isnotnull("action"))
    promoted = preferred.filter(isnull("action")).join(
        scored_copies, ["book_id", "location"], "left_anti"
    )
    to_score = union_all(
        join_wide_rows(
            select_with_row_id(source, key, "text"),
            selected.select(key, "book_id"),
            key,
        ).select("book_id", "text")
        for source, selected, key in (
            (changes, updated, "arrival_id"),
            (texts, promoted, "object_key"),
        )
    )
    # Deduplicate redelivered events after scoring, when the rows are narrow.
    rescored = (
        score_texts(to_score, syllables)
        .distinct()
        .join(preferred.select("book_id", "location"), "book_id")
    )
    return rescored.unionByName(
        affected_ids.join(preferred, "book_id", "left_anti"), allowMissingColumns=True
    )


def merge_scores(old_scores: DataFrame, rescored: DataFrame) -> DataFrame:
    """Upsert rescored books into a score table by ``id``, deleting books with null scores."""
    versions = old_scores.withColumn("is_new", lit(False)).unionByName(
        rescored.withColumn("is_new", lit(True))
    )
    return (
        last_per_key(versions, ["id"], ["is_new"])
        .filter(isnotnull("word_count"))
        .drop("is_new")
    )


def diff_scores(old_scores: DataFrame, new_scores: DataFrame) -> DataFrame:
    """Compare two score tables and return each book's ``change`` type and new scores (null if deleted)."""
    before = col("before")
    after = array(*COUNT_COLUMNS)
    change_type = (
        when(isnull("word_count"), "deleted")
        .when(before.isNull(), "inserted")
        .when(before != after, "updated")
        .otherwise("unchanged")
    )
    joined = old_scores.select("id", after.alias("before")).join(
        new_scores, "id", "full_outer"
    )
    return joined.select("id", change_type.alias("change"), *SCORE_COLUMNS)
