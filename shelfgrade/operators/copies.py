"""Resolve catalog rows to stored texts, selecting exactly one preferred copy per book."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    octet_length,
    sequence,
    when,
)

from shelfgrade.functions.encoding import text_digest
from shelfgrade.functions.paths import (
    copy_sort_key,
    id_from_path,
    is_superseded,
    store_key,
)
from shelfgrade.functions.text import is_blank
from shelfgrade.scaling.addresses import ROW_ID
from shelfgrade.scaling.joins import join_wide_rows, filter_by_join, prefilter_by_key
from shelfgrade.scaling.picking import first_per_key
from shelfgrade.scaling.sizes import fits_broadcast
from shelfgrade.sources.storage import union_all
from shelfgrade.workspace import materialize

# A row-wise transform that replaces ``text`` with a few narrow columns and preserves all other columns.
MetricsTransform = Callable[[DataFrame], DataFrame]

_HAS_TEXT = "_has_text"


def get_catalog_copies(raw_catalog: DataFrame, *group_cols: str) -> DataFrame:
    """Return ``(book_id, location, object_key)`` for catalog rows that can have a stored text.

    ``group_cols`` are retained and become part of the deduplication key when a copy is selected.
    """
    copies = raw_catalog.select(
        *group_cols,
        col("id").alias("book_id"),
        col("_url").alias("location"),
        store_key("_url").alias("object_key"),
    )
    return copies.filter(isnotnull("book_id") & isnotnull("object_key"))


def build_text_inventory(texts: DataFrame, one_pass: bool = False) -> DataFrame:
    """Materialize a has-text flag per object key, for jobs that check it more than once.

    `select_preferred_copies` and `missing_texts` accept the result in place of the texts. Use ``one_pass``
    for sources that support neither column pruning nor page skipping, such as a streaming micro-batch.
    """
    flags = (
        texts.select("object_key", isnotnull("text").alias(_HAS_TEXT))
        if one_pass
        else _get_has_text_flags(texts)
    )
    return materialize(
        flags.groupBy("object_key").agg(bool_and(_HAS_TEXT).alias(_HAS_TEXT))
    )


def select_preferred_copies(copies: DataFrame, texts: DataFrame) -> DataFrame:
    """Select one copy with a text per book, preferring current copies, then the smallest location.

    The result includes the other columns of ``texts``, but the text content is not read.
    """
    return _deduplicate_by_preference(
        copies, _get_readable_text_metadata(texts).join(copies.distinct(), "object_key")
    )


def select_texts(copies: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the rows of ``texts`` selected by `select_preferred_copies`, each with its ``book_id``.

    Tens of millions of ids can be broadcast; beyond that, the selected texts are shuffled once. Prefer
    `select_text_column` or `compute_book_metrics` where possible, as they need not join ids to the texts.
    """
    if fits_broadcast(copies):
        return _select_by_broadcast(copies, texts).drop("location")
    return join_wide_rows(
        texts, _materialize_preferred_keys(copies, texts).drop("location"), "object_key"
    )


def select_text_column(copies: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the ``text`` column of `select_texts`. A text shared by several books appears once per book."""
    if fits_broadcast(copies):
        return _select_by_broadcast(copies, texts).select("text")
    key_counts = (
        _materialize_preferred_keys(copies, texts).groupBy("object_key").count()
    )
    base_texts = filter_by_join(
        texts, key_counts.select("object_key"), "object_key"
    ).select("text")
    shared = materialize(key_counts.filter(col("count") > 1))
    if shared.isEmpty():
        return base_texts
    repeats = join_wide_rows(texts, shared, "object_key").withColumn(
        "use", explode(sequence(lit(2), "count"))
    )
    return base_texts.union(repeats.select("text"))


def compute_book_metrics(
    copies: DataFrame,
    texts: DataFrame,
    metrics_fn: MetricsTransform,
    inventory: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of `select_preferred_copies` with the metrics ``metrics_fn`` computes from their texts.

    Selection uses keys only, and just the selected texts are read and processed, without being shuffled.
    If ``copies`` is too large to broadcast, a row mask filters the texts and the books are joined to the
    narrow results. When an ``inventory`` is provided, selection does not scan the texts at all.
    """
    if fits_broadcast(copies):
        return metrics_fn(_select_by_broadcast(copies, texts, inventory).drop(ROW_ID))
    preferred_keys = _materialize_preferred_keys(copies, texts, inventory)
    selected_texts = filter_by_join(
        texts, preferred_keys.select("object_key"), "object_key"
    ).drop(ROW_ID)
    return metrics_fn(selected_texts).join(preferred_keys, "object_key")


def missing_texts(catalog: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the catalog dimension rows that have no text, with a ``reason`` column."""
    keyed = catalog.withColumn("object_key", store_key("location"))
    reason = (
        when(isnull("object_key"), "no_store_key")
        .when(isnull(_HAS_TEXT), "not_stored")
        .when(~col(_HAS_TEXT), "null_text")
    )
    flagged = keyed.join(_get_has_text_flags(texts), "object_key", "left")
    return flagged.select(*catalog.columns, reason.alias("reason")).filter(
        isnotnull("reason")
    )


def find_duplicate_copies(copies: DataFrame, texts: DataFrame) -> DataFrame:
    """Return books with multiple stored copies, with their distinct text count and redundant bytes."""
    stored = prefilter_by_key(
        texts.filter(isnotnull("text")), copies, "object_key"
    ).select(
        "object_key",
        text_digest("text").alias("digest"),
        octet_length("text").cast("long").alias("bytes"),
    )
    per_text = (
        stored.join(copies.distinct(), "object_key")
        .groupBy("book_id", "digest", "bytes")
        .agg(
            count("*").alias("equal_copies"),
            count_if(is_superseded("location")).alias("old_copies"),
            min_by("location", copy_sort_key("location")).alias("location"),
        )
    )
    sort_key = copy_sort_key("location")
    redundant_bytes = F.sum(col("bytes") * col("equal_copies")) - min_by(
        "bytes", sort_key
    )
    return (
        per_text.groupBy("book_id")
        .agg(
            F.sum("equal_copies").alias("copies"),
            F.sum("old_copies").alias("old_copies"),
            count("*").alias("distinct_texts"),
            min_by("location", sort_key).alias("kept_location"),
            redundant_bytes.alias("spare_bytes"),
        )
        .filter(col("copies") > 1)
    )


def audit_store(raw_catalog: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``(object_key, problem)`` for each inconsistency between the catalog and the store."""
    join_key = coalesce(store_key("_url"), "_url").alias("object_key")
    catalogued = (
        raw_catalog.filter(isnotnull("_url"))
        .groupBy(join_key)
        .agg(
            bool_or(isnull("id")).alias("no_id"),
            F.min("id").alias("some_id"),
            (F.min("id") != F.max("id")).alias("several_ids"),
            (F.min("language") != F.max("language")).alias("several_languages"),
        )
    )
    stored = texts.select(
        "object_key",
        isnull("text").alias("null_text"),
        is_blank("text").alias("blank_text"),
    )
    id_mismatch = col("some_id").cast("string") != id_from_path("object_key")
    flag_cols = ("null_text", "blank_text", "no_id", "several_ids", "several_languages")
    checks = {
        "no_text": isnull("null_text"),
        "uncatalogued": isnull("no_id"),
        **{name: col(name) for name in flag_cols},
        "id_mismatch": col("several_ids") | id_mismatch,
    }
    problems = array_compact(
        array([when(condition, name) for name, condition in checks.items()])
    )
    joined = catalogued.join(stored, "object_key", "full_outer")
    return joined.select("object_key", explode(problems).alias("problem"))


def _deduplicate_by_preference(copies: DataFrame, candidates: DataFrame) -> DataFrame:
    key_cols = [
        name for name in copies.columns if name not in ("location", "object_key")
    ]
    return first_per_key(candidates, key_cols, [copy_sort_key("location")])


def _get_null_text_keys(texts: DataFrame) -> DataFrame:
    """Return the keys of null texts. Filtering for nulls lets Parquet skip every page that has none."""
    return texts.filter(isnull("text")).select("object_key")


def _get_readable_text_metadata(texts: DataFrame) -> DataFrame:
    if _HAS_TEXT in texts.columns:
        return texts.filter(col(_HAS_TEXT)).drop(_HAS_TEXT)
    return texts.drop("text", ROW_ID).join(
        _get_null_text_keys(texts), "object_key", "left_anti"
    )


def _get_has_text_flags(texts: DataFrame) -> DataFrame:
    """Return has-text flags for all stored keys. For a key with a null text, exactly one of its flags is false."""
    if _HAS_TEXT in texts.columns:
        return texts
    all_keys = texts.select("object_key", lit(True).alias(_HAS_TEXT))
    return union_all(
        [
            all_keys,
            _get_null_text_keys(texts).distinct().withColumn(_HAS_TEXT, lit(False)),
        ]
    )


def _materialize_preferred_keys(
    copies: DataFrame, texts: DataFrame, inventory: DataFrame | None = None
) -> DataFrame:
    return materialize(
        select_preferred_copies(copies, inventory or texts.select("object_key", "text"))
    )


def _select_by_broadcast(
    copies: DataFrame, texts: DataFrame, inventory: DataFrame | None = None
) -> DataFrame:
    readable = _get_readable_text_metadata(
        inventory or texts.select("object_key", "text")
    )
    preferred_copies = _deduplicate_by_preference(
        copies, readable.join(broadcast(copies), "object_key")
    )
    # Safe to broadcast: this is a subset of the copies that already passed the size check.
    return texts.join(broadcast(preferred_copies), "object_key")
