"""Identify the texts to publish to the store, and prepare stored texts for export."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, nullif, when

from shelfgrade.functions.arrays import evaluate_once
from shelfgrade.functions.encoding import decode_utf8, text_digest
from shelfgrade.functions.paths import STORE_PREFIX, store_key
from shelfgrade.scaling.addresses import select_with_row_id
from shelfgrade.scaling.joins import (
    join_wide_rows,
    join_by_shuffle,
    try_join_by_broadcast,
    prefilter_by_key,
)
from shelfgrade.scaling.picking import first_per_key, nulls_last
from shelfgrade.sources.storage import union_all
from shelfgrade.workspace import materialize

UNKNOWN_LANGUAGE = "unknown"


def get_catalogued_keys(raw_catalog: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the first catalog row per ``object_key``, ordered by ``id``, ``language`` and ``extra_columns``."""
    entries = raw_catalog.select(
        store_key("_url").alias("object_key"), "id", "language", *extra_columns
    )
    valid_entries = entries.filter(isnotnull("object_key"))
    return first_per_key(
        valid_entries, ["object_key"], nulls_last("id", "language", *extra_columns)
    )


def filter_unpublished(source: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows whose ``object_key`` is not in the store. Timestamps and content are not compared."""
    return source.join(stored, "object_key", "left_anti")


def extract_mirror_texts(files: DataFrame) -> DataFrame:
    """Return ``(object_key, modified, text)`` for the mirror files. ``text`` is null for unreadable files."""
    key = store_key("path")
    text = decode_utf8(col("content")).alias("text")
    return select_with_row_id(
        files.filter(key.isNotNull()), key.alias("object_key"), "modified", text
    )


def fetch_texts(requested_keys: DataFrame, texts: DataFrame) -> DataFrame:
    """Join distinct keys to their non-null texts. Weekly changes are small, so texts are rarely shuffled."""
    fetched = join_wide_rows(texts, materialize(requested_keys), "object_key")
    return fetched.withColumn("text", evaluate_once(col("text"))).filter(
        isnotnull("text")
    )


def add_publishing_outcomes(
    keys: DataFrame, existing_texts: DataFrame, uploaded_texts: DataFrame
) -> DataFrame:
    """Add each key's ``outcome`` (``exists``, ``uploaded`` or ``unreadable``) and text digest."""
    texts_by_outcome = {
        "exists": prefilter_by_key(existing_texts, keys, "object_key"),
        "uploaded": uploaded_texts,
    }
    outcomes = union_all(
        texts.select(
            "object_key",
            lit(outcome).alias("outcome"),
            text_digest("text").alias("text_sha256"),
        )
        for outcome, texts in texts_by_outcome.items()
    )
    return keys.join(outcomes, "object_key", "left").fillna({"outcome": "unreadable"})


def flag_absent_files(outcomes: DataFrame, files: DataFrame) -> DataFrame:
    """Change the outcome from ``unreadable`` to ``no_file`` for files missing from the mirror listing."""
    mirror_keys = files.select(store_key("path").alias("object_key"), "path").dropna()
    is_absent = (col("outcome") == "unreadable") & isnull("path")
    outcome = when(is_absent, "no_file").otherwise(col("outcome"))
    return (
        outcomes.join(mirror_keys, "object_key", "left")
        .withColumn("outcome", outcome)
        .drop("path")
    )


def find_obsolete_keys(
    stored: DataFrame, actions: DataFrame, raw_catalog: DataFrame
) -> DataFrame:
    """Return ``(object_key, reason)`` for stored texts that are ``withdrawn`` upstream or ``uncatalogued``.

    ``actions`` is the output of `diff_listings`. Keys outside `STORE_PREFIX` are never obsolete.
    """
    withdrawn = actions.filter(col("action") == "delete").select(
        store_key("path").alias("object_key"), "action"
    )
    catalogued = raw_catalog.select(
        store_key("_url").alias("object_key"), lit(True).alias("listed")
    ).distinct()
    reason = when(isnotnull("action"), "withdrawn").when(
        isnull("listed"), "uncatalogued"
    )
    return (
        stored.filter(col("object_key").startswith(STORE_PREFIX))
        .join(withdrawn, "object_key", "left")
        .join(catalogued, "object_key", "left")
        .select("object_key", reason.alias("reason"))
        .dropna()
    )


def check_stale_texts(
    files: DataFrame, stored: DataFrame, *extra_columns: str
) -> DataFrame:
    """Compare each stored text with its mirror file, if the file was modified after the upload.

    The ``outcome`` is ``same_text`` or ``replaced``. Only digests are shuffled, never the texts.
    ``extra_columns`` are passed through from ``stored``.
    """
    modified_times = files.select(store_key("path").alias("object_key"), "modified")
    modified_keys = materialize(
        modified_times.join(stored.select("object_key", "uploaded_at"), "object_key")
        .filter(col("modified") > col("uploaded_at"))
        .select("object_key")
    )
    old_digests, new_digests = (
        prefilter_by_key(texts, modified_keys, "object_key").select(
            "object_key", evaluate_once(text_digest("text")).alias(name), *columns
        )
        for name, texts, columns in (
            ("old_sha256", stored, extra_columns),
            ("new_sha256", extract_mirror_texts(files), ()),
        )
    )
    compared = modified_keys.join(old_digests, "object_key").join(
        new_digests.dropna(), "object_key"
    )
    outcome = when(col("old_sha256") == col("new_sha256"), "same_text").otherwise(
        "replaced"
    )
    return compared.select(
        "object_key",
        outcome.alias("outcome"),
        "old_sha256",
        "new_sha256",
        *extra_columns,
    )


def partition_by_language(raw_catalog: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each catalogued text with its id and language, ready for a write partitioned by language.

    The texts are shuffled once. If the keys can be broadcast, that shuffle is a rebalance that coalesces a
    rare language into one file and splits a common one into evenly sized files. Otherwise it is the join's.
    """
    language = coalesce(nullif("language", lit("")), lit(UNKNOWN_LANGUAGE))
    keys = materialize(
        get_catalogued_keys(raw_catalog.filter(isnotnull("id"))).withColumn(
            "language", language
        )
    )
    readable_texts = texts.filter(isnotnull("text"))
    columns = ("object_key", "id", "language", "text")
    if broadcast_joined := try_join_by_broadcast(readable_texts, keys, "object_key"):
        return broadcast_joined.select(*columns).hint("rebalance", "language")
    return join_by_shuffle(readable_texts, keys, "object_key").select(*columns)
