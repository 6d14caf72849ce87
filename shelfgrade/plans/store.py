"""Jobs that populate, prune, compact and audit the text store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    current_timestamp,
    greatest,
    inline,
    octet_length,
    struct,
)

from shelfgrade.functions.encoding import text_digest
from shelfgrade.operators import cataloguing, copies, publishing
from shelfgrade.operators.metadata import book_records
from shelfgrade.operators.mirror import diff_listings
from shelfgrade.scaling.addresses import ROW_ID, select_with_row_id
from shelfgrade.scaling.joins import prefilter_by_key
from shelfgrade.sources import tsv
from shelfgrade.sources.archive import Archive
from shelfgrade.sources.storage import union_all, write_table
from shelfgrade.sources.store import TextStore
from shelfgrade.workspace import materialize, new_scratch_path


def build_mirror_catalog(archive: Archive) -> DataFrame:
    """Build the raw catalog of an archive's mirror from its metadata."""
    records = book_records(archive.spread("rdf_files"))
    matched = cataloguing.attach_metadata(archive.read("mirror_files"), records)
    return materialize(cataloguing.get_accepted_files(matched))


def publish_corpus(
    raw_catalog: DataFrame, mirror_files: DataFrame, store: TextStore
) -> DataFrame:
    """Add the catalogued, readable files that are missing from the store, and return the added rows."""
    unpublished = publishing.filter_unpublished(
        publishing.get_catalogued_keys(raw_catalog), store.keys()
    )
    texts = publishing.fetch_texts(
        unpublished, publishing.extract_mirror_texts(mirror_files)
    )
    return store.add(texts.withColumn("uploaded_at", current_timestamp()))


def replace_stale_texts(mirror_files: DataFrame, store: TextStore) -> DataFrame:
    """Replace the stored texts that differ from a newer mirror file, and return the comparison."""
    stored = store.read(addressed=True)
    passthrough_cols = select_with_row_id(stored, "id", "language").columns
    comparison = materialize(
        publishing.check_stale_texts(mirror_files, stored, *passthrough_cols)
    )
    # A duplicate key is compared several times, so deduplicate by row ID to count each stored row once.
    rows_by_key = comparison.groupBy("object_key").agg(
        bool_or(col("outcome") == "replaced").alias("changed"),
        collect_set(struct(*passthrough_cols)).alias("rows"),
    )
    stale_rows = (
        rows_by_key.filter(col("changed"))
        .select("object_key", inline("rows"))
        .drop(ROW_ID)
    )
    texts = publishing.fetch_texts(
        stale_rows, publishing.extract_mirror_texts(mirror_files)
    )
    # Guard against clock skew: a future mirror timestamp would make the new text look stale again.
    store.replace(
        texts.withColumn("uploaded_at", greatest(current_timestamp(), "modified"))
    )
    return comparison.drop(*passthrough_cols)


def publish_texts(
    spark: SparkSession,
    input_root: str,
    store_root: str | None = None,
    catalog: str | None = None,
    null_value: str | None = None,
) -> DataFrame:
    """Copy every catalogued text, in any language, to the store unless its key already exists.

    The catalog is built from the mirror's metadata unless a ``catalog`` path is given. Returns the
    ``outcome`` for each file and the digest of its stored text.
    """
    archive = Archive(spark, input_root)
    raw_catalog = (
        archive.catalog(catalog, null_value)
        if catalog
        else build_mirror_catalog(archive)
    )
    return _publish(archive, raw_catalog, store_root).drop("author")


def publish_from_catalog(
    spark: SparkSession,
    input_root: str,
    store_root: str | None = None,
    catalog: str | None = None,
    null_value: str | None = None,
) -> DataFrame:
    """Upload the texts listed in an existing catalog, without reading any metadata.

    ``catalog`` is a TSV file or directory and defaults to the archive's catalog. ``null_value`` is the string
    that represents null in it. The ``outcome`` is ``exists``, ``no_file``, ``unreadable`` or ``uploaded``.
    """
    archive = Archive(spark, input_root)
    outcomes = _publish(
        archive, materialize(archive.catalog(catalog, null_value)), store_root
    )
    return publishing.flag_absent_files(outcomes, archive.read("mirror_files"))


def republish_changed_texts(
    spark: SparkSession, input_root: str, store_root: str | None = None
) -> DataFrame:
    """Replace the stored texts whose mirror file has changed, since regular publishing is insert-only.

    Without ``store_root``, the job runs on a scratch copy of the archive's stored texts.
    """
    archive = Archive(spark, input_root)
    store = archive.store(store_root or _create_scratch_copy(archive))
    return replace_stale_texts(archive.read("mirror_files", addressed=True), store)


def prune_store(
    spark: SparkSession, input_root: str, store_root: str | None = None
) -> DataFrame:
    """Remove stored texts that were withdrawn upstream or are not listed in any catalog.

    The store's ``removed`` table records their keys and reasons, and compaction reclaims the space. Without
    ``store_root``, the job runs on a scratch copy. Returns the ``outcome`` for every key it found.
    """
    archive = Archive(spark, input_root)
    store = archive.store(store_root or _create_scratch_copy(archive))
    batch_records = tsv.filter_valid_records(
        tsv.parse_catalog_batches(archive.read("catalog_batches", required=False))
    )
    sync_actions = diff_listings(
        archive.read("source_listing"), archive.read("mirror_files")
    )
    existing = store.read(addressed=True)
    removed_keys = store.remove(
        publishing.find_obsolete_keys(
            existing,
            sync_actions,
            union_all([archive.read("raw_catalog"), batch_records]),
        )
    )
    sizes = prefilter_by_key(existing, removed_keys, "object_key").select(
        "object_key", octet_length("text").cast("long").alias("freed_bytes")
    )
    removed_rows = removed_keys.withColumnRenamed("reason", "outcome").join(
        sizes, "object_key"
    )
    retained_rows = store.read().select(
        "object_key", text_digest("text").alias("text_sha256")
    )
    return union_all([removed_rows, retained_rows]).fillna(
        {"outcome": "kept", "freed_bytes": 0}
    )


def compact_store(
    spark: SparkSession,
    input_root: str,
    store_root: str | None = None,
    output_root: str | None = None,
) -> DataFrame:
    """Compact a store's additions, replacements and removals into the base table of a new store.

    The source is ``store_root`` overlaid on the archive, or the input root if none is given. Texts are
    rewritten without a shuffle. The target ``book_texts.parquet`` must not exist yet, which prevents
    overwriting the store while it is being read. Returns each key's digest.
    """
    source = Archive(spark, input_root)
    texts = source.store(store_root).read() if store_root else source.read("book_texts")
    target = Archive(spark, output_root or new_scratch_path(spark, "store"))
    target.start_from(texts, Archive(spark, store_root or input_root))
    digest = text_digest("text").alias("text_sha256")
    return target.read("book_texts").select("object_key", "uploaded_at", digest)


def pack_texts_by_language(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Write the catalogued texts to ``packed_texts``, partitioned by language."""
    archive = Archive(spark, input_root)
    output_root = output_root or new_scratch_path(spark, "store")
    texts = archive.read("book_texts", addressed=True)
    partitioned = publishing.partition_by_language(archive.read("raw_catalog"), texts)
    written = write_table(
        partitioned, f"{output_root}/packed_texts", partition_by="language"
    )
    summary_cols = {
        "text_bytes": octet_length("text").cast("long"),
        "text_sha256": text_digest("text"),
    }
    return written.withColumns(summary_cols).drop("text")


def catalog_text_audit(spark: SparkSession, input_root: str) -> DataFrame:
    """Check the catalog against the store for missing, empty or orphaned texts and mismatched IDs."""
    archive = Archive(spark, input_root)
    return copies.audit_store(archive.read("raw_catalog"), archive.read("book_texts"))


def duplicate_copies(spark: SparkSession, input_root: str) -> DataFrame:
    """Report the books stored more than once, whether their copies are identical, and the wasted space."""
    archive = Archive(spark, input_root)
    catalog_copies = copies.get_catalog_copies(archive.read("raw_catalog"))
    return copies.find_duplicate_copies(
        catalog_copies, archive.read("book_texts", addressed=True)
    )


def _publish(
    archive: Archive, raw_catalog: DataFrame, store_root: str | None
) -> DataFrame:
    store = archive.store(store_root or new_scratch_path(archive.spark, "store"))
    existing = store.read(addressed=True)
    added = publish_corpus(
        raw_catalog, archive.read("mirror_files", addressed=True), store
    )
    return publishing.add_publishing_outcomes(
        publishing.get_catalogued_keys(raw_catalog, "author"), existing, added
    )


def _create_scratch_copy(archive: Archive) -> str:
    scratch_copy = Archive(archive.spark, new_scratch_path(archive.spark, "store"))
    scratch_copy.start_from(archive.read("book_texts"), archive)
    return scratch_copy.root
