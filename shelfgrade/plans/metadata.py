"""Jobs that process the RDF metadata tree and the bundles that update it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from shelfgrade.functions.records import DOWNLOAD_SITE, RECORD_FIELDS
from shelfgrade.operators import metadata
from shelfgrade.operators.catalog import ENGLISH
from shelfgrade.operators.cataloguing import count_files_per_book
from shelfgrade.scaling.joins import filter_by_join
from shelfgrade.sources import storage
from shelfgrade.sources.archive import Archive
from shelfgrade.sources.bundles import expand_archives
from shelfgrade.sources.metadata_tree import MetadataTree
from shelfgrade.sources.triples import read_triples
from shelfgrade.workspace import materialize, new_scratch_path, run_concurrently

_BUNDLE_KEYS = ["archive_path", "fetched_at"]


def load_merged_tree(spark: SparkSession, output_root: str) -> MetadataTree:
    """Return the metadata tree that `unpack_metadata_feed` maintains under ``output_root``."""
    return MetadataTree(spark, f"{output_root}/metadata_tree")


def update_tree(archive: Archive, output_root: str) -> MetadataTree:
    """Extract unprocessed bundles and append the changed files to ``metadata_tree``."""
    tree = load_merged_tree(archive.spark, output_root)
    # Either input is enough, but a run without any metadata would empty the catalog.
    rdf_required = not archive.has("feed_archives") and tree.revision() < 0
    rdf_files = archive.read("rdf_files", required=rdf_required, addressed=True)
    bundles = archive.read("feed_archives", required=False)
    processed_bundles = tree.bundles()
    if tree.revision() >= 0:
        bundles = filter_by_join(
            bundles, processed_bundles.select(*_BUNDLE_KEYS), _BUNDLE_KEYS, "left_anti"
        )
    members, unreadable = expand_archives(storage.spread(bundles))
    bundle_statuses = bundles.select(*_BUNDLE_KEYS).join(
        unreadable, _BUNDLE_KEYS, "left"
    )
    all_unreadable = processed_bundles.filter(isnotnull("reason")).unionByName(
        unreadable
    )
    run_concurrently(
        archive.spark,
        lambda: tree.append(
            *metadata.compute_tree_changes(tree.read(), rdf_files, members),
            bundle_statuses,
        ),
        lambda: storage.write_table(
            all_unreadable, f"{output_root}/unreadable_bundles"
        ),
    )
    return tree


def unpack_metadata_feed(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Merge the fetched metadata bundles into the metadata tree.

    ``metadata_tree`` retains the files extracted by earlier runs, so their bundles are not reprocessed and
    may be removed from the input. All unreadable bundles so far are listed in ``unreadable_bundles``.
    """
    tree = update_tree(
        Archive(spark, input_root), output_root or new_scratch_path(spark, "metadata")
    )
    return tree.read().select("path", "archive_path", "rdf_xml")


def metadata_triples(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Write the metadata tree as RDF triples to the ``statements`` table, so that any property can be queried.

    Files with malformed XML are listed in ``unreadable_documents``.
    """
    output_root = output_root or new_scratch_path(spark, "metadata")
    triples = materialize(read_triples(Archive(spark, input_root).spread("rdf_files")))
    parse_errors = triples.filter(isnotnull("reason")).select("path", "reason")
    storage.write_table(parse_errors, f"{output_root}/unreadable_documents")
    return storage.write_table(
        triples.filter(isnull("reason")).drop("reason"), f"{output_root}/statements"
    )


def parse_rdf_books(spark: SparkSession, input_root: str) -> DataFrame:
    """Parse each metadata file into a nested row that keeps every title, language, creator and format."""
    fields = ("about", "titles", "languages", "creators", "formats")
    return metadata.parse_first_ebooks(
        Archive(spark, input_root).spread("rdf_files")
    ).select(
        "path",
        isnotnull("ebook").alias("parsed"),
        *(f"ebook.{field}" for field in fields),
    )


def book_records(
    spark: SparkSession, input_root: str, site: str = DOWNLOAD_SITE
) -> DataFrame:
    """Flatten each book's metadata into catalog fields, with a status that explains any failure."""
    records = metadata.book_records(
        Archive(spark, input_root).spread("rdf_files"), site=site
    )
    return records.select("id", "status", *RECORD_FIELDS)


def metadata_changes(
    spark: SparkSession, input_root: str, site: str = DOWNLOAD_SITE
) -> DataFrame:
    """Report which catalog fields the fetched bundles change. Only the affected files are parsed."""
    archive = Archive(spark, input_root)
    incoming = metadata.get_latest_files(
        expand_archives(archive.spread("feed_archives")).files
    )
    replaced = filter_by_join(
        archive.spread("rdf_files", addressed=True), incoming.select("path"), "path"
    )
    old_records, new_records = (
        metadata.book_records(files, site=site) for files in (replaced, incoming)
    )
    return metadata.diff_records(old_records, new_records)


def metadata_completeness(
    spark: SparkSession, input_root: str, site: str = DOWNLOAD_SITE
) -> DataFrame:
    """Count the records missing each field, by media type and language, with subtotals."""
    return metadata.compute_completeness(
        Archive(spark, input_root).spread("rdf_files"), site
    )


def creator_directory(spark: SparkSession, input_root: str) -> DataFrame:
    """List every creator, including co-authors omitted because the catalog keeps only a book's last creator."""
    return metadata.build_creator_directory(
        Archive(spark, input_root).spread("rdf_files")
    )


def hidden_english_books(spark: SparkSession, input_root: str) -> DataFrame:
    """Find the books that list English but are not scored because another language is listed last."""
    archive = Archive(spark, input_root)
    shadowed = metadata.find_books_with_shadowed_language(
        archive.spread("rdf_files"), ENGLISH
    )
    return shadowed.join(
        count_files_per_book(archive.read("mirror_files")), "id", "left"
    ).fillna({"files": 0})
