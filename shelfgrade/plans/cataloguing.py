"""Jobs that build the raw catalog from the mirror and its metadata."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfgrade.functions.records import DOWNLOAD_SITE
from shelfgrade.operators import catalog, cataloguing
from shelfgrade.operators.metadata import book_records
from shelfgrade.sources.archive import Archive
from shelfgrade.sources.storage import write_table
from shelfgrade.sources.tsv import write_catalog_tsv
from shelfgrade.workspace import materialize, new_scratch_path, run_concurrently


def write_raw_catalog(
    files: DataFrame, metadata: DataFrame, output_root: str, limit: int | None = None
) -> DataFrame:
    """Join a listing of book files to their metadata, then write and return the raw catalog.

    Overwrites ``catalog.tsv``, ``catalog_mini.tsv`` (its first rows) and ``rejects`` (the rejected
    files and their reasons). ``limit`` applies to accepted files only.
    """
    matched = materialize(cataloguing.attach_metadata(files, metadata))
    raw_catalog = catalog.limit_catalog(cataloguing.get_accepted_files(matched), limit)
    run_concurrently(
        files.sparkSession,
        lambda: write_catalog_tsv(raw_catalog, f"{output_root}/catalog.tsv"),
        lambda: write_catalog_tsv(
            catalog.build_mini_catalog(raw_catalog), f"{output_root}/catalog_mini.tsv"
        ),
        lambda: write_table(
            cataloguing.get_rejected_files(matched), f"{output_root}/rejects"
        ),
    )
    return raw_catalog


def build_catalog(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    limit: int | None = None,
    site: str = DOWNLOAD_SITE,
) -> DataFrame:
    """Join the book files to their metadata; write the raw catalog, a mini catalog and the rejects."""
    archive = Archive(spark, input_root)
    output_root = output_root or new_scratch_path(spark, "catalog")
    metadata = book_records(archive.spread("rdf_files"), site=site)
    return write_raw_catalog(archive.read("mirror_files"), metadata, output_root, limit)


def build_catalog_lenient(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    site: str = DOWNLOAD_SITE,
) -> DataFrame:
    """Write ``catalog.tsv`` without dropping books whose creators lack a name or a web page."""
    output_root = output_root or new_scratch_path(spark, "catalog")
    matched = _match_files(spark, input_root, require_complete_creator=False, site=site)
    flagged = matched.withColumn("recovered", col("status") != "ok")
    raw_catalog = materialize(cataloguing.get_accepted_files(flagged, "recovered"))
    write_catalog_tsv(raw_catalog, f"{output_root}/catalog.tsv")
    return raw_catalog


def catalog_rejects(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Write the ``rejects`` table: each text file excluded from the catalog, with its rejection reason."""
    output_root = output_root or new_scratch_path(spark, "catalog")
    rejects = cataloguing.get_rejected_files(_match_files(spark, input_root))
    return write_table(rejects, f"{output_root}/rejects")


def limit_catalog(
    spark: SparkSession, input_root: str, limit: int = 10, site: str = DOWNLOAD_SITE
) -> DataFrame:
    """Return the first ``limit`` accepted files by id and path, as a quick check of a new mirror."""
    raw_catalog = cataloguing.get_accepted_files(
        _match_files(spark, input_root, site=site)
    )
    return catalog.limit_catalog(raw_catalog, limit)


def catalog_funnel(spark: SparkSession, input_root: str) -> DataFrame:
    """Report the counts at each filtering stage, from all mirror files down to the books that get scored."""
    archive = Archive(spark, input_root)
    metadata = book_records(archive.spread("rdf_files"))
    return cataloguing.compute_catalog_funnel(
        archive.read("mirror_files"), metadata, catalog.ENGLISH
    )


def _match_files(spark: SparkSession, input_root: str, **metadata_options) -> DataFrame:
    archive = Archive(spark, input_root)
    metadata = book_records(archive.spread("rdf_files"), **metadata_options)
    return cataloguing.attach_metadata(archive.read("mirror_files"), metadata)
