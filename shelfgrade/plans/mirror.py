"""Jobs that process the file trees of the upstream site and the local mirror."""

from pyspark.sql import DataFrame, SparkSession

from shelfgrade.operators import mirror
from shelfgrade.sources.archive import Archive
from shelfgrade.sources.versioned import VersionedTable
from shelfgrade.workspace import new_scratch_path

TRANSFER_BATCH_BYTES = 1024**3

_MANIFEST_SCHEMA = "path string, length bigint, modified timestamp, change string"


def plan_mirror_sync(spark: SparkSession, input_root: str) -> DataFrame:
    """Determine which text files the mirror must add, update or delete, without applying the changes."""
    archive = Archive(spark, input_root)
    return mirror.diff_listings(
        archive.read("source_listing"), archive.read("mirror_files")
    )


def plan_transfer_batches(
    spark: SparkSession, input_root: str, batch_bytes: int = TRANSFER_BATCH_BYTES
) -> DataFrame:
    """Group the files that the mirror must fetch into evenly sized batches for parallel transfer."""
    return mirror.assign_transfer_batches(
        plan_mirror_sync(spark, input_root), batch_bytes
    )


def apply_mirror_sync(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Merge the upstream listing into the ``manifest`` table, which is initialised from the mirror's listing."""
    archive = Archive(spark, input_root)
    output_root = output_root or new_scratch_path(spark, "mirror")
    manifest = VersionedTable(spark, f"{output_root}/manifest", _MANIFEST_SCHEMA)
    manifest.write(archive.read("mirror_files"), version=0)
    return manifest.write(
        mirror.merge_listing(archive.read("source_listing"), manifest.latest())
    )


def folder_usage(spark: SparkSession, input_root: str) -> DataFrame:
    """Compute recursive file and byte totals for every upstream folder, to estimate transfer size."""
    return mirror.compute_folder_usage(
        Archive(spark, input_root).read("source_listing")
    )


def encoding_audit(spark: SparkSession, input_root: str) -> DataFrame:
    """Classify the encoding and line endings of every text file, since both affect its counts."""
    return mirror.audit_encodings(Archive(spark, input_root).read("mirror_files"))


def compare_encoding_variants(spark: SparkSession, input_root: str) -> DataFrame:
    """Check that the encoding variants, which cataloguing discards, match their main file's text."""
    return mirror.compare_variants(Archive(spark, input_root).read("mirror_files"))
