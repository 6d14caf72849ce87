"""Jobs that process the published catalog and its incremental catalog files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from shelfgrade.operators import catalog, identities
from shelfgrade.sources import tsv
from shelfgrade.sources.archive import Archive
from shelfgrade.sources.results import get_results_writer, commit_results, write_catalog
from shelfgrade.sources.schemas import RAW_CATALOG_SCHEMA, RAW_CATALOG_COLUMNS
from shelfgrade.sources.storage import qualify_path, write_table
from shelfgrade.sources.versioned import VersionedTable
from shelfgrade.workspace import materialize, new_scratch_path

_CURRENT_CATALOG_SCHEMA = f"{RAW_CATALOG_SCHEMA}, received_at timestamp, batch_path string, record_no bigint, change string"


def publish_catalog(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Overwrite the published ``catalog.tsv`` with the raw catalog, then read it back and return it."""
    archive = Archive(spark, input_root)
    output_root = output_root or new_scratch_path(spark, "catalog")
    raw_catalog = archive.read("raw_catalog")
    target_path = f"{output_root}/catalog.tsv"
    if qualify_path(spark, archive.locate("raw_catalog")) == qualify_path(
        spark, target_path
    ):
        raise ValueError("A tab-separated catalog cannot be published over itself")
    tsv.write_catalog_tsv(raw_catalog, target_path)
    return tsv.read_catalog_tsv(spark, target_path, null_value="")


def english_catalog(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Write the dimension table ``catalog``: the distinct English books, titles and locations.

    Committed results under the same root remain readable, with this catalog replacing theirs.
    """
    output_root = output_root or new_scratch_path(spark, "results")
    catalog_dim = catalog.build_catalog_dimension(
        Archive(spark, input_root).read("raw_catalog")
    )
    writer = get_results_writer(spark, output_root)
    written_catalog = write_catalog(catalog_dim, output_root)
    if writer:
        commit_results(spark, output_root, writer)
    return written_catalog


def read_catalog_tsv(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Parse incremental catalog files into typed rows, and write malformed records to ``invalid_records``."""
    output_root = output_root or new_scratch_path(spark, "catalog")
    return _read_incremental_records(Archive(spark, input_root), output_root).drop(
        "received_at"
    )


def append_catalog(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Write ``combined_catalog``: the raw catalog and all incremental records, without deduplication."""
    archive = Archive(spark, input_root)
    output_root = output_root or new_scratch_path(spark, "catalog")
    records = _read_incremental_records(archive, output_root).select(
        *RAW_CATALOG_COLUMNS, "batch_path"
    )
    combined = catalog.append_catalog(archive.read("raw_catalog"), records)
    return write_table(combined, f"{output_root}/combined_catalog")


def upsert_catalog(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Upsert the incremental catalog files into ``current_catalog``, which has one row per location.

    Every run also merges the raw catalog, whose rows without a location go to ``unlocated_rows``.
    ``change`` is computed against the raw catalog, so the job is idempotent.
    """
    archive = Archive(spark, input_root)
    output_root = output_root or new_scratch_path(spark, "catalog")
    raw_catalog = archive.read("raw_catalog")
    write_table(raw_catalog.filter(isnull("_url")), f"{output_root}/unlocated_rows")
    table = VersionedTable(
        spark, f"{output_root}/current_catalog", _CURRENT_CATALOG_SCHEMA
    )
    base = catalog.deduplicate_by_location(raw_catalog)
    table.write(base, version=0)
    merged = catalog.upsert_records(
        table.latest(), base, _read_incremental_records(archive, output_root)
    )
    return table.write(merged).select(*RAW_CATALOG_COLUMNS, "change")


def catalog_history(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Write ``catalog_history``: the SCD Type 2 history of each location's title, author and language."""
    output_root = output_root or new_scratch_path(spark, "catalog")
    history = catalog.build_location_history(
        _read_incremental_records(Archive(spark, input_root), output_root)
    )
    return write_table(history, f"{output_root}/catalog_history")


def resolve_authors(spark: SparkSession, input_root: str) -> DataFrame:
    """Resolve spelling variants and pen names to a single author, linking them by shared web pages."""
    return identities.resolve_authors(Archive(spark, input_root).read("raw_catalog"))


def _read_incremental_records(archive: Archive, output_root: str) -> DataFrame:
    parsed = materialize(tsv.parse_catalog_batches(archive.read("catalog_batches")))
    write_table(tsv.invalid_records(parsed), f"{output_root}/invalid_records")
    return tsv.filter_valid_records(parsed)
