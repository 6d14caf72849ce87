"""Incrementally update book records as metadata bundles arrive."""

from pyspark.sql import DataFrame, SparkSession

from shelfgrade.functions.records import DOWNLOAD_SITE, RECORD_FIELDS
from shelfgrade.operators import metadata
from shelfgrade.scaling.picking import last_per_key
from shelfgrade.sources.archive import Archive
from shelfgrade.sources.bundles import expand_archives
from shelfgrade.sources.storage import spread
from shelfgrade.sources.versioned import VersionedTable
from shelfgrade.streaming.runner import (
    MergedTable,
    run_available_now,
    get_stream_folder,
)

_RECORDS_SCHEMA = (
    "id bigint, fetched_at timestamp, archive_path string, member_no bigint, status string, "
    "title string, author string, author_wiki string, language string, weblink string"
)
_UNREADABLE_BUNDLES_SCHEMA = "archive_path string, fetched_at timestamp, reason string"


def stream_metadata_records(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    site: str = DOWNLOAD_SITE,
) -> DataFrame:
    """Upsert records from incoming bundles into ``book_records``. Late data never overwrites newer records.

    Bundles that cannot be read are quarantined in ``unreadable_bundles``.
    """
    stream_dir = get_stream_folder(spark, output_root, "metadata_records")
    table = MergedTable(
        spark,
        f"{stream_dir}/book_records",
        _RECORDS_SCHEMA,
        resolve=lambda frame: last_per_key(frame, ["id"], metadata.BUNDLE_ORDER),
    )
    quarantine = VersionedTable(
        spark, f"{stream_dir}/unreadable_bundles", _UNREADABLE_BUNDLES_SCHEMA
    )

    def process_batch(bundles: DataFrame, batch_id: int) -> None:
        members, unreadable = expand_archives(spread(bundles))
        quarantine.write(unreadable, batch_id)
        table.upsert(
            metadata.book_records(metadata.get_latest_files(members), site=site),
            batch_id,
        )

    run_available_now(
        Archive(spark, input_root).stream("feed_archives"),
        stream_dir,
        process_batch,
        table,
    )
    return table.merge().select("id", "archive_path", "status", *RECORD_FIELDS)
