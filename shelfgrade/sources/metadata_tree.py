"""Incremental storage for the merged metadata tree, so each run writes and parses only changed files."""

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from shelfgrade.functions.encoding import text_digest
from shelfgrade.scaling.addresses import ROW_ID
from shelfgrade.sources.storage import union_all
from shelfgrade.sources.versioned import VersionedTable, drop_superseded_rows

_FILES_SCHEMA = (
    "path string, archive_path string, rdf_xml string, fetched_at timestamp, member_no bigint, "
    "digest string, revision int, removed boolean"
)
_BUNDLES_SCHEMA = "archive_path string, fetched_at timestamp, reason string"


class MetadataTree:
    """Versioned increments of metadata files under ``root``, with a log of the processed bundles."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root
        self._files = VersionedTable(spark, f"{root}/files", _FILES_SCHEMA)
        self._bundles = VersionedTable(spark, f"{root}/bundles", _BUNDLES_SCHEMA)

    def revision(self) -> int:
        """Return the latest revision number, or -1 if there is none."""
        return self._files.last_version()

    def read(self) -> DataFrame:
        """Return the current version of each file, with its ``digest`` and source bundle, if any."""
        return self._current(
            self._files.increments(addressed=True).filter(isnull("removed"))
        )

    def bundles(self) -> DataFrame:
        """Return the bundles processed so far. Unreadable bundles have a failure ``reason``."""
        return self._bundles.increments()

    def append(
        self, changed_df: DataFrame, deleted_df: DataFrame, bundles_df: DataFrame
    ) -> None:
        """Append changed files and tombstones for deleted paths.

        The bundle log is written last, so an interrupted run cannot lose a bundle.
        """
        increment_df = union_all(
            [changed_df, deleted_df.select("path", lit(True).alias("removed"))]
        )
        version_cols = {
            "digest": text_digest("rdf_xml"),
            "revision": lit(self.revision() + 1),
        }
        self._files.write(increment_df.withColumns(version_cols))
        self._bundles.write(bundles_df)

    def parsed(
        self, parser_key: str, parse: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the output of ``parse`` for the current files, parsing each file version only once.

        ``parse`` must preserve ``path`` and ``revision``. Its output is cached under ``parser_key``.
        """
        cache_dir = f"{self._root}/parsed/{hashlib.sha256(parser_key.encode()).hexdigest()[:16]}"
        last_parsed_revision = VersionedTable(
            self._spark, cache_dir, "path string"
        ).last_version()
        pending_df = self._files.increments(after=last_parsed_revision).filter(
            isnull("removed")
        )
        parsed_df = parse(pending_df.select("path", "revision", "rdf_xml"))
        table = VersionedTable(
            self._spark, cache_dir, parsed_df.schema.toNullable().toDDL()
        )
        if last_parsed_revision < self.revision():
            table.write(parsed_df, self.revision())
        return self._current(table.increments(addressed=True))

    def _current(self, df: DataFrame) -> DataFrame:
        if self.revision() > 0:
            df = drop_superseded_rows(df, self._files.increments(after=0), "path")
        return df.drop("revision", "removed", ROW_ID)
