"""Versioned Parquet tables with atomic writes."""

import logging
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from shelfgrade.scaling.addresses import ROW_ID_FIELD, with_row_ids
from shelfgrade.scaling.joins import filter_by_join
from shelfgrade.sources import storage

logger = logging.getLogger(__name__)

_COMMIT_MARKER = "_COMMITTED"


class VersionedTable:
    """A directory of numbered Parquet versions. Concurrent writers are not supported.

    Each write goes to a new directory and is committed by a marker file, so an interruption leaves
    either the old state or the new one. Versions are immutable and never deleted. A version can be a
    full snapshot, read with `latest`, or an increment, read with `increments`.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self._spark = spark
        self._root = root
        self._schema = schema

    def last_version(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        return max(self._folders(), default=-1)

    def write(self, frame: DataFrame, version: int | None = None) -> DataFrame:
        """Write a version (the next one by default) and read it back.

        A committed version is never overwritten, so retrying a write of that version is idempotent.
        """
        version_paths = self._folders()
        if version is None:
            version = max(version_paths, default=-1) + 1
        if version not in version_paths:
            version_paths[version] = f"{self._root}/v{version:08d}-{uuid.uuid4().hex}"
            storage.conform_to_schema(frame, self._schema).write.parquet(
                version_paths[version]
            )
            storage.write_marker(
                self._spark, f"{version_paths[version]}/{_COMMIT_MARKER}"
            )
            logger.info("Committed %s", version_paths[version])
        return self._read([version_paths[version]])

    def latest(self) -> DataFrame:
        """Read the latest committed version."""
        version_paths = self._folders()
        return self._read([version_paths[max(version_paths)]] if version_paths else [])

    def version(self, version: int) -> DataFrame:
        """Read the given committed version."""
        return self._read([self._folders()[version]])

    def increments(self, after: int = -1, addressed: bool = False) -> DataFrame:
        """Read the union of the versions greater than ``after`` (all versions by default)."""
        paths = [path for version, path in self._folders().items() if version > after]
        if addressed and not paths:
            return storage.empty_table(self._spark, f"{self._schema}, {ROW_ID_FIELD}")
        return with_row_ids(self._read(paths)) if addressed else self._read(paths)

    def _folders(self) -> dict[int, str]:
        markers = storage.glob_paths(self._spark, f"{self._root}/v*/{_COMMIT_MARKER}")
        matches = (
            re.fullmatch(rf"(.*/v(\d+)-\w+)/{_COMMIT_MARKER}", marker)
            for marker in markers
        )
        return {int(match[2]): match[1] for match in matches if match}

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return storage.empty_table(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)


def drop_superseded_rows(frame: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key has a later ``revision`` in ``changes``, avoiding a shuffle of ``frame``."""
    latest_revisions = changes.groupBy(col(key).alias("_changed")).agg(
        F.max("revision").alias("_since")
    )
    is_superseded = (col(key) == col("_changed")) & (
        coalesce("revision", lit(-1)) < col("_since")
    )
    return filter_by_join(frame, latest_revisions, is_superseded, "left_anti")
