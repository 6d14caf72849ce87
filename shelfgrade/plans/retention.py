"""Retention policy for identifying old table versions that later runs no longer need."""

import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfgrade.sources import storage

# Tables that store a full snapshot per version, mapped to whether version 0 is retained as a baseline.
_SNAPSHOT_TABLES = {
    "current_catalog": True,
    "manifest": True,
    "rescored/reading_difficulty": True,
    "scored_texts/*": False,
    "streams/*/*/merged": False,
    "streams/book_scores/scored_texts/*": False,
    "streams/language_totals/totals": False,
    "streams/weekly_intake/weeks": False,
}
RETAINED_VERSIONS_SETTING = "spark.shelfgrade.keptVersions"
DEFAULT_RETAINED_VERSIONS = 3


def expired_versions(spark: SparkSession, output_root: str) -> DataFrame:
    """Return ``(table, version, path)`` for each version under ``output_root`` that is safe to delete.

    Excludes the latest `RETAINED_VERSIONS_SETTING` versions of each table, as well as incremental versions,
    which later versions depend on. Nothing is deleted here; pass the paths to your storage system's tools.
    """
    num_retained = int(
        spark.conf.get(RETAINED_VERSIONS_SETTING, str(DEFAULT_RETAINED_VERSIONS))
    )
    if num_retained < 1:
        raise ValueError(f"{RETAINED_VERSIONS_SETTING} must be at least 1")
    versions_by_table = defaultdict(list)
    for pattern, retain_baseline in _SNAPSHOT_TABLES.items():
        for commit_marker in storage.glob_paths(
            spark, f"{output_root}/{pattern}/v*/_COMMITTED"
        ):
            path, table, version = re.fullmatch(
                r"((.*)/v(\d+)-\w+)/\w+", commit_marker
            ).groups()
            if int(version) or not retain_baseline:
                versions_by_table[table].append((table, int(version), path))
    expired_rows = [
        row
        for versions in versions_by_table.values()
        for row in sorted(versions)[:-num_retained]
    ]
    row_type = pa.struct(
        {"table": pa.string(), "version": pa.int32(), "path": pa.string()}
    )
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(expired_rows, row_type))
    )
