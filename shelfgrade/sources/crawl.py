"""Distributed listing and reading of arbitrarily large directory trees.

Spark's built-in file scans hold the whole listing in one process and skip empty and hidden files.
This module builds the listing as a DataFrame instead. Tasks access files through PyArrow, which takes
its credentials from the executor environment rather than Spark's Hadoop configuration.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, concat, lit

from shelfgrade.scaling.addresses import ROW_ID_FIELD, materialize_with_row_ids
from shelfgrade.sources import storage

_FILES_SCHEMA = "path string, length bigint, modified timestamp"
_ENTRY_ARROW_TYPE = pa.struct(
    {
        "path": pa.string(),
        "length": pa.int64(),
        "modified": pa.timestamp("us", "UTC"),
        "is_file": pa.bool_(),
    }
)
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_TASK = 256 * 1024 * 1024
_BYTES_PER_BATCH = 16 * 1024 * 1024
# Opening a file takes about as long as reading this many bytes.
_FILE_OPEN_COST_BYTES = 64 * 1024


def walk_tree(spark: SparkSession, root: str) -> DataFrame:
    """List all files under ``root`` breadth-first, returning ``(path, length, modified)`` and a row ID."""
    list_dirs = partial(_list_folders, to_arrow_uri(spark, root))
    dirs_df = spark.range(1).select(lit("").alias("path"))
    files_df = storage.empty_table(spark, f"{_FILES_SCHEMA}, {ROW_ID_FIELD}")
    while not dirs_df.isEmpty():
        repartitioned_df = dirs_df.repartition(spark.sparkContext.defaultParallelism)
        entries_df = materialize_with_row_ids(
            repartitioned_df.mapInArrow(list_dirs, f"{_FILES_SCHEMA}, is_file boolean")
        )
        files_df = files_df.union(entries_df.filter("is_file").drop("is_file"))
        dirs_df = entries_df.filter(~col("is_file")).select(
            concat("path", lit("/")).alias("path")
        )
    return files_df


def repartition_files(files_df: DataFrame) -> DataFrame:
    """Repartition a `walk_tree` listing based on the estimated cost of reading its files."""
    cost_bytes = (
        files_df.agg(F.sum(col("length") + _FILE_OPEN_COST_BYTES)).first()[0] or 0
    )
    return files_df.repartition(
        max(
            files_df.sparkSession.sparkContext.defaultParallelism,
            cost_bytes // _BYTES_PER_TASK,
        )
    )


def with_contents(files_df: DataFrame, root: str) -> DataFrame:
    """Add ``content`` to a `walk_tree` listing. It is null if the file is missing or access is denied."""
    uri = to_arrow_uri(files_df.sparkSession, root)

    @arrow_udf("binary")
    def read(paths: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _read_files(uri, paths)

    return repartition_files(files_df).withColumn("content", read("path"))


def to_arrow_uri(spark: SparkSession, root: str) -> str:
    """Convert a path to a PyArrow filesystem URI."""
    return re.sub(
        r"\As3[an]:", "s3:", quote(storage.qualify_path(spark, root), safe=":/@")
    )


def _list_folders(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = FileSystem.from_uri(uri)
    entries = (
        (directory + info.base_name, info.size, info.mtime, info.is_file)
        for batch in batches
        for directory in batch.column("path").to_pylist()
        for info in file_system.get_file_info(FileSelector(f"{base_path}/{directory}"))
        if info.type in (FileType.File, FileType.Directory)
    )
    for entry_batch in batched(entries, _ENTRIES_PER_BATCH):
        yield pa.RecordBatch.from_struct_array(pa.array(entry_batch, _ENTRY_ARROW_TYPE))


def _read_files(uri: str, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    file_system, base_path = FileSystem.from_uri(uri)
    for paths in batches:
        contents, batch_bytes = [], 0
        for num_read, path in enumerate(paths.to_pylist(), 1):
            contents.append(_read_file(file_system, f"{base_path}/{path}"))
            batch_bytes += len(contents[-1] or b"")
            if batch_bytes >= _BYTES_PER_BATCH or num_read == len(paths):
                yield pa.array(contents, pa.binary())
                contents, batch_bytes = [], 0


def _read_file(file_system: FileSystem, path: str) -> bytes | None:
    """Read a file, returning None if it is missing or access is denied.

    Other errors may be transient, so they propagate and Spark retries the task.
    """
    try:
        with file_system.open_input_stream(path, compression=None) as stream:
            return stream.read()
    except (FileNotFoundError, PermissionError):
        return None
