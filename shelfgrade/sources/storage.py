"""Read and write Parquet tables and marker files on any file system configured for Spark."""

import logging
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from shelfgrade.workspace import new_scratch_path

logger = logging.getLogger(__name__)

# Small row groups limit memory use even for wide rows, and let predicate pushdown skip most of a sorted table.
_SCRATCH_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(1024 * 1024),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "100",
}


def write_table(
    frame: DataFrame,
    path: str,
    partition_by: str | None = None,
    mode: str = "overwrite",
) -> DataFrame:
    """Write a Parquet table to ``path`` and read it back. Use ``mode="error"`` to prevent overwriting."""
    frame.write.parquet(path, mode=mode, partitionBy=partition_by)
    logger.info("Wrote %s", path)
    return (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(path)
        .select(*frame.columns)
    )


@contextmanager
def scratch_table(frame: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize ``frame`` as Parquet in a temporary directory that is deleted on exit.

    Array columns take far less space in Parquet than in a checkpoint.
    """
    spark = frame.sparkSession
    scratch_dir = new_scratch_path(spark, purpose)
    file_system, path = _resolve(spark, scratch_dir)
    try:
        frame.write.options(**_SCRATCH_OPTIONS).parquet(scratch_dir)
        yield spark.read.schema(frame.schema).parquet(scratch_dir)
    finally:
        file_system.delete(path, True)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from unions and joins."""
    return conform_to_schema(spark.range(0).select().limit(0), schema)


def conform_to_schema(frame: DataFrame, schema: str) -> DataFrame:
    """Select the columns of ``schema`` in order, filling those missing from ``frame`` with nulls."""
    return frame.to(StructType.fromDDL(schema))


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def spread(frame: DataFrame) -> DataFrame:
    """Repartition a scan that would leave at least half of the cores idle.

    Larger scans are returned unchanged to avoid an expensive shuffle.
    """
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    num_partitions = frame.rdd.getNumPartitions()
    if 0 < 2 * len(frame.inputFiles()) <= parallelism < 2 * num_partitions:
        # Files are split by size but row groups are not, so count non-empty partitions. This reads no columns.
        num_partitions = frame.select(spark_partition_id()).distinct().count()
    return (
        frame.repartition(parallelism) if 2 * num_partitions <= parallelism else frame
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, path = _resolve(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = _resolve(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the scheme, as it appears in file listings."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toString()


def write_marker(spark: SparkSession, location: str, note: str = "") -> None:
    """Create or overwrite a marker file with an optional short note, creating parent directories as needed."""
    file_system, path = _resolve(spark, location)
    with closing(file_system.create(path)) as stream:
        stream.write(note.encode())


def read_marker(spark: SparkSession, location: str) -> str:
    """Return the contents of a marker file, or an empty string if it does not exist."""
    file_system, path = _resolve(spark, location)
    if not file_system.exists(path):
        return ""
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
