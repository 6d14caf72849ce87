"""Ingestion jobs that run before all others: packing a file tree into a table and validating the inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, sha2

from shelfgrade.functions.paths import MIRROR_PREFIX, file_name, is_text_name
from shelfgrade.operators.validation import count_violations
from shelfgrade.sources import crawl
from shelfgrade.sources.archive import Archive
from shelfgrade.sources.schemas import TABLE_CONSTRAINTS, TABLE_SCHEMAS
from shelfgrade.sources.storage import conform_to_schema, union_all, write_table
from shelfgrade.workspace import new_scratch_path


def pack_mirror_tree(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Pack the ``books`` directory into the ``mirror_files.parquet`` table, regardless of file count.

    All files are listed, including empty and hidden ones, but only text files are read. Downstream jobs then
    scan a few large files instead of opening millions of small ones. Returns each file's size and digest.
    """
    books_root = f"{input_root}/books"
    files = crawl.walk_tree(spark, books_root)
    is_text = is_text_name(file_name("path"))
    loaded = union_all(
        [crawl.with_contents(files.filter(is_text), books_root), files.filter(~is_text)]
    )
    mirror_files = loaded.withColumns(
        {"name": file_name("path"), "path": concat(lit(MIRROR_PREFIX), "path")}
    )
    output_path = Archive(
        spark, output_root or new_scratch_path(spark, "archive")
    ).table_path("mirror_files")
    packed = write_table(
        conform_to_schema(mirror_files, TABLE_SCHEMAS["mirror_files"]), output_path
    )
    return packed.select(
        "path", "name", "length", sha2("content", 256).alias("content_sha256")
    )


def check_inputs(spark: SparkSession, input_root: str) -> DataFrame:
    """Count the rows with missing required values and the duplicate keys in each input.

    The other jobs assume both constraints hold. A column missing from a Parquet table is read as null, so
    a table with the wrong schema has all of its rows reported as incomplete.
    """
    archive = Archive(spark, input_root)
    reports = [
        count_violations(archive.read(name), constraints).select(
            lit(name).alias("input"), "*"
        )
        for name, constraints in TABLE_CONSTRAINTS.items()
        if archive.has(name)
    ]
    if not reports:
        raise FileNotFoundError(f"{input_root} has no inputs to check")
    return union_all(reports)
