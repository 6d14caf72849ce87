"""Readers for directories of raw files: books, metadata records and bundles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error

from shelfgrade.functions.encoding import decode_utf8
from shelfgrade.functions.paths import (
    MIRROR_PREFIX,
    file_name,
    id_from_path,
    is_text_name,
)
from shelfgrade.scaling.addresses import select_with_row_id
from shelfgrade.sources import crawl

_HIDDEN_SEGMENT_PATTERN = r"(\A|/)[_.]"


def list_files(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """List ``(path, name, length, modified)`` for all files under ``root``, including empty and hidden ones.

    ``path`` is ``prefix`` followed by the unescaped path relative to the root.
    """
    return _with_name_and_prefixed_path(crawl.walk_tree(spark, root), prefix)


def read_files(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Return the `list_files` columns plus ``content``. Files are opened only if the query uses it."""
    return _with_name_and_prefixed_path(
        crawl.with_contents(crawl.walk_tree(spark, root), root), prefix
    )


def read_texts(
    spark: SparkSession, root: str, prefix: str = MIRROR_PREFIX, hidden: bool = True
) -> DataFrame:
    """Read each text file under ``root`` into one row, with ``file_id`` parsed from the file name.

    If ``hidden`` is false, files and directories starting with ``_`` or ``.`` are skipped. Unreadable
    files raise an error, which keeps ``text`` non-nullable so that null checks don't open any files.
    """
    listing_df = crawl.walk_tree(spark, root).filter(is_text_name(file_name("path")))
    listing_df = (
        listing_df
        if hidden
        else listing_df.filter(~col("path").rlike(_HIDDEN_SEGMENT_PATTERN))
    )
    read_error = raise_error(concat(lit("Cannot read "), "path"))
    text = coalesce(decode_utf8(col("content")), read_error, lit(""))
    files_df = _with_name_and_prefixed_path(
        crawl.with_contents(listing_df, root), prefix
    )
    return files_df.withColumns({"file_id": id_from_path("name"), "text": text}).drop(
        "content"
    )


def read_rdf_files(spark: SparkSession, root: str) -> DataFrame:
    """Read ``(path, rdf_xml)`` from an unpacked metadata tree whose root contains ``cache/epub``."""
    return select_with_row_id(
        read_files(spark, root), "path", decode_utf8(col("content")).alias("rdf_xml")
    )


def _with_name_and_prefixed_path(files_df: DataFrame, prefix: str) -> DataFrame:
    return files_df.withColumns(
        {"name": file_name("path"), "path": concat(lit(prefix), "path")}
    )
