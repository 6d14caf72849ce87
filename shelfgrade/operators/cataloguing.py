"""Join book files to their metadata. The join key is derived from the file name alone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from shelfgrade.functions.encoding import decode_by_file_name
from shelfgrade.functions.paths import (
    LATIN1_SUFFIX,
    copy_sort_key,
    is_superseded,
    is_text_name,
    is_variant_name,
    parse_book_id,
    variant_book_id,
)
from shelfgrade.functions.records import RECORD_FIELDS
from shelfgrade.scaling.addresses import select_with_row_id
from shelfgrade.scaling.joins import join_wide_rows, lookup_join
from shelfgrade.scaling.picking import first_per_key
from shelfgrade.sources.schemas import RAW_CATALOG_COLUMNS
from shelfgrade.workspace import materialize

FUNNEL_STAGES = (
    "listed",
    "text_name",
    "not_variant",
    "numeric_id",
    "catalogued",
    "english",
    "chosen",
)


def filter_text_files(files: DataFrame) -> DataFrame:
    """Keep candidate main text files: those whose name contains ``.txt`` and no hyphen."""
    return files.filter(is_text_name("name") & ~is_variant_name("name"))


def count_files_per_book(files: DataFrame) -> DataFrame:
    """Return ``(id, files)`` with the number of main text files for each book id."""
    book_ids = (
        filter_text_files(files).select(parse_book_id("name").alias("id")).dropna()
    )
    return book_ids.groupBy("id").agg(count("*").alias("files"))


def attach_metadata(files: DataFrame, records: DataFrame) -> DataFrame:
    """Join each file with ``.txt`` in its name to its book record, and add a rejection ``reason``.

    The reason is ``variant_file``, ``bad_id``, ``missing_metadata`` or the status of an unusable
    record, whichever applies first. It is null for accepted files.
    """
    text_files = (
        files.filter(is_text_name("name"))
        .select("path", "name")
        .withColumn("id", when(~is_variant_name("name"), parse_book_id("name")))
    )
    reason = (
        when(is_variant_name("name"), "variant_file")
        .when(isnull("id"), "bad_id")
        .when(isnull("status"), "missing_metadata")
        .when(~col("usable"), col("status"))
    )
    metadata = materialize(records.select("id", "status", "usable", *RECORD_FIELDS))
    # The join key is skewed: all issues of a serial share one id, and files without an id all have a null key.
    joined = lookup_join(text_files, metadata, ["id"], salt_by="path", how="left")
    return joined.withColumn("reason", reason).drop("usable")


def get_accepted_files(enriched_files: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the files accepted by `attach_metadata` as the raw catalog, plus any ``extra_cols``."""
    accepted = enriched_files.filter(isnull("reason")).withColumnRenamed("path", "_url")
    return accepted.select(*RAW_CATALOG_COLUMNS, *extra_cols)


def get_rejected_files(enriched_files: DataFrame) -> DataFrame:
    """Return ``(path, id, reason)`` for the files rejected by `attach_metadata`."""
    return enriched_files.filter(isnotnull("reason")).select("path", "id", "reason")


def compute_catalog_funnel(
    files: DataFrame, records: DataFrame, language: str
) -> DataFrame:
    """Count the files and bytes remaining at each stage in `FUNNEL_STAGES`."""
    stages_passed = (
        when(~is_text_name("name"), 1)
        .when(is_variant_name("name"), 2)
        .when(parse_book_id("name").isNull(), 3)
        .otherwise(4)
    )
    # Pre-aggregate by book to avoid skew: a hot key contributes only one row to the join.
    file_stats = (
        files.withColumn("passed", stages_passed)
        .groupBy("passed", when(col("passed") == 4, parse_book_id("name")).alias("id"))
        .agg(
            count("*").alias("files"),
            F.sum("length").alias("total_bytes"),
            min_by("length", copy_sort_key("path")).alias("chosen_bytes"),
        )
        .join(records.select("id", "usable", "language"), "id", "left")
    )
    last_stage = len(FUNNEL_STAGES)
    stage_reached = (
        when(col("language") == language, last_stage)
        .when(col("usable"), 5)
        .otherwise(col("passed"))
    )
    stages = []
    for stage_no, stage in enumerate(FUNNEL_STAGES, 1):
        file_count = lit(1) if stage_no == last_stage else col("files")
        byte_count = col("chosen_bytes" if stage_no == last_stage else "total_bytes")
        stages.append(
            struct(
                lit(stage_no).alias("stage_no"),
                lit(stage).alias("stage"),
                zeroifnull(F.sum(when(stage_reached >= stage_no, file_count))).alias(
                    "files"
                ),
                zeroifnull(F.sum(when(stage_reached >= stage_no, byte_count))).alias(
                    "total_bytes"
                ),
            )
        )
    return file_stats.agg(array(stages).alias("stages")).select(inline("stages"))


def get_variant_only_texts(files: DataFrame, books: DataFrame) -> DataFrame:
    """Return ``(book_id, path, text)`` for the ``books`` that exist only as encoding variants.

    Prefer current files over superseded ones, then UTF-8 over Latin-1, and break ties by smallest path.
    """
    is_latin1 = col("name").endswith(LATIN1_SUFFIX)
    variants = select_with_row_id(
        files, variant_book_id("name").alias("id"), "path", "name", "content"
    ).dropna()
    preferred = first_per_key(
        variants.drop("content"), ["id"], [is_superseded("path"), is_latin1, "path"]
    )
    variant_only = preferred.join(count_files_per_book(files), "id", "left_anti").join(
        books, "id", "left_semi"
    )
    selected = join_wide_rows(
        variants, materialize(variant_only.select("path")), "path"
    )
    text = decode_by_file_name(col("name"), col("content"))
    return selected.select(col("id").alias("book_id"), "path", text.alias("text"))
