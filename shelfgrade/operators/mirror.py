"""Compare the local mirror with the upstream site, and audit both directory trees."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    concat,
    count_if,
    explode,
    isnotnull,
    lit,
    sequence,
    size,
    split,
    struct,
    when,
)

from shelfgrade.functions.encoding import (
    byte_counts,
    decode_by_file_name,
    classify_encoding,
    text_digest,
)
from shelfgrade.functions.paths import (
    MIRROR_PREFIX,
    TEXT_SUFFIX,
    is_text_name,
    main_file_path,
    variant_book_id,
)
from shelfgrade.functions.text import normalize_whitespace
from shelfgrade.scaling.joins import prefilter_by_key
from shelfgrade.scaling.windows import sliced_window, sum_preceding


def diff_listings(source: DataFrame, mirror: DataFrame) -> DataFrame:
    """Return ``(path, action, transfer_bytes)`` for each text file in either listing.

    The action is ``add``, ``delete``, ``update`` or ``keep``. A file is updated if the source is newer,
    or has the same modification time but a different size; a newer mirror file is always kept.
    """
    joined = _join_listings(source, mirror.filter(col("path").endswith(TEXT_SUFFIX)))
    transfer_bytes = when(
        col("action").isin("add", "update"), col("source.length")
    ).otherwise(0)
    return joined.select("path", "action", transfer_bytes.alias("transfer_bytes"))


def assign_transfer_batches(actions: DataFrame, batch_bytes: int) -> DataFrame:
    """Assign the files that `diff_listings` adds or updates to batches of about ``batch_bytes``.

    Files are sorted by path, which keeps a folder's files together. ``batch_no`` is derived from the
    cumulative byte offset at which a file starts, so a batch exceeds the target by less than the size
    of its last file, and a very large file leaves gaps in the batch numbers.
    """
    if batch_bytes < 1:
        raise ValueError(f"batch_bytes must be positive, not {batch_bytes}")
    pending = actions.filter(col("action").isin("add", "update"))
    with_offsets = sliced_window(
        pending, [], ["path"], offset=sum_preceding(col("transfer_bytes"))
    )
    batch_no = call_function("div", col("offset"), lit(batch_bytes)) + 1
    return with_offsets.select(*actions.columns, batch_no.alias("batch_no"))


def merge_listing(source: DataFrame, manifest: DataFrame) -> DataFrame:
    """Apply the `diff_listings` actions to the manifest, recording each row's change type in ``change``."""
    action = col("action")
    state = when(action == "keep", col("mirror")).otherwise(col("source"))
    change = when(action == "add", "added").when(action == "update", "updated")
    return (
        _join_listings(source, manifest)
        .filter(action != "delete")
        .select(
            "path", state.alias("state"), change.otherwise("unchanged").alias("change")
        )
        .select("path", "state.length", "state.modified", "change")
    )


def compute_folder_usage(listing: DataFrame) -> DataFrame:
    """Compute recursive file counts and byte totals per folder. The root is the empty string."""
    is_text = col("path").endswith(TEXT_SUFFIX)
    segments = split("path", "/")
    # Pre-aggregate by parent folder so that only folder rows are exploded for each ancestor.
    folder_totals = listing.groupBy(
        F.slice(segments, 1, size(segments) - 1).alias("parents")
    ).agg(
        F.count("*").alias("files"),
        F.sum("length").alias("total_bytes"),
        count_if(is_text).alias("text_files"),
        F.sum(when(is_text, col("length")).otherwise(0)).alias("text_bytes"),
        F.max("modified").alias("newest"),
    )
    sum_cols = ("files", "total_bytes", "text_files", "text_bytes")
    return (
        folder_totals.withColumn("depth", explode(sequence(lit(0), size("parents"))))
        .withColumn("folder", array_join(F.slice("parents", 1, col("depth")), "/"))
        .filter((col("depth") == 0) | (col("folder") != ""))
        .groupBy("folder", "depth")
        .agg(
            *(F.sum(name).alias(name) for name in sum_cols),
            F.max("newest").alias("newest"),
        )
    )


def audit_encodings(files: DataFrame) -> DataFrame:
    """Report the encoding, line ending counts and non-ASCII byte count of each text file."""
    content = col("content")
    return files.filter(is_text_name("name")).select(
        "path",
        classify_encoding(content).alias("encoding"),
        *(count.alias(name) for name, count in byte_counts(content).items()),
    )


def compare_variants(files: DataFrame) -> DataFrame:
    """Compare each encoding variant with the main file in its folder, returning ``(path, book_id, outcome)``.

    The outcome is the first that applies of ``no_main_file``, ``unreadable``, ``same_text``,
    ``same_words`` (only spacing and line endings differ) and ``different``. Only digests are shuffled.
    """
    text = decode_by_file_name(col("name"), col("content"))
    digests = struct(
        text_digest(text).alias("text"),
        text_digest(normalize_whitespace(text)).alias("words"),
    )
    variants = files.withColumn("book_id", variant_book_id("name")).filter(
        isnotnull("book_id")
    )
    main_files = prefilter_by_key(
        files, variants.select(main_file_path("path").alias("path")), "path"
    )
    variant_digests = col("variant")
    main_digests = col("main")
    outcome = (
        when(main_digests.isNull(), "no_main_file")
        .when(
            variant_digests["text"].isNull() | main_digests["text"].isNull(),
            "unreadable",
        )
        .when(variant_digests["text"] == main_digests["text"], "same_text")
        .when(variant_digests["words"] == main_digests["words"], "same_words")
        .otherwise("different")
    )
    return (
        variants.select(
            "path",
            "book_id",
            main_file_path("path").alias("main_path"),
            digests.alias("variant"),
        )
        .join(
            main_files.select(col("path").alias("main_path"), digests.alias("main")),
            "main_path",
            "left",
        )
        .select("path", "book_id", outcome.alias("outcome"))
    )


def _join_listings(source: DataFrame, mirror: DataFrame) -> DataFrame:
    """Full outer join the source's text files with all mirror files. Non-text mirror files are always kept."""
    state = struct("length", "modified")
    is_text = col("path").endswith(TEXT_SUFFIX)
    source_files = source.filter(is_text).select(
        concat(lit(MIRROR_PREFIX), "path").alias("path"), state.alias("source")
    )
    source_state = col("source")
    mirror_state = col("mirror")
    action = (
        when(mirror_state.isNull(), "add")
        .when(source_state.isNull() & is_text, "delete")
        .when(
            (source_state["modified"] >= mirror_state["modified"])
            & (source_state != mirror_state),
            "update",
        )
        .otherwise("keep")
    )
    joined = source_files.join(
        mirror.select("path", state.alias("mirror")), "path", "full_outer"
    )
    return joined.withColumn("action", action)
