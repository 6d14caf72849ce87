"""Transform the raw catalog and apply incremental updates from later catalog files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    equal_null,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from shelfgrade.scaling.picking import first_per_key, last_per_key, nulls_last
from shelfgrade.scaling.windows import (
    next_non_null,
    previous_non_null,
    count_preceding,
    sliced_window,
)
from shelfgrade.sources.schemas import RAW_CATALOG_COLUMNS

ENGLISH = "en"
MINI_CATALOG_ROWS = 20
# Ordering columns that determine the latest record for a location.
RECORD_ORDER = ("received_at", "batch_path", "record_no")

_MAX_SINGLE_TASK_ROWS = 10_000


def filter_language(catalog: DataFrame, language: str = ENGLISH) -> DataFrame:
    """Filter by exact language code: ``EN`` and ``en-GB`` do not match ``en``."""
    return catalog.filter(col("language") == language)


def project_catalog(raw_catalog: DataFrame) -> DataFrame:
    """Select the five columns of the catalog dimension."""
    return raw_catalog.select(
        col("title").alias("book_title"),
        "author",
        "language",
        col("id").cast("string").alias("book_id"),
        col("_url").alias("location"),
    )


def build_catalog_dimension(
    raw_catalog: DataFrame, language: str = ENGLISH
) -> DataFrame:
    """Build the catalog dimension for one language. A book has one row per location and title."""
    return project_catalog(filter_language(raw_catalog, language)).distinct()


def limit_catalog(raw_catalog: DataFrame, limit: int | None) -> DataFrame:
    """Return the first ``limit`` rows by id, location and language (nulls last), or all rows if it is None."""
    if limit is None:
        return raw_catalog
    sort_cols = ("id", "_url", "language", "title", "author", "author_wiki", "weblink")
    if limit <= _MAX_SINGLE_TASK_ROWS:
        return raw_catalog.orderBy(*map(asc_nulls_last, sort_cols)).limit(limit)
    keyed = raw_catalog.withColumn("sort_key", struct(*nulls_last(*sort_cols)))
    ranked = sliced_window(keyed, [], ["sort_key"], position=count_preceding())
    return ranked.filter(col("position") < limit).select(*raw_catalog.columns)


def build_mini_catalog(raw_catalog: DataFrame) -> DataFrame:
    """Build a small catalog for trial runs. The row limit is applied before any language filter."""
    return limit_catalog(raw_catalog, MINI_CATALOG_ROWS)


def append_catalog(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union two catalogs by column name, filling missing columns with null."""
    return left.unionByName(right, allowMissingColumns=True)


def deduplicate_by_location(raw_catalog: DataFrame) -> DataFrame:
    """Keep the first row in sort order for each location, so that ``_url`` can be used as a merge key."""
    sort_cols = nulls_last(
        "id", "title", "author", "author_wiki", "language", "weblink"
    )
    return first_per_key(raw_catalog.filter(isnotnull("_url")), ["_url"], sort_cols)


def upsert_records(
    current: DataFrame, base: DataFrame, updates: DataFrame
) -> DataFrame:
    """Upsert base rows and updates into a catalog, recording each location's ``change`` from its base row.

    Rows keep the `RECORD_ORDER` columns of their source record (null for base rows), so applying files
    is idempotent and order-independent. A location removed from the base is left unchanged.
    """
    values = struct(*RAW_CATALOG_COLUMNS)
    versions = append_catalog(
        append_catalog(base.withColumn("is_base", lit(True)), current), updates
    )
    merged = versions.groupBy("_url").agg(
        max_by(values, when(isnull("batch_path"), isnotnull("is_base"))).alias(
            "before"
        ),
        max_by(values, struct(*RECORD_ORDER, "is_base")).alias("after"),
        F.max(struct(*RECORD_ORDER)).alias("origin"),
    )
    change_type = (
        when(isnull("before"), "inserted")
        .when(col("before") != col("after"), "updated")
        .otherwise("unchanged")
    )
    return merged.select("after.*", "origin.*", change_type.alias("change"))


def build_location_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each location's title, author and language, with no validity gaps."""
    tracked_cols = ("title", "author", "language")
    values = struct(*tracked_cols)
    timeline = last_per_key(
        records.select("_url", *tracked_cols, *RECORD_ORDER),
        ["_url", "received_at"],
        RECORD_ORDER,
    ).select("_url", *tracked_cols, col("received_at").alias("valid_from"))
    with_previous = sliced_window(
        timeline, ["_url"], ["valid_from"], before=previous_non_null(values)
    )
    changed_rows = with_previous.filter(~equal_null("before", values)).drop("before")
    versions = sliced_window(
        changed_rows,
        ["_url"],
        ["valid_from"],
        earlier=count_preceding(),
        valid_to=next_non_null(col("valid_from")),
    )
    version_no = (col("earlier") + 1).alias("version")
    return versions.select("_url", version_no, *tracked_cols, "valid_from", "valid_to")
