"""Update, flatten and audit the metadata tree, represented as ``(path, rdf_xml)`` rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_min,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    equal_null,
    grouping,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from shelfgrade.functions.arrays import first_element, last_element, evaluate_once
from shelfgrade.functions.encoding import decode_utf8, text_digest
from shelfgrade.functions.paths import metadata_book_id
from shelfgrade.functions.records import (
    DOWNLOAD_SITE,
    RECORD_FIELDS,
    book_record,
    extract_language,
    extract_title,
    extract_weblink,
    has_incomplete_creator,
)
from shelfgrade.scaling.joins import filter_by_join
from shelfgrade.scaling.picking import last_per_key
from shelfgrade.sources.rdf import read_rdf
from shelfgrade.sources.storage import union_all
from shelfgrade.workspace import materialize, run_concurrently

# Sort order for the versions of a file; the last one is current.
BUNDLE_ORDER = ("fetched_at", "archive_path", "member_no")
ABSENT, ALL = "(none)", "(all)"


def get_latest_files(members: DataFrame) -> DataFrame:
    """Return the latest version of each file among the members of unpacked bundles. No content is shuffled."""
    return _fetch_members(members, materialize(_get_latest_versions(members)))


def compute_tree_changes(
    target: DataFrame, unbundled: DataFrame, members: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the files to upsert into the merged tree and the paths to delete from it.

    ``target`` is the existing tree, ``unbundled`` holds files outside any bundle, and ``members`` come from new
    bundles. A member overrides any unbundled file and any earlier version by `BUNDLE_ORDER`, so bundles may
    arrive out of order. Versions are selected by key and digest, and no content is shuffled.
    """
    is_bundled = isnotnull("archive_path")
    in_target = col("held")
    target, members = target.withColumn("held", lit(True)), members.withColumn(
        "held", lit(False)
    )
    bundled = _get_latest_versions(
        union_all([members, target.filter(is_bundled)]), "held"
    )
    digests = unbundled.select("path", text_digest("rdf_xml"), lit(True))
    unchanged = (
        target.filter(~is_bundled)
        .select("path", "digest", "held")
        .intersect(digests)
        .drop("digest")
    )
    resolved = materialize(union_all([bundled, unchanged]))
    upserts = run_concurrently(
        target.sparkSession,
        lambda: _fetch_members(members, resolved.filter(~in_target)),
        lambda: filter_by_join(unbundled, resolved.select("path"), "path", "left_anti"),
    )
    deletes = (
        target.filter(~is_bundled)
        .join(unbundled, "path", "left_anti")
        .join(resolved, "path", "left_anti")
    )
    return union_all(upserts), deletes.select("path")


def parse_first_ebooks(tree: DataFrame) -> DataFrame:
    """Replace ``rdf_xml`` with ``ebook``, the first book that the file describes, or null."""
    return read_rdf(tree).withColumn("ebook", first_element("ebooks")).drop("ebooks")


def parse_matching_ebooks(tree: DataFrame) -> DataFrame:
    """Parse each file whose path contains a book id into ``id``, ``ebook`` and ``status``.

    Only the ebook entry matching that id is used. The status is ``malformed_metadata``,
    ``missing_title``, ``incomplete_creator`` or ``ok``, whichever applies first.
    """
    book_files = tree.withColumn("id", metadata_book_id("path")).filter(isnotnull("id"))
    ebook_uri = concat(lit("ebooks/"), col("id").cast("string"))
    ebook = col("ebook")
    status = (
        when(isnull("ebooks"), "malformed_metadata")
        .when(extract_title(ebook).isNull(), "missing_title")
        .when(has_incomplete_creator(ebook), "incomplete_creator")
        .otherwise("ok")
    )
    return (
        read_rdf(book_files)
        .withColumn(
            "ebook",
            evaluate_once(
                first_element(F.filter("ebooks", lambda x: x["about"] == ebook_uri))
            ),
        )
        .withColumn("status", status)
        .drop("ebooks")
    )


def book_records(
    tree: DataFrame, require_complete_creator: bool = True, site: str = DOWNLOAD_SITE
) -> DataFrame:
    """Return one flat row per book: ``id``, ``status``, the catalog fields and the tree's other columns.

    The catalog fields are null unless the record is ``usable``. A record with an incomplete creator is
    usable only if ``require_complete_creator`` is false.
    """
    usable_statuses = (
        ["ok"] if require_complete_creator else ["ok", "incomplete_creator"]
    )
    fields = book_record(col("ebook"), site)
    return (
        parse_matching_ebooks(tree)
        .withColumn("usable", col("status").isin(usable_statuses))
        .withColumns(
            {name: when(col("usable"), value) for name, value in fields.items()}
        )
        .drop("ebook")
    )


def diff_records(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``(id, field, old_value, new_value)`` for each field where a new book record differs from the old."""
    field_names = ("status", *RECORD_FIELDS)
    joined = new.select("id", struct(*field_names).alias("new")).join(
        old.select("id", struct(*field_names).alias("old")), "id", "left"
    )
    comparisons = [
        struct(
            lit(name).alias("field"),
            col("old")[name].alias("old_value"),
            col("new")[name].alias("new_value"),
        )
        for name in field_names
    ]
    return joined.select("id", inline(array(comparisons))).filter(
        ~equal_null("old_value", "new_value")
    )


def compute_completeness(tree: DataFrame, site: str = DOWNLOAD_SITE) -> DataFrame:
    """Count the records that lack each field, by media type and language, with subtotals."""
    ebook = col("ebook")
    checks = {
        "records": lit(True),
        "no_title": size(ebook["titles"]) == 0,
        "no_creator": size(ebook["creators"]) == 0,
        "no_subject": ~ebook["has_subject"],
        "several_creators": size(ebook["creators"]) > 1,
        "no_weblink": extract_weblink(ebook, site).isNull(),
    }
    dimensions = {
        "media_type": first_element(ebook["types"]),
        "language": extract_language(ebook),
    }
    records = (
        parse_first_ebooks(tree)
        .filter(ebook.isNotNull())
        .select(
            *(
                coalesce(value, lit(ABSENT)).alias(name)
                for name, value in dimensions.items()
            ),
            *(condition.alias(name) for name, condition in checks.items()),
        )
    )
    # A rollup over empty input returns no rows, so add an uncounted placeholder to guarantee a grand total.
    placeholder = tree.sparkSession.range(1).select(lit(False).alias("records"))
    return (
        records.unionByName(placeholder, allowMissingColumns=True)
        .rollup(*dimensions)
        .agg(*(count_if(name).alias(name) for name in checks))
        .filter((col("records") > 0) | (grouping("media_type") == 1))
        .fillna(ALL, list(dimensions))
    )


def build_creator_directory(tree: DataFrame) -> DataFrame:
    """List each agent with counts of its books, co-authored books, and books catalogued under another creator."""
    creators = col("ebook.creators")
    agents = creators["agent"]
    book_creators = (
        parse_first_ebooks(tree)
        .filter(isnotnull("ebook.about"))
        .select(
            "ebook.about",
            creators,
            (array_min(agents) != array_max(agents)).alias("shared"),
            last_element(agents).alias("shown"),
        )
        .select("about", "shared", "shown", inline("creators"))
        .filter(isnotnull("agent"))
    )
    per_book = book_creators.groupBy("agent", "about").agg(
        F.min(array_min("names")).alias("name"),
        F.min(array_min("webpages")).alias("webpage"),
        bool_or("shared").alias("shared"),
        bool_or(col("shown") != col("agent")).alias("hidden"),
    )
    return per_book.groupBy("agent").agg(
        F.min("name").alias("name"),
        F.min("webpage").alias("webpage"),
        count("*").alias("books"),
        count_if("shared").alias("shared_books"),
        count_if("hidden").alias("hidden_books"),
    )


def find_books_with_shadowed_language(tree: DataFrame, language: str) -> DataFrame:
    """Return valid records that list ``language`` but are catalogued under a language listed after it."""
    ebook = col("ebook")
    is_shadowed = array_contains(ebook["languages"], language) & (
        extract_language(ebook) != language
    )
    return (
        parse_matching_ebooks(tree)
        .filter((col("status") == "ok") & is_shadowed)
        .select(
            "id",
            extract_title(ebook).alias("title"),
            extract_language(ebook).alias("catalog_language"),
            array_join(ebook["languages"], ",").alias("languages"),
        )
    )


def get_text_subjects(tree: DataFrame) -> DataFrame:
    """Return ``(book_id, subjects)`` for books whose media type is text or unspecified."""
    subjects = col("ebook.subjects")
    distinct_subjects = when(size(subjects) > 0, array_distinct(subjects)).otherwise(
        lit([ABSENT])
    )
    return (
        parse_matching_ebooks(tree)
        .filter(~col("ebook.has_type") | array_contains("ebook.types", "Text"))
        .select(col("id").alias("book_id"), distinct_subjects.alias("subjects"))
    )


def _get_latest_versions(versions: DataFrame, *tiebreakers: str) -> DataFrame:
    return last_per_key(
        versions.select("path", *BUNDLE_ORDER, *tiebreakers),
        ["path"],
        [*BUNDLE_ORDER, *tiebreakers],
    )


def _fetch_members(members: DataFrame, versions: DataFrame) -> DataFrame:
    selected = filter_by_join(
        members, versions.select(*BUNDLE_ORDER), list(BUNDLE_ORDER)
    )
    return selected.select(
        "path", decode_utf8(col("content")).alias("rdf_xml"), *BUNDLE_ORDER
    )
