"""Schemas and constraints for the input tables."""

from typing import NamedTuple

RAW_CATALOG_SCHEMA = (
    "title string, author string, author_wiki string, language string, weblink string, "
    "id bigint, _url string"
)
RAW_CATALOG_COLUMNS = (
    "title",
    "author",
    "author_wiki",
    "language",
    "weblink",
    "id",
    "_url",
)

LISTING_SCHEMA = "path string, name string, length bigint, modified timestamp"
STORED_TEXTS_SCHEMA = (
    "object_key string, name string, uploaded_at timestamp, text string"
)
SCORES_SCHEMA = (
    "sentence_count bigint, word_count bigint, syllables_count bigint, "
    "grade_level double, reading_ease double"
)

TABLE_SCHEMAS = {
    "source_listing": LISTING_SCHEMA,
    "mirror_files": f"{LISTING_SCHEMA}, content binary",
    "rdf_files": "path string, rdf_xml string",
    "feed_archives": "archive_path string, fetched_at timestamp, content binary",
    "raw_catalog": RAW_CATALOG_SCHEMA,
    "catalog_batches": "batch_path string, received_at timestamp, content string",
    "book_texts": STORED_TEXTS_SCHEMA,
    "text_arrivals": (
        "arrival_id bigint, location string, action string, modified timestamp, "
        "received_at timestamp, text string"
    ),
    "level_labels": "book_id bigint, grade int",
    "hyphen_patterns": "letters string, gap int, weight int",
    "hyphen_exceptions": "word string, pieces int",
    "word_divisions": "word string, divided string",
    "documents": "doc_id bigint, text string, lang string",
}


class TableConstraints(NamedTuple):
    """The non-nullable columns and unique key of a table."""

    required: tuple[str, ...]
    key: tuple[str, ...] = ()
    # Whether a key may repeat when the rows are exact duplicates.
    copies_allowed: bool = False


_LISTING_CONSTRAINTS = TableConstraints(
    ("path", "name", "length", "modified"), key=("path",)
)

# The raw catalog has no constraints: all columns are nullable and duplicate rows are allowed.
TABLE_CONSTRAINTS = {
    "source_listing": _LISTING_CONSTRAINTS,
    "mirror_files": _LISTING_CONSTRAINTS,
    "rdf_files": TableConstraints(("path",), key=("path",)),
    "feed_archives": TableConstraints(
        ("archive_path", "fetched_at", "content"), key=("archive_path",)
    ),
    "catalog_batches": TableConstraints(
        ("batch_path", "received_at", "content"), key=("batch_path",)
    ),
    "book_texts": TableConstraints(
        ("object_key", "name", "uploaded_at"), key=("object_key",)
    ),
    "text_arrivals": TableConstraints(
        ("arrival_id", "location", "action", "modified", "received_at"),
        key=("arrival_id",),
        copies_allowed=True,
    ),
    "level_labels": TableConstraints(("book_id",)),
    "hyphen_patterns": TableConstraints(
        ("letters", "gap", "weight"), key=("letters", "gap")
    ),
    "hyphen_exceptions": TableConstraints(("word", "pieces"), key=("word",)),
    "word_divisions": TableConstraints(("word", "divided"), key=("word",)),
    "documents": TableConstraints(("doc_id",), key=("doc_id",)),
}
