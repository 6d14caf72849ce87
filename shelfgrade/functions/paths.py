"""Parse file names and book ids, and convert between the three path formats.

A file listed upstream as ``x`` is ``./data/books/x`` in the mirror and the catalog,
and ``corpus/data/books/x`` in the store.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    contains,
    lit,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    startswith,
    struct,
    substr,
    substring_index,
    when,
)

MIRROR_PREFIX = "./data/books/"
STORE_PREFIX = "corpus/"
TEXT_SUFFIX = ".txt"
SUPERSEDED_FOLDER = "/old/"
# "N-0.txt" is book N encoded as UTF-8, and "N-8.txt" is the same book as ISO 8859-1.
VARIANT_SUFFIX_PATTERN = r"-[08]\.txt\z"
LATIN1_SUFFIX = "-8.txt"
METADATA_PATH_PATTERN = r"\Acache/epub/(0|[1-9][0-9]*)/pg\1\.rdf\z"


def file_name(path: Column | str) -> Column:
    """Return the last segment of a path."""
    return substring_index(path, "/", -1)


def is_text_name(name: Column | str) -> Column:
    """Check whether a file name contains ``.txt`` anywhere, e.g. ``15.txt.bak``."""
    return contains(name, lit(TEXT_SUFFIX))


def is_variant_name(name: Column | str) -> Column:
    """Check whether a file name denotes an encoding variant of a book, e.g. ``11-8.txt``."""
    return contains(name, lit("-"))


def parse_digits(text: Column | str) -> Column:
    """Parse ASCII digits as a bigint. Returns null for signs, spaces, other text and 64-bit overflow."""
    return regexp_substr(text, lit(r"\A[0-9]+\z")).try_cast("long")


def parse_book_id(name: Column | str) -> Column:
    """Parse the number before a file name's first dot (``007.txt`` is book 7), or return null."""
    return parse_digits(substring_index(name, ".", 1))


def variant_book_id(name: Column | str) -> Column:
    """Extract the book id from a name that exactly matches the encoding variant format, or return null."""
    return parse_digits(
        regexp_extract(name, rf"\A(0|[1-9][0-9]*){VARIANT_SUFFIX_PATTERN}", 1)
    )


def main_file_path(variant_path: Column | str) -> Column:
    """Return the main file's path for an encoding variant, e.g. ``a/11.txt`` for ``a/11-8.txt``."""
    return regexp_replace(variant_path, VARIANT_SUFFIX_PATTERN, TEXT_SUFFIX)


def id_from_path(path: Column | str) -> Column:
    """Return the file name up to its first ``.txt`` as a string, e.g. ``007`` for ``a/007.txt``."""
    return substring_index(file_name(path), TEXT_SUFFIX, 1)


def metadata_book_id(path: Column | str) -> Column:
    """Extract the book id from a metadata file path, or return null if the path does not match."""
    return parse_digits(regexp_extract(path, METADATA_PATH_PATTERN, 1))


def rebase_path(path: Column | str, old_prefix: str, new_prefix: str) -> Column:
    """Replace ``old_prefix`` with ``new_prefix``, or return null if the path lacks that prefix."""
    relative_path = substr(path, lit(len(old_prefix) + 1))
    return when(
        startswith(path, lit(old_prefix)), concat(lit(new_prefix), relative_path)
    )


def store_key(location: Column | str) -> Column:
    """Convert a catalog location to a store key, or return null if it is outside the mirror."""
    return rebase_path(location, "./", STORE_PREFIX)


def is_superseded(location: Column | str) -> Column:
    """Check whether a file is in a directory of superseded versions."""
    return contains(location, lit(SUPERSEDED_FOLDER))


def copy_sort_key(location: Column | str) -> Column:
    """Build a sort key for the copies of a book: current before superseded, then by location."""
    return struct(is_superseded(location), location)
