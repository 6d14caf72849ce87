"""Extract catalog fields from a parsed metadata record. "First" and "last" refer to document order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exists, size

from shelfgrade.functions.arrays import first_element, last_element
from shelfgrade.functions.paths import TEXT_SUFFIX

# Substring that a plain-text download URL must contain, unless the caller passes another site.
DOWNLOAD_SITE = "http://books.example.org/files"
RECORD_FIELDS = ("title", "author", "author_wiki", "language", "weblink")


def extract_title(ebook: Column) -> Column:
    """Return the first title."""
    return first_element(ebook["titles"])


def extract_language(ebook: Column) -> Column:
    """Return the last language code."""
    return last_element(ebook["languages"])


def extract_author(ebook: Column) -> tuple[Column, Column]:
    """Return the first listed name and web page of the last creator."""
    creator = last_element(ebook["creators"])
    return first_element(creator["names"]), first_element(creator["webpages"])


def extract_weblink(ebook: Column, site: str = DOWNLOAD_SITE) -> Column:
    """Return the first text file URL on ``site``."""
    text_urls = F.filter(
        ebook["formats"], lambda url: url.contains(site) & url.contains(TEXT_SUFFIX)
    )
    return first_element(text_urls)


def has_incomplete_creator(ebook: Column) -> Column:
    """Check whether any creator is missing a name or a web page."""
    return exists(
        ebook["creators"],
        lambda creator: (size(creator["names"]) == 0)
        | (size(creator["webpages"]) == 0),
    )


def book_record(ebook: Column, site: str = DOWNLOAD_SITE) -> dict[str, Column]:
    """Return all catalog fields, keyed by name. Missing values are null."""
    values = (
        extract_title(ebook),
        *extract_author(ebook),
        extract_language(ebook),
        extract_weblink(ebook, site),
    )
    return dict(zip(RECORD_FIELDS, values, strict=True))
