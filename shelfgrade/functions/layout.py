"""Parse the structure of a book file: header, body between the licence markers, and chapters."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    concat,
    get,
    lit,
    regexp_substr,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from shelfgrade.functions.arrays import bind_once, last_element
from shelfgrade.functions.text import trim_space

# Patterns for whole structural lines. (?d) makes LF the only line terminator. Each pattern starts with
# the preceding newline, because the regex engine can skip ahead to a literal but not to an anchor.
START_MARKER = r"(?d)\n\*\*\* *START OF.*"
END_MARKER = r"(?d)\n\*\*\* *END OF.*"
CHAPTER_HEADING = r"(?md)\nCHAPTER [IVXLCDM]+\.\r?$"
TITLE_LINE = r"(?d)\nTitle:.*"


def split_at_markers(text: Column | str) -> Column:
    """Split a file into a struct of trimmed ``header``, ``body`` and ``footer`` fields.

    The marker lines are dropped. If a marker is missing, the text on that side stays in the body
    and the header or footer is null.
    """

    def split_footer(start_parts: Column) -> Column:
        body_and_footer = split(last_element(start_parts), END_MARKER, 2)
        return array_prepend(body_and_footer, try_element_at(start_parts, lit(-2)))

    def to_struct(parts: Column) -> Column:
        names = ("header", "body", "footer")
        return struct(
            *(
                trim_space(get(parts, index)).alias(name)
                for index, name in enumerate(names)
            )
        )

    return bind_once(
        bind_once(split(_prepend_newline(text), START_MARKER, 2), split_footer),
        to_struct,
    )


def marker_status(parts: Column) -> Column:
    """Return which markers `split_at_markers` found: ``both``, ``start``, ``end`` or ``none``."""
    has_start = parts["header"].isNotNull()
    has_end = parts["footer"].isNotNull()
    return (
        when(has_start & has_end, "both")
        .when(has_start, "start")
        .when(has_end, "end")
        .otherwise("none")
    )


def split_chapters(body: Column | str) -> Column:
    """Return the trimmed text after each chapter heading, dropping the front matter."""
    chapters = F.filter(
        split(_prepend_newline(body), CHAPTER_HEADING), lambda _, index: index > 0
    )
    return transform(chapters, trim_space)


def header_title(text: Column | str) -> Column:
    """Extract the value of a file's first ``Title:`` line, or null if it has none."""
    line = regexp_substr(_prepend_newline(text), lit(TITLE_LINE))
    return trim_space(substr(line, lit(len("\nTitle:") + 1)))


def _prepend_newline(text: Column | str) -> Column:
    """Prepend a newline so that the patterns can also match the first line."""
    return concat(lit("\n"), text)
