"""Turning the bytes of a file into text, and telling how they were encoded."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    decode,
    is_valid_utf8,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    substr,
    when,
)

from shelfgrade.functions.paths import LATIN1_SUFFIX
from shelfgrade.functions.text import count_substring

BYTE_ORDER_MARK = "\ufeff"


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8. Invalid ones become U+FFFD; byte order marks and line ends stay."""
    return make_valid_utf8(content.cast("string"))


def decode_latin1(content: Column) -> Column:
    """Decode bytes as ISO 8859-1, which gives one character for each byte."""
    return decode(content, "ISO-8859-1")


def strip_byte_order_mark(text: Column) -> Column:
    """Remove one byte order mark from the start of a text."""
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def decode_by_file_name(name: Column, content: Column) -> Column:
    """Decode a file by the encoding that its name announces, without a byte order mark."""
    as_utf8 = strip_byte_order_mark(decode_utf8(content))
    return when(name.endswith(LATIN1_SUFFIX), decode_latin1(content)).otherwise(as_utf8)


def text_digest(text: Column | str) -> Column:
    """The SHA-256 of a text in UTF-8, in lower-case hex."""
    return sha2(text, 256)


def byte_counts(content: Column) -> dict[str, Column]:
    """How many lines end in CR LF, how many in a bare LF, and how many bytes are not ASCII."""
    characters = decode_latin1(content)
    crlf_lines = count_substring(characters, "\r\n")
    return {
        "crlf_lines": crlf_lines,
        "lf_lines": count_substring(characters, "\n") - crlf_lines,
        # Strings are held in UTF-8, where exactly the characters from 128 up take a second byte.
        "high_bytes": (octet_length(characters) - octet_length(content)).cast("long"),
    }


def classify_encoding(content: Column) -> Column:
    """Classify a file's encoding by its bytes alone."""
    text = content.cast("string")
    return (
        when(content.isNull(), "unreadable")
        .when(octet_length(content) == 0, "empty")
        .when(~is_valid_utf8(text), "not_utf8")
        .when(length(text) == octet_length(content), "ascii")
        .when(text.startswith(BYTE_ORDER_MARK), "utf8_bom")
        .otherwise("utf8")
    )
