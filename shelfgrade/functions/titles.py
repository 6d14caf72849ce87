"""Book title normalization for matching and grouping."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, regexp_replace

from shelfgrade.functions.letters import letter_class
from shelfgrade.functions.text import normalize_whitespace

# Matches suffixes such as ", Volume 2" or " — Vol. IV (of 6)".
VOLUME_SUFFIX_PATTERN = r"(?i)[ ,;—-]+vol(ume|\.) ([0-9]+|[ivxlc]+)( \(of [0-9]+\))?\z"


def work_title(title: Column | str) -> Column:
    """Strip the volume suffix from a title, if present."""
    # Matching only from the first of consecutive separators keeps the regex linear on long padding.
    return regexp_replace(title, "(?<![ ,;—-])" + VOLUME_SUFFIX_PATTERN, "")


def normalize_title(title: Column | str) -> Column:
    """Normalize a title's case and whitespace, which can vary between reissues."""
    return normalize_whitespace(lower(title))


def alphanumeric_title(title: Column | str) -> Column:
    """Lowercase a title and keep only its letters and digits. Return null if there are none."""
    return nullif(
        regexp_replace(lower(title), rf"[^{letter_class()}\p{{Nd}}]+", ""), lit("")
    )
