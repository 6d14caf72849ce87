"""A consistent definition of Unicode letters for Arrow and JVM regular expressions."""

import sys
from functools import cache

import numpy as np
import pyarrow.compute as pc

# Arrow regex. Arrow's Unicode tables are the source of truth.
NON_LETTER_PATTERN = r"\PL+"

_SURROGATES = slice(0xD800, 0xE000)


@cache
def letter_class() -> str:
    """Build a Spark regex character class for letters, including those newer than the JVM's Unicode version.

    The long list of ranges is only checked for code points that the JVM considers unassigned.
    """
    codes = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
    runs = (
        pc.replace_substring_regex(
            codes.tobytes().decode("utf-32-le"), NON_LETTER_PATTERN, " "
        )
        .as_py()
        .split()
    )
    ranges = "".join(f"{run[0]}-{run[-1]}" for run in runs)
    return rf"[\p{{L}}[\p{{Cn}}&&[{ranges}]]]"
