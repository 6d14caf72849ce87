"""Readers for TeX hyphenation dictionaries: whitespace-separated entries with ``%`` comments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    left,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring_index,
)


def read_patterns(spark: SparkSession, path: str) -> DataFrame:
    """Return one ``(letters, gap, weight)`` row per nonzero pattern digit: ``hy3ph`` gives ``("hyph", 2, 3)``."""
    characters = _entries(spark, path).select(
        "entry", posexplode(split("entry", "")).alias("at", "char")
    )
    return characters.filter(col("char").between("1", "9")).select(
        regexp_replace("entry", "[0-9]", "").alias("letters"),
        regexp_count(left("entry", "at"), lit("[^0-9]")).alias("gap"),
        col("char").try_cast("int").alias("weight"),
    )


def read_exceptions(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(word, pieces)`` for entries like ``ta-ble``, keeping the highest piece count per word."""
    return (
        _entries(spark, path)
        .groupBy(replace("entry", lit("-")).alias("word"))
        .agg(F.max(size(split("entry", "-"))).alias("pieces"))
    )


def _entries(spark: SparkSession, path: str) -> DataFrame:
    cleaned_line = lower(substring_index("value", "%", 1))
    entries = regexp_extract_all(cleaned_line, lit(r"\S+"), 0)
    return spark.read.text(path).select(explode(entries).alias("entry"))
