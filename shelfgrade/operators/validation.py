"""Data quality checks for the input table constraints that the jobs rely on."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import FractionalType, NumericType, StructField

from shelfgrade.sources.schemas import TableConstraints


def count_violations(df: DataFrame, constraints: TableConstraints) -> DataFrame:
    """Return a single row with the counts of ``rows``, ``incomplete_rows`` and ``ambiguous_keys``.

    A row is incomplete if a required column is null. A key is ambiguous if it has multiple rows or, where
    exact duplicates are allowed, multiple distinct rows. Only keys and hashes are shuffled.
    """
    is_incomplete = array_contains(array(*map(isnull, constraints.required)), True)
    counts = [
        count("*").alias("rows"),
        count_if(is_incomplete).alias("incomplete_rows"),
    ]
    if not constraints.key:
        return df.agg(*counts, lit(0).cast("long").alias("ambiguous_keys"))
    row_hash = xxhash64(*df.columns)
    is_ambiguous = (
        F.min(row_hash) != F.max(row_hash)
        if constraints.copies_allowed
        else count("*") > 1
    )
    return (
        df.groupBy(*constraints.key)
        .agg(*counts, is_ambiguous.alias("ambiguous"))
        .agg(
            zeroifnull(F.sum("rows")).alias("rows"),
            zeroifnull(F.sum("incomplete_rows")).alias("incomplete_rows"),
            count_if("ambiguous").alias("ambiguous_keys"),
        )
    )


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row per column with its type, null count, exact distinct count, min and max, in one scan.

    The distinct count is null for fractional types, and min and max are null for non-numeric types.
    """

    def build_column_profile(position: int, field: StructField) -> Column:
        column, data_type = df[field.name], field.dataType
        distinct_count = (
            lit(None)
            if isinstance(data_type, FractionalType)
            else count_distinct(column)
        )
        numeric_value = (
            column if isinstance(data_type, NumericType) else lit(None)
        ).cast("double")
        return struct(
            lit(table_name).alias("table_name"),
            lit(field.name).alias("column_name"),
            lit(position).alias("position"),
            lit(data_type.simpleString()).alias("data_type"),
            count("*").alias("row_count"),
            count_if(column.isNull()).alias("null_count"),
            distinct_count.cast("long").alias("distinct_count"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
        )

    profiles = [
        build_column_profile(position, field)
        for position, field in enumerate(df.schema, 1)
    ]
    return df.agg(array(profiles).alias("columns")).select(inline("columns"))
