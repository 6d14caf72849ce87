"""Deduplication and top-N selection for groups of any size.

Each group is reduced map-side before the shuffle, so even for a hot key the reducer receives
only a few rows from each map task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, max_by, min_by, struct

from shelfgrade.scaling.windows import count_preceding, sliced_window

SortOrder = Sequence[Column | str]


def first_per_key(frame: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row per key, sorted by ``order``. Nulls sort first."""
    return _deduplicate_by_key(frame, keys, order, min_by)


def last_per_key(frame: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the last row per key, sorted by ``order``. Nulls sort first."""
    return _deduplicate_by_key(frame, keys, order, max_by)


def nulls_last(*columns: str) -> list[Column]:
    """Build a sort order for `first_per_key` in which nulls sort last."""
    return [expr for name in columns for expr in (isnull(name), col(name))]


def top_per_key(
    frame: DataFrame, keys: Sequence[str], order: SortOrder, places: int
) -> DataFrame:
    """Return the top ``places`` rows per key, with their 1-based row number in ``place``.

    By default, Spark applies the limit before the shuffle when ``places`` is at most 1,000.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return frame.withColumn("place", row_number).filter(col("place") <= places)


def long_top_per_key(
    frame: DataFrame, keys: Sequence[str], order: Sequence[str], places: int
) -> DataFrame:
    """Like `top_per_key`, but split each key across tasks when the limit is too large for Spark to push down."""
    if places <= int(
        frame.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return top_per_key(frame, keys, order, places)
    ranked = sliced_window(frame, keys, order, place=count_preceding()).filter(
        col("place") < places
    )
    return ranked.withColumn("place", (col("place") + 1).cast("int"))


def _deduplicate_by_key(
    frame: DataFrame, keys: Sequence[str], order: SortOrder, agg_fn: Callable
) -> DataFrame:
    value_struct = struct(*(name for name in frame.columns if name not in keys))
    deduplicated = frame.groupBy(*keys).agg(
        agg_fn(value_struct, struct(*order)).alias("picked")
    )
    return deduplicated.select(
        *(name if name in keys else f"picked.{name}" for name in frame.columns)
    )
