"""Window functions over groups that are too large for one task.

Spark's built-in windows process each group in a single task. This module range-partitions the rows
into evenly sized slices. Each function is evaluated within every slice, then over the partial
aggregates of a group's slices, and the two results are combined.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    count,
    desc,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from shelfgrade.workspace import materialize

_GROUP = "_group"
_SLICE = "_slice"
_CARRIED = "_carried"


@dataclass(frozen=True)
class SlicedFunction:
    """A window function that can be computed by combining per-slice results."""

    value: Column
    # Builds the partial aggregate for a slice from the row sort key.
    summary: Callable[[Column], Column]
    # Builds the window expression from a value, an unordered window and the sort columns.
    over: Callable[[Column, WindowSpec, Sequence[str]], Column]
    # Merges the within-slice result with the cross-slice result, which may be null.
    combine: Callable[[Column, Column], Column]


def sum_preceding(value: Column) -> SlicedFunction:
    """Sum ``value`` over the preceding rows of the group. The first row gets 0."""
    return SlicedFunction(
        value,
        summary=lambda _: F.sum(value),
        over=lambda col, window, order: F.sum(col).over(
            _preceding_rows_window(window, order)
        ),
        combine=lambda local, cross_slice: zeroifnull(local) + zeroifnull(cross_slice),
    )


def count_preceding() -> SlicedFunction:
    """Compute the zero-based row number within the group."""
    return sum_preceding(lit(1))


def group_total(value: Column) -> SlicedFunction:
    """Sum ``value`` over the whole group."""
    return SlicedFunction(
        value,
        summary=lambda _: F.sum(value),
        over=lambda col, window, _: F.sum(col).over(window),
        combine=lambda local, cross_slice: coalesce(cross_slice, local),
    )


def group_size() -> SlicedFunction:
    """Count the rows in the group."""
    return group_total(lit(1))


def previous_non_null(value: Column) -> SlicedFunction:
    """Find the last non-null ``value`` in the preceding rows of the group."""
    return _nearest_non_null(value, max_by, asc)


def next_non_null(value: Column) -> SlicedFunction:
    """Find the first non-null ``value`` in the following rows of the group."""
    return _nearest_non_null(value, min_by, desc)


def sliced_window(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    **functions: SlicedFunction,
) -> DataFrame:
    """Add one column for each window function in ``functions``.

    The ``order_by`` columns are sorted ascending and must uniquely order the rows within a group.
    If ``partition_by`` is empty, all rows form a single group.
    """
    # Range boundaries are sampled, so materialize to ensure both branches see the same slices.
    sliced_df = materialize(
        df.repartitionByRange(*partition_by, *order_by).withColumns(
            {_GROUP: struct(*partition_by or [lit(0)]), _SLICE: spark_partition_id()}
        )
    )
    sort_key = struct(*order_by)
    partial_aggs_df = sliced_df.groupBy(_GROUP, _SLICE).agg(
        *(func.summary(sort_key).alias(name) for name, func in functions.items())
    )
    group_window = Window.partitionBy(_GROUP)
    cross_slice_values = struct(
        *(
            func.over(F.col(name), group_window, [_SLICE]).alias(name)
            for name, func in functions.items()
        )
    )
    cross_slice_df = (
        partial_aggs_df.withColumns(
            {_CARRIED: cross_slice_values, "_slices": count("*").over(group_window)}
        )
        .filter(F.col("_slices") > 1)
        .select(_GROUP, _SLICE, _CARRIED)
    )
    slice_window = Window.partitionBy(_GROUP, _SLICE)
    result_cols = {
        name: func.combine(
            func.over(func.value, slice_window, order_by), F.col(_CARRIED)[name]
        )
        for name, func in functions.items()
    }
    # Only a slice's first and last groups can span slices, so at most two rows per slice are broadcast.
    joined_df = sliced_df.join(broadcast(cross_slice_df), [_GROUP, _SLICE], "left")
    return joined_df.withColumns(result_cols).drop(_GROUP, _SLICE, _CARRIED)


def _preceding_rows_window(
    window: WindowSpec, order: Sequence[Column | str]
) -> WindowSpec:
    return window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)


def _nearest_non_null(
    value: Column, agg_func: Callable, sort_direction: Callable
) -> SlicedFunction:
    return SlicedFunction(
        value,
        summary=lambda sort_key: agg_func(value, when(value.isNotNull(), sort_key)),
        over=lambda col, window, order: last(col, ignorenulls=True).over(
            _preceding_rows_window(window, [sort_direction(name) for name in order])
        ),
        combine=coalesce,
    )
