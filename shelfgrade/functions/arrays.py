"""Small helpers for array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    explode_outer,
    get,
    lit,
    transform,
    try_element_at,
)


def first_element(items: Column | str) -> Column:
    """Return the first element, or null if there is none."""
    return get(items, 0)


def last_element(items: Column | str) -> Column:
    """Return the last element, or null if there is none."""
    return try_element_at(items, lit(-1))


def array_sum(items: Column | str) -> Column:
    """Sum an array of integers."""
    return aggregate(items, lit(0).cast("long"), lambda acc, x: acc + x)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, which may reference it in nested lambdas."""
    return transform(array(value), func)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression so that selecting it evaluates it only once per row.

    Catalyst inlines a projected expression into every filter on that column. Generator output is not
    inlined, so this emits the value from a generator that yields exactly one row.
    """
    return explode_outer(array(value))
