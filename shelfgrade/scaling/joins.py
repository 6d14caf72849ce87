"""Join helpers that check sizes before broadcasting and handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from shelfgrade.scaling.addresses import ROW_ID, join_by_row_id, filter_by_row_id
from shelfgrade.scaling.sizes import fits_broadcast

_SALT = "_salt"

JoinCondition = Column | str | list[str]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits the broadcast limit; otherwise return it unchanged."""
    return broadcast(df) if fits_broadcast(df) else df


def filter_by_join(
    df: DataFrame, other: DataFrame, on: JoinCondition, how: str = "left_semi"
) -> DataFrame:
    """Semi or anti join a wide ``df``, shuffling it only if neither the keys nor a bitmask can be broadcast."""
    return _try_filter_by_broadcast(df, other, on, how) or df.join(other, on, how)


def prefilter_by_key(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Drop the rows whose key is not in ``lookup_df``, if that is possible without shuffling ``df``.

    This saves work on wide rows before the exact join, which then shuffles only narrow results.
    """
    return (
        _try_filter_by_broadcast(df, lookup_df.select(join_key), join_key, "left_semi")
        or df
    )


def join_wide_rows(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Inner join a wide ``df`` to a narrow ``lookup_df``, shuffling as few wide rows as possible.

    ``lookup_df`` is evaluated several times, so materialize it first if it is expensive to compute.
    """
    return try_join_by_broadcast(df, lookup_df, join_key) or join_by_shuffle(
        df, lookup_df, join_key
    )


def try_join_by_broadcast(
    df: DataFrame, lookup_df: DataFrame, join_key: str
) -> DataFrame | None:
    """Broadcast join ``lookup_df`` by key, falling back to row ID. Return None if neither is possible."""
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), join_key)
    if ROW_ID not in df.columns:
        return None
    return join_by_row_id(
        df, df.select(join_key, ROW_ID).join(lookup_df, join_key).drop(join_key)
    )


def join_by_shuffle(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Prefilter ``df`` and join it with a single shuffle. This is the fallback for `join_wide_rows`."""
    return prefilter_by_key(df, lookup_df, join_key).join(lookup_df, join_key)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Inner, left or anti join a skewed ``df`` to a ``lookup_df`` with few rows per key.

    Rows are salted by the hash of ``salt_by``. Each lookup row is replicated only for the salt values
    that occur with its key, so rare keys avoid needless replication. ``df`` is evaluated twice.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn(_SALT, pmod(xxhash64(salt_by), lit(4 * num_partitions)))
    replicated_df = salted_df.select(*on, _SALT).distinct().join(lookup_df, list(on))
    return salted_df.join(replicated_df, [*on, _SALT], how).drop(_SALT)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if ``lookup_df`` is small enough; otherwise fall back to `salted_join`.

    ``lookup_df`` is evaluated to check its size, so materialize it first if it is expensive to compute.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(on), how)
    return salted_join(df, lookup_df, on, salt_by, how)


def _try_filter_by_broadcast(
    df: DataFrame, other: DataFrame, on: JoinCondition, how: str
) -> DataFrame | None:
    if fits_broadcast(other):
        return df.join(broadcast(other), on, how)
    return (
        filter_by_row_id(df, df.join(other, on, how).select(ROW_ID))
        if ROW_ID in df.columns
        else None
    )
