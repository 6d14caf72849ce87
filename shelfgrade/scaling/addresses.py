"""Filter and join wide rows by row ID when the key set is too large to broadcast.

Rows are selected on a narrow projection that includes the row ID (file and row index). The result is
broadcast to the scan tasks as a bitmask, which takes about one bit per row versus a hundred bytes per key.
"""

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    explode,
    getbit,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfgrade.scaling.sizes import fits_broadcast, get_mask_limit
from shelfgrade.workspace import materialize

ROW_ID = "_address"
ROW_ID_FIELD = f"{ROW_ID} struct<file: bigint, row: bigint>"

_BLOCK_KEYS = ["_file", "_block"]
_BLOCK_BITS = 6


def with_row_ids(scan: DataFrame) -> DataFrame:
    """Add a row ID to each row of a Parquet scan."""
    return _add_row_id(
        scan, xxhash64("_metadata.file_path"), col("_metadata.row_index")
    )


def materialize_with_row_ids(df: DataFrame) -> DataFrame:
    """Add row IDs to any DataFrame and materialize it so the IDs stay stable."""
    table_id = lit(random.SystemRandom().getrandbits(63)).cast("long")
    return materialize(_add_row_id(df, table_id, monotonically_increasing_id()))


def select_with_row_id(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the given columns, plus the row ID if present."""
    return df.select(*columns, *{ROW_ID} & set(df.columns))


def schema_with_optional_row_id(df: DataFrame, schema: str) -> str:
    """Return ``schema``, with the row ID field appended if ``df`` has one."""
    return f"{schema}, {ROW_ID_FIELD}" if ROW_ID in df.columns else schema


def filter_by_row_id(df: DataFrame, row_ids: DataFrame) -> DataFrame | None:
    """Filter ``df`` to ``row_ids`` without shuffling it. Return None if the bitmask is too large to broadcast."""
    mask = bit_or(call_function("shiftleft", lit(1).cast("long"), _place())).alias(
        "_mask"
    )
    joined = _broadcast_join_blocks(
        df, _with_block_keys(row_ids).groupBy(*_BLOCK_KEYS).agg(mask)
    )
    return joined and joined.filter(getbit("_mask", _place()) == 1).drop("_mask")


def join_by_row_id(df: DataFrame, lookup_df: DataFrame) -> DataFrame | None:
    """Like `filter_by_row_id`, but as an inner join that adds the other columns of ``lookup_df``."""
    value_cols = [name for name in lookup_df.columns if name != ROW_ID]
    entries = collect_list(
        struct(_place().cast("byte").alias("_place"), *value_cols)
    ).alias("_entries")
    blocks = _with_block_keys(lookup_df).groupBy(*_BLOCK_KEYS).agg(entries)
    joined = _broadcast_join_blocks(
        df,
        blocks.select(
            *_BLOCK_KEYS, *(f"_entries.{name}" for name in ["_place", *value_cols])
        ),
    )
    if joined is None:
        return None
    match_indices = array_compact(
        transform("_place", lambda offset, index: when(offset == _place(), index))
    )
    matched_values = (col(name)[col("_at")].alias(name) for name in value_cols)
    return joined.withColumn("_at", explode(match_indices)).select(
        *df.columns, *matched_values
    )


def _add_row_id(df: DataFrame, file_id: Column, row_index: Column) -> DataFrame:
    return df.withColumn(ROW_ID, struct(file_id.alias("file"), row_index.alias("row")))


def _place() -> Column:
    return col(ROW_ID)["row"].bitwiseAND((1 << _BLOCK_BITS) - 1).cast("int")


def _with_block_keys(df: DataFrame) -> DataFrame:
    row_id = col(ROW_ID)
    return df.withColumns(
        {"_file": row_id["file"], "_block": shiftright(row_id["row"], _BLOCK_BITS)}
    )


def _broadcast_join_blocks(df: DataFrame, blocks: DataFrame) -> DataFrame | None:
    blocks = materialize(blocks)
    if not fits_broadcast(blocks, get_mask_limit(df.sparkSession)):
        return None
    return _with_block_keys(df).join(broadcast(blocks), _BLOCK_KEYS).drop(*_BLOCK_KEYS)
