"""Column expressions and DataFrame helpers shared by the document operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    max_by,
    pmod,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from shelfgrade.scaling.sizes import fits_broadcast, get_mask_limit
from shelfgrade.workspace import materialize

# A set of ids is stored as one bitmask per block of 64 consecutive ids.
BLOCK_BITS = 6
BLOCK_SIZE = 1 << BLOCK_BITS


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return `text_or_empty` as UTF-8 bytes, aliased to ``content``."""
    return text_or_empty().cast("binary").alias("content")


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def id_block(id_col: Column) -> Column:
    """Return the index of the block that contains an id."""
    return shiftright(id_col.cast("long"), BLOCK_BITS)


def id_bit(id_col: Column) -> Column:
    """Return the single-bit mask for an id within its block."""
    bit_index = pmod(id_col.cast("long"), lit(BLOCK_SIZE)).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_index)


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Drop rows with a null id and deduplicate by id, keeping the row whose text sorts last.

    The duplicate check reads only the ids, so texts are not shuffled when the ids are already unique.
    """
    valid_documents = documents.filter(col("doc_id").isNotNull())
    if valid_documents.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        return valid_documents
    rows = valid_documents.select("doc_id", "text", struct("*").alias("row"))
    # The row hash is only a deterministic tiebreaker that works regardless of the other columns' types.
    sort_key = struct("text", xxhash64(to_json("row")))
    return (
        rows.groupBy("doc_id").agg(max_by("row", sort_key).alias("row")).select("row.*")
    )


def exclude_ids(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose id is not in ``excluded``.

    The ids are broadcast as a bitmask, which avoids shuffling the texts for up to about 500 million consecutive
    ids, however many are excluded. If the mask exceeds its broadcast limit, the texts are shuffled once.
    """
    drop_id = col("doc_id")
    row_id = documents["doc_id"]
    mask = materialize(
        excluded.groupBy(id_block(drop_id).alias("block")).agg(
            bit_or(id_bit(drop_id)).alias("members")
        )
    )
    if fits_broadcast(mask, get_mask_limit(documents.sparkSession)):
        mask = broadcast(mask)
    is_excluded = (mask["block"] == id_block(row_id)) & (
        mask["members"].bitwiseAND(id_bit(row_id)) != 0
    )
    return documents.join(mask, is_excluded, "left_anti")
