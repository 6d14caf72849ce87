"""An inverted index from trigrams to documents, built and queried with built-in Spark functions.

A posting is ``(trigram, block, members)``, where ``members`` is a bitmap over the 64 ids starting at
``64 * block`` that marks the documents containing the trigram. This keeps common trigrams from becoming hot keys.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    bit_or,
    coalesce,
    col,
    collect_list,
    explode,
    getbit,
    isnotnull,
    length,
    lit,
    lower,
    map_from_entries,
    regexp_replace,
    sequence,
    shiftleft,
    struct,
    substring,
    when,
)

from shelfgrade.llm.documents import (
    BLOCK_BITS,
    BLOCK_SIZE,
    doc_id,
    id_bit,
    id_block,
    text_or_empty,
)
from shelfgrade.llm.trigram_queries import (
    NON_ASCII_PLACEHOLDER,
    AllOf,
    Query,
    trigrams_in,
)

_TRIGRAMS_PER_CHUNK = 4096


def build_index(documents: DataFrame) -> DataFrame:
    """Build postings for every trigram in every text. Rows with a null id are not indexed.

    For repeated queries, write the postings sorted by trigram. If they are queried directly, Catalyst
    filters out unreferenced trigrams before the shuffle.
    """
    normalized = lower(
        regexp_replace(text_or_empty(), r"[^\x00-\x7F]", NON_ASCII_PLACEHOLDER)
    ).cast("binary")
    # Emit the normalized text from a generator so it is computed once. Binary values slice in constant time.
    texts = documents.select(
        doc_id(), explode(array(normalized)).alias("piece")
    ).filter(isnotnull("doc_id"))
    trigrams = _split_with_overlap(_split_with_overlap(texts, _TRIGRAMS_PER_CHUNK), 1)
    postings = trigrams.groupBy(
        col("piece").cast("string").alias("trigram"), id_block(doc_id()).alias("block")
    )
    return postings.agg(bit_or(id_bit(doc_id())).alias("members"))


def find_candidates(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return ``(doc_id, satisfies)`` for the documents that satisfy any query, with one flag per query.

    Every query must require at least one trigram. Postings are intersected and unioned 64 documents at a time.
    """
    query_trigrams = sorted(set().union(*map(trigrams_in, queries)))
    blocks = (
        index.filter(col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(
            map_from_entries(collect_list(struct("trigram", "members"))).alias(
                "postings"
            )
        )
        .select(
            "block",
            array(
                *(_evaluate_query(query, col("postings")) for query in queries)
            ).alias("found"),
        )
    )
    flags = array(*(getbit(col("found")[i], "bit") == 1 for i in range(len(queries))))
    return (
        blocks.withColumn("bit", explode(sequence(lit(0), lit(BLOCK_SIZE - 1))))
        .select(
            (shiftleft("block", BLOCK_BITS) + col("bit")).alias("doc_id"),
            flags.alias("satisfies"),
        )
        .filter(array_contains("satisfies", True))
    )


def _split_with_overlap(chunks: DataFrame, step: int) -> DataFrame:
    """Split each ``piece`` into overlapping chunks of up to ``step`` trigrams."""
    last_start = length("piece") - 2
    starts = when(last_start > 0, sequence(lit(1), last_start, lit(step)))
    exploded = chunks.select("doc_id", "piece", explode(starts).alias("start"))
    return exploded.select(
        "doc_id", substring("piece", col("start"), step + 2).alias("piece")
    )


def _evaluate_query(query: Query, postings: Column) -> Column:
    if isinstance(query, str):
        return coalesce(postings[query], lit(0))
    bitmaps = [
        _evaluate_query(subquery, postings)
        for subquery in sorted(query.parts, key=repr)
    ]
    return reduce(
        Column.bitwiseAND if isinstance(query, AllOf) else Column.bitwiseOR, bitmaps
    )
