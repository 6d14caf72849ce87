"""Sort-based exact deduplication. Full texts are compared, so hash collisions cannot cause false matches."""

import hashlib
import math
from array import array
from collections.abc import Callable, Iterator
from itertools import batched, chain, groupby
from operator import itemgetter
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collate,
    collect_list,
    desc,
    explode,
    flatten,
    isnotnull,
    isnull,
    lit,
    lower,
    pmod,
    regexp_replace,
    size,
    substring,
    trim,
    xxhash64,
)

from shelfgrade.llm.batches import MEGABYTE, sending_small_batches, split_batches
from shelfgrade.llm.documents import (
    doc_id,
    deduplicate_by_id,
    text_or_empty,
    exclude_ids,
)
from shelfgrade.scaling.joins import broadcast_if_small
from shelfgrade.workspace import materialize

KeepStrategy = Literal["smallest", "largest"]
Normalizer = Callable[[Column], Column]

# Range partition keys are sampled to the driver, so they hold only a prefix this long and a hash of the full text.
_SPLITTER_BYTES = 64
_ROWS_PER_BATCH = 10_000
_RUN_SCHEMA = (
    "doc_id long, leader long, run_size long, digest binary, border_content binary"
)
_RUN_ROW = pa.struct(
    {
        "doc_id": pa.int64(),
        "leader": pa.int64(),
        "run_size": pa.int64(),
        "digest": pa.binary(),
        "border_content": pa.binary(),
    }
)


def normalize_case_and_whitespace(text: Column) -> Column:
    """Lowercase the text, collapse whitespace to single spaces and trim the result."""
    return trim(regexp_replace(lower(text), r"(?U)\s+", " "))


def group_exact_duplicates(
    documents: DataFrame,
    normalize: Normalizer | None = None,
    keep: KeepStrategy = "smallest",
) -> DataFrame:
    """Group identical texts and return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for every document.

    The normalized texts are range partitioned, ordered within each partition by Spark's external sort, and
    compared in full with the adjacent row. The id is part of the partition key, so a large group can span
    several partitions instead of causing skew. Runs of equal texts at partition boundaries are then merged,
    again by comparing full texts.

    Null and empty texts form one group. Rows with a null id are dropped, and duplicate ids are reduced to
    the row whose text sorts last.
    """
    return _group(
        deduplicate_by_id(documents.select(doc_id(), "text")), normalize, keep
    )


def drop_exact_duplicates(
    documents: DataFrame,
    normalize: Normalizer | None = None,
    keep: KeepStrategy = "smallest",
) -> DataFrame:
    """Return the documents that `group_exact_duplicates` marks as kept, with all their columns."""
    documents = deduplicate_by_id(documents)
    return exclude_ids(
        documents, _group(documents, normalize, keep).filter(~col("kept"))
    )


def _group(
    documents: DataFrame, normalize: Normalizer | None, keep: KeepStrategy
) -> DataFrame:
    """Implement `group_exact_duplicates` for documents whose ids are already unique."""
    sort_order, leader_agg = {"smallest": (asc, F.min), "largest": (desc, F.max)}[keep]
    content = (
        coalesce(normalize(text_or_empty()), lit("")) if normalize else text_or_empty()
    )
    # UTF8_BINARY strings sort bytewise. Spark compares them in place, but copies binary values for each comparison.
    collated_content = collate(content.cast("string"), "UTF8_BINARY")
    sorted_documents = (
        documents.select(doc_id(), collated_content.alias("content"))
        .withColumn("tag", xxhash64("content"))
        .repartitionByRange(
            substring(col("content").cast("binary"), 1, _SPLITTER_BYTES),
            "tag",
            "doc_id",
        )
        .sortWithinPartitions("content", sort_order("doc_id"))
    )
    with sending_small_batches(documents.sparkSession):
        runs = materialize(
            sorted_documents.mapInArrow(_group_adjacent_duplicates, _RUN_SCHEMA)
        )

    # Each leader identifies a run within one partition, so no join key has more rows than a partition.
    merged_runs = broadcast_if_small(
        materialize(_merge_boundary_runs(runs.filter(isnull("doc_id")), leader_agg))
    )
    keep_id = coalesce("overall_leader", "leader")
    return (
        runs.filter(isnotnull("doc_id"))
        .join(merged_runs, "leader", "left")
        .select(
            "doc_id",
            keep_id.alias("keep_id"),
            coalesce("overall_size", "run_size").alias("group_size"),
            (col("doc_id") == keep_id).alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def _merge_boundary_runs(
    boundary_runs: DataFrame, leader_agg: Callable[[str], Column]
) -> DataFrame:
    """Return ``(leader, overall_leader, overall_size)`` for runs whose text also appears in another partition.

    A large group has one run in each partition it spans. A salted two-stage aggregation limits the copies of
    its text that a task receives to about the square root of the number of partitions.
    """

    def merge_runs(runs: DataFrame, *salt: Column) -> DataFrame:
        return runs.groupBy("border_content", *salt).agg(
            leader_agg("leader").alias("leader"),
            F.sum("run_size").alias("run_size"),
            flatten(collect_list("leaders")).alias("leaders"),
        )

    n_salts = math.isqrt(
        int(boundary_runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    partials = merge_runs(
        boundary_runs.withColumn("leaders", F.array("leader")),
        pmod(xxhash64("leader"), lit(n_salts)),
    )
    groups = merge_runs(partials).withColumnsRenamed(
        {"leader": "overall_leader", "run_size": "overall_size"}
    )
    cross_partition_groups = groups.filter(size("leaders") > 1)
    return cross_partition_groups.select(
        explode("leaders").alias("leader"), "overall_leader", "overall_size"
    )


def _group_adjacent_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(map(_iter_rows, split_batches(batches, 4 * MEGABYTE)))
    for run_rows in batched(_iter_run_rows(rows), _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_struct_array(pa.array(run_rows, _RUN_ROW))


def _iter_rows(batch: pa.RecordBatch) -> Iterator[tuple[bytes, int, int]]:
    """Iterate over ``(content, tag, doc_id)`` rows. NumPy converts columns in bulk; Arrow converts value by value."""
    columns = batch["content"].cast(pa.large_binary()), batch["tag"], batch["doc_id"]
    return zip(
        *(column.to_numpy(zero_copy_only=False).tolist() for column in columns),
        strict=True,
    )


def _iter_run_rows(rows: Iterator[tuple[bytes, int, int]]) -> Iterator[tuple]:
    """Yield a row for each document in a sorted partition, then a row with a null id for each boundary run."""
    boundary_runs: dict[tuple[bytes, int], list[tuple]] = {}
    for (content, content_hash), run in groupby(rows, itemgetter(0, 1)):
        ids = array("q", map(itemgetter(2), run))
        leader = ids[0]
        digest = hashlib.sha256(content).digest()
        for member_id in ids:
            yield member_id, leader, len(ids), digest, None
        boundary_runs.setdefault((content[:_SPLITTER_BYTES], content_hash), []).append(
            (None, leader, len(ids), None, content)
        )
        if len(boundary_runs) > 2:
            del boundary_runs[sorted(boundary_runs)[1]]
    for runs in boundary_runs.values():
        yield from runs
