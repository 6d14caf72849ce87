"""Near-duplicate detection with 64-bit SimHash fingerprints and pigeonhole blocking.

See Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling" (2007).
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_and,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
)

from shelfgrade.functions.arrays import bind_once
from shelfgrade.llm.documents import doc_id, deduplicate_by_id, text_bytes, exclude_ids
from shelfgrade.scaling.components import connected_components
from shelfgrade.scaling.joins import lookup_join
from shelfgrade.sources.storage import union_all
from shelfgrade.workspace import materialize

_BITS = 64
_HASH_SEED = 42
_HASHES_PER_BATCH = 1 << 15
# A three-block key has about 32 bits. With a single 16-bit block, random collisions would fill the buckets.
_BLOCKS_PER_KEY = 3
_BUCKET_KEYS = ["mask", "blocks"]


def fingerprint_documents(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``(doc_id, fingerprint)``, setting each bit that is set in more than half of the shingle hashes.

    Only A-Z are lowercased, and words are split on ASCII whitespace. A text with too few words forms a single
    shingle, and a null text or one with no words has fingerprint 0.
    """

    @arrow_udf("long")
    def compute_fingerprints(contents: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(content.as_py(), shingle_words) for content in contents],
            pa.int64(),
        )

    return documents.select(
        doc_id(), compute_fingerprints(text_bytes()).alias("fingerprint")
    )


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every document; see `group_fingerprints`.

    Texts with no words form one group. Rows with a null id are dropped, and rows that share an id are
    deduplicated, keeping the greatest text.
    """
    documents = deduplicate_by_id(documents.select("doc_id", "text"))
    return group_fingerprints(
        fingerprint_documents(documents, shingle_words), max_distance
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each `group_near_duplicates` group, with all its columns."""
    documents = deduplicate_by_id(documents)
    groups = group_fingerprints(
        fingerprint_documents(documents, shingle_words), max_distance
    )
    return exclude_ids(documents, groups.filter(col("doc_id") != col("component_id")))


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, bucket_size: int = 1024
) -> DataFrame:
    """Label each ``(doc_id, fingerprint)`` row with the smallest id in its connected component.

    Fingerprints within Hamming distance ``max_distance`` are connected, and identical ones are searched once.
    ``bucket_size`` caps the number of fingerprints compared per bucket and does not affect the result.
    """
    if bucket_size < 2**max_distance:
        raise ValueError("bucket_size must be at least 2 ** max_distance")
    fingerprints = materialize(fingerprints.select("doc_id", "fingerprint"))
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("copies")
        )
    )
    roots = connected_components(
        _build_edges(nodes.drop("copies"), max_distance, bucket_size)
    )
    component_lookup = materialize(
        nodes.join(roots, "node", "left")
        .filter(isnotnull("root") | (col("copies") > 1))
        .select("fingerprint", coalesce("root", "node").alias("root"))
    )
    return lookup_join(
        fingerprints, component_lookup, ["fingerprint"], salt_by="doc_id", how="left"
    ).select("doc_id", "fingerprint", coalesce("root", "doc_id").alias("component_id"))


def _fingerprint(content: bytes, shingle_words: int) -> int:
    words = content.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words)))),
        strict=False,
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(shingle, _HASH_SEED)
            for shingle in map(b" ".join, shingles)
        ],
        "<u8",
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _build_edges(nodes: DataFrame, max_distance: int, bucket_size: int) -> DataFrame:
    """Build ``(node, root)`` edges with the same connected components as the graph of all near-duplicate pairs.

    Fingerprints are bucketed by their block values. Oversized buckets are split by reapplying the pigeonhole
    principle: near-duplicates also agree on one of ``max_distance + 1`` blocks of the bucket's varying bits.
    """
    fingerprint = col("fingerprint")
    keyed = nodes.withColumn("mask", explode(lit(_key_masks(max_distance))))
    edges = []
    while True:
        keyed = keyed.withColumn("blocks", fingerprint.bitwiseAND(col("mask")))
        oversized_buckets = materialize(
            keyed.groupBy(*_BUCKET_KEYS)
            .agg(
                F.count("*").alias("size"),
                bit_or(fingerprint).bitwiseXOR(bit_and(fingerprint)).alias("varying"),
            )
            .filter(col("size") > bucket_size)
            .select(
                *_BUCKET_KEYS,
                _refine_masks(col("varying"), max_distance + 1).alias("finer"),
            )
        )
        if oversized_buckets.isEmpty():
            return union_all([*edges, _join_on_blocks(keyed, max_distance)])
        with_refined_masks = lookup_join(
            keyed, oversized_buckets, _BUCKET_KEYS, salt_by="node", how="left"
        )
        edges.append(
            _join_on_blocks(with_refined_masks.filter(isnull("finer")), max_distance)
        )
        keyed = materialize(
            with_refined_masks.select(
                "fingerprint", "node", explode("finer").alias("mask")
            ).distinct()
        )


def _key_masks(max_distance: int) -> np.ndarray:
    """Return one mask per combination of blocks; every near-duplicate pair matches under at least one mask."""
    count = max_distance + _BLOCKS_PER_KEY
    blocks = [
        sum(1 << bit for bit in range(first_bit, _BITS, count))
        for first_bit in range(count)
    ]
    return np.array(
        list(map(sum, combinations(blocks, _BLOCKS_PER_KEY))), np.uint64
    ).view(np.int64)


def _refine_masks(varying_bits: Column, count: int) -> Column:
    """Return ``count`` masks, each covering all constant bits and every ``count``-th varying bit."""
    single_bits = lit(
        (np.uint64(1) << np.arange(_BITS, dtype=np.uint64)).view(np.int64)
    )

    def build_mask(bits: Column, block: int) -> Column:
        block_bits = F.filter(bits, lambda _, i: i % count == block)
        return aggregate(
            block_bits, bitwise_not(varying_bits), lambda acc, bit: acc.bitwiseOR(bit)
        )

    set_bits = F.filter(single_bits, lambda bit: varying_bits.bitwiseAND(bit) != 0)
    return bind_once(
        set_bits,
        lambda bits: array(*(build_mask(bits, block) for block in range(count))),
    )


def _join_on_blocks(keyed: DataFrame, max_distance: int) -> DataFrame:
    # Nearly all buckets have one member, so partial aggregation before the shuffle would only add work.
    buckets = (
        keyed.repartition(*_BUCKET_KEYS)
        .groupBy(*_BUCKET_KEYS)
        .agg(collect_list(struct("node", "fingerprint")).alias("members"))
        .filter(size("members") > 1)
    )
    return buckets.select("members").mapInArrow(
        partial(_verify_candidate_pairs, max_distance), "node long, root long"
    )


def _verify_candidate_pairs(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Check Hamming distances within each bucket and emit a spanning forest of the near-duplicate pairs."""
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        members = batch["members"].flatten()
        fingerprints = members.field("fingerprint").to_numpy().view(np.uint64)
        ids, vertices = np.unique(members.field("node").to_numpy(), return_inverse=True)
        roots = np.arange(len(ids))
        left = np.arange(len(fingerprints))
        bucket_end = np.repeat(np.cumsum(sizes), sizes)
        for step in range(1, sizes.max(initial=0)):
            left = left[left + step < bucket_end[left]]
            matches = left[
                np.bitwise_count(fingerprints[left] ^ fingerprints[left + step])
                <= max_distance
            ]
            _union_trees(roots, vertices[matches], vertices[matches + step])
        has_parent = roots != np.arange(len(ids))
        yield pa.record_batch({"node": ids[has_parent], "root": ids[roots[has_parent]]})


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the trees of each vertex pair in place under the smaller root, with full path compression."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
