"""Integrity checks for web archive replicas, using Merkle trees over their records."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    equal_null,
    isnull,
    lit,
    sha2,
    shiftright,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from shelfgrade.llm.warc import RECORD_SCHEMA
from shelfgrade.scaling.joins import broadcast_if_small
from shelfgrade.sources.storage import union_all, write_table
from shelfgrade.workspace import materialize, new_scratch_path

# Each leaf covers the records that start in one 64 KiB range, and internal nodes have up to 32 children.
# The root is the parent of every node on the level below it, which has one node per 64 MiB.
_LEAF_BITS, _FANOUT_BITS, ROOT_LEVEL = 16, 5, 3
_NODE_SCHEMA = "archive string, node long, digest binary, level int"
_NODE = ["archive", "node"]


@dataclass(frozen=True)
class Manifest:
    """A replica's record digests and the Merkle tree of each of its archives."""

    records: DataFrame
    nodes: DataFrame

    def level(self, level: int) -> DataFrame:
        """Return ``(archive, node, digest)`` for one level of every tree. Leaves are level 0."""
        return self.nodes.filter(col("level") == level).drop("level")


def write_manifest(records: DataFrame, path: str | None = None) -> Manifest:
    """Build a Merkle tree per archive from `list_records` output, and write the records and trees under ``path``.

    A node's hash covers the position and hash of each child, in order. A saved manifest can be used in place
    of its replica in later audits, so writing fails if one already exists at the path.
    """
    path = path or new_scratch_path(records.sparkSession, "manifest")
    records = write_table(records, f"{path}/records", mode="error")
    children = records.select("archive", col("offset").alias("node"), "digest")
    levels = []
    for level in range(ROOT_LEVEL + 1):
        sorted_children = sort_array(collect_list(struct("node", "digest")))
        entries = transform(
            sorted_children,
            lambda child: concat_ws(":", child["node"], F.hex(child["digest"])),
        )
        children = children.groupBy(
            "archive", _parent_node(col("node"), level).alias("node")
        ).agg(
            unhex(sha2(concat_ws(" ", lit(str(level)), entries), 256)).alias("digest")
        )
        levels.append(children.withColumn("level", lit(level)))
    return Manifest(
        records, write_table(union_all(levels), f"{path}/nodes", "level", mode="error")
    )


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """Read a manifest saved by `write_manifest`."""
    records = spark.read.schema(RECORD_SCHEMA).parquet(f"{path}/records")
    return Manifest(records, spark.read.schema(_NODE_SCHEMA).parquet(f"{path}/nodes"))


def find_differing_leaves(trusted: Manifest, replica: Manifest) -> DataFrame:
    """Find differing leaves by comparing the trees top-down, descending only into mismatched nodes."""
    mismatched_nodes = None
    for level in reversed(range(ROOT_LEVEL + 1)):
        expected, actual = (
            _filter_by_parents(
                mismatched_nodes,
                manifest.level(level),
                _parent_node(col("node"), level + 1),
            )
            for manifest in (trusted, replica)
        )
        joined = expected.join(
            actual.withColumnRenamed("digest", "found"), _NODE, "full"
        )
        mismatched_nodes = materialize(
            joined.filter(~equal_null("digest", "found")).select(*_NODE)
        )
        mismatched_nodes = broadcast_if_small(mismatched_nodes)
    return mismatched_nodes


def locate_corruption(trusted: Manifest, replica: Manifest) -> DataFrame:
    """Return ``(archive, offset, length, target_uri, problem)`` for each mismatch in the replica.

    A trusted record is ``moved`` if it is intact at another offset in the same archive, ``changed`` if different
    bytes start at its offset, and ``missing`` otherwise. Extra bytes in the replica are ``unexpected``. Identical
    replicas produce no rows, and an archive present on only one side produces a row for each of its records.
    """
    leaves = find_differing_leaves(trusted, replica)
    expected, actual = (
        _filter_by_parents(leaves, manifest.records, _parent_node(col("offset"), 0))
        for manifest in (trusted, replica)
    )
    offset_keys = ["archive", "offset"]
    digest_keys = ["archive", "digest"]
    trusted_only = materialize(
        expected.join(actual, [*offset_keys, "digest"], "left_anti")
    )
    replica_only = materialize(
        actual.join(expected, [*offset_keys, "digest"], "left_anti")
    )

    moved = trusted_only.join(replica_only, digest_keys, "left_semi").withColumn(
        "problem", lit("moved")
    )
    removed = trusted_only.join(replica_only, digest_keys, "left_anti").alias("gone")
    added = replica_only.join(trusted_only, digest_keys, "left_anti").alias("new")
    problem = when(isnull("new.digest"), "missing").when(
        isnull("gone.digest"), "unexpected"
    )
    corrupted = removed.join(added, offset_keys, "full").select(
        *offset_keys,
        *(
            coalesce(f"gone.{name}", f"new.{name}").alias(name)
            for name in ("length", "target_uri")
        ),
        problem.otherwise("changed").alias("problem"),
    )
    return corrupted.union(moved.select(*corrupted.columns))


def _parent_node(child: Column, level: int) -> Column:
    """Return the parent node at ``level`` for a child node, or for a record offset at level 0."""
    if level >= ROOT_LEVEL:
        return lit(0).cast("long")
    return shiftright(child, _FANOUT_BITS if level else _LEAF_BITS)


def _filter_by_parents(
    parents: DataFrame | None, children: DataFrame, parent: Column
) -> DataFrame:
    if parents is None:
        return children
    parent_keys = parents.withColumnRenamed("node", "parent")
    return (
        children.withColumn("parent", parent)
        .join(parent_keys, ["archive", "parent"], "left_semi")
        .drop("parent")
    )
