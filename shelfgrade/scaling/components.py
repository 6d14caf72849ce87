"""Connected components, for grouping records linked by shared values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    posexplode,
    struct,
    when,
)

from shelfgrade.scaling.joins import salted_join
from shelfgrade.scaling.sizes import get_broadcast_limit, estimate_size_bytes
from shelfgrade.workspace import materialize

_BYTES_PER_TASK = 16 * 1024 * 1024


def group_by_shared_links(links: DataFrame) -> DataFrame:
    """Group the nodes in ``(node, link)`` rows that share links, directly or transitively.

    The smallest node in a component is its root. Returns ``(node, root)`` for every non-root node.
    Nodes that share a link are connected to the smallest of them, so a link with n nodes produces
    n - 1 edges rather than one per pair.
    """
    links = materialize(links.distinct())
    link_roots = (
        links.groupBy("link")
        .agg(F.min("node").alias("root"), count("*").alias("nodes"))
        .filter(col("nodes") > 1)
    )
    edges = salted_join(links, link_roots, ["link"], salt_by="node")
    return connected_components(edges.select("node", "root"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce ``(node, root)`` edges, each pointing to a smaller node, to one star graph per component.

    This alternates the two steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014). Neither increases the edge count, and a path of length n converges in O(log n) iterations.

    The edge set is usually much smaller than the data the session's shuffles are tuned for. Its size is
    estimated once and determines the number of partitions and checkpoint files in each iteration.
    """
    edges = materialize(edges.filter(col("node") != col("root")).distinct())
    size_bytes = estimate_size_bytes(edges)
    num_partitions = size_bytes // _BYTES_PER_TASK + 1
    is_small = size_bytes < get_broadcast_limit(edges.sparkSession)
    edges = edges.coalesce(num_partitions)
    while not _is_star_forest(edges):
        for step in (_shortcut_edges, _merge_roots):
            edges = materialize(step(edges, is_small).coalesce(num_partitions))
    return edges


def _with_min_root(edges: DataFrame, endpoint_col: str, is_small: bool) -> DataFrame:
    """Add the minimum root of the node in ``endpoint_col`` as ``smallest``, or null if it has none."""
    min_roots = edges.groupBy(col("node").alias(endpoint_col)).agg(
        F.min("root").alias("smallest")
    )
    if is_small:
        return edges.join(broadcast(min_roots), endpoint_col, "left")
    return salted_join(
        edges, min_roots, [endpoint_col], salt_by=struct("node", "root"), how="left"
    )


def _shortcut_edges(edges: DataFrame, is_small: bool) -> DataFrame:
    """Redirect each edge to its root's own minimum root, if there is one."""
    return _with_min_root(edges, "root", is_small).select(
        "node", coalesce("smallest", "root").alias("root")
    )


def _merge_roots(edges: DataFrame, is_small: bool) -> DataFrame:
    """Connect each node, and all its other roots, to its minimum root."""
    edges_with_min = _with_min_root(edges, "node", is_small)
    source_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    return edges_with_min.select(
        source_node.alias("node"), col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("has_root", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("has_root").alias("has_root"), count("*").alias("edges")
    )
    return degrees.filter((col("has_root") == 1) & (col("edges") > 1)).isEmpty()
