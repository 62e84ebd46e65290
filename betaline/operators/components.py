"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from betaline.session import materialize


def connected_components(
    edges: DataFrame, group_keys: Sequence[str], src_col: str, dst_col: str
) -> DataFrame:
    """Map each `node` to the minimum node of its `component`, omitting rows for those root nodes.

    Each group is an independent graph. The number of iterations is logarithmic in component size,
    and a node's neighbours are only aggregated, never collected into a list.
    """
    group_keys = list(group_keys)
    endpoints = greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias(
        "parent"
    )
    parent_edges = materialize(
        edges.filter(col(src_col) != col(dst_col))
        .select(*group_keys, *endpoints)
        .distinct()
    )
    while not _is_star_forest(parent_edges, group_keys):
        parent_edges = materialize(
            _small_star(materialize(_large_star(parent_edges, group_keys)), group_keys)
        )
    return parent_edges.withColumnRenamed("parent", "component")


def union_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Run union-find, merging larger roots into smaller until each edge's endpoints share a root.

    Intended for edges within one task. Nodes are indices into `roots`, and each starts as its own root.
    """
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots


def _get_min_parents(edges: DataFrame, group_keys: list[str]) -> DataFrame:
    """Return each node's minimum parent.

    Materialized because Spark cannot split a high-degree node's skewed partition in a join that
    reads directly from an aggregate.
    """
    return materialize(
        edges.groupBy(*group_keys, "node").agg(F.min("parent").alias("least"))
    )


def _large_star(edges: DataFrame, group_keys: list[str]) -> DataFrame:
    """Repoint each edge to its parent's minimum parent, if it has one."""
    grandparents = _get_min_parents(edges, group_keys).withColumnRenamed(
        "node", "parent"
    )
    joined = edges.join(grandparents, [*group_keys, "parent"], "left")
    return joined.select(
        *group_keys, "node", coalesce("least", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame, group_keys: list[str]) -> DataFrame:
    """Connect each node and all its other parents to its minimum parent."""
    node = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    joined = edges.join(_get_min_parents(edges, group_keys), [*group_keys, "node"])
    return joined.select(
        *group_keys, node.alias("node"), col("least").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame, group_keys: list[str]) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    endpoints = edges.select(
        *group_keys, posexplode(array("node", "parent")).alias("side", "end")
    )
    degrees = endpoints.groupBy(*group_keys, "end").agg(
        F.min("side").alias("side"), count("*").alias("uses")
    )
    return degrees.filter((col("side") == 0) & (col("uses") > 1)).isEmpty()
