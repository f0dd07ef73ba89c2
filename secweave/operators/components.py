"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secweave.operators.hierarchy import joins_per_pass
from secweave.operators.lookups import lookup
from secweave.operators.skew import mark_subset_of
from secweave.sources.scratch import IterationCheckpointer


def connected_components(edge_list: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each `node` to its `component`, identified by the minimum node reachable from it.

    The minimum nodes themselves and isolated nodes are omitted from the result.

    Each iteration merges every node into its minimum neighbour and contracts the graph, until no edges
    remain. Any two contractions at least halve the node count, so even long chains converge quickly. No
    step collects a whole component or a node's neighbours in a single task.
    """
    checkpointer, merges = IterationCheckpointer(), []
    edges, edge_count = checkpointer.store_counting(
        _canonical_edges(edge_list, src_col, dst_col), F.lit(True)
    )
    while edge_count:
        merged = _compress_paths(
            mark_subset_of(
                edges, edges.groupBy("node").agg(F.min("component").alias("component"))
            )
        )
        merges.append(merged)
        contracted = _relabel(_relabel(edges, "node", merged), "component", merged)
        edges, edge_count = checkpointer.store_counting(
            _canonical_edges(contracted, "node", "component"), F.lit(True)
        )

    labels = merges.pop() if merges else edges
    for merged in reversed(merges):
        labels = checkpointer.store(
            _relabel(merged, "component", labels).drop("moved").unionByName(labels)
        )
    return labels


def _canonical_edges(edge_list: DataFrame, src: str, dst: str) -> DataFrame:
    non_loop_edges = edge_list.filter(F.col(src) != F.col(dst))
    return non_loop_edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("component")
    ).distinct()


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their labels, setting `moved` on rows where a label was found."""
    joined = lookup(
        df, mark_subset_of(labels, labels.toDF(column, "label")), column, stored=True
    )
    return joined.withColumns(
        {column: F.coalesce("label", column), "moved": F.col("label").isNotNull()}
    ).drop("label")


def _compress_paths(pointers: DataFrame) -> DataFrame:
    """Resolve each pointer to its root by pointer jumping, at least halving path lengths on every pass."""
    checkpointer = IterationCheckpointer()
    changed = True
    while changed:
        compressed = pointers
        for _ in range(joins_per_pass(pointers)):
            compressed = _relabel(compressed, "component", pointers)
        compressed, changed = checkpointer.store_counting(compressed, F.col("moved"))
        pointers = mark_subset_of(compressed, compressed.drop("moved"))
    return pointers
