"""Connected components of a graph whose edges stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractwise.sources.stored import ScratchTables


def connected_components(edges: DataFrame, scratch: ScratchTables) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its smallest node.

    Labels pass along edges and each node also takes over the label of its label, so that chains
    shorten quickly. Every pass is stored in ``scratch``; the loop ends when no label changes.
    """
    both = scratch.store(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "graph_edges")
    labels = scratch.store(
        both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("component")),
        "graph_labels",
    )
    changed = True
    while changed:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        next_labels = labels.join(near, labels["node"] == near["a"]).select(
            "node", "component", F.least("component", "near").alias("lower")
        )
        jump = labels.select(F.col("node").alias("lower"), F.col("component").alias("jumped"))
        moved = next_labels.join(jump, "lower").select("node", F.col("component").alias("old"), F.least("lower", "jumped").alias("component"))
        moved = scratch.store(moved, "graph_labels")
        changed = bool(moved.where("old <> component").take(1))
        labels = moved.select("node", "component")
    return labels
