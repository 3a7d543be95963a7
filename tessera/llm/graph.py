"""Connected components as repeated joins, for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.kept import kept


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, label)`` for every node of ``edges``; the label is the smallest node of its
    component.

    Each pass moves every node onto its smallest neighbour and then onto that one's, and goes
    on with the edges between different nodes that are left. Nodes should be numbered at random,
    as hashes are: then a pass leaves a fraction of them, and all passes together cost little
    more than the first. Long chains numbered in order take many passes. Hub nodes are safe: neighbours are aggregated with partial minima and
    never listed. Every pass is written to the shared folder, so a lost executor costs one
    pass at most. Edges with a null end are ignored; a loop makes a component of one node.
    """
    left = kept(edges.select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high"))
                .where(F.col(a).isNotNull() & F.col(b).isNotNull()).distinct(), "edges")
    passes = []
    while not passes or not left.isEmpty():
        ends = left.select("low", F.explode(F.array("low", "high")).alias("node"))
        near = ends.groupBy("node").agg(F.min("low").alias("label"))
        jump = near.select(F.col("node").alias("label"), F.col("label").alias("next"))
        moved = kept(near.join(jump, "label").select("node", F.col("next").alias("label")), "labels")
        passes.append(moved)
        for end in ("low", "high"):
            left = left.join(moved.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("label", end)
        left = kept(left.where("low <> high").select(
            F.least("low", "high").alias("low"), F.greatest("low", "high").alias("high")).distinct(), "edges")
    labels = passes.pop()
    while passes:
        later = labels.select(F.col("node").alias("label"), F.col("label").alias("last"))
        labels = passes.pop().join(later, "label", "left").select("node", F.coalesce("last", "label").alias("label"))
    return labels
