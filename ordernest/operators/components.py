"""Connected components of a graph stored as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ordernest.operators.joins import aggregate_by_key
from ordernest.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, label``: the smallest node of the component of each node that
    has an edge. ``edges`` has columns ``src, dst`` in either direction.

    Every node takes the smallest label among its neighbours and its label's
    own label (pointer jumping), until no label changes, however many rounds
    that takes; the number of rounds grows with the logarithm of the longest
    path. Each round is one job that writes the labels to the checkpoint
    folder, so the plan does not grow and a lost executor costs one round.
    Per-key tables are built with :func:`aggregate_by_key`, so each join
    shuffles both inputs on its key: the centre of a large star, or the label
    of a giant component, is then a skewed partition that adaptive execution
    splits, not one task.
    """
    edges = edges.where(F.col("src") != F.col("dst"))
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = stored(aggregate_by_key(both, ["src", "dst"]), "edges")
    labels = aggregate_by_key(both, "src", F.min(F.least("src", "dst")).alias("label")).withColumnRenamed("src", "node")
    labels = stored(labels, "labels")
    while True:
        offered = both.join(labels.withColumnRenamed("node", "dst"), "dst").select(
            F.col("src").alias("node"), "label", F.lit(None).cast("long").alias("old"))
        step = aggregate_by_key(labels.select("node", "label", F.col("label").alias("old")).unionByName(offered),
                                "node", F.min("label").alias("label"), F.max("old").alias("old"))
        parents = labels.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = step.join(parents, "label", "left").select(
            "node", F.least("label", F.coalesce("grand", F.col("label"))).alias("label"), "old")
        seen = Observation()
        moved = jumped.observe(seen, F.count_if(F.col("label") != F.col("old")).alias("changed"))
        labels = stored(moved.drop("old"), "labels")
        if not seen.get["changed"]:
            return labels
