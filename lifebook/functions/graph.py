"""Groups of rows that are linked directly or through others, in graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifebook.session import checkpoint_base


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b): the smallest node that it is linked to.

    Each round gives a node the smallest label among its neighbours, then the label of that label, so
    labels travel twice as far each time.  Tables are checkpointed between rounds, and joins read stored
    tables on both sides, so adaptive execution can split the partitions of a node with many links.
    """
    checkpoint_base(edges.sparkSession)
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = both.filter("a != b").distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
    labels = labels.select("node", F.least("node", "b").alias("component")).checkpoint()
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy(F.col("a").alias("n")).agg(F.min("component").alias("near"))
        hooked = labels.join(near, labels["node"] == near["n"]).select("node", "component", F.least("component", "near").alias("next"))
        heads = labels.select(F.col("node").alias("head"), F.col("component").alias("beyond"))
        found = hooked.join(heads, hooked["next"] == heads["head"], "left")
        found = found.select("node", F.col("component").alias("_old"), F.least("next", "beyond").alias("component")).checkpoint()
        labels = found.select("node", "component")
        if found.filter("_old != component").isEmpty():
            return labels
