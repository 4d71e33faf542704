"""Connected components of a link table, by passing on the smallest label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.texts import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node that links (``a``, ``b``) lead to, for every linked node.

    Each round takes the smallest label among the neighbours and then that label's own label,
    so the distance covered doubles. Rounds are written to the shared folder.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = stored(both.union(both.select("a", F.col("a").alias("b"))).distinct(), "component-links")
    labels = stored(edges.groupBy("a").agg(F.min("b").alias("label")).withColumnRenamed("a", "node"), "component-labels")
    while True:
        near = (edges.join(labels, edges.b == labels.node).groupBy("a")
                .agg(F.min("label").alias("label"), F.max(F.when(F.col("a") == F.col("b"), F.col("label"))).alias("before")))
        further = labels.select(F.col("node").alias("via"), F.col("label").alias("beyond"))
        labels = stored(near.join(further, near.label == further.via)
                        .select(F.col("a").alias("node"), F.least("label", "beyond").alias("label"), "before"), "component-labels")
        if not labels.where("label <> before").limit(1).count():
            return labels.select("node", "label")
        labels = labels.select("node", "label")
