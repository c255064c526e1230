"""Connected components of links that are themselves a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorshed.llm.storage import materialise


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The component of every node that a link names: (node, component), the latter its smallest node.

    Each round a node takes the smallest label among its neighbours and then
    the label of that label, so paths shorten by half or more; a star is done
    in one round and one that finds no change. Links with a null end are left
    out. Every round is written to the shared folder.
    """
    links = links.select(F.col(a).alias("node"), F.col(b).alias("other")).dropna()
    both = materialise(links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct())
    labels = materialise(both.groupBy("node").agg(F.least(F.min("other"), F.min("node")).alias("label")))
    while True:
        near = both.join(labels.withColumnRenamed("node", "other"), "other").groupBy("node").agg(F.min("label").alias("near"))
        nearer = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("next"))
        beyond = labels.select(F.col("node").alias("next"), F.col("label").alias("beyond"))
        moved = materialise(nearer.join(beyond, "next").select("node", "label", F.least("next", "beyond").alias("next")))
        labels = moved.select("node", F.col("next").alias("label"))
        if moved.filter("label != next").isEmpty():
            return labels.withColumnRenamed("label", "component")
