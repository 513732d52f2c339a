"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from momentum_spark.llm.storage import saved


def components(edges: DataFrame) -> DataFrame:
    """(node, label) for each node of ``edges`` (a, b); the label is the component's smallest node.

    In every step a node takes the smallest label around it and then that label's
    own label, which halves the remaining distance.  Steps repeat until none changes.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).distinct()
    both = saved(both.toDF("node", "other"), "edges")
    labels = saved(both.groupBy("node").agg(F.least("node", F.min("other")).alias("label")), "labels")
    while True:
        around = both.join(labels.select(F.col("node").alias("other"), "label"), "other")
        lower = around.groupBy("node").agg(F.min("label").alias("around"))
        near = labels.join(lower, "node").select("node", F.col("label").alias("old"), F.least("label", "around").alias("near"))
        jump = labels.select(F.col("node").alias("near"), F.col("label").alias("far"))
        new = near.join(jump, "near", "left").select("node", "old", F.least("near", F.coalesce("far", "near")).alias("label"))
        new = saved(new, "labels")
        labels = new.select("node", "label")
        if new.filter("old != label").isEmpty():
            return labels
