"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrum.sources.paths import new_run_dir
from centrum.sources.tables import save_step


def connect(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in ``edges`` (a, b): the smallest node it is connected with.

    Each round takes the least label among neighbours and follows it once
    more, so long chains shorten quickly.  Labels are written to the shared
    folder after every round, which keeps plans short and survives lost executors.
    """
    folder = new_run_dir(edges.sparkSession, "components")
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = save_step(both, f"{folder}/edges")
    labels = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("a", "m").alias("component"), F.lit(True).alias("moved"))
    n = 0
    while True:
        labels = save_step(labels, f"{folder}/labels-{n}")
        if labels.filter("moved").isEmpty():
            return labels.select("node", "component")
        near = both.join(labels.select(F.col("node").alias("b"), F.col("component").alias("c")), "b").groupBy(F.col("a").alias("node")).agg(F.min("c").alias("c"))
        least = labels.select("node", F.col("component").alias("old")).join(near, "node").select("node", "old", F.least("old", "c").alias("mid"))
        onward = labels.select(F.col("node").alias("mid"), F.col("component").alias("end"))
        labels = least.join(onward, "mid").select("node", F.least("mid", "end").alias("component"), (F.least("mid", "end") < F.col("old")).alias("moved"))
        n += 1
