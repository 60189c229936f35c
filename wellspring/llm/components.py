"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.llm.tables import settle


def relabel(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the groups of ``labels`` (``node, label``) that ``links`` (``a, b``) connect.

    ``links`` names nodes, each of which has a label.  Every round moves each
    group to the smallest group it is linked with and keeps only the links
    between different ones, so stars collapse at once and chains shrink by
    half or more.
    """
    left, right = labels.toDF("a", "u"), labels.toDF("b", "v")
    edges = settle(links.join(left, "a").join(right, "b").where("u != v").select("u", "v").distinct(), "links")
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        moves = settle(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("to")), "moves")
        labels = (labels.join(moves.withColumnRenamed("u", "label"), "label", "left")
                  .select("node", F.coalesce("to", "label").alias("label")))
        edges = settle(edges.join(moves.toDF("u", "x"), "u").join(moves.toDF("v", "y"), "v")
                       .where("x != y").select(F.least("x", "y").alias("u"), F.greatest("x", "y").alias("v"))
                       .distinct(), "links")
    return settle(labels, "labels")
