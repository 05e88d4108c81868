"""Connected components of a link table, found by joins that shrink it.

Every pass points each node to its smallest neighbour and replaces the links
by links between those neighbours, so components fold into ever fewer nodes.
Neither nodes nor links ever pass through Spark's driver, and no node's
links are gathered in one task: minima combine before the shuffle and the
joins may be split by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `root` for each node of `links` (columns `a`, `b`, never null).

    `root` is the smallest node that can be reached.  Links may repeat and
    may point from a node to itself.  Needs a checkpoint folder, which cuts
    the lineage between passes.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = both.where("a <> b").distinct().checkpoint()
    roots = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    while not edges.isEmpty():
        nearest = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("to"))
        nearest = _shortened(nearest).checkpoint()
        roots = (
            roots.join(nearest.withColumnRenamed("a", "root"), "root", "left")
            .select("node", F.coalesce("to", "root").alias("root"))
            .checkpoint()
        )
        ends = nearest.select(F.col("a").alias("b"), F.col("to").alias("b_to"))
        edges = (
            edges.join(nearest, "a").join(ends, "b").where("to <> b_to").select(F.col("to").alias("a"), F.col("b_to").alias("b"))
            .distinct()
            .checkpoint()
        )
    return roots


def _shortened(nearest: DataFrame) -> DataFrame:
    """Point each node to where its smallest neighbour points, which halves long chains."""
    onward = nearest.select(F.col("a").alias("to"), F.col("to").alias("further"))
    return nearest.join(onward, "to").select("a", F.col("further").alias("to"))
