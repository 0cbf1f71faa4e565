"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstats.sources.scratch import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``.

    In each round every node takes over the smallest name among its neighbours and itself, and
    links between equal names vanish. Nodes should be hashes: the number of names left then shrinks
    by a constant factor a round, however long the chains are.
    """
    links = stored(links.select("a", "b").where("a != b").distinct())
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    names = stored(nodes.withColumn("component", F.col("node")))
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        taken = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("name")))
        renamed = names.join(taken, F.col("component") == F.col("a"), "left")
        names = stored(renamed.select("node", F.coalesce("name", "component").alias("component")))
        left, right = taken.toDF("a", "name_a"), taken.toDF("b", "name_b")
        moved = links.join(left, "a").join(right, "b")
        links = stored(
            moved.where("name_a != name_b").select(
                F.col("name_a").alias("a"), F.col("name_b").alias("b")
            ).distinct()
        )
    return names
