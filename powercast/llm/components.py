"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from powercast.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); the root is the least node it reaches.

    Each round hangs the neighbours of a node from the least among them, first
    the greater ones, then the others.  The number of links never grows, and
    the rounds needed grow with the logarithm of the longest chain.  Every
    round is written to the shared folder, so a lost executor costs one round.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .filter("a != b").distinct(), "links")
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        down = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = down.filter("a != b").distinct()
        parent = down.groupBy("a").agg(F.min("b").alias("least"))
        hung = (down.join(parent, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                .union(parent.select("a", F.col("least").alias("b"))).filter("a != b").distinct())
        new = materialize(hung, "links")
        # a forest of stars is the fixed point: no node is both below and above another
        if new.select("a").join(new.select(F.col("b").alias("a")), "a", "left_semi").isEmpty() \
                and new.groupBy("a").count().filter("count > 1").isEmpty():
            return new.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                new.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        links = new
