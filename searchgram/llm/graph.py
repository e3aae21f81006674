"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchgram.session import checkpoint_root


def chained(links: DataFrame) -> bool:
    """Whether some node of ``links`` (node, component) has several components, or is one itself."""
    ends = links.select(F.inline(F.array(F.struct("node", F.lit(1).alias("up")), F.struct(F.col("component").alias("node"), F.lit(0).alias("up")))))
    return not ends.groupBy("node").agg(F.count(F.lit(1)).alias("rows"), F.sum("up").alias("up")).filter("rows > 1 and up > 0").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links`` (a, b); a component is named by its smallest node.

    Each round links the neighbours of every node to the smallest of them,
    first the greater neighbours, then the smaller ones, until every node is
    linked to the smallest of its component alone. That takes about
    log(longest chain) rounds, none if the links are so already, and the table
    never has more rows than there are links.
    """
    checkpoint_root(links.sparkSession)
    links = (links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
             .filter("node > component").distinct().checkpoint())
    while chained(links):
        both = links.select(F.inline(F.array(F.struct("node", F.col("component").alias("other")), F.struct(F.col("component").alias("node"), F.col("node").alias("other")))))
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        large = both.join(least, "node").filter("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        least = large.groupBy("node").agg(F.min("other").alias("least"))
        small = large.join(least, "node")
        links = (small.select(F.inline(F.array(F.struct("node", F.col("least").alias("component")), F.struct(F.col("other").alias("node"), F.col("least").alias("component")))))
                 .filter("node > component").distinct().checkpoint())
    return links
