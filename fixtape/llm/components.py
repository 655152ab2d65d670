"""Connected components of a graph of links, by repeated joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixtape.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that occurs in ``links(a, b)``: columns ``node`` and
    ``component``, the smallest node of the component.

    Each round first hangs the larger neighbours of every node on the smallest node
    around it, then does the same for the smaller neighbours, until every component is
    a star around its smallest node. A round costs a few joins of the links that are
    left, and the number of rounds grows with the logarithm of the longest chain. Nothing
    is collected, and a node with very many links is an ordinary skewed join key. Links
    from a node to itself only name the node; nulls name none.
    """
    shared_dir(links.sparkSession)
    named = links.filter("a is not null and b is not null").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    edges, seen = named.filter("u <> v"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("m"))
        large = both.filter("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        hung = large.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u <> v")
        edges = hung.union(low).distinct().checkpoint()
    roots = named.select(F.explode(F.array("u", "v")).alias("u")).distinct()
    return roots.join(edges, "u", "left").select(
        F.col("u").alias("node"), F.coalesce("v", "u").alias("component"))
