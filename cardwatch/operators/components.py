"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.skew import hot_keys, spread_join
from cardwatch.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (the smallest node reachable) for each node of the edges (a, b).

    Nodes are of any one type that has an order. Each round links every node's larger neighbours, then
    its smaller ones, to the smallest of them. Paths shrink by half or so in a round, until each
    component is a star around its smallest node. A node with very many edges is one row per task in the
    groupings, and its edges are dealt over many tasks in the joins.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    stars = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = (stars.count(), None)
    while True:
        both = stars.union(stars.select("b", "a"))
        # A node has no more rows in either join than it has neighbours.
        hubs = hot_keys(both.groupBy("a").agg(F.count("*").alias("n")), "a", "n", 2 * state[0])
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = spread_join(both.filter("b > a"), least, "a", hubs).select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = spread_join(large, least, "a", hubs).select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        stars = small.filter("a <> b").distinct().checkpoint()
        found = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if found == state:
            break
        state = found
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
