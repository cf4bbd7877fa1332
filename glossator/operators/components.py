"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glossator.session import remove_scratch, write_scratch


def _spread_minimum(links: DataFrame) -> DataFrame:
    """Hand every node's smallest neighbour to all its neighbours (``node``, ``low``)."""
    smallest = links.groupBy("node").agg(F.min("low").alias("root"))
    return links.join(smallest, "node")


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Component of every node that has a link: columns ``node`` and ``component``.

    ``component`` is the smallest node of the group.  Self links and repeated links
    are allowed; rows with a null end are ignored; an empty input gives no rows.

    Two alternating steps turn every component into a star around its smallest node
    in a number of rounds that grows with the logarithm of the longest chain: first
    each node sends the smallest node it knows to its larger neighbours, then to its
    smaller ones.  Minima are pre-aggregated before each shuffle, so a node with very
    many links costs one partial row per task.  Every round is written to the shared
    checkpoint folder, and the round before it is removed.
    """
    spark = edges.sparkSession
    ends = edges.select(F.col(a).alias("x"), F.col(b).alias("y")).filter("x is not null and y is not null")
    given, _ = write_scratch(ends.select(F.greatest("x", "y").alias("node"), F.least("x", "y").alias("low")).distinct(), "links")
    links, path, known = given.filter("node <> low"), None, None
    while True:
        both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
        up = _spread_minimum(both).filter("low > node or low = root").select(
            F.when(F.col("low") > F.col("node"), F.col("low")).otherwise(F.col("node")).alias("node"),
            F.least("root", "node").alias("low")).filter("node <> low").distinct()
        down = _spread_minimum(up)
        stars = down.select("node", F.col("root").alias("low")).unionByName(
            down.filter("low <> root").select(F.col("low").alias("node"), F.col("root").alias("low"))).distinct()
        stars, new_path = write_scratch(stars, "links")
        if path:
            remove_scratch(spark, path)
        links, path = stars, new_path
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())
        if state == known:
            break
        known = state
    alone = given.filter("node = low").select("node").join(links.select("node"), "node", "left_anti")
    roots = links.select("low").distinct()
    return links.select("node", F.col("low").alias("component")).unionByName(
        roots.select(F.col("low").alias("node"), F.col("low").alias("component"))).unionByName(
        alone.join(roots, alone["node"] == roots["low"], "left_anti").select("node", F.col("node").alias("component")))
