"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import store


def _towards_lowest(links: DataFrame, larger: bool) -> DataFrame:
    """Relink each node's neighbours to the lowest id around it.

    ``larger`` relinks the neighbours above the node, otherwise the node itself
    and the neighbours below it; alternating both turns every component into a
    star around its lowest id in a logarithmic number of passes.
    """
    around = links.union(links.select("b", "a")).toDF("a", "b") if larger else links
    lowest = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    near = around.join(lowest, "a")
    if larger:
        moved = near.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = near.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(lowest)
    return moved.where("a > b").distinct()


def lowest_reachable(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node that is not the lowest of its component.

    ``links`` has two comparable columns; direction, repeats and self-links do
    not matter. No links give no rows. Hot nodes are safe: minima are combined
    before the shuffle and the join back is one that adaptive execution splits.
    """
    a, b = links.columns
    links = store(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct(), "links")
    mark = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now[0] == 0 or now == mark:
            return links.toDF("node", "root")
        mark = now
        links = store(_towards_lowest(_towards_lowest(links, larger=True), larger=False), "links")
