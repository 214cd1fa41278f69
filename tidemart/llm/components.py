"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.storage import stage


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node, component`` for the nodes of ``links`` (columns ``a, b``).

    ``component`` is the smallest node that can be reached. Each round hangs every
    node's neighbours on the smallest of them, first the larger and then the
    smaller neighbours, until the links form stars. Rounds grow with the logarithm of the graph's size;
    only two sums per round reach the Spark driver. A node with very many links is
    pre-aggregated by its minimum, and the join back to its links can be split.
    """
    edges = stage(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        hub = both.groupBy("a").agg(F.least("a", F.min("b")).alias("hub"))
        larger = both.join(hub, "a").where("b > a").select(F.col("b").alias("a"), F.col("hub").alias("b"))
        edges = larger.where("a <> b").distinct()
        hub = edges.groupBy("a").agg(F.min("b").alias("hub"))
        smaller = edges.join(hub, "a").where("b <> hub").select(F.col("b").alias("a"), F.col("hub").alias("b"))
        edges = stage(smaller.union(hub).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before = now
