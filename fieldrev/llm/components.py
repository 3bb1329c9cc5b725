"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldrev.session import staged


def _signature(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def _pull_up(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select(F.col("root"), F.col("node"))).toDF("hub", "other")
    least = both.groupBy("hub").agg(F.min("other").alias("least"))
    return (
        both.where("other > hub")
        .join(least, "hub")
        .select(F.col("other").alias("node"), F.least("least", "hub").alias("root"))
        .distinct()
    )


def _flatten(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("root").alias("least"))
    moved = edges.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.where("node > root").union(least.toDF("node", "root")).distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, root)`` for every linked node other than the smallest of its component.

    ``root`` is the smallest node that can be reached.  Stars are contracted
    around the smallest neighbours until nothing changes, which takes a
    number of passes near the logarithm of the longest chain.  Only a count
    and a checksum reach the driver.
    """
    edges = staged(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(),
        "links",
    )
    before, now = None, _signature(edges)
    while now != before:
        edges = staged(_flatten(_pull_up(edges)), "links")
        before, now = now, _signature(edges)
    return edges
