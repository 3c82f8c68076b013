"""Connected components of a graph given by its edges, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payoutwatch.session import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """The least node reachable from every linked node, as ``(node, component_id)``.

    ``edges`` has two columns of node ids; direction, repeats, self-links and rows with a
    null are of no account.  A round points every node at the least of its neighbours,
    first on its larger neighbours and then on its smaller ones, which contracts chains
    as well as wide groups in about logarithmically many rounds.  The loop ends when a
    round changes nothing.  Only per-node minima and joins on node ids are used, so a
    node with very many links costs one partial row per task and a splittable join key.
    """
    a, b = edges.columns
    ends = edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
    links = staged(ends.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("hi") > F.col("lo"))).distinct())
    before = _digest(links)
    while before[0]:
        nearest = (
            links.select(F.col("hi").alias("node"), F.col("lo").alias("least"))
            .union(links.select("lo", "lo"))
            .groupBy("node")
            .agg(F.min("least").alias("least"))
        )
        # Larger neighbours move to the node's least neighbour.
        large = links.join(nearest, F.col("lo") == F.col("node")).select("hi", F.col("least").alias("lo"))
        large = large.distinct()
        # A node and its smaller neighbours move to the least of them.
        least = large.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("least"))
        small = large.join(least, F.col("hi") == F.col("node"))
        moved = small.select(F.col("lo").alias("hi"), F.col("least").alias("lo")).where("hi > lo")
        links = staged(moved.union(least.select("node", "least")).distinct())
        after = _digest(links)
        if after == before:
            break
        before = after
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component_id"))


def _digest(links: DataFrame) -> tuple:
    """Row count and an order-independent hash sum, to see whether a round changed anything."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())
