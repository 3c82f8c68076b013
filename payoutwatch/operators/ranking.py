"""Closeness to chosen nodes of a two-sided graph, by personalised PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payoutwatch.session import materialize, staged

# Share of a node's score that it passes on.
PASSED_ON = 0.85
# The scores of all nodes together are off by at most this.
TOLERANCE = 1e-10
# Steps planned as one Spark job.
STEPS_AT_ONCE = 3


def closeness(links: DataFrame, chosen: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """``node`` and its ``score``, for nodes of ``links`` (``node``, ``via``) and of ``chosen``.

    Each chosen node starts with an equal share of 1 - PASSED_ON.  A node passes its score
    on over one of its links, all equally likely, and from there to one of the nodes linked
    to the same ``via``, itself included.  A node without links passes nothing on.

    Plain repetition needs some 140 rounds for ten digits.  A round trip over the links is
    symmetric once scores are divided by link counts, so its eigenvalues lie between 0 and 1.
    Chebyshev's iteration uses that and needs about 30.  It ends once what is missing from
    the equation proves the tolerance.
    """
    links = links.select("node", "via").distinct()
    of_node, of_via = (links.groupBy(c).agg(F.count(F.lit(1)).alias(f"{c}_links")) for c in ("node", "via"))
    links = staged(links.join(of_node, "node").join(of_via, "via"), "ranking")
    chosen = materialize(chosen.select("node").distinct())
    count = chosen.count()
    nodes = links.select("node", F.lit(0.0).alias("start")).union(
        chosen.select("node", F.lit((1 - PASSED_ON) / max(count, 1)))
    ).groupBy("node").agg(F.max("start").alias("missing"))

    # The equation's matrix has its eigenvalues from 1 - PASSED_ON to 1.
    middle, reach = 1 - PASSED_ON / 2, PASSED_ON / 2
    ratio = reach / middle
    state = nodes.select("node", F.lit(0.0).alias("score"), "missing", (F.col("missing") / middle).alias("step"))
    while True:
        for _ in range(STEPS_AT_ONCE):
            passed = (
                links.join(state.select("node", "step"), "node")
                .groupBy("via", "via_links").agg(F.sum(F.col("step") / F.col("node_links")).alias("there"))
                .select("via", (F.col("there") / F.col("via_links")).alias("there"))
            )
            back = links.join(passed, "via").groupBy("node").agg(F.sum("there").alias("back"))
            following = 1 / (2 * middle / reach - ratio)
            missing = F.col("missing") - F.col("step") + PASSED_ON * F.coalesce("back", F.lit(0.0))
            state = state.join(back, "node", "left").select(
                "node", (F.col("score") + F.col("step")).alias("score"), missing.alias("missing"), "step"
            ).withColumn("step", following * ratio * F.col("step") + 2 * following / reach * F.col("missing"))
            ratio = following
        state = staged(state, "ranking")
        if (state.agg(F.sum(F.abs("missing"))).first()[0] or 0.0) <= tolerance * (1 - PASSED_ON):
            return state.select("node", "score")
