"""PageRank over a weighted edge list.

In each iteration, rank mass not propagated along an edge is redistributed uniformly. The scores
are therefore a weighted sum of *walks*: the mass reaching each node in 0, 1, 2, ... steps from a
uniform start. Walks are computed with joins, and their weights are derived from their totals at
the end, which avoids a global aggregation in every iteration.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    element_at,
    lit,
    when,
    zeroifnull,
)

from carrylens.operators.frames import union_by_name
from carrylens.session import checkpointed

DAMPING = 0.85

_STEPS_PER_CHECKPOINT = 6


def page_rank(edges: DataFrame, *, iterations: int) -> DataFrame:
    """Return each ``node`` with its ``incoming`` and ``outgoing`` weight and PageRank ``score``.

    ``edges`` has one row per ``source`` and ``target`` with a positive integer ``weight``. Dangling
    nodes distribute their score across all nodes, so the scores always sum to 1.
    """
    edges = checkpointed(edges.select(col("source").alias("node"), "target", "weight"))
    endpoints = union_by_name(
        edges.select(col(endpoint).alias("node"), col("weight").alias(direction))
        for endpoint, direction in (("target", "incoming"), ("node", "outgoing"))
    )
    degree_aggs = [
        zeroifnull(F.sum(direction)).alias(direction)
        for direction in ("incoming", "outgoing")
    ]
    nodes = checkpointed(endpoints.groupBy("node").agg(*degree_aggs))

    # Self-loops with a null share preserve each node's previous walks across iterations.
    transition_prob = (DAMPING * col("weight") / col("outgoing")).alias("share")
    self_loops = nodes.select("node", col("node").alias("target"))
    links = checkpointed(
        union_by_name(
            [
                edges.join(nodes, "node").select("node", "target", transition_prob),
                self_loops,
            ]
        )
    )

    node_walks = nodes.select("node", array(lit(1.0)).alias("walks"))
    previous_walks = F.max(when(col("share").isNull(), col("walks")))
    incoming_mass = zeroifnull(F.sum(col("share") * element_at("walks", -1)))
    for step in range(1, iterations + 1):
        by_target = node_walks.join(links, "node").groupBy(col("target").alias("node"))
        node_walks = by_target.agg(
            array_append(previous_walks, incoming_mass).alias("walks")
        )
        if step % _STEPS_PER_CHECKPOINT == 0 or step == iterations:
            node_walks = checkpointed(node_walks)

    walk_cols = [col("walks")[length] for length in range(iterations + 1)]
    weights = _compute_walk_weights(node_walks.agg(*map(F.sum, walk_cols)).first())
    score = sum(weight * walk for weight, walk in zip(weights, walk_cols, strict=True))
    return nodes.join(node_walks, "node").select(*nodes.columns, score.alias("score"))


def _compute_walk_weights(totals: Sequence[float | None]) -> list[float]:
    """Compute the weight of each walk length from the total mass at each length.

    Each iteration extends all walks by one step and adds a uniform teleport term that brings the
    total mass back to 1.
    """
    if totals[0] is None:
        return [0.0] * len(totals)
    weights: list[float] = []
    for _ in totals:
        propagated_mass = sum(
            weight * total for weight, total in zip(weights, totals[1:], strict=False)
        )
        weights.insert(0, (1 - propagated_mass) / totals[0])
    return weights
