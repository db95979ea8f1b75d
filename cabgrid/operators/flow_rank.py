"""Weighted PageRank of locations in the trip flow graph.

The graph is built from clean trips by one grouped count per (pickup,
drop-off) pair, so its size is bounded by the number of location pairs, not
by the number of trips.  Power iteration then runs as DataFrame joins and
aggregates; every few steps the ranks are checkpointed to the shared
checkpoint folder, which cuts the lineage and survives lost executors, and
the L1 change is measured to stop at convergence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabgrid.session import small_side, work_root


def flow_edges(clean: DataFrame) -> DataFrame:
    """Edges ``src -> dst`` weighted by trips, self-loops kept, NULL locations left out."""
    pu, do = F.col("pu_location_id"), F.col("do_location_id")
    return (
        clean.where(pu.isNotNull() & do.isNotNull())
        .groupBy(pu.alias("src"), do.alias("dst"))
        .agg(F.count(F.lit(1)).cast(T.DoubleType()).alias("w"))
    )


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-12,
    max_iter: int = 400,
    steps_per_check: int = 10,
) -> DataFrame:
    """Scores ``(node, score)`` at the fixed point of the damped walk over weighted edges.

    ``r(v) = (1 - d) / N + d * (sum_u r(u) w(u, v) / W(u) + sum_{u: W(u)=0} r(u) / N)``;
    scores sum to 1.  Because dangling nodes jump uniformly, like the
    teleport, the fixed point is the normalised solution of the sparse system
    ``y = (1 - d) / N + d * sum_u y(u) w(u, v) / W(u)``, so each step is one
    join and one aggregate with no global term; a single sum normalises at
    the end.  Nodes without inflow are folded into each step by a union with
    zero contributions rather than a join back to the node list, so a step
    has a single exchange, that of the map-side combined aggregate.
    Iterates until the L1 change of a check falls below ``tol``, and raises an error if
    ``max_iter`` steps are not enough.
    """
    spark = edges.sparkSession
    work_root(spark)  # makes sure a checkpoint folder is set
    edges = edges.checkpoint(eager=True)  # one row per location pair; the trips behind it are read once
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    nodes = nodes.checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast(T.DoubleType()).alias("score"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_weight"))
    links = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_weight")).alias("p")).checkpoint(eager=True)
    base = (1.0 - damping) / n
    no_inflow = nodes.select("node", F.lit(0.0).alias("c"))
    ranks = nodes.select("node", F.lit(1.0 / n).alias("y"))

    def step(r: DataFrame) -> DataFrame:
        inflow = links.join(r, links["src"] == r["node"]).select(
            links["dst"].alias("node"), (r["y"] * links["p"]).alias("c")
        )
        return inflow.unionByName(no_inflow).groupBy("node").agg(
            (F.lit(base) + F.lit(damping) * F.sum("c")).alias("y")
        )

    iterations = 0
    while iterations < max_iter:
        nxt = ranks
        for _ in range(steps_per_check):
            nxt = step(nxt)
        nxt = nxt.checkpoint(eager=True)
        iterations += steps_per_check
        change = nxt.alias("a").join(ranks.alias("b"), "node").agg(F.sum(F.abs(F.col("a.y") - F.col("b.y")))).first()[0]
        ranks = nxt
        if change is not None and change < tol:
            break
    else:
        raise RuntimeError(f"the ranks still change by {change} after {iterations} steps; raise max_iter or tol")
    total = ranks.agg(F.sum("y")).first()[0]
    return ranks.select("node", (F.col("y") / F.lit(total)).alias("score"))


def zone_flow_rank(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Locations ranked by weighted PageRank of the trip flow, with zone names."""
    scores = pagerank(flow_edges(clean))
    named = scores.join(small_side(zones.select(F.col("zone_id").alias("node"), "zone_name")), "node", "left")
    # One row per location (a few hundred), so ranking them in a single partition is cheap;
    # trip volume never reaches this window.
    w = Window.orderBy(F.desc("score"))
    return named.select(
        F.col("node").cast(T.IntegerType()).alias("zone_id"),
        "zone_name",
        "score",
        F.rank().over(w).cast(T.IntegerType()).alias("score_rank"),
    )
