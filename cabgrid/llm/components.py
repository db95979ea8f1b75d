"""Connected components of an edge table, with all edges kept in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabgrid.session import work_root


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of ``edges`` (``a``, ``b``); the smallest node names it.

    Alternates two steps until nothing changes: every node hands its smallest neighbour first to
    its larger neighbours, then to its smaller ones, so that each component shrinks to a star.
    A step joins and aggregates; no component is ever gathered in one place.  Loops are ignored
    and an edge may repeat.  Edges are written to the checkpoint folder after each round.
    """
    work_root(edges.sparkSession)
    big, small = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = edges.where("a != b").select(big, small).distinct().checkpoint()
    before = None
    while (now := _state(edges)) != before and now[0]:
        before = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = edges.select(F.col("b").alias("a"), F.col("a").alias("v")).join(least, "a")
        edges = larger.where("v != m").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        smaller = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = smaller.union(least).distinct().checkpoint()
    centres = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres)
