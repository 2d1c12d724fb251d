"""Connected components of a large graph by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.llm.frames import Steps


def _lowest(both_ways: DataFrame) -> DataFrame:
    """``(a, b, low)``: each directed edge with the lowest of ``a`` and its neighbours."""
    low = both_ways.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    return both_ways.join(low, F.col("a") == F.col("node")).select("a", "b", F.least("a", "low").alias("low"))


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for the nodes of ``edges`` (``a``, ``b``), named by the lowest node within reach.

    Each turn ties every node's higher neighbours, then its lower ones, to the
    lowest node it knows. The distance to that node shrinks by a constant factor a turn, so
    the number of turns grows with the logarithm of the longest chain. Every turn is stored and the one before it deleted, and
    no task or driver holds a component. ``edges`` is computed once, and the stored result doesn't read it again.
    Edges to oneself only name a node; an empty table gives no rows.
    """
    steps = Steps(edges.sparkSession)
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    given = steps.keep(ordered, "given-edges")
    links, last = given.where("a != b"), "given-edges"
    before, turn = None, 0
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _lowest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b").distinct()
        low = large.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        small = large.join(low, F.col("a") == F.col("node")).select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        turn += 1
        links = steps.keep(small.where("a != b").distinct(), f"edges-{turn}")
        if last != "given-edges":
            steps.drop(last)
        last = f"edges-{turn}"
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    top = links.select(F.col("a").alias("linked"), F.col("b").alias("component"))
    nodes = given.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    named = nodes.join(top, F.col("node") == F.col("linked"), "left").select("node", F.coalesce("component", "node").alias("component"))
    found = steps.keep(named, "components")
    steps.drop("given-edges", last)
    return found
