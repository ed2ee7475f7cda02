"""Connected components of links between documents, computed by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import staged


def _closer(links: DataFrame) -> DataFrame:
    """One round: each node and its other parents hang on the parent of its least parent.

    Nodes are looked up by a pair of graph and node, which the table of parents is
    not dealt by yet.  So it is shuffled like the links, and adaptive execution can
    split a node with very many neighbours over tasks.
    """
    parents = links.groupBy("graph", "high").agg(F.min("low").alias("parent"))
    known = parents.select(F.struct("graph", "high").alias("_node"), "parent")
    above = parents.select(F.struct("graph", "high").alias("_up"), F.col("parent").alias("_above"))
    found = (links.withColumn("_node", F.struct("graph", "high")).join(known, "_node")
             .withColumn("_up", F.struct("graph", "parent")).join(above, "_up", "left"))
    top = F.coalesce("_above", "parent")
    both = F.array(F.col("high"), F.col("low"))
    return (found.select("graph", F.explode(both).alias("high"), top.alias("low")).where("high != low").distinct())


def components(links: DataFrame) -> DataFrame:
    """``graph, node, component`` for every node in ``links`` (graph, high, low with high > low).

    The component is the least node that links lead to.  ``graph`` keeps
    separate sets of links apart that are solved in one go.  Distances halve
    with each round, so long chains need few; every round's table is stored.
    """
    now, before = staged(links.select("graph", "high", "low").distinct(), "links"), None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("graph", "high", "low") % (1 << 40))).first()
        if state == before:
            break
        before = state
        now = staged(_closer(now), "links")
    roots = now.select("graph", F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return now.select("graph", F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
