"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.lineage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component, the smallest node reachable, for every node of `edges` (a, b).

    In every round each node moves to its smallest neighbour and on to where
    that one moves. The edges are renamed alike, and those inside one name go,
    until none is left.
    Only aggregates and joins are used; nothing is gathered in one place.
    """
    edges = saved(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    names = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = saved(both.groupBy("a").agg(F.min("b").alias("to")).select("a", F.least("a", "to").alias("to")))
        while True:  # let each follow where its target moves, twice as far every time, until all stand still
            further = moves.select(F.col("a").alias("to"), F.col("to").alias("further"))
            jumped = saved(moves.join(further, "to").select("a", F.col("further").alias("to"), (F.col("to") != F.col("further")).alias("moved")))
            moves = jumped.select("a", "to")
            if jumped.where("moved").isEmpty():
                break
        if names is None:
            names = moves.select(F.col("a").alias("node"), F.col("to").alias("component"))
        else:
            names = saved(
                names.join(moves.withColumnRenamed("a", "component"), "component", "left")
                .select("node", F.coalesce("to", "component").alias("component"))
            )
        renamed = edges.join(moves, "a").select("b", F.col("to").alias("first"))
        renamed = renamed.join(moves.select(F.col("a").alias("b"), "to"), "b")
        edges = saved(
            renamed.where(F.col("first") != F.col("to"))
            .select(F.least("first", "to").alias("a"), F.greatest("first", "to").alias("b"))
            .distinct()
        )
    if names is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return names
