"""Connected components of an edge table, as Spark joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import work_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that a lost executor costs no rerun."""
    work_dir(df.sparkSession)
    return df.checkpoint()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is named by its least node.

    Edges have no direction. Rows with a null end are ignored; self-links keep their node.
    Two steps alternate until nothing changes: every node hands its larger neighbours, then its
    smaller ones, to the least node it knows. Each step is an aggregate with partial sums and an
    equi-join, so a node with very many links is never gathered in one task, and the number of
    rounds grows with the logarithm of the longest chain.
    """
    edges = edges.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL")
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    links = checkpointed(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while (state := _state(links)) != before and state[0]:
        before = state
        links = checkpointed(_to_least(_to_least(links, larger=True), larger=False))
    return nodes.join(links.select(F.col("a").alias("node"), "b"), "node", "left").select(
        "node", F.coalesce("b", "node").alias("component")
    )


def _to_least(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the least node among it and them.

    ``links`` run from the larger node ``a`` to the smaller node ``b``.
    """
    if larger:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        # a's larger neighbours: links that end in a
        moved = links.select(F.col("a").alias("far"), F.col("b").alias("a")).join(least, "a").select("far", "least")
        return moved.select(F.col("far").alias("a"), F.col("least").alias("b")).distinct()
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a")
    return (
        moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
        .where("a <> b")
        .union(least.select("a", "least"))
        .distinct()
    )


def _state(links: DataFrame) -> tuple:
    """Count and fingerprint of the links; equal only when a round changed nothing."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
