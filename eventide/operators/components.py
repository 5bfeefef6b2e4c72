"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.joins import FEW_ROWS, join_with_busy_keys
from eventide.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links`` (a, b), the component being its least node.

    Alternating star steps: each node hands its neighbours to the least one, which halves the
    graph's depth, until every node points at its component, so a chain of n links takes about
    log n steps. Each step is written to the shared folder, so a lost executor costs one step
    at most. Nodes with very many neighbours are spread over all tasks. Links of a node to itself
    name it only if it has others.
    """
    edges = (links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .where("u > v").distinct())
    edges = stored(edges, "components")
    state = _state(edges)
    while True:
        ends = 2 * state[0]
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"), F.count("*").alias("_rows"))
        large = _kept(join_with_busy_keys(both, least, "u", ends).where("v > u")
                      .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), ends)
        least = large.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("_rows"))
        edges = _kept(join_with_busy_keys(large, least, "u", ends).where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                      .union(least.select("u", "m")).distinct(), ends)
        before, state = state, _state(edges)
        if state == before:
            nodes = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            return nodes.union(edges.select("v", "v").distinct())


def _kept(edges: DataFrame, most: int) -> DataFrame:
    """The edges as a table; a small graph isn't dealt over many tasks and files."""
    return stored(edges.coalesce(8) if most <= FEW_ROWS else edges, "components")


def _state(edges: DataFrame) -> tuple:
    """Number of edges and a checksum, which tell whether a step has changed any."""
    return tuple(edges.select(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
