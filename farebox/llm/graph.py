"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.runtime import durable


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node that has an edge the smallest node it can reach.

    `edges` has two columns of one type, in any order and direction; edges with
    a null end are ignored.  Returns `node` and `component`.  Each pass hangs
    the neighbours of a node below its smallest neighbour, first the larger
    ones, then the smaller ones, until the graph is a set of stars; the number
    of passes grows with the logarithm of the longest path.  Hot nodes are
    aggregated before the shuffle, and their edges may be split by the join.
    """
    a, b = edges.columns
    low, high = F.least(F.col(a), F.col(b)), F.greatest(F.col(a), F.col(b))
    down = durable(edges.where(F.col(a).isNotNull() & F.col(b).isNotNull())
                        .select(high.alias("node"), low.alias("other")).distinct())
    before = None
    while True:
        seen = down.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if seen == before:
            break
        before = seen
        both = down.unionByName(down.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = (both.join(_smallest_neighbour(both), "node").where(F.col("other") > F.col("node"))
                      .select(F.col("other").alias("node"), F.col("least").alias("other")))
        larger = durable(larger.unionByName(down.where("node = other")).distinct())
        hung = larger.join(_smallest_neighbour(larger), "node")
        down = durable(hung.select("node", F.col("least").alias("other"))
                           .unionByName(hung.select(F.col("other").alias("node"), F.col("least").alias("other")))
                           .where("node <> other").distinct())
    return down.select("node", F.col("other").alias("component")).unionByName(
        down.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()).union(
        edges.where(F.col(a) == F.col(b)).select(F.col(a), F.col(a))).groupBy("node").agg(F.min("component").alias("component"))
