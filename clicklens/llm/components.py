"""Connected components of a link table, by repeated contraction in Spark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.sources.workspace import new_run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; the root is the smallest node reachable.

    Nodes are ranked by a hash. Each pass points every node at the lowest
    among itself and its neighbours, follows that pointer once more and
    merges the nodes that meet. With ranks by chance the link table shrinks by
    a constant factor a pass, also where links form long chains. Only
    per-node minima are formed: a node with very many links is combined before
    the shuffle, and no group of nodes is gathered in one place. Each pass is
    written to the shared folder, so a lost executor never restarts the chain.
    NULL ends and self-links are ignored; an empty table gives an empty result.
    """
    spark, folder, step = links.sparkSession, new_run_dir(links.sparkSession, "components"), 0

    def kept(rows: DataFrame) -> DataFrame:
        """Written and read again, which also tells the planner the true size."""
        nonlocal step
        step += 1
        rows.write.parquet(f"{folder}/{step}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{step}")

    edges = kept(_tidy(links.select("a", "b")))
    labels = edges.select(F.col("a").alias("node"), F.col("b").alias("root")).limit(0)
    first = True
    while not edges.isEmpty():
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy(F.col("a").alias("node")).agg(F.min(_ranked("b")).alias("low"))
        parent = kept(lowest.select("node", F.least(_ranked("node"), "low")["node"].alias("root")))
        above = parent.select(F.col("node").alias("root"), F.col("root").alias("top"))
        parent = kept(parent.join(above, "root").select("node", F.col("top").alias("root")))
        labels, first = (parent if first else kept(_follow(labels, "root", parent))), False
        edges = kept(_tidy(_follow(_follow(edges, "a", parent), "b", parent)))
    smallest = labels.groupBy("root").agg(F.min("node").alias("low"))
    return labels.join(smallest, "root").select("node", F.col("low").alias("root"))


def _ranked(node: str) -> Column:
    return F.struct(F.xxhash64(node).alias("rank"), F.col(node).alias("node"))


def _tidy(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _follow(rows: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """``rows`` with ``column`` replaced by its parent; nodes without one keep their value."""
    step = parent.select(F.col("node").alias(column), F.col("root").alias("_to"))
    return rows.join(step, column, "left").select(
        *[F.coalesce("_to", column).alias(column) if c == column else F.col(c) for c in rows.columns])
