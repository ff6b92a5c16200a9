"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.llm.tables import written


# Up to so many rows, a step is done without a shuffle, whose tasks would take longer than the work.
ONE_TASK_ROWS = 20_000


def _unshuffled(df: DataFrame, rows: int) -> DataFrame:
    """``df``, which has at most ``rows`` rows, in one partition if these are few; Spark then groups and joins it in place."""
    return df.coalesce(1) if rows <= ONE_TASK_ROWS else df


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node that has a link (columns a and b).

    In each step every node joins the neighbour with the smallest random rank and links between joined
    nodes go, which removes a fixed share of the nodes on average, whatever the graph's shape. Links are
    never gathered in one place; a node with any number of links is summed up before the shuffle.
    """
    edges = written(links.where("a != b").select("a", "b").distinct(), "links")
    count = edges.count()
    nodes = 2 * count
    labels = _unshuffled(edges, nodes).select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("at", F.col("node"))
    step = 0
    while count:
        rank = lambda c: F.xxhash64(F.lit(step), F.col(c))
        both = _unshuffled(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))), 2 * count)
        nearest = both.groupBy("a").agg(F.min(F.struct(rank("b").alias("rank"), "b")).alias("least"))
        joined = written(nearest.select(F.col("a").alias("at"), F.when(
            rank("a") < F.col("least.rank"), F.col("a")).otherwise(F.col("least.b")).alias("to")), "joined")
        joined = _unshuffled(joined, 2 * count)
        labels = written(_unshuffled(labels, nodes).join(joined, "at", "left").select("node", F.coalesce("to", "at").alias("at")), "labels")
        ends = _unshuffled(edges, 2 * count).join(joined.withColumnsRenamed({"at": "a", "to": "x"}), "a").join(
            joined.withColumnsRenamed({"at": "b", "to": "y"}), "b")
        edges = written(ends.where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
        count = edges.count()
        step += 1
    # Written before the join, so that Spark can split the rows of a large component.
    labels = _unshuffled(labels, nodes)
    smallest = written(labels.groupBy("at").agg(F.min("node").alias("component")), "smallest")
    return labels.join(_unshuffled(smallest, nodes), "at").select("node", "component")
