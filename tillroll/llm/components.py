"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import runtime


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    around = edges.union(edges.select("b", "a")).toDF("u", "v")
    least = around.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return around.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; edges run from larger to smaller."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    rest = edges.join(least, "a").where("b > m").select("b", "m")
    return rest.union(least.select("a", "m")).toDF("a", "b")


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (two columns of longs); the component is its smallest node.

    Two star operations alternate until the edges form stars, which takes a number of steps that
    grows with the logarithm of a component's size.  Each step works on edges, so a component of
    any size is spread over all tasks.  Loops are dropped; an empty table gives an empty result.
    """
    runtime.ensure_checkpoint_dir(edges.sparkSession)
    a, b = edges.columns
    now = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct().checkpoint()
    state = None
    while True:
        seen = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if seen == state:
            break
        state = seen
        now = _small_star(_large_star(now)).distinct().checkpoint()
    roots = now.select("b").distinct().select("b", F.col("b").alias("root"))
    return now.union(roots).toDF("node", "component")
