"""Groups of linked rows: connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import runtime


def linked_groups(links: DataFrame) -> DataFrame:
    """``node, first`` for every node of ``links`` (two columns of one type): the smallest node that it is linked to.

    Links carry on over other nodes.  In each pass every node points its neighbours, and itself, to the
    smallest node around it, until nothing changes; the number of passes grows with the logarithm of
    a group's size.  Only links are shuffled, so a group of any size is spread over all tasks.
    NULLs link nothing; a node linked only to itself has no row.
    """
    runtime.ensure_checkpoint_dir(links.sparkSession)
    left, right = (F.col(c) for c in links.columns)
    now = links.where(left != right).select(F.greatest(left, right).alias("node"), F.least(left, right).alias("first"))
    now, state = now.distinct().checkpoint(), None
    while True:
        seen = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "first").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
        around = now.union(now.select("first", "node"))
        least = around.groupBy("node").agg(F.least(F.min("first"), F.col("node")).alias("_least"))
        larger = around.where(F.col("first") > F.col("node")).join(least, "node")
        now = larger.select(F.col("first").alias("node"), F.col("_least").alias("first")).distinct()
        least = now.groupBy("node").agg(F.min("first").alias("_least"))
        rest = now.join(least, "node").where(F.col("first") > F.col("_least")).select("first", "_least")
        now = rest.union(least).toDF("node", "first").distinct().checkpoint()
    roots = now.select(F.col("first").alias("node"), "first").distinct()
    return now.union(roots)
