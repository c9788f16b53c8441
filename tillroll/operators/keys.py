"""Surrogate keys and set-based key validation for insert-only dimension loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ranking import with_global_rank


def assign_ids(new: DataFrame, stored: DataFrame, id_col: str, order_by: Sequence[str]) -> DataFrame:
    """Give new members ids ``max(stored id) + rank``, ranking by ``order_by`` (unique per member).

    Ids are dense, start right after the stored maximum, and do not depend on partitioning:
    the rank is computed over range partitions with offsets, never in a single task.
    """
    top = stored.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long").alias("_max_id"))
    ranked = with_global_rank(new, order_by, "_rank")
    return (
        ranked.crossJoin(F.broadcast(top))
        .withColumn(id_col, F.col("_max_id") + F.col("_rank"))
        .drop("_max_id", "_rank")
    )


def first_by_row(df: DataFrame, key: Sequence[str], values: Sequence[str], order: str = "row_id") -> DataFrame:
    """Per key, the values of its row with the smallest ``order``, plus that order value.

    Equal values of a key are collapsed first, which needs no sorting of the rows.  Both steps
    aggregate map-side, so a hot key costs one row per task and value.
    """
    first = F.min(F.struct(order, *values)).alias("_first")
    distinct = df.groupBy(*key, *values).agg(F.min(order).alias(order))
    return distinct.groupBy(*key).agg(first).select(*key, *[F.col(f"_first.{c}").alias(c) for c in (order, *values)])


def split_first(df: DataFrame, key: Sequence[str], order: str = "row_id", reason: str = "duplicate key"):
    """Set-based unique-key check: (accepted, rejected) where each key keeps its first row by ``order``.

    The rejected rows carry ``reason``.  The first row per key comes from a map-side combined
    aggregation, and rows are matched back on ``order`` (unique), so a hot key is never
    gathered into one task.
    """
    firsts = df.groupBy(*key).agg(F.min(order).alias("_first"))
    marked = df.join(firsts.select(F.col("_first").alias(order)).withColumn("_keep", F.lit(True)), order, "left")
    accepted = marked.where(F.col("_keep")).drop("_keep")
    rejected = marked.where(F.col("_keep").isNull()).drop("_keep").withColumn("reason", F.lit(reason))
    return accepted, rejected
