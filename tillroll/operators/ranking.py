"""Global order statistics without funnelling rows through one task.

A window ordered over a whole table moves every row into one partition.  These helpers
instead range-partition the rows, count or sum within each partition, and add the total of
the partitions before it.  Only one row per partition (a number bounded by the shuffle
setting, not by the data) is ever gathered in one place.

The sorted partitions are checkpointed (reliably, in the session's checkpoint folder) with each
row's place: Spark samples range bounds afresh for every exchange it plans, so two branches of
one plan could otherwise disagree about which row sits in which partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll import runtime

_PLACE = "_place"
_PART = "_range_part"
_IN_PART = "_in_part"
_OFFSET = "_part_offset"
# monotonically_increasing_id holds the partition above these bits and the row's place in it below.
_PLACE_BITS = 33


def _placed(df: DataFrame, order_by: Sequence[str], partitions: int | None) -> DataFrame:
    """Rows in sorted range partitions, with their partition and their place in it (from 0)."""
    runtime.ensure_checkpoint_dir(df.sparkSession)
    spread = df.repartitionByRange(partitions, *order_by) if partitions else df.repartitionByRange(*order_by)
    rows = spread.sortWithinPartitions(*order_by).withColumn(_PLACE, F.monotonically_increasing_id())
    return (
        rows.checkpoint(eager=True)
        .withColumn(_PART, F.shiftright(_PLACE, _PLACE_BITS))
        .withColumn(_PLACE, F.col(_PLACE).bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)))
    )


def _before_partition(totals: DataFrame, running: Column) -> DataFrame:
    """Per range partition, ``running`` over the partitions before it (one row per partition)."""
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(totals.select(_PART, running.over(earlier).alias(_OFFSET)))


def with_global_rank(
    df: DataFrame, order_by: Sequence[str], out: str = "rank", partitions: int | None = None
) -> DataFrame:
    """Add a dense 1-based rank in the total order ``order_by`` (which must be unique per row)."""
    placed = _placed(df, order_by, partitions)
    offsets = _before_partition(placed.groupBy(_PART).agg(F.count(F.lit(1)).alias("_rows")), F.sum("_rows"))
    rank = F.coalesce(F.col(_OFFSET), F.lit(0)) + F.col(_PLACE) + F.lit(1)
    return placed.join(offsets, _PART).withColumn(out, rank).drop(_PART, _PLACE, _OFFSET)


def with_running(
    df: DataFrame,
    order_by: Sequence[str],
    value: str,
    out: str,
    kind: str = "sum",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = the sum (or max) of ``value`` over all rows strictly before this row.

    With ``kind="sum"`` rows before the first get 0; with ``"max"`` NULL.
    """
    agg = {"sum": F.sum, "max": F.max}[kind]
    placed = _placed(df, order_by, partitions)
    earlier = Window.partitionBy(_PART).orderBy(_PLACE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = _before_partition(placed.groupBy(_PART).agg(agg(value).alias("_total")), agg("_total"))
    if kind == "sum":
        combined = F.coalesce(F.col(_OFFSET), F.lit(0)) + F.coalesce(F.col(_IN_PART), F.lit(0))
    else:
        combined = F.greatest(F.col(_OFFSET), F.col(_IN_PART))
    return (
        placed.withColumn(_IN_PART, agg(value).over(earlier))
        .join(offsets, _PART)
        .withColumn(out, combined)
        .drop(_PART, _PLACE, _IN_PART, _OFFSET)
    )


def _value_at(rank: Column, value: str) -> Column:
    """The value whose run of ranks [before, before + cnt) contains ``rank``."""
    return F.max(F.when((F.col("_before") <= rank) & (rank < F.col("_before") + F.col("_cnt")), F.col(value)))


def exact_quantiles(
    df: DataFrame, value: str, probabilities: Sequence[float], weight: str | None = None
) -> DataFrame:
    """One row with ``n`` and ``q_<i>`` for each probability: linear interpolation at (n − 1)·p.

    Rows are first collapsed to distinct values with counts (map-side combined, so a value
    held by a third of all rows costs no more than any other), and the values are then ranked.
    NULL values are ignored.  With no values every quantile is NULL.  With ``weight``, each
    row of ``df`` stands for that many rows (a table already collapsed to counts).
    """
    repeat = F.count(F.lit(1)) if weight is None else F.sum(weight)
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(repeat.cast("long").alias("_cnt"))
    ranked = with_running(counts, [value], "_cnt", "_before")
    n = ranked.agg(F.coalesce(F.sum("_cnt"), F.lit(0)).alias("n"))
    positions = []
    for i, p in enumerate(probabilities):
        pos = (F.col("n") - 1) * F.lit(float(p))
        positions += [pos.alias(f"_pos_{i}"), F.floor(pos).alias(f"_lo_{i}"), F.ceil(pos).alias(f"_hi_{i}")]
    targets = n.select("n", *positions)
    joined = ranked.crossJoin(F.broadcast(targets))
    aggs = [F.first("n").alias("n")]
    for i, _ in enumerate(probabilities):
        aggs += [
            _value_at(F.col(f"_lo_{i}"), value).alias(f"_vlo_{i}"),
            _value_at(F.col(f"_hi_{i}"), value).alias(f"_vhi_{i}"),
            F.first(f"_pos_{i}").alias(f"_pos_{i}"),
            F.first(f"_lo_{i}").alias(f"_lo_{i}"),
        ]
    picked = joined.groupBy().agg(*aggs)
    out = [F.coalesce(F.col("n"), F.lit(0)).alias("n")]
    for i, _ in enumerate(probabilities):
        lo, hi = F.col(f"_vlo_{i}").cast("double"), F.col(f"_vhi_{i}").cast("double")
        frac = F.col(f"_pos_{i}") - F.col(f"_lo_{i}")
        out.append((lo + (hi - lo) * frac).alias(f"q_{i}"))
    return picked.select(*out)


def exact_quantiles_by(
    df: DataFrame, group: str, value: str, probabilities: Sequence[float], weight: str | None = None
) -> DataFrame:
    """:func:`exact_quantiles` of every group at once: ``group, n, q_0, q_1, ...``.

    All groups are ranked in one pass over range partitions, so a group that holds most of the rows
    is spread over many tasks.  Groups without values have no row.
    """
    repeat = F.count(F.lit(1)) if weight is None else F.sum(weight)
    counts = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(repeat.cast("long").alias("_cnt"))
    ranked = with_running(counts, [group, value], "_cnt", "_earlier")
    sizes = ranked.groupBy(group).agg(F.min("_earlier").alias("_start"), F.sum("_cnt").alias("n"))
    placed = ranked.join(sizes, group).withColumn("_before", F.col("_earlier") - F.col("_start"))

    def quantile(p: float) -> Column:
        pos = (F.col("n") - 1) * F.lit(float(p))
        lo, hi = _value_at(F.floor(pos), value).cast("double"), _value_at(F.ceil(pos), value).cast("double")
        return lo + (hi - lo) * F.first(pos - F.floor(pos))

    return placed.groupBy(group).agg(F.first("n").alias("n"), *[quantile(p).alias(f"q_{i}") for i, p in enumerate(probabilities)])
