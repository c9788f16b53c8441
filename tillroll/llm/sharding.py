"""A reproducible shuffle of documents into shards, from a keyed permutation of row numbers.

Documents get global row numbers 0 … n − 1.  A four-round Feistel network over pairs
(row // b, row % b), with a·b just above n, permutes them; results of n or more are permuted
again until they fall below n (cycle walking).  The permuted number p gives shard ``p % shards``
and slot ``p // shards``, so shard sizes differ by at most one and slots have no gaps.  Where a
row goes, and which row sits in a slot, follow from (row number, n, seed) alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.text import read_documents, utf8

# Row numbers are assigned bucket by bucket; the buckets' counts are the only broadcast table.
NUMBERING_BUCKETS = 4096
# A walk leaves [0, n) with probability below 1/sqrt(n) per step; this many steps never happen.
WALK_STEPS = 64


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _sides(n: Column) -> tuple[Column, Column]:
    a = F.ceil(F.sqrt(n.cast("double"))).cast("long")
    return a, _div(n + a - 1, a)


def _mix(half: Column, round_no: int, seed: int, modulus: Column) -> Column:
    return F.pmod(F.xxhash64(half, F.lit(round_no), F.lit(seed)), modulus)


def _forward(x: Column, n: Column, seed: int) -> Column:
    a, b = _sides(n)
    left, right = _div(x, b), x % b
    left = (left + _mix(right, 0, seed, a)) % a
    right = (right + _mix(left, 1, seed, b)) % b
    left = (left + _mix(right, 2, seed, a)) % a
    right = (right + _mix(left, 3, seed, b)) % b
    return left * b + right


def _backward(x: Column, n: Column, seed: int) -> Column:
    a, b = _sides(n)
    left, right = _div(x, b), x % b
    right = F.pmod(right - _mix(left, 3, seed, b), b)
    left = F.pmod(left - _mix(right, 2, seed, a), a)
    right = F.pmod(right - _mix(left, 1, seed, b), b)
    left = F.pmod(left - _mix(right, 0, seed, a), a)
    return left * b + right


def _walk(x: Column, n: Column, seed: int, step) -> Column:
    first = step(x, n, seed)
    steps = F.sequence(F.lit(1), F.lit(WALK_STEPS))
    again = F.aggregate(steps, first, lambda p, _: F.when(p < n, p).otherwise(step(p, n, seed)))
    landed = F.when(again < n, again).otherwise(F.raise_error(F.lit("the permutation's walk did not end")))
    return F.when(first < n, first).otherwise(landed)


def permuted(row: Column, n: Column, seed: int) -> Column:
    """Where row number ``row`` of ``n`` (both long) goes: a permutation of 0 … n − 1."""
    return _walk(row, n, seed, _forward)


def row_at(position: Column, n: Column, seed: int) -> Column:
    """The row number that ``permuted`` sends to ``position``."""
    return _walk(position, n, seed, _backward)


def numbered(rows: DataFrame, key: str, ties: list[str], row: str, total: str) -> DataFrame:
    """Add ``row`` = 0 … n − 1 and ``total`` = n.

    Rows are ordered by a hash bucket of ``key``, then by ``key`` and ``ties``; the order depends
    on the rows alone.  Counts per bucket give each bucket's first number, so no task sees more
    than its buckets, and the counting scan reads the key column only.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(NUMBERING_BUCKETS))
    counts = rows.select(bucket.alias("_bucket")).groupBy("_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = counts.select(
        "_bucket",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"),
        F.sum("_rows").over(everything).alias(total),
    )
    in_bucket = F.row_number().over(Window.partitionBy("_bucket").orderBy(key, *ties))
    return (
        rows.withColumn("_bucket", bucket)
        .withColumn("_in_bucket", in_bucket)
        .join(F.broadcast(starts), "_bucket")
        .withColumn(row, F.col("_start") + F.col("_in_bucket") - 1)
        .drop("_bucket", "_in_bucket", "_start")
    )


def shard_documents(docs: DataFrame, shards: int = 16, seed: int = 20_240) -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the text's UTF-8 bytes plus 1 (a NULL text has none).  Documents with a NULL or
    repeated ``doc_id`` are numbered like any other; identical rows are interchangeable.  An
    empty table gives an empty result; further columns of ``docs`` are ignored.
    """
    data = utf8(F.col("text"))
    rows = docs.select("doc_id", (F.octet_length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"))
    placed = numbered(rows, "doc_id", ["text_crc32", "size"], "_row", "_total")
    position = permuted(F.col("_row"), F.col("_total"), seed)
    return placed.withColumn("_position", position).select(
        "doc_id",
        "size",
        "text_crc32",
        (F.col("_position") % shards).cast("int").alias("shard"),
        _div(F.col("_position"), F.lit(shards)).alias("slot"),
    )


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sixteen shards whose row counts differ by at most one."""
    placed = shard_documents(read_documents(spark, tables_dir))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
