"""Mixing sources to target weights with a temperature on their token shares.

A source with share p of all tokens gets a weight in proportion to p^a.  An exponent below 1 lifts
small sources; it is bisected down until the weights reach a target entropy, but no further than
a limit on repetition allows.  The weights are realised in blocks: each block holds a source's
documents in a new pseudo-random order, and the last block ends when the source's token budget is
used up.  Unless a total budget is given, it is just large enough that no source loses a document.
"""

from __future__ import annotations

import math
import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll import runtime
from tillroll.llm.packing import with_token_counts
from tillroll.llm.text import read_documents, set_aside

# A block's order is cut into this many ranges, so that running totals never gather a source in one task.
ORDER_RANGES = 4096
_HALVINGS_PER_PASS = 5


@dataclass(frozen=True)
class MixingTarget:
    """``entropy``: of the weights, as a share of that of equal weights; ``repeats``: most uses of a document.

    ``budget``: tokens of the mixture; by default each source is used in full at least once.
    """

    entropy: float = 0.9
    repeats: float = 4.0
    budget: int | None = None
    seed: int = 11


def _source() -> Column:
    return F.coalesce(F.col("source"), F.lit(""))


def token_rows(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, _source, _key, tokens``; a document's tokens are those it is packed with, its end included.

    The rows are checkpointed, so that texts are tokenised once.
    """
    runtime.ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select("doc_id", _source().alias("_source"), _row_key().alias("_key"), "text")
    return with_token_counts(rows, tokenizer_path).checkpoint()


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _bisected(low: float, high: float, reached) -> float:
    """The largest exponent in [low, high] at which ``reached`` holds; it holds below some point.

    ``reached`` judges several exponents in one pass over the sources, so one pass halves the
    interval several times.
    """
    for _ in range(8):
        steps = 2**_HALVINGS_PER_PASS
        tried = [low + (high - low) * i / steps for i in range(steps + 1)]
        held = [a for a, ok in zip(tried, reached(tried)) if ok]
        if not held or held[-1] == high:
            return high if held else low
        low, high = held[-1], held[-1] + (high - low) / steps
    return low


def source_weights(rows: DataFrame, target: MixingTarget) -> DataFrame:
    """``_source, _source_tokens, weight, repeats`` for every source of ``token_rows``."""
    runtime.ensure_checkpoint_dir(rows.sparkSession)
    totals = rows.groupBy("_source").agg(F.sum("tokens").alias("_source_tokens")).checkpoint()
    size = totals.agg(F.sum("_source_tokens"), F.min("_source_tokens"), F.max("_source_tokens"), F.count(F.lit(1))).first()
    everything, least, most, sources = size
    if not sources:
        return totals.select("*", F.lit(1.0).alias("weight"), F.lit(1.0).alias("repeats"))
    share = F.log(F.col("_source_tokens") / F.lit(float(everything)))

    def sums(exponents: list[float]) -> list[tuple[float, float]]:
        """For each exponent the sum of p^a and the entropy of the weights."""
        found = totals.agg(*[x for a in exponents for x in (F.sum(F.exp(a * share)), F.sum(share * F.exp(a * share)))]).first()
        return [(z, math.log(z) - a * s / z) for a, z, s in zip(exponents, found[::2], found[1::2])]

    def most_repeats(a: float, z: float) -> float:
        if target.budget is None:
            return (most / least) ** (1 - a)
        return target.budget / everything * (least / everything) ** (a - 1) / z

    wanted = target.entropy * math.log(sources) - 1e-12
    exponent = _bisected(0.0, 1.0, lambda tried: [h >= wanted for _, h in sums(tried)])
    if most_repeats(exponent, sums([exponent])[0][0]) > target.repeats:
        over = _bisected(exponent, 1.0, lambda tried: [most_repeats(a, z) > target.repeats for a, (z, _) in zip(tried, sums(tried))])
        exponent = min(1.0, over + 1e-9)
    z = sums([exponent])[0][0]
    if target.budget is None:
        scale = (most / everything) ** (1 - exponent)
    else:
        scale = target.budget / everything / z
    return totals.select(
        "*",
        (F.exp(exponent * share) / z).alias("weight"),
        F.round(scale * F.exp((exponent - 1) * share), 9).alias("repeats"),
    )


def _order(block: Column, seed: int) -> Column:
    return F.xxhash64("_key", block, F.lit(seed))


def _stored(sources: DataFrame) -> DataFrame:
    """A table of sources, written so that the planner knows its size when it joins documents to it."""
    path = runtime.new_work_dir(sources.sparkSession, "sources")
    sources.write.parquet(path)
    return sources.sparkSession.read.schema(sources.schema).parquet(path)


def _scheduled(rows: DataFrame, weights: DataFrame, first_block: Column, target: MixingTarget) -> DataFrame:
    """Rows once per block from ``first_block`` on, with their token offset in the block, as far as budgets go."""
    uses = rows.join(weights, "_source").where(first_block < F.col("repeats"))
    last = F.ceil("repeats").cast("int") - 1
    uses = uses.withColumn("block", F.explode(F.sequence(first_block.cast("int"), last)))
    uses = uses.withColumn("_order", _order(F.col("block"), target.seed))
    uses = uses.withColumn("_range", F.shiftright("_order", 64 - int(math.log2(ORDER_RANGES))))
    sums = uses.groupBy("_source", "block", "_range").agg(F.sum("tokens").alias("_tokens"))
    earlier = Window.partitionBy("_source", "block").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("_source", "block", "_range", F.coalesce(F.sum("_tokens").over(earlier), F.lit(0)).alias("_start"))
    before = Window.partitionBy("_source", "block", "_range").orderBy("_order", "_key").rowsBetween(Window.unboundedPreceding, -1)
    placed = uses.withColumn("_before", F.coalesce(F.sum("tokens").over(before), F.lit(0))).join(
        starts, ["_source", "block", "_range"]
    )
    start = F.col("_start") + F.col("_before")
    return placed.withColumn("start", start).where(start < F.col("_source_tokens") * (F.col("repeats") - F.col("block")))


def mixing_schedule(docs: DataFrame, tokenizer_path: str, target: MixingTarget = MixingTarget()) -> DataFrame:
    """``doc_id, source, tokens, weight, block, start``: every use of every document.

    ``start`` is the number of tokens before the document in its source's block.  A NULL source
    is one more source, named by the empty text; NULL texts have one token.  Repeated rows and
    NULL ids are used like any other; an empty table gives an empty result.
    """
    rows = token_rows(docs, tokenizer_path)
    uses = _scheduled(rows, _stored(source_weights(rows, target)), F.lit(0), target)
    return uses.select("doc_id", F.col("_source").alias("source"), "tokens", "weight", "block", "start")


def mixed_documents(docs: DataFrame, tokenizer_path: str, target: MixingTarget = MixingTarget()) -> DataFrame:
    """The documents as often as the schedule uses them; the columns of ``docs``.

    Only the last, partial block of a source needs a decision per document.  It takes the first
    documents in the block's order, so a bound on that order per source is enough, and texts are
    never shuffled.
    """
    docs, given = set_aside(docs, ("doc_id", "text", "source"))
    rows = token_rows(docs, tokenizer_path)
    weights = _stored(source_weights(rows, target))
    whole = F.floor("repeats")
    last = _scheduled(rows, weights, whole, target).groupBy("_source").agg(F.max("_order").alias("_bound"))
    sources = weights.join(last, "_source", "left").select("_source", "repeats", "_bound")
    marked = docs.withColumns({"_source": _source(), "_key": _row_key()})
    known = marked.join(_stored(sources), "_source")
    in_last = F.coalesce(_order(whole.cast("int"), target.seed) <= F.col("_bound"), F.lit(False))
    times = whole.cast("int") + in_last.cast("int")
    return known.withColumn("_use", F.explode(F.array_repeat(F.lit(1), times))).select(*given)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mixing schedule of all documents."""
    return mixing_schedule(read_documents(spark, tables_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
