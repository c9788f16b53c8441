"""Benchmark decontamination: a set join that finds item-sized windows of benchmark texts in documents.

A benchmark item is cut into windows of consecutive words, and each window is the set of its word
shingles at their places.  One pass over the documents keeps only shingles that some window has.
Each window's shingles are then ordered by how rarely documents hold them, and only its rarest
ones (the prefix) are joined: a document that shares none of these can't hold enough of the window.
The place of a shared shingle gives the place of the whole window, which has to fit into the
document.  What is left is verified shingle by shingle over a stretch as long as the window.
"""

from __future__ import annotations

import math
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll import runtime
from tillroll.llm.text import read_documents

# Words are runs of ASCII letters and digits and of characters beyond ASCII; only A-Z is lower-cased.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
SHINGLE_WORDS = 5
# A bit table tells which shingles to keep: 64 bits per known shingle, within these bounds (8 kB to 8 MB).
LEAST_BITS, MOST_BITS = 1 << 16, 1 << 26


def benchmark_words(text: Column) -> Column:
    """The words of a text in order; NULL has none."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    folded = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    return F.array_remove(F.split(folded, BETWEEN_WORDS), "")


def item_windows(items: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """``item_id, window``: every ``width`` consecutive words of an item; a shorter item is one window."""
    held = items.select("item_id", benchmark_words(F.col("text")).alias("_words")).where(F.size("_words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("_words") - (width - 1), F.lit(1)))
    return held.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("_words", i, width))).alias("window")).distinct()


def window_shingles(windows: DataFrame) -> DataFrame:
    """``window, offset, shingle`` of every distinct window; one of few words is a single shingle."""
    starts = F.sequence(F.lit(1), F.greatest(F.size("window") - (SHINGLE_WORDS - 1), F.lit(1)))
    shingles = F.transform(starts, lambda i: F.array_join(F.slice("window", i, SHINGLE_WORDS), " "))
    return windows.select("window").distinct().select("window", F.posexplode(shingles).alias("offset", "shingle"))


def _bit(shingle_hash: Column, bits: int) -> Column:
    return shingle_hash.bitwiseAND(F.lit(bits - 1))


def _bit_table(shingles: DataFrame, bits: int) -> DataFrame:
    """One row: ``bits`` as an array of longs, with a bit set for every shingle."""
    at = _bit(F.xxhash64("shingle"), bits)
    one = F.call_function("shiftleft", F.lit(1).cast("long"), at.bitwiseAND(F.lit(63)).cast("int"))
    marked = shingles.select(F.shiftright(at, 6).alias("at"), one.alias("mark"))
    cells = marked.unionByName(shingles.sparkSession.range(bits // 64).select(F.col("id").alias("at"), F.lit(0).cast("long").alias("mark")))
    cells = cells.groupBy("at").agg(F.bit_or("mark").alias("mark"))
    return cells.agg(F.sort_array(F.collect_list(F.struct("at", "mark"))).getField("mark").alias("bits"))


def known_shingles(docs: DataFrame, shingles: DataFrame) -> DataFrame:
    """The places of documents at which a known shingle may begin, and every document's first place.

    Returns ``row, doc_id, n_words, at, shingles``, written once; ``row`` numbers the documents.  A
    few shingles slip through the bit table that are none of the known ones.
    """
    spark = docs.sparkSession
    known = shingles.select("shingle", F.size(F.split("shingle", " ")).alias("length")).distinct()
    by_length = {r["length"]: r["count"] for r in known.groupBy("length").count().collect()}
    bits = min(MOST_BITS, max(LEAST_BITS, 64 << math.ceil(math.log2(sum(by_length.values()) + 1))))
    table = _bit_table(known, bits).scalar()

    def shingle(length: int) -> Column:
        return F.array_join(F.slice("_words", F.col("at") + 1, length), " ")

    def held(length: int) -> Column:
        at = _bit(F.xxhash64(shingle(length)), bits)
        marked = F.getbit(F.get(table, F.shiftright(at, 6).cast("int")), at.bitwiseAND(F.lit(63)).cast("int")) == 1
        return (F.col("at") + length <= F.size("_words")) & marked

    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", benchmark_words(F.col("text")).alias("_words")
    )
    places = texts.select("row", "doc_id", "_words", F.posexplode_outer("_words").alias("at", "_word"))
    kept = places.where(reduce(Column.__or__, map(held, by_length), F.coalesce("at", F.lit(0)) == 0))
    # Expressions that leave generated code would copy the whole text for every place.
    found = F.array_remove(F.array(F.lit(""), *[F.when(held(n), shingle(n)).otherwise("") for n in by_length]), "")
    path = runtime.new_work_dir(spark, "shingles")
    kept.select("row", "doc_id", F.size("_words").cast("long").alias("n_words"), "at", found.alias("shingles")).write.parquet(path)
    return spark.read.parquet(path)


def _prefixes(shingles: DataFrame, held: DataFrame, containment: float) -> DataFrame:
    """``window, offset, shingle, needed``: of each window the rarest shingles, one of which any match must have."""
    counts = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("_held"))
    ranked = shingles.join(counts, "shingle", "left").select(
        "*",
        F.row_number().over(Window.partitionBy("window").orderBy(F.coalesce("_held", F.lit(0)), "shingle", "offset")).alias("_rank"),
        F.ceil(F.count(F.lit(1)).over(Window.partitionBy("window")) * F.lit(containment)).alias("needed"),
        F.count(F.lit(1)).over(Window.partitionBy("window")).alias("_all"),
    )
    return ranked.where(F.col("_rank") <= F.col("_all") - F.col("needed") + 1).select("window", "offset", "shingle", "needed")


def _matches(known: DataFrame, shingles: DataFrame, containment: float) -> DataFrame:
    """``row, window, start``: where a document holds enough of a window's shingles in their places."""
    held = known.select("row", "n_words", "at", F.explode("shingles").alias("shingle"))
    begins = F.col("at") - F.col("offset")
    candidates = (
        held.join(_prefixes(shingles, held, containment), "shingle")
        .where((begins >= 0) & (begins + F.size("window") <= F.col("n_words")))
        .select("row", "window", begins.alias("start"), "needed")
        .distinct()
    )
    places = candidates.join(shingles, "window").select("*", (F.col("start") + F.col("offset")).alias("at"))
    return (
        places.join(held.select("row", "at", "shingle"), ["row", "at", "shingle"])
        .groupBy("row", "window", "start", "needed")
        .agg(F.count(F.lit(1)).alias("_shared"))
        .where(F.col("_shared") >= F.col("needed"))
        .select("row", "window", "start")
    )


def find_passages(docs: DataFrame, items: DataFrame, width: int = WINDOW_WORDS, containment: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """All documents, and the stretches of them that hold a window of a benchmark item.

    The first result is ``row, doc_id, n_words``; the second ``row, item_id, start, length``, in
    words from 0.  With ``containment`` 1 a stretch equals the window word by word; below, that share
    of its shingles has to stand in place, so replaced words are forgiven.

    NULL texts have no words.  Texts are read whole, however long.  Repeated documents have a row
    each; repeated items count once.  Without items nothing is found.  Further columns are ignored.
    """
    windows = item_windows(items, width)
    shingles = window_shingles(windows)
    known = known_shingles(docs, shingles)
    found = _matches(known, shingles, containment).join(windows, "window")
    all_docs = known.where(F.coalesce("at", F.lit(0)) == 0).select("row", "doc_id", F.greatest("n_words", F.lit(0)).alias("n_words"))
    return all_docs, found.select("row", "item_id", "start", F.size("window").alias("length"))


def judge_contamination(docs: DataFrame, items: DataFrame, width: int = WINDOW_WORDS, containment: float = 1.0) -> DataFrame:
    """Per document: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``.

    ``n_hit`` counts the words inside passages, ``n_items`` the items that they come from;
    ``items_sha256`` digests those items' ids, sorted as strings and joined by commas.  Odd rows are
    treated as :func:`find_passages` says; items without an id mark words but aren't listed.
    """
    all_docs, passages = find_passages(docs, items, width, containment)
    path = runtime.new_work_dir(docs.sparkSession, "passages")
    passages.write.parquet(path)
    passages = docs.sparkSession.read.schema(passages.schema).parquet(path)
    words = F.explode(F.sequence("start", F.col("start") + F.col("length") - 1))
    hits = passages.select("row", "start", "length").distinct().select("row", words.alias("_at")).distinct()
    hits = hits.groupBy("row").agg(F.count(F.lit(1)).alias("n_hit"))
    listed = passages.groupBy("row").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("_items"))
    ids = F.coalesce("_items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return all_docs.join(hits, "row", "left").join(listed, "row", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items."""
    return judge_contamination(read_documents(spark, tables_dir), read_documents(spark, tables_dir, "benchmark"))
