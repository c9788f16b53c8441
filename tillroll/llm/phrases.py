"""Phrase collocations: frequent runs of two to four words that hold together, per language.

Frequent words are numbered by how often they occur, so that small numbers are common.  Bands of
numbers that double in width cut the square of all pairs of neighbours into tiles, each with a
similar share of the text.  In the tile of the most common words every pair has an address of its
own and is counted by one dense ``bincount``; in the others pairs are sorted and counted as
coordinates.  Frequent pairs are then numbered by frequency in turn.  Two pairs that overlap in a
word are a run of three, two of those a run of four, so the same step counts them all.

Tasks work on bundles of texts.  A bundle keeps its words as numbers of its own; joins bring the
common numbers of just those words and pairs that it holds, so no task needs the whole vocabulary.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll import runtime
from tillroll.llm.text import read_documents, utf8
from tillroll.operators.ranking import with_global_rank

# Line breaks stand for the characters that end a piece; tabs and spaces part words; only A-Z is lower-cased.
MARKED = bytes(10 if c in b".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else c for c in range(256)).lower()
LEAST_COUNT = 30
LONGEST = 4
TOP = 2000
# A phrase goes if a longer one around it occurs at least this percent as often.
COVERED_PERCENT = 80
SCORE_SCALE = 2_000_000
NO_LANGUAGE = "und"
# Words per bundle; a longer text is a bundle of its own.
BUNDLE_WORDS = 1 << 20
# The first band holds the numbers of so many bits; each further band is as wide as all before it.
TILE_BITS = 10
# Tiles are cut into more slices the more words there are, so that none outgrows a task.
SLICE_WORDS = 1 << 26


def packed(ids: np.ndarray) -> bytes:
    """Numbers byte by byte, all lowest bytes first, without the upper bytes that none of them needs."""
    width = (int(ids.max(initial=1)).bit_length() + 7) // 8
    parts = np.ascontiguousarray(ids, "<i8").view(np.uint8).reshape(-1, 8)[:, :width]
    return bytes([width]) + parts.T.tobytes()


def unpacked(data: pa.Scalar) -> np.ndarray:
    parts = np.frombuffer(data.as_buffer(), np.uint8)
    width = int(parts[0])
    ids = np.zeros(((len(parts) - 1) // width, 8), np.uint8)
    ids[:, :width] = parts[1:].reshape(width, -1).T
    return ids.view("<i8").ravel()


def bundle_texts(docs: DataFrame) -> DataFrame:
    """``bundle, lang, codes, words, counts``: texts of a language as numbers into the bundle's own words.

    Word k has the number k + 1; 0 stands between pieces.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        gap = np.zeros(1, np.int32)

        def numbering() -> dict[bytes, int]:
            codes = defaultdict()
            codes.default_factory = codes.__len__
            codes[b"\n"], codes[b""] = 0, 1
            return codes

        def bundles() -> Iterator[pa.RecordBatch]:
            nonlocal number
            for lang, (codes, parts) in held.items():
                at = np.concatenate(parts)
                at = np.maximum(at[at != 1] - 1, 0)
                counts = np.bincount(at, minlength=len(codes) - 1)[1:]
                columns = [[number], [lang], [packed(at)], [list(codes)[2:]], [counts]]
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds)], names=names)
                number += 1

        names = ["bundle", "lang", "codes", "words", "counts"]
        kinds = [pa.int64(), pa.string(), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.int64())]
        held, size = defaultdict(lambda: (numbering(), [])), 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = text.as_buffer().to_pybytes().translate(MARKED).replace(b"\n", b" \n ").split(b" ")
                if size and size + len(found) > BUNDLE_WORDS:
                    yield from bundles()
                    held.clear()
                    size = 0
                codes, parts = held[lang]
                parts += [np.fromiter(map(codes.__getitem__, found), np.int32, len(found)), gap]
                size += len(found)
        yield from bundles()

    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), utf8(F.col("text")).alias("text"))
    return texts.mapInArrow(encode, "bundle long, lang string, codes binary, words array<binary>, counts array<long>")


def count_pairs(first: np.ndarray, second: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """The distinct pairs and how often each occurs; with ``times``, each given pair stands for so many."""
    head = (first | second) < 1 << TILE_BITS
    cells = np.bincount((first[head] << TILE_BITS) | second[head], None if times is None else times[head])
    filled = np.flatnonzero(cells)
    width = int(second.max(initial=0)) + 1
    pairs = first[~head] * width + second[~head]
    if times is None:
        pairs, counts = np.unique(pairs, return_counts=True)
    else:
        pairs, place = np.unique(pairs, return_inverse=True)
        counts = np.bincount(place, times[~head])
    return (
        np.concatenate([filled >> TILE_BITS, pairs // width]),
        np.concatenate([filled & ((1 << TILE_BITS) - 1), pairs % width]),
        np.concatenate([cells[filled], counts]).astype(np.int64),
    )


def _bands(ids: np.ndarray) -> np.ndarray:
    return np.maximum(np.frexp(ids)[1] - TILE_BITS, 0).astype(np.int64)


def _neighbours(ids: np.ndarray) -> np.ndarray:
    """The places at which a numbered phrase is followed by a numbered one."""
    return np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))


def _columns(data: Iterable[pa.Scalar]) -> np.ndarray:
    """Packed tables of three columns, one below the other."""
    return np.concatenate([unpacked(x).reshape(3, -1) for x in data], axis=1)


def pair_counts(sequences: DataFrame, slices: int) -> DataFrame:
    """``bundle, part, pairs``: neighbouring numbers and their counts in every bundle, by slice of a tile."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = unpacked(data)
                at = _neighbours(ids)
                pairs = np.stack(count_pairs(ids[at], ids[at + 1]))
                part = (_bands(pairs[0]) * 64 + _bands(pairs[1])) * slices + (31 * pairs[0] + pairs[1]) % slices
                order = np.argsort(part, kind="stable")
                parts, starts = np.unique(part[order], return_index=True)
                cut = [packed(x) for x in np.split(pairs[:, order], starts[1:], axis=1)] if len(parts) else []
                columns = [pa.array([bundle] * len(parts), pa.int64()), pa.array(parts), pa.array(cut, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["bundle", "part", "pairs"])

    return sequences.select("bundle", "ids").mapInArrow(count, "bundle long, part long, pairs binary")


def frequent_pairs(pairs: DataFrame) -> DataFrame:
    """``part, first, second, count`` of the pairs that all bundles together hold often enough."""

    def merge(table: pa.Table) -> pa.Table:
        found = np.stack(count_pairs(*_columns(table.column("pairs"))))
        found = found[:, found[2] >= LEAST_COUNT]
        part = np.full(found.shape[1], table.column("part")[0].as_py())
        return pa.table(dict(zip(("part", "first", "second", "count"), [part, *found])))

    return pairs.groupBy("part").applyInArrow(merge, "part long, first long, second long, count long")


def number_words(bundles: DataFrame, numbers: DataFrame) -> DataFrame:
    """``bundle, ids``: the texts in common numbers; 0 where a word has none.  ``numbers``: ``bundle, at, id``."""

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                codes = unpacked(batch.column(1)[row])
                common = np.zeros(codes.max(initial=0) + 1, np.int64)
                if known := batch.column(2)[row].values:
                    common[known.field("at").to_numpy()] = known.field("id").to_numpy()
                ids = pa.array([packed(common[codes])], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, 1), ids], names=["bundle", "ids"])

    known = numbers.groupBy("bundle").agg(F.collect_list(F.struct("at", "id")).alias("known"))
    return bundles.select("bundle", "codes").join(known, "bundle", "left").mapInArrow(number, "bundle long, ids binary")


def _looked_up(first: np.ndarray, second: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The numbers of the given pairs, 0 where ``known`` (first, second, number) has none."""
    width = int(max(second.max(initial=0), known[1].max(initial=0))) + 1
    pairs = known[0] * width + known[1]
    order = np.argsort(pairs)
    asked = first * width + second
    place = order[np.minimum(np.searchsorted(pairs, asked, sorter=order), len(pairs) - 1)]
    return np.where(pairs[place] == asked, known[2][place], 0)


def number_pairs(sequences: DataFrame, pairs: DataFrame, numbers: DataFrame) -> DataFrame:
    """``bundle, ids``: each place gets the number of the pair that begins there, 0 if it has none.

    ``pairs`` comes from :func:`pair_counts`; ``numbers`` has ``part, first, second, id``.
    """

    def common(held: pa.Table, numbered: pa.Table) -> pa.Table:
        bundles, found = [], []
        if held.num_rows and numbered.num_rows:
            known = np.stack([numbered.column(c).to_numpy() for c in ("first", "second", "id")])
            for bundle, data in zip(held.column("bundle").to_pylist(), held.column("pairs")):
                first, second, _ = _columns([data])
                ids = _looked_up(first, second, known)
                if ids.any():
                    bundles.append(bundle)
                    found.append(packed(np.stack([first, second, ids])[:, ids > 0]))
        return pa.table({"bundle": pa.array(bundles, pa.int64()), "known": pa.array(found, pa.binary())})

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids = unpacked(batch.column(1)[row])
                at = _neighbours(ids)
                out = np.zeros(len(ids), np.int64)
                out[at] = _looked_up(ids[at], ids[at + 1], _columns(batch.column(2)[row].values))
                result = pa.array([packed(out)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, 1), result], names=["bundle", "ids"])

    known = pairs.groupBy("part").cogroup(numbers.groupBy("part")).applyInArrow(common, "bundle long, known binary")
    known = known.groupBy("bundle").agg(F.collect_list("known").alias("known"))
    return sequences.join(known, "bundle").mapInArrow(number, "bundle long, ids binary")


def _ranked(phrases: DataFrame) -> DataFrame:
    """Phrases numbered from 1, the most frequent first."""
    return with_global_rank(phrases.withColumn("_rare", -F.col("count")), ["_rare", "lang", "phrase"], "id").drop("_rare")


def _joined(pairs: DataFrame, shorter: DataFrame, words: int) -> DataFrame:
    """Frequent pairs of phrases as phrases one word longer.

    ``starts`` and ``ends`` hold the counts of a phrase's first 1, 2, ... words and of its last ones.
    """
    head = shorter.select(F.col("id").alias("first"), "lang", F.col("phrase").alias("_head"), "starts")
    tail = shorter.select(F.col("id").alias("second"), F.substring_index("phrase", " ", -1).alias("_last"), "ends")
    return pairs.join(head, "first").join(tail, "second").select(
        "part",
        "first",
        "second",
        "lang",
        F.concat_ws(" ", "_head", "_last").alias("phrase"),
        "count",
        F.concat("starts", F.array("count")).alias("starts"),
        F.concat("ends", F.array("count")).alias("ends"),
        F.lit(words).alias("words"),
    )


def count_phrases(docs: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """``lang, n`` with all word occurrences, and the frequent phrases of 1, 2, ... words."""
    spark = docs.sparkSession
    folder = runtime.new_work_dir(spark, "phrases")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    bundles = stored(bundle_texts(docs), "texts")
    held = bundles.select("bundle", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "_held")).select(
        "bundle", "lang", (F.col("at") + 1).alias("at"), F.col("_held.words").cast("string").alias("phrase"), F.col("_held.counts").alias("count")
    )
    totals = held.groupBy("lang").agg(F.sum("count").alias("n"))
    words = held.groupBy("lang", "phrase").agg(F.sum("count").alias("count")).where(F.col("count") >= LEAST_COUNT)
    words = words.withColumns({"starts": F.array("count"), "ends": F.array("count"), "words": F.lit(1)})
    levels = [stored(_ranked(words), "1")]
    sequences = stored(number_words(bundles, held.join(levels[0].select("lang", "phrase", "id"), ["lang", "phrase"])), "ids-1")
    slices = 1 + (totals.agg(F.sum("n")).first()[0] or 0) // SLICE_WORDS
    for size in range(2, LONGEST + 1):
        pairs = stored(pair_counts(sequences, slices), f"pairs-{size}")
        levels.append(stored(_ranked(_joined(frequent_pairs(pairs), levels[-1], size)), str(size)))
        if size < LONGEST:
            numbers = levels[-1].select("part", "first", "second", "id")
            sequences = stored(number_pairs(sequences, pairs, numbers), f"ids-{size}")
    return totals, levels


def _scored(phrases: DataFrame) -> DataFrame:
    """``a, l, r, score`` at the cut where the parts hold together least; ties go to the first cut."""
    cuts = F.expr(
        f"""array_min(transform(sequence(1, words - 1), k -> struct(
              (CAST({SCORE_SCALE} AS DECIMAL(8, 0)) * CAST(count AS DECIMAL(19, 0)))
                div (CAST(starts[k - 1] AS DECIMAL(19, 0)) + CAST(ends[words - k - 1] AS DECIMAL(19, 0))) AS score,
              k AS cut, starts[k - 1] AS l, ends[words - k - 1] AS r)))"""
    )
    return phrases.withColumn("_cut", cuts).select("lang", "phrase", F.col("count").alias("a"), "_cut.l", "_cut.r", "_cut.score")


def mine_phrases(docs: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of every language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the weakest cut, ``n`` all words of the
    language; the score sets ``a`` against the parts.  A phrase inside a longer one that occurs nearly
    as often is left out.

    NULL texts count as empty, NULL languages as ``und``.  Texts are read whole, however long; repeated
    rows count each time; equal scores go by count, then by the phrase's bytes.  An empty table gives
    an empty result.  Further columns are ignored.
    """
    totals, levels = count_phrases(docs)
    kept = []
    for size in range(2, LONGEST + 1):
        phrases = levels[size - 1]
        if size < LONGEST:
            # A phrase inside one two words longer is inside one a word longer, which occurs at least as often.
            around = levels[size].select(F.explode(F.array("first", "second")).alias("id"), F.col("count").alias("_around"))
            around = around.groupBy("id").agg(F.max("_around").alias("_around"))
            phrases = phrases.join(around, "id", "left").where(
                100 * F.coalesce("_around", F.lit(0)) < COVERED_PERCENT * F.col("count")
            )
        kept.append(_scored(phrases))
    found = kept[0].unionByName(kept[1]).unionByName(kept[2])
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of every language in the documents."""
    return mine_phrases(read_documents(spark, tables_dir))


runtime.ship_with_tasks(__name__)
