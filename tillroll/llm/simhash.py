"""Near-duplicate documents by SimHash fingerprints, searched with vantage-point trees.

Two 64-bit fingerprints within ``bits`` differing bits differ in at most ``bits // VIEWS`` bits of
one of ``VIEWS`` disjoint ranges of bits.  Each range has its own vantage-point tree: a node holds
a vantage point and a radius and parts fingerprints by their Hamming distance to it, and the
leaves are shards.  Every fingerprint lives in one shard per tree and also visits the shards that
the triangle inequality can't rule out.  Inside a shard visitors and residents are compared on
all 64 bits, so exactly the pairs within the limit are linked.  A shard that many near copies
fill is cut into cells, each a block of residents against a block of visitors.

One tree over all 64 bits prunes next to nothing: distances between unrelated fingerprints crowd
around 32, within the search radius of any boundary.  On a range the search radius is 1.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import runtime
from tillroll.llm.components import components
from tillroll.llm.text import hashed_sample, pickled_broadcast, read_documents, utf8

VIEWS = 3
# Average number of residents per shard, and the fingerprints (8 bytes each) on which trees are grown.
SHARD_FINGERPRINTS = 2048
TREE_SAMPLE = 1 << 17
# About as many residents, and as many visitors, are compared in one group; fuller shards are cut up.
CELL_FINGERPRINTS = 1 << 15
SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42


def fingerprint(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, repeats included; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(line[a : b - 1], HASH_SEED) for a, b in zip(starts, ends[min(width, len(words)) - 1 :])]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    over_half = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(over_half, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, row_key, fingerprint`` (as a signed long) of every document; ``row_key`` hashes id and text."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x.as_py(), width) for x in batch.column(2)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found.view(np.int64))], names=["doc_id", "row_key", "fingerprint"]
            )

    rows = docs.select("doc_id", row_key().alias("row_key"), utf8(F.col("text")).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(read, f"doc_id {kind}, row_key long, fingerprint long")


def row_key():
    return F.xxhash64("doc_id", "text")


class VantageTree:
    """A complete binary tree over one range of bits; its leaves are numbered shards."""

    def __init__(self, sample: np.ndarray, mask: int, depth: int, seed: int):
        self.mask, self.depth = np.uint64(mask), depth
        self.vantage = np.zeros(2**depth - 1, np.uint64)
        self.radius = np.zeros(2**depth - 1, np.int16)
        chance = np.random.default_rng(seed)
        parts = {0: sample}
        for node in range(2**depth - 1):
            part = parts.pop(node)
            pool = part if len(part) else sample
            self.vantage[node] = pool[chance.integers(len(pool))]
            near = self.distance(pool, self.vantage[node])
            cuts = np.unique(near)
            inside = np.searchsorted(np.sort(near), cuts)
            self.radius[node] = cuts[np.abs(inside - len(pool) / 2).argmin()]
            split = self.distance(part, self.vantage[node]) < self.radius[node]
            parts[2 * node + 1], parts[2 * node + 2] = part[split], part[~split]

    def distance(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count((a ^ b) & self.mask).astype(np.int16)

    def shards(self, points: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """``(row, shard)`` for every shard that may hold points within ``reach``; with 0, the own shard."""
        rows, nodes = np.arange(len(points)), np.zeros(len(points), np.int64)
        for _ in range(self.depth):
            far = self.distance(points[rows], self.vantage[nodes])
            inner, outer = far - reach < self.radius[nodes], far + reach >= self.radius[nodes]
            rows = np.concatenate([rows[inner], rows[outer]])
            nodes = np.concatenate([2 * nodes[inner] + 1, 2 * nodes[outer] + 2])
        return rows, nodes - (2**self.depth - 1)


def merged(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``roots`` after joining the sets of ``a[i]`` and ``b[i]``; a set's root is its smallest member."""
    a, b = roots[a], roots[b]
    while True:
        low, high = np.minimum(a, b), np.maximum(a, b)
        low, high = low[low < high], high[low < high]
        if not len(low):
            return roots
        parent = np.arange(len(roots))
        np.minimum.at(parent, high, low)
        while (parent[parent] != parent).any():
            parent = parent[parent]
        roots, a, b = parent[roots], parent[low], parent[high]


def links_in_cell(residents: np.ndarray, visitors: np.ndarray, bits: int, rows: int = 128) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``(point, root)`` that connect every visitor with the residents within ``bits`` of it.

    The result has at most one pair per point, however many points lie close together.
    """
    points = np.concatenate([residents, visitors])
    roots = np.arange(len(points))
    for start in range(0, len(visitors), rows):
        close = np.bitwise_count(visitors[start : start + rows, None] ^ residents) <= bits
        i, j = np.nonzero(close)
        roots = merged(roots, i + start + len(residents), j)
    linked = points != points[roots]
    return points[linked], points[roots[linked]]


def _spread(points: np.ndarray) -> np.ndarray:
    """A number below 2^32 per fingerprint that differs also where fingerprints share most bits."""
    return ((points * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.int64)


class ShardCells:
    """Cuts each shard into a grid of cells: ``rows`` of residents by ``columns`` of visitors.

    Each resident meets each visitor in one cell.  Most shards are one cell; one that a large
    group of near copies fills has many, so that no task compares the whole group.
    """

    def __init__(self, residents: np.ndarray, visitors: np.ndarray, size: int):
        self.rows, self.columns = -(-residents // size), -(-visitors // size)
        cells = self.rows * self.columns
        self.first = np.cumsum(cells) - cells

    def of_residents(self, points: np.ndarray, shards: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``(cells, points)``, once per column."""
        at = self.first[shards] + _spread(points) % self.rows[shards] * self.columns[shards]
        for column in range(int(self.columns[shards].max(initial=0))):
            there = self.columns[shards] > column
            yield at[there] + column, points[there]

    def of_visitors(self, points: np.ndarray, shards: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``(cells, points)``, once per row; shards without residents have none."""
        at = self.first[shards] + _spread(points) % self.columns[shards]
        for row in range(int(self.rows[shards].max(initial=0))):
            there = self.rows[shards] > row
            yield at[there] + row * self.columns[shards[there]], points[there]


def close_fingerprints(prints: DataFrame, bits: int = MAX_BITS, cell_size: int = CELL_FINGERPRINTS) -> DataFrame:
    """Links ``a, b`` between different fingerprints (column ``fingerprint``, distinct) that connect all within ``bits``."""
    sample = np.sort(hashed_sample(prints, "fingerprint", TREE_SAMPLE).toPandas()["fingerprint"].to_numpy(np.int64))
    edges = "a long, b long"
    if not len(sample):
        return prints.sparkSession.createDataFrame([], edges)
    depth = int(np.ceil(np.log2(max(1, prints.count() / SHARD_FINGERPRINTS))))
    depth = min(depth, int(np.log2(len(sample))))
    bounds = [64 * k // VIEWS for k in range(VIEWS + 1)]
    trees = [
        VantageTree(sample.view(np.uint64), (1 << high) - (1 << low), depth, seed)
        for seed, (low, high) in enumerate(zip(bounds, bounds[1:]))
    ]
    forest = pickled_broadcast(prints.sparkSession, trees)  # at most TREE_SAMPLE nodes each
    reach = bits // VIEWS

    def places(batch: pa.RecordBatch, trees: list[VantageTree]) -> Iterator[tuple[bool, np.ndarray, np.ndarray]]:
        """``(as residents, fingerprints, shards)``; the trees' shards are numbered one after the other."""
        points = batch.column(0).to_numpy().view(np.uint64)
        for view, tree in enumerate(trees):
            for resident in (True, False):
                rows, shards = tree.shards(points, 0 if resident else reach)
                yield resident, points[rows], shards + (view << depth)

    def tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, trees = np.zeros((2, VIEWS << depth), np.int64), pickle.loads(forest.value)
        for batch in batches:
            for resident, _, shards in places(batch, trees):
                counts[0 if resident else 1] += np.bincount(shards, minlength=VIEWS << depth)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts.ravel()[at])], names=["at", "n"])

    only = prints.select("fingerprint")
    found = only.mapInArrow(tally, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()  # two per shard
    sizes = np.zeros(2 * VIEWS << depth, np.int64)
    sizes[found["at"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    grid = pickled_broadcast(prints.sparkSession, ShardCells(*sizes.reshape(2, -1), cell_size))

    def route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, cut = pickle.loads(forest.value), pickle.loads(grid.value)
        for batch in batches:
            for resident, points, shards in places(batch, trees):
                deal = cut.of_residents if resident else cut.of_visitors
                for cells, some in deal(points, shards):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(cells), pa.array(some.view(np.int64)), pa.array(np.full(len(some), resident))],
                        names=["cell", "fingerprint", "resident"],
                    )

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        points, resident = cell["fingerprint"].to_numpy().view(np.uint64), cell["resident"].to_numpy()
        a, b = links_in_cell(points[resident], points[~resident], bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return only.mapInArrow(route, "cell long, fingerprint long, resident boolean").groupBy("cell").applyInPandas(compare, edges)


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, row_key, fingerprint, group`` of every document; ``group`` is one number per group of near copies.

    Documents are linked when their fingerprints differ in at most ``bits`` bits, and groups are
    the connected components.  NULL, empty and blank texts have fingerprint 0 and are linked like
    any other.  Repeated rows and NULL ids keep their rows; an empty table gives an empty result.
    """
    runtime.ensure_checkpoint_dir(docs.sparkSession)
    marked = with_fingerprints(docs, width).checkpoint()
    prints = marked.select("fingerprint").distinct().checkpoint()
    found = components(close_fingerprints(prints, bits))
    return marked.join(found, marked["fingerprint"] == found["node"], "left").select(
        "doc_id", "row_key", "fingerprint", F.coalesce("component", "fingerprint").alias("group")
    )


def without_near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """One document of each group of near copies, that with the smallest id (NULL last); the columns of ``docs``."""
    rows = near_duplicates(docs, width, bits)
    first = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("row_key"))).alias("_first")
    kept = rows.groupBy("group").agg(first).select(F.col("_first.row_key").alias("_row_key"))
    keyed = docs.withColumn("_row_key", row_key())
    return keyed.join(kept, "_row_key", "left_semi").dropDuplicates(["_row_key"]).select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and component of all documents; a component is named by its smallest ``doc_id``."""
    rows = near_duplicates(read_documents(spark, tables_dir))
    names = rows.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return rows.join(names, "group").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


runtime.ship_with_tasks(__name__)
