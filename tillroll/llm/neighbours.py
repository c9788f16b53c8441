"""Approximate nearest neighbours by largest inner product, with multiprobe p-stable hashing.

Each table projects vectors on Gaussian directions and cuts every projection into cells; a bucket
is a combination of cells (Datar et al., 2004).  Vectors get one more coordinate, after which the
largest inner product is the smallest Euclidean distance.  For a query, the chance that a
neighbour at the typical distance falls into a bucket follows from how far the query's
projections lie from the cells' bounds.  Buckets are visited in the order of that chance (Lv et
al., 2007) until their chances add up to a target, which is measured on sample queries whose true
neighbours are known.  Candidates of all tables are ranked by their exact inner product.

Buckets are dealt to shards of bounded size, and a query goes to the shards with buckets that it
visits.  Equal vectors are searched once.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll import runtime
from tillroll.llm.text import hashed_sample, pickled_broadcast, read_documents

TABLES = 2
PROJECTIONS = 8
CELLS = 3  # of each projection: below, inside and above a strip
STRIP = 2.0  # its width, in standard deviations of a projection
SHARD_VECTORS = 8192
# The visiting depth is fitted on this many queries, so that this share of their neighbours is reached.
SAMPLE_QUERIES = 128
REACHED = 0.97
SEED = 5


def _normal(x: np.ndarray) -> np.ndarray:
    """The normal distribution function, to about 1e-7 (Abramowitz and Stegun 7.1.26)."""
    z = np.abs(x) / np.sqrt(2)
    t = 1 / (1 + 0.3275911 * z)
    poly = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429))))
    return np.where(x >= 0, 1 - poly * np.exp(-z * z) / 2, poly * np.exp(-z * z) / 2)


@dataclass
class ProbeIndex:
    """Directions and offsets of all tables and, once known, their occupied buckets and shards."""

    directions: np.ndarray  # table, coordinate, projection
    offsets: np.ndarray  # table, projection
    longest: float
    distance: float = 1.0
    target: float = 1.0
    buckets: tuple[np.ndarray, ...] = ()
    shards: tuple[np.ndarray, ...] = ()  # first shard of each bucket
    parts: tuple[np.ndarray, ...] = ()  # shards that share the bucket's vectors
    sizes: tuple[np.ndarray, ...] = ()  # vectors in each bucket
    least: int = 1  # vectors that every query must meet, if there are as many

    def projections(self, table: int, vectors: np.ndarray, query: bool) -> np.ndarray:
        length = np.linalg.norm(vectors, axis=1, keepdims=True)
        unit = vectors / (length if query else self.longest)
        rest = np.zeros_like(length) if query else np.sqrt(np.maximum(1 - (length / self.longest) ** 2, 0))
        return np.hstack([unit, rest]) @ self.directions[table] + self.offsets[table]

    def bucket(self, table: int, vectors: np.ndarray) -> np.ndarray:
        cells = np.digitize(self.projections(table, vectors, query=False), [0.0, STRIP])
        return cells @ CELLS ** np.arange(PROJECTIONS)

    def chances(self, table: int, queries: np.ndarray) -> np.ndarray:
        """For each query and occupied bucket the chance that a neighbour lies there."""
        at = self.projections(table, queries, query=True)
        below, above = _normal(-at / self.distance), _normal((at - STRIP) / self.distance)
        cells = np.stack([below, 1 - below - above, above], axis=2)
        found = np.ones((len(queries), len(self.buckets[table])))
        for k in range(PROJECTIONS):
            found *= cells[:, k, self.buckets[table] // CELLS**k % CELLS]
        return found

    def depth(self, table: int, queries: np.ndarray) -> np.ndarray:
        """For each query and bucket the share of the chances that buckets before it, in order of chance, have.

        It is 0 as long as the buckets before hold fewer than ``least`` vectors: those are always visited.
        """
        chances = self.chances(table, queries)
        order = np.argsort(-chances, axis=1, kind="stable")
        sorted_chances = np.take_along_axis(chances, order, axis=1)
        before = np.cumsum(sorted_chances, axis=1) - sorted_chances
        sizes = self.sizes[table][order]
        share = before / np.maximum(chances.sum(1, keepdims=True), 1e-300)
        depth = np.empty_like(chances)
        np.put_along_axis(depth, order, np.where(np.cumsum(sizes, axis=1) - sizes < self.least, 0, share), axis=1)
        return depth


def _matrix(rows: Iterable[bytes]) -> np.ndarray:
    return np.stack([np.frombuffer(r, np.float64) for r in rows])


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector`` (doubles) of rows that can take part.

    NULL ids, NULL and zero vectors, and vectors with NULL or non-finite components are left out,
    as are those whose length isn't the table's most frequent one.  Repeated rows count once.
    """
    doubles = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = doubles.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    size = whole.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    sized = whole.where(F.size("vector") == (size["size"] if size else 0))
    return sized.withColumn("vector", F.transform("vector", lambda x: x + 0.0))  # -0.0 becomes 0.0


def _packed(vectors: DataFrame, column: str) -> DataFrame:
    """The array column ``vector`` as bytes in ``column``, which tasks read without conversion."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1)
            size = len(values.flatten()) // max(len(values), 1)
            rows = values.flatten().to_numpy().reshape(-1, max(size, 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([r.tobytes() for r in rows], pa.binary()), batch.column(2)], names=["key", column, "ids"]
            )

    return vectors.select("key", "vector", "ids").mapInArrow(pack, f"key long, {column} binary, ids array<long>")


def distinct_vectors(rows: DataFrame, ids: int) -> DataFrame:
    """``key, vector, ids``: each different vector once, with its ``ids`` smallest ids."""
    keyed = rows.withColumn("key", F.xxhash64("vector"))
    first = F.row_number().over(Window.partitionBy("key").orderBy("vec_id"))
    few = keyed.withColumn("_n", first).where(F.col("_n") <= ids)
    return few.groupBy("key").agg(F.first("vector").alias("vector"), F.array_sort(F.collect_set("vec_id")).alias("ids"))


def _best(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``count`` largest finite scores, and all that equal the last of them."""
    if scores.shape[1] > count:
        last = np.partition(scores, -count, axis=1)[:, -count, None]
        return np.nonzero((scores >= last) & np.isfinite(scores))
    return np.nonzero(np.isfinite(scores))


def _fit(index: DataFrame, queries: DataFrame, count: int) -> ProbeIndex | None:
    """Draw the tables, list the occupied buckets and measure how deep queries must look."""
    sample = hashed_sample(queries, "key", SAMPLE_QUERIES).toPandas().sort_values("key", ignore_index=True)
    if sample.empty:
        return None
    asked, keys = _matrix(sample["vector"]), sample["key"].to_numpy()

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        longest = max((np.linalg.norm(_matrix(b.column(1).to_pylist()), axis=1).max() for b in batches if b.num_rows), default=0.0)
        yield pa.RecordBatch.from_arrays([pa.array([longest])], names=["longest"])

    longest = index.mapInArrow(measure, "longest double").agg(F.max("longest")).first()[0]
    chance = np.random.default_rng(SEED)
    width = asked.shape[1] + 1
    fitted = ProbeIndex(
        chance.normal(size=(TABLES, width, PROJECTIONS)), chance.uniform(0, STRIP, size=(TABLES, PROJECTIONS)), longest, least=count + 1
    )

    def nearest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                there = _matrix(batch.column(1).to_pylist())
                scores = asked @ there.T
                scores[keys[:, None] == batch.column(0).to_numpy()] = -np.inf
                i, j = _best(scores, count)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(i), pa.array(scores[i, j]), batch.column(1).take(pa.array(j))], names=["query", "score", "vector"]
                )

    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vector"))
    true = index.mapInArrow(nearest, "query long, score double, vector binary").withColumn("_n", rank).where(F.col("_n") <= count)
    found = true.toPandas()  # at most SAMPLE_QUERIES × count rows

    def buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                there = _matrix(batch.column(1).to_pylist())
                for table in range(TABLES):
                    codes, counts = np.unique(fitted.bucket(table, there), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(codes), table)), pa.array(codes), pa.array(counts)], names=["t", "bucket", "n"]
                    )

    held = index.mapInArrow(buckets, "t long, bucket long, n long").groupBy("t", "bucket").agg(F.sum("n").alias("n"))
    held = held.toPandas().sort_values(["t", "bucket"])  # at most TABLES × CELLS^PROJECTIONS rows
    shard = 0
    for _, part in held.groupby("t"):
        sizes = part["n"].to_numpy()
        parts = -(-sizes // SHARD_VECTORS)
        # Small buckets share a shard; one that is larger than a shard is spread over several.
        first, filled = np.empty(len(sizes), np.int64), 0
        for i, size in enumerate(sizes):
            if filled and filled + size > SHARD_VECTORS:
                shard, filled = shard + 1, 0
            first[i] = shard
            filled += size
            if parts[i] > 1:
                shard, filled = shard + int(parts[i]), 0
        shard += 1
        fitted.buckets += (part["bucket"].to_numpy(np.int64),)
        fitted.shards += (first,)
        fitted.parts += (parts,)
        fitted.sizes += (sizes,)

    if len(found):
        near, query = _matrix(found["vector"]), found["query"].to_numpy()
        lengths = np.linalg.norm(asked, axis=1)[query]
        squares = 2 - 2 * found["score"].to_numpy() / (lengths * longest)
        fitted.distance = float(np.sqrt(max(squares.mean(), 1e-6)))
        reached = [
            fitted.depth(t, asked)[query, np.searchsorted(fitted.buckets[t], fitted.bucket(t, near))] for t in range(TABLES)
        ]
        fitted.target = float(np.quantile(np.min(reached, axis=0), REACHED))
    return fitted


def nearest_vectors(vectors: DataFrame, is_query: Column, count: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``count`` nearest rows found for every query row but itself.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on ``vec_id``.
    Nearest is the largest inner product in double precision; ties go to the smaller id.  A query
    visits buckets at least until it has met ``count`` others, or all there are.  See
    ``usable`` for rows that take no part.  Without usable rows the result is empty.
    """
    spark = vectors.sparkSession
    runtime.ensure_checkpoint_dir(spark)
    rows = usable(vectors)
    # A query drops itself from the list of its vector, so one more is kept.
    index = _packed(distinct_vectors(rows, count + 1), "vector").checkpoint()
    asking = rows.where(is_query).select(F.col("vec_id").alias("query_id"), F.xxhash64("vector").alias("query"))
    queries = index.join(asking.select(F.col("query").alias("key")).distinct(), "key", "left_semi").select("key", "vector")
    fitted = _fit(index, queries, count)
    if fitted is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    shared = pickled_broadcast(spark, fitted)
    blocks = -(-queries.count() // SHARD_VECTORS)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = pickle.loads(shared.value)
        for batch in batches:
            if not batch.num_rows:
                continue
            there, keys = _matrix(batch.column(1).to_pylist()), batch.column(0).to_numpy()
            for t in range(TABLES):
                at = np.searchsorted(fitted.buckets[t], fitted.bucket(t, there))
                shards = fitted.shards[t][at] + keys % fitted.parts[t][at]
                for block in range(blocks):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(shards), pa.array(np.full(len(at), block)), pa.array(np.full(len(at), t)), pa.array(at), batch.column(1), batch.column(2)],
                        names=["shard", "block", "t", "at", "vector", "ids"],
                    )

    def visit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = pickle.loads(shared.value)
        for batch in batches:
            asked, keys = _matrix(batch.column(1).to_pylist()) if batch.num_rows else None, batch.column(0).to_numpy()
            for start in range(0, batch.num_rows, 256):
                for t in range(TABLES):
                    query, at = np.nonzero(fitted.depth(t, asked[start : start + 256]) <= fitted.target)
                    goes = [
                        np.unique(np.stack([query[p < fitted.parts[t][at]], (fitted.shards[t][at] + p)[p < fitted.parts[t][at]]], 1), axis=0)
                        for p in range(int(fitted.parts[t].max()))
                    ]
                    query, shards = np.unique(np.concatenate(goes), axis=0).T
                    rows = pa.array(query + start)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(shards), pa.array(keys[query + start] % blocks), batch.column(0).take(rows), batch.column(1).take(rows)],
                        names=["shard", "block", "query", "vector"],
                    )

    def search(there: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        fitted = pickle.loads(shared.value)
        found = []
        if len(there) and len(asking):
            there = there.sort_values("at", kind="stable")
            vectors, at, t = _matrix(there["vector"]), there["at"].to_numpy(), int(there["t"].iloc[0])
            for start in range(0, len(asking), 256):
                some = asking.iloc[start : start + 256]
                asked = _matrix(some["vector"])
                scores = np.where(fitted.depth(t, asked)[:, at] <= fitted.target, asked @ vectors.T, -np.inf)
                i, j = _best(scores, count + 1)
                exact = np.einsum("ij,ij->i", asked[i], vectors[j])
                found.append(pd.DataFrame({"query": some["query"].to_numpy()[i], "score": exact, "ids": there["ids"].to_numpy()[j]}))
        return pd.concat(found) if found else pd.DataFrame({"query": [], "score": [], "ids": []})

    placed = index.mapInArrow(place, "shard long, block long, t long, at long, vector binary, ids array<long>")
    visiting = queries.mapInArrow(visit, "shard long, block long, query long, vector binary")
    met = placed.groupBy("shard", "block").cogroup(visiting.groupBy("shard", "block"))
    found = met.applyInPandas(search, "query long, score double, ids array<long>")
    each = found.select("query", "score", F.explode("ids").alias("vec_id")).groupBy("query", "vec_id").agg(F.max("score").alias("score"))
    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    best = each.withColumn("_n", F.row_number().over(nearest)).where(F.col("_n") <= count + 1)
    lists = best.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("_n", "vec_id", "score"))).alias("list"))
    others = F.slice(F.filter("list", lambda x: x["vec_id"] != F.col("query_id")), 1, count)
    return (
        asking.join(lists, "query")
        .select("query_id", F.posexplode(others).alias("at", "hit"))
        .select("query_id", (F.col("at") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"), F.col("hit.score").alias("score"))
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty nearest embeddings of every twentieth one."""
    return nearest_vectors(read_documents(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


runtime.ship_with_tasks(__name__)
