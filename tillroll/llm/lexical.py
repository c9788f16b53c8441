"""Ranked lexical search: the best documents for each query text, by the Best Position Algorithm.

One pass over the documents keeps, for each of them, its length and how often it holds the
queries' terms.  Each task then cuts its documents into shards.  In a shard every term has an
impact list: its documents, highest impact first.  A query reads the lists of its terms side by
side.  A document met for the first time is scored in full by direct access to all of them, which
also marks its place in each list as seen.  A list's best position ends the run of seen places at
its head, so no unseen document has more than the sum of the impacts right behind the best
positions.  Once that sum lies strictly below the k-th score found so far, the query is done with
the shard.

Scores are integers, so equal scores are true ties and go to the smaller id.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tillroll import runtime
from tillroll.llm.text import read_documents, utf8

# Terms are runs of ASCII letters and digits and of characters beyond ASCII; only A-Z is lower-cased.
FOLDED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
TOP = 10
# Shares of 100 by which a document's length, against the mean, dampens its term counts.
LENGTH_SHARE = 75
# Queries are answered in blocks of about so many bytes of text, which are sent to every task.
BLOCK_BYTES = 1 << 22
# A shard holds about so many pairs of document and term (some 60 bytes each while it is searched).
SHARD_PAIRS = 1 << 21
LAST_ID = 2**63 - 1


def terms(text: bytes) -> list[bytes]:
    return text.translate(FOLDED).split()


def query_blocks(items: DataFrame) -> Iterator[list[Row]]:
    """The distinct query rows, block by block; a text beyond the block size is a block of its own."""
    block, size = [], 0
    for item in items.select("item_id", utf8(F.col("text")).alias("text")).distinct().toLocalIterator():
        if block and size + len(item["text"]) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append(item)
        size += len(item["text"])
    if block:
        yield block


def count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, counts`` per document: its number of terms, and its counts of the numbered ones."""
    known = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value.get
        for batch in batches:
            lengths, found, counts, ends = [], [], [], [0]
            for text in batch.column(1):
                held = terms(text.as_buffer().to_pybytes())
                at = np.fromiter(map(number, held, repeat(-1)), np.int32, len(held))
                ids, times = np.unique(at[at >= 0], return_counts=True)
                lengths.append(len(held))
                found.append(ids)
                counts.append(times)
                ends.append(ends[-1] + len(ids))
            lists = [
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *x]), kind))
                for x, kind in ((found, pa.int32()), (counts, pa.int64()))
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), *lists], names=["doc_id", "n", "terms", "counts"]
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8(F.col("text")).alias("text"))
    return rows.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<long>")


def gathered(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of several slices, one after the other."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


class ImpactLists:
    """A shard's documents by term, highest impact first, with direct access by document."""

    def __init__(self, lengths: np.ndarray, held: np.ndarray, impacts: np.ndarray, n_terms: int):
        """``lengths``: distinct terms per document; ``held`` and ``impacts``: those terms, document by document."""
        docs = np.repeat(np.arange(len(lengths)), lengths)
        order = np.lexsort((-impacts, held))
        self.doc, self.impact = docs[order], impacts[order]
        self.start = np.searchsorted(held[order], np.arange(n_terms + 1))
        # The same pairs document by document: where each document begins, its terms, and their places above.
        self.first, self.lengths, self.held = np.cumsum(lengths) - lengths, lengths, held
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))
        self.seen = np.zeros(len(order), bool)
        self.scored = np.zeros(len(lengths), bool)

    def best(self, weights: np.ndarray, query: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores that hold the k best of the shard for a query.

        ``weights`` gives every term's weight in the query, ``query`` the terms of positive weight.
        ``floor`` is a score that k documents elsewhere reach already (0 if there are none).
        """
        lists = [(t, self.start[t], self.start[t + 1]) for t in query if self.start[t] < self.start[t + 1]]
        best = {t: start for t, start, _ in lists}
        found, scores, marked, depth, step = [], [], [], 0, 4 * k
        while lists:
            read = np.concatenate([self.doc[a + depth : min(a + depth + step, b)] for _, a, b in lists])
            new = np.unique(read[~self.scored[read]])
            if len(new):
                self.scored[new] = True
                pairs = gathered(self.first[new], self.lengths[new])
                weight = weights[self.held[pairs]]
                places = self.place[pairs]
                totals = np.add.reduceat(weight * self.impact[places], np.cumsum(self.lengths[new]) - self.lengths[new])
                places = places[weight > 0]
                self.seen[places] = True
                found, scores, marked = [*found, new], [*scores, totals], [*marked, places]
            depth, step = depth + step, 2 * step
            bound = 0
            for t, _, end in lists:
                unseen = best[t]
                while unseen < end and self.seen[unseen]:
                    ahead = self.seen[unseen : unseen + depth]
                    ahead = ahead[: end - unseen]
                    gap = int(ahead.argmin())
                    unseen += gap if not ahead[gap] else len(ahead)
                best[t] = unseen
                if unseen < end:
                    bound += int(weights[t]) * int(self.impact[unseen])
            ranked = np.concatenate(scores)
            if len(ranked) >= k:
                floor = max(floor, int(np.partition(ranked, len(ranked) - k)[len(ranked) - k]))
            if bound < floor or bound == 0:
                break
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        docs = np.concatenate(found)
        self.scored[docs] = False
        self.seen[np.concatenate(marked)] = False
        return docs, np.concatenate(scores)


def _shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows gathered until they hold about ``SHARD_PAIRS`` pairs."""
    held, pairs = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, 1024):
            held.append(batch.slice(start, 1024))
            pairs += len(held[-1].column("terms").flatten())
            if pairs >= SHARD_PAIRS:
                yield pa.Table.from_batches(held)
                held, pairs = [], 0
    if held:
        yield pa.Table.from_batches(held)


def best_positions(counted: DataFrame, queries: list[dict[int, int]], weights: np.ndarray, k: int) -> DataFrame:
    """``query, doc_id, score``: each task's k best documents for every query.

    ``counted`` has ``doc_id, dampening, terms, counts``; a query maps term numbers to how often it repeats them.
    """
    sent = counted.sparkSession.sparkContext.broadcast(([(np.array([*q], np.int64), np.array([*q.values()], np.int64)) for q in queries], weights))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weight = sent.value
        top = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(asked)
        own = np.zeros(len(weight), np.int64)
        for shard in _shards(batches):
            ids, dampening, held, counts = (shard.column(c).combine_chunks() for c in ("doc_id", "dampening", "terms", "counts"))
            ids, lengths = ids.to_numpy(), np.diff(held.offsets.to_numpy())
            ids, dampening, lengths = (x[lengths > 0] for x in (ids, dampening.to_numpy(), lengths))
            counts = counts.flatten().to_numpy()
            impacts = 1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(dampening, lengths))
            lists = ImpactLists(lengths, held.flatten().to_numpy(), impacts, len(weight))
            for i, (query, times) in enumerate(asked):
                own[query] = weight[query] * times
                old_ids, old_scores = top[i]
                docs, scores = lists.best(own, query[own[query] > 0], k, int(old_scores[-1]) if len(old_ids) == k else 0)
                own[query] = 0
                all_ids, scores = np.concatenate([old_ids, ids[docs]]), np.concatenate([old_scores, scores])
                order = np.lexsort((all_ids, -scores))[:k]
                top[i] = all_ids[order], scores[order]
        sizes = [len(x) for x, _ in top]
        if sum(sizes):
            columns = np.repeat(np.arange(len(top)), sizes), *map(np.concatenate, zip(*top))
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names=["query", "doc_id", "score"])

    return counted.mapInArrow(search, "query long, doc_id long, score long")


def _answer(docs: DataFrame, block: list[Row], kind: str, k: int) -> DataFrame:
    spark = docs.sparkSession
    held = [Counter(terms(item["text"])) for item in block]
    numbers = {t: i for i, t in enumerate(dict.fromkeys(t for q in held for t in q))}
    path = runtime.new_work_dir(spark, "terms")
    count_terms(docs, numbers).write.parquet(path)
    counted = spark.read.parquet(path)
    totals = counted.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    n_docs, n_terms = totals["docs"], totals["terms"]
    weights = np.zeros(len(numbers), np.int64)
    for term, holding in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))
    dampening = F.lit(100 - LENGTH_SHARE) + F.expr(f"({LENGTH_SHARE} * n * {n_docs}L) div {max(n_terms, 1)}L")
    rows = counted.select(F.coalesce("doc_id", F.lit(LAST_ID)).alias("doc_id"), dampening.alias("dampening"), "terms", "counts")
    found = best_positions(rows, [{numbers[t]: n for t, n in q.items()} for q in held], weights, k)
    ranked = found.where("score > 0").withColumn(
        "rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    )
    asked = spark.createDataFrame([(i, item["item_id"]) for i, item in enumerate(block)], f"query long, item_id {kind}")
    return ranked.where(F.col("rank") <= k).join(asked, "query").select(
        "item_id", "rank", F.nullif("doc_id", F.lit(LAST_ID)).alias("doc_id"), "score"
    )


def rank_documents(docs: DataFrame, items: DataFrame, k: int = TOP) -> DataFrame:
    """The k documents with the highest score above 0 for each query text: ``item_id, rank, doc_id, score``.

    ``items`` has ``item_id, text``.  Texts are read whole, however long.  NULL texts have no terms:
    such items get no rows, such documents are never found.  Equal scores rank by ascending
    ``doc_id``, NULL ids last.  Repeated documents keep a rank each; repeated items are answered
    once, and rows with one ``item_id`` but different texts are ranked apart.  Without documents or
    items the result is empty.  Further columns are ignored.
    """
    kind = items.schema["item_id"].dataType.simpleString()
    answers = [_answer(docs, block, kind, k) for block in query_blocks(items)]
    if not answers:
        return docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    found = answers[0]
    for more in answers[1:]:
        found = found.unionByName(more)
    return found


def documents_by_benchmark_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return rank_documents(read_documents(spark, tables_dir), read_documents(spark, tables_dir, "benchmark"))


runtime.ship_with_tasks(__name__)
