"""A document quality classifier on word vectors from random indexing.

Every word gets a fixed sparse random index vector; a word's vector is the sum of the index
vectors of its neighbours over the whole corpus (Kanerva et al., 2000).  A document is the mean
and the spread of its words' vectors.  A two-layer network learns the quality label from these,
and a temperature fitted on labelled documents that it has not seen calibrates its probabilities.

Words share a fixed number of slots by hash, so vectors take the same memory for any corpus.
"""

from __future__ import annotations

import pickle
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import runtime
from tillroll.llm.text import hashed_sample, pickled_broadcast, read_documents, utf8

SLOTS = 8192
GAP = SLOTS  # stands between texts: it adds nothing to its neighbours, and its own sums are dropped
DIMENSIONS = 32
FEATURES = 2 * DIMENSIONS + 2
INDEX_ENTRIES = 2  # non-zero entries of an index vector
WINDOW = 2  # neighbours on each side
HIDDEN = 48
# The network is fitted on about this many labelled documents at most, chosen by hashed id.
LABELLED_DOCUMENTS = 20_000
THRESHOLD = 0.3
SEED = 17

# Letter runs, digit runs, line ends and single other signs; letters outside ASCII are bytes from \x80.
_TOKEN = re.compile(rb"[A-Za-z\x80-\xff]+|[0-9]+|\n|[^\sA-Za-z0-9\x80-\xff]")


class Slots:
    """Maps the tokens of texts to slots, remembering those it has seen."""

    def __init__(self, room: int = 500_000):
        self.room, self.known = room, {}

    def __call__(self, text: bytes) -> np.ndarray:
        tokens = _TOKEN.findall(text)
        if len(self.known) > self.room:
            self.known.clear()
        for t in set(tokens):
            if t not in self.known:
                self.known[t] = zlib.crc32(t) % SLOTS
        return np.fromiter(map(self.known.__getitem__, tokens), np.int64, len(tokens))


def neighbour_sums(line: np.ndarray) -> np.ndarray:
    """For each slot (a row) the sum of the index vectors of its neighbours in a line of slots."""
    chance = np.random.default_rng(SEED)
    at = chance.integers(DIMENSIONS, size=(SLOTS + 1, INDEX_ENTRIES))
    sign = chance.choice([-1.0, 1.0], size=(SLOTS + 1, INDEX_ENTRIES))
    sign[GAP] = 0
    total = np.zeros((SLOTS + 1) * DIMENSIONS)
    for step in range(1, WINDOW + 1):
        for word, other in ((line[:-step], line[step:]), (line[step:], line[:-step])):
            for k in range(INDEX_ENTRIES):
                total += np.bincount(word * DIMENSIONS + at[other, k], sign[other, k], len(total))
    return total.reshape(-1, DIMENSIONS)[:SLOTS]


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit vectors of all slots, from the neighbours of every token of every text."""

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, total = Slots(), np.zeros((SLOTS, DIMENSIONS))
        waiting, held = [np.full(WINDOW, GAP)], 0
        for batch in batches:
            for text in batch.column(0):
                waiting += [slots(text.as_py()), np.full(WINDOW, GAP)]
                held += len(waiting[-2])
                if held > 500_000:
                    total += neighbour_sums(np.concatenate(waiting))
                    waiting, held = [np.full(WINDOW, GAP)], 0
        total = (total + neighbour_sums(np.concatenate(waiting))).ravel()
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells].astype(np.int64))], names=["cell", "n"])

    parts = docs.select(utf8(F.col("text")).alias("text")).mapInArrow(add_up, "cell long, n long")
    sums = parts.groupBy("cell").agg(F.sum("n").alias("n")).toPandas()  # at most SLOTS × DIMENSIONS rows
    vectors = np.zeros(SLOTS * DIMENSIONS)
    vectors[sums["cell"].to_numpy(np.int64)] = sums["n"].to_numpy(np.float64)
    vectors = vectors.reshape(SLOTS, DIMENSIONS)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def agreement(line: np.ndarray, vectors: np.ndarray, part: int = 50_000) -> tuple[float, float]:
    """Mean and standard deviation of the cosine between the vectors of adjacent words."""
    total, squares, pairs = 0.0, 0.0, max(len(line) - 1, 1)
    for start in range(0, len(line) - 1, part):
        some = vectors[line[start : start + part + 1]]
        cosines = np.einsum("ij,ij->i", some[:-1], some[1:])
        total += float(cosines.sum())
        squares += float(cosines @ cosines)
    return total / pairs, max(squares / pairs - (total / pairs) ** 2, 0) ** 0.5


def pooled(line: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The features of a line of slots: mean and spread of its vectors and their agreement; zeros if empty."""
    counts = np.bincount(line, minlength=SLOTS)
    there = np.flatnonzero(counts)
    if not len(there):
        return np.zeros(FEATURES, np.float32)
    share = (counts[there] / len(line)).astype(np.float32)
    mean = share @ vectors[there]
    spread = np.sqrt(np.maximum(share @ vectors[there] ** 2 - mean**2, 0))
    return np.concatenate([mean, spread, np.array(agreement(line, vectors), np.float32)])


@dataclass
class Network:
    """One hidden layer and a logistic output, with a temperature on the logit."""

    centre: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        hidden = np.maximum((x - self.centre) / self.scale @ self.w1 + self.b1, 0)
        return (hidden @ self.w2 + self.b2)[:, 0]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -500, 500)))


def log_loss(logits: np.ndarray, y: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - y * logits))


def fit_network(x: np.ndarray, y: np.ndarray, epochs: int = 60, batch: int = 128, rate: float = 0.003) -> Network:
    """Fit with Adam on four fifths of the rows, and the temperature on the rest."""
    chance = np.random.default_rng(SEED)
    x, y = x.astype(np.float64), y.astype(np.float64)
    order = chance.permutation(len(x))
    rest, used = order[: len(x) // 5], order[len(x) // 5 :]
    net = Network(
        centre=x[used].mean(0),
        scale=x[used].std(0) + 1e-6,
        w1=chance.normal(size=(x.shape[1], HIDDEN)) * np.sqrt(2 / x.shape[1]),
        b1=np.zeros(HIDDEN),
        w2=chance.normal(size=(HIDDEN, 1)) * np.sqrt(1 / HIDDEN),
        b2=np.zeros(1),
    )
    names = ("w1", "b1", "w2", "b2")
    first, second, step = {n: 0.0 for n in names}, {n: 0.0 for n in names}, 0
    for _ in range(epochs):
        chance.shuffle(used)
        for start in range(0, len(used), batch):
            rows = used[start : start + batch]
            inputs = (x[rows] - net.centre) / net.scale
            hidden = np.maximum(inputs @ net.w1 + net.b1, 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ net.w2 + net.b2, -500, 500))) - y[rows, None]) / len(rows)
            back = (error @ net.w2.T) * (hidden > 0)
            slopes = {
                "w2": hidden.T @ error + 1e-4 * net.w2, "b2": error.sum(0),
                "w1": inputs.T @ back + 1e-4 * net.w1, "b1": back.sum(0),
            }
            step += 1
            for n in names:
                first[n] = 0.9 * first[n] + 0.1 * slopes[n]
                second[n] = 0.999 * second[n] + 0.001 * slopes[n] ** 2
                move = first[n] / (1 - 0.9**step) / (np.sqrt(second[n] / (1 - 0.999**step)) + 1e-8)
                setattr(net, n, getattr(net, n) - rate * move)
    if len(rest):
        logits = net.logits(x[rest])
        net.temperature = min(np.geomspace(0.25, 8, 61), key=lambda t: log_loss(logits / t, y[rest]))
    return net


@dataclass
class QualityModel:
    vectors: np.ndarray
    network: Network | None  # None if there was nothing to learn from


def in_test_fold(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document's label is kept out of training; that of a NULL id always is."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(True))


def _features(docs: DataFrame, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of a bounded table ``label, text``."""

    def pool(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = Slots()
        for batch in batches:
            rows = [pooled(slots(t.as_py()), vectors).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], names=["label", "features"])

    found = docs.select("label", "text").mapInArrow(pool, "label int, features binary").toPandas()
    x = np.frombuffer(b"".join(bytes(f) for f in found["features"]), np.float32).reshape(-1, FEATURES)
    y = found["label"].to_numpy(np.int64)
    order = np.lexsort((*x.T, y))  # the fit doesn't depend on the order in which rows arrive
    return x[order], y[order]


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Word vectors from all of ``docs``; the network from labelled documents outside the test fold.

    ``labels`` has ``doc_id`` and ``quality`` (1: good).  A document with several labels counts as
    good only if all say so.
    """
    vectors = word_vectors(docs)
    known = labels.where(F.col("quality").isNotNull() & ~in_test_fold(F.col("doc_id")))
    usable = (
        known.groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    chosen = hashed_sample(usable, "doc_id", LABELLED_DOCUMENTS)
    texts = docs.select("doc_id", utf8(F.col("text")).alias("text")).join(F.broadcast(chosen), "doc_id")
    x, y = _features(texts, vectors)
    return QualityModel(vectors, fit_network(x, y) if len(np.unique(y)) > 1 else None)


def with_quality(docs: DataFrame, model: QualityModel, score: str = "score") -> DataFrame:
    """``docs`` with the probability of good quality in a new last column ``score``.

    NULL and empty texts are scored like any other, from zeros.  A model without a network, for
    lack of labels of both kinds, gives every text 1.
    """
    shared = pickled_broadcast(docs.sparkSession, model)  # a few megabytes, whatever the corpus

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, slots = pickle.loads(shared.value), Slots()
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            if model.network is None or not len(texts):
                found = np.ones(len(texts))
            else:
                found = model.network.probabilities(np.stack([pooled(slots(t.as_py()), model.vectors) for t in texts]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.float64())], schema=_scored(batch.schema))

    def _scored(schema: pa.Schema) -> pa.Schema:
        return pa.schema([*list(schema)[:-1], pa.field(score, pa.float64())])

    given = docs.withColumn(score, utf8(F.col("text")))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return given.mapInArrow(judge, f"{kinds}, `{score}` double")


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that the classifier finds good; the columns of ``docs``."""
    scored = with_quality(docs, train_quality_model(docs, labels), "_quality_score")
    return scored.where(F.col("_quality_score") >= threshold).select(*docs.columns)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calibrated quality probabilities of all documents."""
    docs = read_documents(spark, tables_dir)
    model = train_quality_model(docs, read_documents(spark, tables_dir, "labels"))
    return with_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", in_test_fold(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


runtime.ship_with_tasks(__name__)
