"""Ranked lexical search against a scan of all documents."""

import collections
import math
import random
import re

import pytest

from tests.llm.rows import empty, odd_rows, table, words
from tillroll.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = {c: c + 32 for c in range(65, 91)}


def scanned(docs, items, k):
    """Every document scored for every item."""
    held = [(i, collections.Counter(TERM.findall((t or "").translate(FOLD)))) for i, t in docs]
    sizes = [sum(c.values()) for _, c in held]
    n_docs, n_terms = sum(s > 0 for s in sizes), sum(sizes)
    holding = collections.Counter(t for _, c in held for t in c)
    rows = []
    for item_id, text in items:
        scored = []
        for (i, counts), size in zip(held, sizes):
            m, score = 25 + 75 * size * n_docs // max(n_terms, 1), 0
            for t in TERM.findall((text or "").translate(FOLD)):
                if tf := counts[t]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                    score += weight * (1_000_000_000 * tf // (1000 * tf + 8 * m))
            if score > 0:
                scored.append((-score, math.inf if i is None else i))
        rows += [(item_id, r, None if i == math.inf else i, -s) for r, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return rows


def asked(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def found(docs, items, k=10):
    return sorted(map(tuple, lexical.rank_documents(docs, items, k).select("item_id", "rank", "doc_id", "score").collect()))


@pytest.mark.parametrize("shard", [lexical.SHARD_PAIRS, 300])
def test_ranking_equals_a_scan(spark, monkeypatch, shard):
    monkeypatch.setattr(lexical, "SHARD_PAIRS", shard)
    chance, pool = random.Random(5), words(1, 400)
    often = [1 / (1 + i) for i in range(len(pool))]
    texts = [", ".join(chance.choices(pool, often, k=chance.randint(1, 60))) for _ in range(700)]
    texts += texts[:40] + [texts[3].upper()] * 200
    items = [(i, " ".join(chance.choices(pool, often, k=12))) for i in range(15)] + [(15, texts[3] + " " + texts[3])]
    docs = table(spark, texts).repartition(3)
    assert found(docs, asked(spark, items)) == scanned(enumerate(texts), items, 10)
    assert found(docs, asked(spark, items), 3) == scanned(enumerate(texts), items, 3)


def test_ranking_in_blocks_of_queries(spark, monkeypatch):
    monkeypatch.setattr(lexical, "BLOCK_BYTES", 30)
    texts = ["red fish", "blue fish", "old red house", "É é x1"]
    items = [(1, "Red fish; red"), (2, "é X1 " * 20), (3, "nowhere"), (4, "fish")]
    assert found(table(spark, texts), asked(spark, items)) == scanned(enumerate(texts), items, 10)


def test_ranking_of_odd_rows(spark):
    docs = odd_rows(spark)
    items = [(1, "bake x"), (2, None), (3, ""), (4, "漢字 ß"), (5, docs.collect()[4]["text"]), (None, "one"), (1, "bake x")]
    expected = scanned([(r["doc_id"], r["text"]) for r in docs.collect()], items[:-1], 10)
    key = lambda r: tuple((x is None, x or 0) for x in r)
    got = lexical.rank_documents(docs, asked(spark, items).selectExpr("*", "'x' AS doc_id", "1 AS score")).collect()
    assert sorted(map(tuple, got), key=key) == sorted(expected, key=key)
    assert found(empty(spark), asked(spark, items[:1])) == [] and found(docs, asked(spark, [])) == []
