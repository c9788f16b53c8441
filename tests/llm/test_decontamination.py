"""Benchmark passages in documents against a search at every place."""

import hashlib
import random
import re

import pytest

from tests.llm.rows import empty, odd_rows, table, words
from tillroll.llm import decontamination as dc

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLD = {c: c + 32 for c in range(65, 91)}


def split(text):
    return WORD.findall((text or "").translate(FOLD))


def searched(docs, items, width=10):
    windows = {}
    for item_id, text in items:
        held = split(text)
        for i in range(max(len(held) - width, 0) + 1 if held else 0):
            windows.setdefault(tuple(held[i : i + width]), set()).add(item_id)
    rows = []
    for doc_id, text in docs:
        held, hit, found = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(held) - size + 1):
                if ids := windows.get(tuple(held[i : i + size])):
                    hit |= set(range(i, i + size))
                    found |= ids
        listed = ",".join(sorted(str(i) for i in found if i is not None))
        n_items = len(found - {None})
        rows.append((doc_id, len(held), len(hit), n_items, hashlib.sha256(listed.encode()).hexdigest(), bool(hit)))
    return sorted(rows, key=repr)


def judged(docs, items):
    return sorted(map(tuple, dc.judge_contamination(docs, items).collect()), key=repr)


@pytest.fixture(scope="module")
def planted():
    """Items, and documents that quote whole items, parts of them and near misses."""
    chance = random.Random(3)
    items = [(i, " ".join(words(i, chance.randint(12, 40)))) for i in range(30)]
    items += [(30, "Ba de"), (31, "wo"), (32, None), (33, "..."), (34, items[4][1]), (35, "a b " * 12), (7, " ".join(words(70, 15)))]
    texts = []
    for i in range(120):
        held = words(1000 + i, 60)
        quoted = split(items[chance.randrange(30)][1])
        start, length = chance.randrange(6), chance.randint(8, 20)
        held[20:20] = quoted[start : start + length]
        texts.append(", ".join(held).title())
    return texts + ["a b " * 9, "a b " * 4, "x BA-DE x", " ".join(split(items[0][1])[:10]), items[4][1] * 2], items


def test_passages_equal_a_search_at_every_place(spark, planted):
    texts, items = planted
    asked = spark.createDataFrame([(*i, "x", 1) for i in [*items, items[0]]], "item_id long, text string, window string, row int")
    expected = searched(enumerate(texts), items)
    assert judged(table(spark, texts), asked) == expected
    assert 60 < sum(r[-1] for r in expected) < 125


def test_replaced_words_are_forgiven_below_full_containment(spark):
    item = words(5, 12)
    changed = [*words(6, 20), *item[:10], "other", item[11], *words(7, 20)]
    unlike = [*words(8, 20), *item[:3], "other", *item[4:8], "other", *words(9, 20)]
    docs = table(spark, [" ".join(changed), " ".join(unlike), " ".join(item)])
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    all_docs, found = dc.find_passages(docs, items, width=12, containment=0.3)
    hits = {r["doc_id"]: r["start"] for r in found.join(all_docs, "row").collect()}
    assert hits == {0: 20, 2: 0}


def test_contamination_of_odd_rows(spark):
    docs = odd_rows(spark)
    items = [(1, "one"), (None, "漢字 x"), (3, docs.collect()[6]["text"])]
    asked = spark.createDataFrame(items, "item_id long, text string")
    assert judged(docs, asked) == searched([(r["doc_id"], r["text"]) for r in docs.collect()], items)
    assert judged(empty(spark), asked) == []
    assert {r[1:4] for r in judged(docs.where("doc_id = 3"), asked.where("false"))} == {(1, 0, 0)}
