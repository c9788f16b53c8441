"""Phrases against counting every run of words."""

import collections
import random
import re

import numpy as np
import pytest

from tests.llm.rows import empty, odd_rows, words
from tillroll.llm import phrases

FOLD = {c: c + 32 for c in range(65, 91)}


def counted(docs, top=2000):
    n, runs = collections.Counter(), collections.Counter()
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", (text or "").translate(FOLD)):
            held = re.findall(r"[^ \t]+", piece)
            n[lang or "und"] += len(held)
            runs.update((lang or "und", tuple(held[i : i + k])) for k in range(1, 5) for i in range(len(held) - k + 1))
    found = {p: a for p, a in runs.items() if len(p[1]) > 1 and a >= 30}
    covered = set()
    for (lang, p), a in found.items():
        inside = {p[i : i + k] for k in range(2, len(p)) for i in range(len(p) - k + 1)}
        covered |= {(lang, q) for q in inside if 100 * a >= 80 * found[lang, q]}
    rows = collections.defaultdict(list)
    for (lang, p), a in found.items():
        if (lang, p) not in covered:
            cuts = [(runs[lang, p[:k]], runs[lang, p[k:]]) for k in range(1, len(p))]
            score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            rows[lang].append((-score, -a, " ".join(p).encode(), l, r))
    return sorted(
        (lang, rank, p.decode(), -a, l, r, n[lang], -s)
        for lang, held in rows.items() for rank, (s, a, p, l, r) in enumerate(sorted(held)[:top], 1)
    )


def mined(docs, **options):
    return sorted(map(tuple, phrases.mine_phrases(docs, **options).collect()))


@pytest.mark.parametrize("bundle", [phrases.BUNDLE_WORDS, 2000])
def test_phrases_equal_a_full_count(spark, monkeypatch, bundle):
    monkeypatch.setattr(phrases, "BUNDLE_WORDS", bundle)
    monkeypatch.setattr(phrases, "TILE_BITS", 3)
    monkeypatch.setattr(phrases, "SLICE_WORDS", 5000)
    chance, pool = random.Random(1), words(2, 60)
    often = [1 / (1 + i) for i in range(len(pool))]
    fixed = [pool[5:7], pool[20:23], pool[30:34], [pool[1], pool[1]]]
    docs = []
    for i in range(150):
        held = []
        while len(held) < 120:
            held += chance.choice(fixed) if chance.random() < 0.2 else chance.choices(pool, often)
            held[-1] += chance.choice([""] * 8 + [",", ". ", "\n", "\t"])
        docs.append((["en", "de", None][i % 3], " ".join(held).title()))
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "lang string, text string, id int, phrase string").repartition(3)
    expected = counted(docs)
    assert mined(table) == expected and len(expected) > 50
    assert mined(table, top=5) == counted(docs, 5)


def test_pairs_are_counted_the_same_in_dense_and_sparse_tiles():
    chance = np.random.default_rng(1)
    ids = np.minimum(chance.zipf(1.3, size=(2, 600_000)), 5_000)
    pairs = collections.Counter(zip(*ids.tolist()))
    once = phrases.count_pairs(*ids)
    twice = phrases.count_pairs(*np.concatenate([once, once], axis=1))
    assert {(a, b): n for a, b, n in zip(*map(np.ndarray.tolist, once))} == pairs
    assert {(a, b): n / 2 for a, b, n in zip(*map(np.ndarray.tolist, twice))} == pairs


def test_phrases_of_odd_rows(spark):
    docs = odd_rows(spark)
    assert mined(docs) == counted([(r["lang"], r["text"]) for r in docs.collect()])
    assert mined(empty(spark)) == []
