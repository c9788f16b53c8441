"""Operators on documents against brute force on small rows."""

import collections
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.rows import empty, odd_rows, prose, table, words
from tillroll.llm import licenses, line_rules, mixing, packing, quality, sharding, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokenizer(name="byte_bpe_50k.tiktoken"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def same(left, right):
    return sorted(map(tuple, left), key=repr) == sorted(map(tuple, right), key=repr)


def measures(text):
    text = text or ""
    found = WORD.findall(text)
    triples = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
    counts = collections.Counter(triples)
    repeated = {i + k for i, t in enumerate(triples) if counts[t] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    symbols = sum(text.count(s) for s in "#*$%&|<>")
    return len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_document_measures_match_brute_force(spark):
    docs = odd_rows(spark).union(table(spark, ["a b c a b c a b", "x|y <b>\nx|y <b>\n \nq", "to be or to be or not to be"]))
    got = line_rules.judge_documents(docs)
    assert same(
        got.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect(),
        [(r["doc_id"], *measures(r["text"])) for r in docs.collect()],
    )


def test_lines_shared_by_a_host_are_cut_and_depleted_documents_rejected(spark):
    footer = " ".join(words(99, 14))
    texts = [prose(i, 96) + "\n" + footer.upper() for i in range(30)]
    shell = "\n".join([footer] * 5 + [" ".join(words(500, 9))])
    docs = table(spark, [*texts, shell + "\n" + " ".join(words(501, 8)), prose(77, 96) + "\n" + footer], sources={31: "b"})
    limits = line_rules.LineLimits(documents=20, repeated_percent=100)
    judged = {r["doc_id"]: r for r in line_rules.judge_documents(docs, limits).collect()}
    assert [i for i, r in judged.items() if not r["kept"]] == [30]
    assert judged[0]["n_removed_words"] == 14 and judged[31]["n_removed_words"] == 0
    cleaned = {r["doc_id"]: r for r in line_rules.cleaned_documents(docs, limits).collect()}
    assert cleaned[0]["text"] == prose(0, 96) and cleaned[0]["n_chars"] == len(prose(0, 96))
    assert cleaned[31]["text"].endswith(footer) and 30 not in cleaned


def test_further_documents_of_a_host_do_not_bring_a_shared_line_back(spark):
    text = F.concat(F.lit("page "), "id", F.when(F.col("id") < 60, "\nall rights reserved").otherwise(""))
    docs = spark.range(70_000).select(F.col("id").alias("doc_id"), text.alias("text"), F.lit("a").alias("source"))
    assert line_rules.judge_documents(docs).where("n_removed_lines = 1 AND n_removed_words = 3").count() == 60


def test_pages_of_one_template_are_distinct_documents(spark):
    shared = prose(8, 120).split("\n")
    pages = ["\n".join([*shared, " ".join(words(1000 + i, 12))]) for i in range(100)]
    judged = line_rules.judge_documents(table(spark, pages))
    assert judged.where("n_removed_lines = 10 AND NOT kept").count() == 100


def test_pages_made_of_shared_lines_alone_are_distinct_documents(spark):
    pool = prose(9, 360).split("\n")
    pages = ["\n".join(random.Random(i).sample(pool, 10)) for i in range(200)]
    judged = line_rules.judge_documents(table(spark, pages))
    assert judged.where("n_removed_lines = 10 AND NOT kept").count() == 200


def test_versions_of_one_document_do_not_reject_each_other(spark):
    lines = prose(5, 600).split("\n")
    texts = ["\n".join(line if k != i % 50 else f"edit{i} " + line for k, line in enumerate(lines)) for i in range(60)]
    judged = line_rules.judge_documents(table(spark, texts + [texts[0]] * 60))
    assert judged.where("kept").count() == 120


def brute_fingerprint(text):
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(found[i : i + 4]), 42) for i in range(max(1, len(found) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark):
    base = words(7, 400)
    near = [" ".join(base[:i] + ["new"] + base[i + 1 :]) for i in range(0, 400, 40)]
    docs = odd_rows(spark).union(table(spark, near + [prose(i, 90) for i in range(200)]).withColumn("doc_id", F.col("doc_id") + 100))
    rows = simhash.near_duplicates(docs).collect()
    prints = {r["fingerprint"] & (2**64 - 1) for r in rows}
    assert prints == {brute_fingerprint(r["text"]) for r in docs.collect()}
    group = {p: {p} for p in prints}
    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 4 and group[a] is not group[b]:
                group[a] |= group[b]
                for p in group[b]:
                    group[p] = group[a]
    found = collections.defaultdict(set)
    for r in rows:
        found[r["group"]].add(r["fingerprint"] & (2**64 - 1))
    assert {frozenset(g) for g in found.values()} == {frozenset(g) for g in group.values()}
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(found)


def test_vantage_trees_miss_no_close_pair():
    chance = np.random.default_rng(1)
    points = np.unique(chance.integers(0, 2**63, 4000, dtype=np.uint64))
    close = points[:500] ^ (np.uint64(1) << chance.integers(0, 64, 500).astype(np.uint64))
    tree = simhash.VantageTree(points, 2**64 - 1, 6, seed=0)
    own = tree.shards(points[:500], 0)
    home = dict(zip(*own))
    visited = set(zip(*tree.shards(close, 1)))
    assert all((i, home[i]) in visited for i in range(500))


def test_a_shard_full_of_near_copies_is_cut_up_without_losing_links(spark):
    chance = np.random.default_rng(4)
    flips = [sum(1 << int(b) for b in chance.choice(64, 3, replace=False)) for _ in range(400)]
    prints = sorted({0x5DEECE66D1234567 ^ f for f in flips} | {int(x) for x in chance.integers(0, 2**63, 300)})
    table = spark.createDataFrame([(p - 2**64 if p >= 2**63 else p,) for p in prints], "fingerprint long")
    links = simhash.close_fingerprints(table, bits=3, cell_size=40)
    found = {r["node"]: r["component"] for r in simhash.components(links).collect()}
    roots = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 3 and roots[i] != roots[j]:
                roots = [roots[j] if r == roots[i] else r for r in roots]
    groups = collections.defaultdict(set)
    for r in table.collect():
        groups[found.get(r[0], r[0])].add(r[0] & (2**64 - 1))
    expected = collections.defaultdict(set)
    for p, r in zip(prints, roots):
        expected[r].add(p)
    assert {frozenset(g) for g in groups.values()} == {frozenset(g) for g in expected.values()}
    assert 300 < len(groups) < 700


def test_packing_keeps_every_token_and_fills_sequences(spark):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    marked = "one text  <|endoftext|>  another\n<|endoftext|><|endoftext|>"  # made up for the test
    docs = odd_rows(spark).union(table(spark, [marked, *[prose(i, 50 + i) for i in range(60)]]))
    rows = packing.pack_documents(docs, tokenizer(), with_ids=True).collect()
    assert all(zlib.crc32(np.array(r["token_ids"], "<u4").tobytes()) == r["ids_crc32"] for r in rows)
    assert same(packing.pack_documents(docs, tokenizer()).collect(), [r[:7] for r in rows])
    expected = []
    for r in docs.collect():
        ids = np.array([*reference.encode(r["text"] or "", add_special_tokens=False).ids, 2], "<u4")
        cuts = [0, *range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)]
        expected += [(r["doc_id"], k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert same([r[:5] for r in rows], expected)
    filled = collections.defaultdict(list)
    for r in rows:
        filled[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in filled.values():
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(parts, [*parts[1:], (sum(n for _, n in parts), 0)]))
        assert sum(n for _, n in parts) <= 1024
    assert len(filled) <= math.ceil(sum(r["length"] for r in rows) / 1024) + 1


def test_long_white_space_is_tokenised():
    encoder = packing.load_encoder(tokenizer())
    text = "x" + " " * 1_200_000 + "word"
    ids = np.frombuffer(packing.token_ids(encoder, text), "<u4").tolist()
    assert encoder.decode(ids) == text


def test_quality_classifier_on_unseen_documents(spark):
    good = [prose(i, 60) for i in range(150)]
    bad = [" ### ".join(words(i, 30)) for i in range(150)]
    docs = table(spark, [x for pair in zip(good, bad) for x in pair])
    labels = docs.select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("quality"))
    model = quality.train_quality_model(docs, labels)
    tested = quality.with_quality(docs, model).where(quality.in_test_fold(F.col("doc_id"))).collect()
    assert len(tested) > 30 and all((r["score"] >= 0.5) == (r["doc_id"] % 2 == 0) for r in tested)
    odd = quality.with_quality(odd_rows(spark), model)
    assert odd.where("score BETWEEN 0 AND 1").count() == odd_rows(spark).count()
    unlabelled = quality.good_documents(docs, labels.where("false"))
    assert unlabelled.count() == docs.count() and unlabelled.columns == docs.columns


def test_sharding_is_a_permutation_that_can_be_computed(spark):
    for n in (1, 2, 3, 5, 101, 1000):
        rows = spark.range(n).select("id", F.lit(n).cast("long").alias("n"))
        moved = rows.withColumn("p", sharding.permuted(F.col("id"), F.col("n"), 7))
        back = moved.withColumn("back", sharding.row_at(F.col("p"), F.col("n"), 7)).collect()
        assert sorted(r["p"] for r in back) == list(range(n)) and all(r["back"] == r["id"] for r in back)


def test_shards_are_even_and_reproducible(spark):
    docs = odd_rows(spark).union(table(spark, [prose(i, 9) for i in range(90)]))
    rows = sharding.shard_documents(docs, 16).collect()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert len(rows) == docs.count() and {len(s) for s in slots.values()} <= {len(rows) // 16, len(rows) // 16 + 1}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert same(rows, sharding.shard_documents(docs.repartition(7), 16).collect())


def test_mixture_reaches_its_weights_without_losing_documents(spark):
    texts = [prose(i, 30) for i in range(400)]
    docs = table(spark, texts, sources={i: "b" if i < 60 else "c" for i in range(100)})
    uses = mixing.mixing_schedule(docs, tokenizer(), mixing.MixingTarget(entropy=0.9, repeats=3.0)).collect()
    assert {r["doc_id"] for r in uses} == set(range(400))
    times = collections.Counter(r["doc_id"] for r in uses)
    assert max(times.values()) <= 3
    real = collections.Counter()
    for r in uses:
        real[r["source"]] += r["tokens"] / sum(x["tokens"] for x in uses)
    assert all(abs(real[r["source"]] - r["weight"]) < 0.01 for r in uses)
    mixed = collections.Counter(r["doc_id"] for r in mixing.mixed_documents(docs, tokenizer(), mixing.MixingTarget(0.9, 3.0)).collect())
    assert mixed == times
    small = mixing.mixing_schedule(docs, tokenizer(), mixing.MixingTarget(entropy=0.0, budget=10_000))
    assert abs(small.agg(F.sum("tokens")).first()[0] - 10_000) <= 3 * max(r["tokens"] for r in uses)


def test_sources_weigh_what_their_packed_documents_do(spark):
    # The second source has no blanks, so a whole text is one word.
    texts = [prose(i, 60) for i in range(40)] + ["漢字仮名交じり文" * 40 + str(i) for i in range(40)]
    docs = table(spark, texts, sources={i: "b" for i in range(40, 80)})
    packed = packing.tokenised_pieces(docs, tokenizer()).groupBy("doc_id").agg(F.sum("length")).collect()
    uses = mixing.mixing_schedule(docs, tokenizer(), mixing.MixingTarget(entropy=0.0)).collect()
    assert sorted((r["doc_id"], r["tokens"]) for r in uses) == sorted(map(tuple, packed))


def test_operators_return_columns_named_like_their_own(spark):
    names = ["repeats", "_gone_words", "_source", "_key", "_bound", "_gone_lines", "tokens", "weight"]
    docs = table(spark, [prose(i, 60) for i in range(5)]).select("*", *[F.lit(n).alias(n) for n in names])
    for apply in (line_rules.cleaned_documents, lambda d: mixing.mixed_documents(d, tokenizer())):
        found = apply(docs)
        assert found.columns == docs.columns and found.exceptAll(docs).count() == 0 and found.count() == 5


def test_documents_are_judged_without_their_shared_lines(spark):
    shared = " ".join(words(99, 14))
    docs = table(spark, [prose(i, 48 if i else 60) + "\n" + shared for i in range(30)])
    limits = line_rules.LineLimits(documents=20)
    assert [r["doc_id"] for r in line_rules.judge_documents(docs, limits).where("kept").collect()] == [0]
    assert [r["doc_id"] for r in line_rules.cleaned_documents(docs, limits).collect()] == [0]


def test_license_notices_are_found_with_their_place(spark):
    notice = "Released under the MIT License."
    edited = "Permission is hereby granted, free of any charge, to all persons obtaining a copy of this software and its documentation"
    full = edited + licenses.NOTICES["MIT"][1].split("documentation")[1]
    texts = [f"é {prose(1, 40)} {notice} {prose(2, 9)} {notice}", prose(3, 200), full.upper(), "the license of the software"]
    rows = licenses.license_matches(table(spark, texts)).collect()
    assert [(r["doc_id"], r["license"], r["template"]) for r in rows] == [(0, "MIT", 0), (0, "MIT", 0), (2, "MIT", 1)]
    assert texts[0][rows[0]["start"] : rows[0]["end"]] == notice[:-1] and rows[2]["coverage"] > 0.9
    assert licenses.license_matches(odd_rows(spark)).count() == 0


def test_related_licenses_are_told_apart(spark):
    bsd = licenses.NOTICES["BSD-2-Clause"][0]
    third = "Neither the name of the owner nor the names of its contributors may be used to endorse or promote products. "
    cases = {
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
        "This work is licensed under the GNU General Public License, version 1.": [],
        "This work is licensed under the GNU Lesser General Public License, version 3.": ["LGPL-3.0"],
        "This work is licensed under the GNU Affero General Public License, version 3.": ["AGPL-3.0"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        "This work is licensed under a Creative Commons Attribution 3.0 Unported License.": ["CC-BY-3.0"],
        "Licensed under the Mozilla Public License, version 2.0.": ["MPL-2.0"],
        "Licensed under the Apache License v2.0.": ["Apache-2.0"],
        "Released under the BSD License.": [],
        "// SPDX-License-Identifier: MIT": ["MIT"],
        "# SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"],
        "# SPDX-License-Identifier: CC-BY-NC-4.0": ["CC-BY-NC-4.0"],
        "# SPDX-License-Identifier: BSL-1.0": ["BSL-1.0"],
        "# SPDX-License-Identifier: Unknown": [],
        "MIT License\n\nCopyright (c) 2020 somebody": ["MIT"],
        "Licensed under the GPLv3.": ["GPL-3.0"],
        "Licensed under the GPLv2.": ["GPL-2.0"],
        "Licensed under the terms below.": [],
        "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nCopyright (C) 2007 Free Software Foundation, Inc.": ["GPL-3.0"],
        "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991\n\nCopyright (C) 1989, 1991 Free Software Foundation, Inc.": ["GPL-2.0"],
        "docs under the Creative Commons Attribution 4.0 International License": ["CC-BY-4.0"],
        bsd: ["BSD-2-Clause"],
        bsd.replace("THIS SOFTWARE IS", third + "THIS SOFTWARE IS"): ["BSD-3-Clause"],
    }
    found = collections.defaultdict(list)
    for r in licenses.license_matches(table(spark, list(cases))).collect():
        found[r["doc_id"]].append(r["license"])
    assert {text: found[i] for i, text in enumerate(cases)} == cases


@pytest.mark.parametrize(
    "apply",
    [
        line_rules.judge_documents,
        line_rules.cleaned_documents,
        simhash.near_duplicates,
        simhash.without_near_duplicates,
        lambda docs: mixing.mixing_schedule(docs, tokenizer()),
        lambda docs: mixing.mixed_documents(docs, tokenizer()),
        sharding.shard_documents,
        licenses.license_matches,
        lambda docs: packing.pack_documents(docs, tokenizer()),
        lambda docs: quality.good_documents(docs, docs.select("doc_id", F.lit(1).alias("quality"))),
    ],
)
def test_odd_and_empty_tables(spark, apply):
    assert apply(empty(spark)).count() == 0
    apply(odd_rows(spark)).collect()
