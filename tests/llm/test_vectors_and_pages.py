"""Neighbour search and web archives against brute force on small rows."""

import hashlib

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from tillroll import runtime
from tillroll.llm import neighbours, warc


def test_neighbours_recall_and_scores(spark):
    chance = np.random.default_rng(2)
    vectors = chance.normal(size=(1500, 16)) * chance.uniform(0.5, 2, size=(1500, 1))
    vectors[100:400] = vectors[100]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(None, [1.0] * 16), (9001, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [1.0, None] * 8), (9080, [1.0])]
    table = spark.createDataFrame([*rows, *odd, rows[40]], "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(table, F.col("vec_id") % 20 == 0, 10).collect()
    near = {}
    for r in sorted(found):
        assert abs(r["score"] - vectors[r["query_id"]] @ vectors[r["vec_id"]]) < 1e-9
        near.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = 0
    for q in range(0, 1500, 20):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(1500), -scores.round(9)))[:10].tolist()) & set(near[q]))
        assert len(set(near[q])) == 10 and q not in near[q]
    assert hits >= 0.9 * 75 * 10 and set(near) == set(range(0, 1500, 20))


def test_neighbours_of_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [1.0, 0.0])], "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(table, F.col("vec_id") == 0).collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in sorted(found)] == [(1, 2, 1.0), (2, 1, 0.5)]
    assert neighbours.nearest_vectors(table.where("false"), F.col("vec_id") == 0).count() == 0


def test_small_tables_return_every_candidate(spark):
    vectors = np.random.default_rng(8).normal(size=(15, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(table, F.col("vec_id") >= 0).collect()
    assert {(r["query_id"], r["vec_id"]) for r in found} == {(a, b) for a in range(15) for b in range(15) if a != b}


def test_archives_round_trip(spark):
    big, small = "é" + "<p>x</p>" * 300, "short"
    pages = [(1, "http://a/1", big), (2, None, big), (3, "http://a/3\r\nX: y", small), (4, "u", small), (5, "u", None), (6, "u", "\r\n\r\n" + big), (None, None, big)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = runtime.new_work_dir(spark, "archive-test")
    index = warc.write_archives(table.repartition(2), folder, frame_bytes=4000)
    rows = {r["page_id"]: r for r in warc.read_records(index, folder).collect()}
    for page, _, html in pages:
        data, row = (html or "").encode(), rows[page]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        shared = html == big and page != 2
        assert (row["record_type"], row["refers_to"]) == (("revisit", 2) if shared else ("response", None))
        assert (row["payload"] is None) if shared else (bytes(row["payload"]) == data)
    one = warc.read_records(index.where("page_id = 6"), folder).collect()
    assert len(one) == 1 and one[0]["payload_bytes"] == len(big.encode()) + 4
    assert warc.write_archives(table.where("false"), runtime.new_work_dir(spark, "archive-test")).count() == 0


def test_archives_are_plain_zstandard(tmp_path):
    with open(tmp_path / "a", "wb") as stream:
        writer = warc.ArchiveWriter(stream, 10)
        places = [writer.add(b"record %d" % i) for i in range(5)]
        writer.close()
    with open(tmp_path / "a", "rb") as stream:
        whole = zstandard.ZstdDecompressor().stream_reader(stream, read_across_frames=True).read()
    assert whole == b"".join(b"record %d" % i for i in range(5)) and places[-1] == (2, 0)


def test_a_damaged_payload_is_not_read():
    page = b"<p>made up for the test</p>"
    record = warc.warc_record(1, "http://a.example/", page, len(page), hashlib.sha1(page).hexdigest(), None, "1970-01-01T00:00:00Z")
    assert warc.parse_record(record)[1:3] == (len(page), hashlib.sha1(page).hexdigest())
    for damaged in (record.replace(b"made up", b"made UP"), record.replace(b"made up ", b"")):
        with pytest.raises(ValueError, match="damaged"):
            warc.parse_record(damaged)
