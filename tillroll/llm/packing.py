"""Packing tokenised documents into training sequences by a best-fit plan over lengths.

Only the histogram of piece lengths reaches the driver (at most one count per length).  Best-fit
decreasing runs on those counts: it moves whole runs of equally full sequences at a time and
gives a short list of runs "the pieces of length l with ranks a … a + k − 1 go to sequences
s … s + k − 1 at offset o".  Each piece then finds its place by its rank within its length.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillroll import runtime
from tillroll.llm.text import read_documents

SEQUENCE_TOKENS = 1024
END_ID = 2
# Ranks within a length are counted bucket by bucket, so that a frequent length is spread out.
RANK_BUCKETS = 512

# How the byte-level vocabulary splits a text before it merges bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def load_encoder(path: str) -> tiktoken.Encoding:
    """The byte-level BPE tokenizer of a rank file: a base64 token and its id per line.

    The tokenizers file of the same name beside it lists the added tokens, which are never split.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.splitext(path)[0] + ".json", encoding="utf-8") as described:
        added = {token["content"]: token["id"] for token in json.load(described)["added_tokens"]}
    ranks = {token: rank for token, rank in ranks.items() if rank not in added.values()}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)


def token_ids(encoder: tiktoken.Encoding, text: str) -> bytes:
    """A text's ids as little-endian unsigned 32-bit numbers."""

    def encode(part: str) -> np.ndarray:
        return encoder.encode_to_numpy(part, allowed_special="all")

    try:
        found = [encode(text)]
    except ValueError:  # the pattern's engine gives up on white space of a million characters
        found, at = [], 0
        for run in re.finditer(r"\s{10000,}", text):
            # The last blank goes with the next word, but not with an added token.
            end = run.end() - (run.end() < len(text) and not text.startswith(tuple(encoder.special_tokens_set), run.end()))
            found += [encode(text[at : run.start()]), encoder._encode_single_piece(text[run.start() : end])]
            at = end
        found.append(encode(text[at:]))
    return b"".join(np.asarray(ids, "<u4").tobytes() for ids in found)


def pieces_of(ids: bytes, limit: int) -> Iterator[tuple[int, int, int, int]]:
    """``(piece, start, length, crc32 of the ids)`` of a document; all but the first piece are full."""
    total = len(ids) // 4
    at = 0
    for piece in range(-(-total // limit)):
        end = at + limit if piece else (total - 1) % limit + 1
        yield piece, at, end - at, zlib.crc32(ids[4 * at : 4 * end])
        at = end


def tokenised_pieces(
    docs: DataFrame, tokenizer_path: str, limit: int = SEQUENCE_TOKENS, with_ids: bool = False
) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every document; a NULL text counts as empty.

    ``with_ids`` adds ``token_ids``, the piece's ids themselves.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer_path)
        end = END_ID.to_bytes(4, "little")
        for batch in batches:
            rows, found, ids_of = [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = token_ids(encoder, text.as_py() or "") + end
                for piece in pieces_of(ids, limit):
                    rows.append(row)
                    found.append(piece)
                    if with_ids:
                        ids_of.append(np.frombuffer(ids, "<i4", piece[2], 4 * piece[1]))
            columns = list(zip(*found)) or [(), (), (), ()]
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64())
            arrays = [batch.column(0).take(pa.array(rows, pa.int64())), *[pa.array(c, k) for c, k in zip(columns, kinds)]]
            if with_ids:
                arrays.append(pa.array(ids_of, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "piece", "start", "length", "ids_crc32", "token_ids"][: len(arrays)])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", token_ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def with_token_counts(rows: DataFrame, tokenizer_path: str) -> DataFrame:
    """``rows`` with ``tokens``, the ids of a document and its end, in place of ``text``; a NULL text counts as empty."""
    others = [c for c in rows.columns if c != "text"]

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer_path)
        for batch in batches:
            tokens = [len(token_ids(encoder, text.as_py() or "")) // 4 + 1 for text in batch.column(len(others))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(tokens, pa.int64())], names=[*others, "tokens"])

    rows = rows.select(*others, "text")
    return rows.mapInArrow(count, StructType([*rows.schema.fields[:-1], StructField("tokens", LongType())]))


def plan_sequences(counts: dict[int, int], limit: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over lengths: runs ``(length, first rank, pieces, first sequence, offset)``.

    The longest pieces come first; each goes to the fullest sequence that has room.  Sequences
    that are equally full and were numbered together are handled as one.
    """
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: (first sequence, sequences)
    runs, opened = [], 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            room = next((r for r in range(length, limit + 1) if free[r]), None)
            if room is None:
                new = -(-left // (limit // length))
                free[limit].append((opened, new))
                opened += new
                continue
            first, there = free[room].pop()
            taken = min(left, there)
            if taken < there:
                free[room].append((first + taken, there - taken))
            free[room - length].append((first, taken))
            runs.append((length, rank, taken, first, limit - room))
            left -= taken
            rank += taken
    return runs


def ranked_in_length(pieces: DataFrame) -> DataFrame:
    """Add ``_rank`` = 0, 1, … among the pieces of one length, in an order that the rows alone fix."""
    spread = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_BUCKETS)))
    counts = spread.groupBy("length", "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    order = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece", "start", "ids_crc32")
    return (
        spread.withColumn("_in_bucket", F.row_number().over(order))
        .join(starts, ["length", "_bucket"])
        .withColumn("_rank", F.col("_start") + F.col("_in_bucket") - 1)
        .drop("_bucket", "_in_bucket", "_start")
    )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, limit: int = SEQUENCE_TOKENS, with_ids: bool = False
) -> DataFrame:
    """Every piece of every document with its place: ``sequence_id`` and ``offset``.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``, and with ``with_ids`` also
    ``token_ids``, so that a sequence is its pieces' ids in order of ``offset``.  Each document's ids
    end with an end-of-document id, so NULL and empty texts give one piece of length 1.  Repeated
    rows and NULL ids are packed like any other; an empty table gives an empty result; further
    columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    runtime.ensure_checkpoint_dir(spark)
    pieces = tokenised_pieces(docs, tokenizer_path, limit, with_ids).checkpoint()
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = spark.createDataFrame(
        plan_sequences(counts, limit), "length long, _first long, _taken long, _sequence long, offset long"
    )
    in_run = (F.col("_rank") >= F.col("_first")) & (F.col("_rank") < F.col("_first") + F.col("_taken"))
    ranked = ranked_in_length(pieces).withColumnRenamed("length", "_length")
    # The plan's size depends on the sequence length alone, never on the number of documents.
    return ranked.join(F.broadcast(runs), (F.col("_length") == F.col("length")) & in_run).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        (F.col("_sequence") + F.col("_rank") - F.col("_first")).alias("sequence_id"),
        "offset",
        *["token_ids"] * with_ids,
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(read_documents(spark, tables_dir), path)


runtime.ship_with_tasks(__name__)
