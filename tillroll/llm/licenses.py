"""Finding licence notices in documents, also when they were edited.

Templates are fingerprinted by winnowing (Schleimer et al., 2003): of the hashes of all word
triples, the smallest in every window is kept, in an inverted index from hash to place.  Any run
of ``TRIPLE + WINDOW - 1`` words that a document shares with a template holds a kept triple, so
looking up all triples of a document finds every such run.  Where the hits of a template lie on
one diagonal, a banded alignment of the words tells how much of the template is there, and where.
Related licences differ in a word or a version number, so these have to agree as well.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import runtime
from tillroll.llm.license_texts import COMMON, NOTICES, TELLING
from tillroll.llm.text import read_documents, utf8

TRIPLE = 3
WINDOW = 3
# A match covers at least this share of the template's words.
COVERAGE = 0.6

_WORD = re.compile(rb"[a-z0-9\x80-\xff]+")
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
MATCHES = "doc_id {}, license string, template int, matched_words int, coverage double, start long, end long"


def word_hashes(text: bytes) -> np.ndarray:
    """One number per word; case and punctuation don't count."""
    found = _WORD.findall(text.lower())
    return np.fromiter(map(zlib.crc32, found), np.uint64, len(found))


def _hashes_of(found: Iterable[str]) -> frozenset[int]:
    return frozenset(zlib.crc32(w.encode()) for w in found)


# "v2" counts as "2".
_PLAIN = {zlib.crc32(b"%s%d" % (v, n)): zlib.crc32(b"%d" % n) for v in (b"", b"v") for n in range(10)}
_TELLING, _COMMON = _hashes_of(TELLING), _hashes_of(COMMON)
# An edit just before a template's last words can end the alignment early.
_EDGE = 2


def same_license(words: np.ndarray, template: np.ndarray, first: int, end: int) -> bool:
    """Whether the words that tell licences apart, and version numbers if the template has any, agree."""

    def plain(part: np.ndarray) -> set[int]:
        return {_PLAIN.get(w, w) for w in part.tolist()}

    asked = plain(template) & (_TELLING | set(_PLAIN.values()))
    there, near = plain(words[first:end]), plain(words[max(first - _EDGE, 0) : end + _EDGE])
    return asked <= near and there & (_TELLING - _COMMON) <= asked


def triple_hashes(words: np.ndarray) -> np.ndarray:
    n = max(len(words) - TRIPLE + 1, 0)
    return sum((words[k : n + k] * _FACTORS[k] for k in range(TRIPLE)), np.zeros(n, np.uint64))


def winnowed(hashes: np.ndarray) -> list[int]:
    """Positions of the smallest hash of each window, the last one of equals."""
    windows = range(max(len(hashes) - WINDOW + 1, min(len(hashes), 1)))
    return sorted({min(range(i, min(i + WINDOW, len(hashes))), key=lambda k: (hashes[k], -k)) for i in windows})


def aligned(words: np.ndarray, template: np.ndarray, diagonal: int, band: int) -> tuple[int, int, int]:
    """``(matched words, first, last + 1)`` of the best local alignment near ``diagonal`` = position − template position.

    A match scores 1; a word that differs, is missing or is added costs 1.
    """
    best, answer = 0, (0, 0, 0)
    above: dict[int, tuple[int, int, int]] = {}
    first = max(0, diagonal - band)
    for i in range(first, min(len(words), diagonal + len(template) + band)):
        row: dict[int, tuple[int, int, int]] = {}
        for j in range(max(0, i - diagonal - band), min(len(template), i - diagonal + band + 1)):
            score, matched, start = above.get(j - 1, (0, 0, i))
            if words[i] == template[j]:
                here = (score + 1, matched + 1, start if score else i)
            else:
                here = (score - 1, matched, start)
            for score, matched, start in (above.get(j, (0, 0, i)), row.get(j - 1, (0, 0, i))):
                here = max(here, (score - 1, matched, start))
            if here[0] > 0:
                row[j] = here
                if here[0] > best:
                    best, answer = here[0], (here[1], here[2], i + 1)
        above = row
    return answer


class TemplateIndex:
    """The inverted index of all templates."""

    def __init__(self, notices: Mapping[str, Sequence[str]]):
        self.templates = [(name, k, word_hashes(t.encode())) for name, texts in notices.items() for k, t in enumerate(texts)]
        places = defaultdict(list)
        for t, (_, _, words) in enumerate(self.templates):
            hashes = triple_hashes(words)
            for at in winnowed(hashes):
                places[int(hashes[at])].append((t, at))
        self.places = dict(places)
        self.hashes = np.array(sorted(places), np.uint64)

    def matches(self, words: np.ndarray, coverage: float) -> list[tuple[int, int, int, int]]:
        """``(template, matched words, first word, last word + 1)``; of overlapping matches the longest stays."""
        hashes = triple_hashes(words)
        at = np.searchsorted(self.hashes, hashes)
        hits = np.flatnonzero(self.hashes[np.minimum(at, len(self.hashes) - 1)] == hashes)
        diagonals = defaultdict(set)
        for i in hits.tolist():
            for t, j in self.places[int(hashes[i])]:
                diagonals[t].add(i - j)
        found = []
        for t, starts in diagonals.items():
            template = self.templates[t][2]
            band = max(2, len(template) // 8)
            last = None
            for diagonal in sorted(starts):
                if last is not None and diagonal - last <= band:
                    continue
                last = diagonal
                matched, first, end = aligned(words, template, diagonal, band)
                if matched >= coverage * len(template) and same_license(words, template, first, end):
                    found.append((t, matched, first, end))
        kept, taken = [], np.zeros(len(words) if found else 0, bool)
        for match in sorted(found, key=lambda m: (-m[1], len(self.templates[m[0]][2]), m[2], m[0])):
            if not taken[match[2] : match[3]].any():
                taken[match[2] : match[3]] = True
                kept.append(match)
        return sorted(kept, key=lambda m: m[2])


def license_matches(docs: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES, coverage: float = COVERAGE) -> DataFrame:
    """Every licence notice in every document: ``doc_id, license, template, matched_words, coverage, start, end``.

    ``template`` numbers the licence's texts; ``start`` and ``end`` are character positions in the
    document's text.  NULL and empty texts hold no notice.  Repeated rows and NULL ids are scanned
    like any other; an empty table gives an empty result; further columns of ``docs`` are ignored.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TemplateIndex(notices)
        for batch in batches:
            rows, found = [], []
            for row, value in enumerate(batch.column(1)):
                text = value.as_py()
                matches = index.matches(word_hashes(text), coverage)
                if matches:
                    spans = [m.span() for m in _WORD.finditer(text.lower())]
                for t, matched, first, end in matches:
                    name, number, template = index.templates[t]
                    start = len(text[: spans[first][0]].decode())
                    length = len(text[spans[first][0] : spans[end - 1][1]].decode())
                    rows.append(row)
                    found.append((name, number, matched, matched / len(template), start, start + length))
            columns = list(zip(*found)) or [()] * 6
            kinds = (pa.string(), pa.int32(), pa.int32(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                names=["doc_id", "license", "template", "matched_words", "coverage", "start", "end"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", utf8(F.col("text")).alias("text")).mapInArrow(scan, MATCHES.format(kind))


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return license_matches(read_documents(spark, tables_dir))


runtime.ship_with_tasks(__name__)
runtime.ship_with_tasks("tillroll.llm.license_texts")
