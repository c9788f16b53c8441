"""Small document tables for the tests; all texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, _text string"
SYLLABLES = "ba de ki lo mu na pe ri so tu va wo xi ye zo".split()


def words(seed: int, count: int) -> list[str]:
    chance = random.Random(seed)
    return ["".join(chance.choices(SYLLABLES, k=3)) for _ in range(count)]


def prose(seed: int, count: int, line: int = 12) -> str:
    found = words(seed, count)
    return "\n".join(" ".join(found[i : i + line]) for i in range(0, count, line))


def table(spark, texts, sources=None):
    """Documents numbered from 0, with two extra columns whose names operators use inside."""
    rows = [(i, t, "en", (sources or {}).get(i, "a"), len(t or ""), "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_rows(spark):
    """NULLs in every column, empty, blank and long texts, a tie, a repeated row and a NULL id."""
    texts = [None, "", " \n\t ", "one", prose(1, 80), prose(1, 80), prose(2, 40_000), "İß 漢字 \x1c x\n\nx", "a " * 60]
    rows = [(i, t, None, None if i % 2 else "a", None, None, None) for i, t in enumerate(texts)]
    rows += [rows[4], (None, prose(3, 70), "en", "a", 5, "x", "y"), (None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
