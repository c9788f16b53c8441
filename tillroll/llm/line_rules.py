"""Quality rules: lines that many documents of one host share are cut, and depleted documents rejected.

Lines are normalised (lower case, blanks collapsed) and hashed.  For each host (``source``) and
line the distinct documents are counted.  Versions of one document must not make each other's
lines look like boilerplate, so texts that hold common lines are told apart by what is their own:
the smallest hash of their other lines, leaving out those that begin or end like a common line,
which are edits of it.  Texts without lines of their own are told apart by which common lines
they hold, edited or not; a few sketches of that set let versions differ in a line.  Lines in more documents than the host's limit are removed; a document that loses most of its
words that way is rejected, as is one that fails the per-document rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import runtime
from tillroll.llm.text import BLANKS, let, read_documents, set_aside, without, words

SYMBOLS = "#*$%&|<>"
HAS_WORD = r"[^\x20\x09-\x0D]"
# A line that begins or ends with as many words of a common line is taken for an edit of it.
EDGE_WORDS = 3
SKETCHES = 4


@dataclass(frozen=True)
class LineLimits:
    """A line may stand in ``documents`` documents of a host, however many documents the host has.

    ``depleted``: a document is rejected when more than this share of its words is removed.
    ``least_words`` and ``repeated_percent`` are the per-document rules.
    """

    documents: int = 20
    depleted: float = 0.7
    least_words: int = 50
    repeated_percent: int = 50


def _words_in_repeats(of_text: Column, width: int = 3) -> Column:
    """How many words stand in a window of ``width`` words that occurs at least twice.

    Each window becomes one long: its hash above, its position in the low bits.  Sorting brings
    equal windows together, and the positions tell which words they cover.
    """

    def shift(name: str, x: Column, by: Column) -> Column:
        return F.call_function(name, x, by)

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda x, k: F.least(F.coalesce(F.get(at, k + 1) - x, F.lit(width)), F.lit(width)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b)

    def positions(windows: Column, bits: Column) -> Column:
        def same(x: Column, other: Column) -> Column:
            return F.coalesce(shift("shiftright", x, bits) == shift("shiftright", other, bits), F.lit(False))

        found = F.filter(windows, lambda x, k: same(x, F.get(windows, k - 1)) | same(x, F.get(windows, k + 1)))
        mask = shift("shiftleft", F.lit(1).cast("long"), bits) - 1
        return F.sort_array(F.transform(found, lambda x: x.bitwiseAND(mask)))

    def marked(hashes: Column, bits: Column) -> Column:
        starts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (width - 1), F.lit(0)))

        def window(x: Column, i: Column) -> Column:
            return F.xxhash64(x, *[F.get(hashes, i + k) for k in range(1, width)])

        return F.sort_array(F.transform(starts, lambda x, i: shift("shiftleft", window(x, i), bits).bitwiseOR(i.cast("long"))))

    def count(hashes: Column) -> Column:
        return let(
            F.length(F.bin(F.size(hashes).cast("long"))),
            lambda bits: let(marked(hashes, bits), lambda s: let(positions(s, bits), covered)),
        )

    return let(F.transform(of_text, lambda w: F.xxhash64(w)), count)


def document_measures(limits: LineLimits = LineLimits()) -> list[Column]:
    """The per-document counts over column ``text``; a NULL text has no words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    split = words(text)
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(HAS_WORD))
    return [
        F.size(split).cast("long").alias("n_words"),
        F.length(without(text, BLANKS)).cast("long").alias("word_chars"),
        (F.octet_length(text) - F.octet_length(without(text, SYMBOLS))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _words_in_repeats(split).alias("n_repeat_words"),
    ]


def _host() -> Column:
    return F.coalesce(F.col("source"), F.lit(""))


def _text_key() -> Column:
    return F.xxhash64(_host(), F.coalesce(F.col("text"), F.lit("")))


def _normalised_lines() -> Column:
    """Normalised lines of ``text`` in order, blank ones included."""
    text = F.lower(F.coalesce(F.col("text"), F.lit("")))
    return F.transform(F.split(F.regexp_replace(text, r"[\x20\x09\x0B-\x0D]+", " "), "\n"), lambda x: F.trim(x))


def _line_hashes(lines: Column, host: Column) -> Column:
    return F.transform(lines, lambda x: F.when(x != "", F.xxhash64(host, x)))


def _common_lines(docs: DataFrame, limits: LineLimits) -> tuple[DataFrame, DataFrame]:
    """All lines of all texts, and those that more distinct texts of their host hold than the limit allows.

    The latter are stored, so that the planner knows whether they are few enough to send to every task.
    """
    spread = docs.select(_host().alias("_host"), _text_key().alias("_text"), F.posexplode(_normalised_lines()).alias("_at", "_x"))
    lines = spread.where(F.col("_x") != "").select(
        "_text",
        "_at",
        F.xxhash64("_host", "_x").alias("_line"),
        F.xxhash64("_host", F.substring_index("_x", " ", EDGE_WORDS)).alias("_head"),
        F.xxhash64("_host", F.substring_index("_x", " ", -EDGE_WORDS)).alias("_tail"),
        F.size(F.split("_x", " ")).alias("_line_words"),
    )
    held = lines.groupBy("_line", "_head", "_tail", "_text").agg(F.lit(1).alias("_one"))
    counted = held.groupBy("_line", "_head", "_tail").agg(F.count(F.lit(1)).alias("_texts"))
    path = runtime.new_work_dir(docs.sparkSession, "lines")
    counted.where(F.col("_texts") > limits.documents).select("_line", "_head", "_tail").write.parquet(path)
    return lines, docs.sparkSession.read.schema("_line long, _head long, _tail long").parquet(path)


def shared_lines(docs: DataFrame, limits: LineLimits) -> DataFrame:
    """Lines over their host's limit, as ``_text, _at, _line, _line_words`` for every text that holds them.

    Equal texts of one host are one text here, so copies cost one row per task.
    """
    lines, common = _common_lines(docs, limits)

    def known(name: str) -> DataFrame:
        return common.groupBy(name).agg(F.min("_line").alias(f"_by{name}"))

    marked = lines.join(common.select("_line", F.col("_line").alias("_by_line")), "_line", "left")
    marked = marked.join(known("_head"), "_head", "left").join(known("_tail"), "_tail", "left")
    of_common = F.coalesce("_by_line", "_by_head", "_by_tail")
    texts = marked.groupBy("_text").agg(
        F.min(F.when(of_common.isNull(), F.col("_line"))).alias("_own"),
        *[F.min(F.when(of_common.isNotNull(), F.xxhash64(of_common, F.lit(k)))).alias(f"_{k}") for k in range(SKETCHES)],
        F.collect_set(F.when(F.col("_by_line").isNotNull(), F.struct("_at", "_line", "_line_words"))).alias("_held"),
    )
    document = F.coalesce("_own", F.xxhash64(*[f"_{k}" for k in range(SKETCHES)])).alias("_document")
    held = texts.where(F.size("_held") > 0).select("_text", document, F.explode("_held").alias("_held"))
    held = held.select("_text", "_document", "_held.*")
    apart = held.groupBy("_line", "_document").agg(F.lit(1).alias("_one"))
    counted = apart.groupBy("_line").agg(F.count(F.lit(1)).alias("_documents"))
    over = counted.where(F.col("_documents") > limits.documents).select("_line")
    return held.join(over, "_line").select("_text", "_at", "_line", "_line_words")


def judge_documents(docs: DataFrame, limits: LineLimits = LineLimits()) -> DataFrame:
    """The measures and verdict of every document, one row per input row.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept, n_removed_lines, n_removed_words``.  NULL texts have no words and fail; a NULL source is
    a host of its own.  Repeated rows and NULL or repeated ids keep their own rows; an empty table
    gives an empty result; further columns of ``docs`` are ignored.
    """
    measured = docs.select("doc_id", _text_key().alias("_text"), *document_measures(limits))
    removed = shared_lines(docs, limits).groupBy("_text").agg(
        F.count(F.lit(1)).alias("n_removed_lines"), F.sum("_line_words").alias("n_removed_words")
    )
    repeats = 100 * F.col("n_repeat_words") > limits.repeated_percent * F.col("n_words")
    failed = (F.col("n_words") < limits.least_words) | repeats
    gone = F.coalesce(F.col("n_removed_words"), F.lit(0))
    depleted = (gone > limits.depleted * F.col("n_words")) | (F.col("n_words") - gone < limits.least_words)
    return measured.join(removed, "_text", "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & ~depleted).alias("kept"),
        F.coalesce(F.col("n_removed_lines"), F.lit(0)).alias("n_removed_lines"),
        gone.alias("n_removed_words"),
    )


def cleaned_documents(docs: DataFrame, limits: LineLimits = LineLimits()) -> DataFrame:
    """The documents that pass, without the lines over their host's limit; the columns of ``docs``.

    ``n_chars``, where present, follows the new text.
    """
    columns = docs.columns
    docs, given = set_aside(docs, ("text", "source"))
    removed = shared_lines(docs, limits).groupBy(F.col("_text").alias("_gone_text")).agg(
        F.collect_set("_line").alias("_gone_lines"), F.sum("_line_words").alias("_gone_words")
    )
    joined = docs.join(removed, _text_key() == F.col("_gone_text"), "left")
    split = words(F.col("text"))
    passes = let(
        split,
        lambda w: (F.size(w) - F.coalesce(F.col("_gone_words"), F.lit(0)) >= limits.least_words)
        & (F.coalesce(F.col("_gone_words"), F.lit(0)) <= limits.depleted * F.size(w))
        & (100 * _words_in_repeats(w) <= limits.repeated_percent * F.size(w)),
    )
    hashes = _line_hashes(_normalised_lines(), _host())
    rest = let(
        hashes,
        lambda h: F.filter(
            F.split(F.col("text"), "\n"), lambda _, k: ~F.coalesce(F.array_contains("_gone_lines", F.get(h, k)), F.lit(False))
        ),
    )
    text = F.when(F.col("_gone_lines").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n"))
    kept = joined.where(passes).withColumn("text", text).select(*given)
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in columns else kept


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of all documents."""
    return judge_documents(read_documents(spark, tables_dir))
