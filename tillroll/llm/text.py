"""Text helpers shared by the training-data operators.

A word is a run of characters other than the ASCII white space ``\\x20`` and ``\\x09``-``\\x0D``.
Inside tasks the same words come from ``bytes.lower().split()``: on bytes, Python lower-cases
only A-Z and splits at exactly these six characters.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"


def read_documents(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def set_aside(docs: DataFrame, used: tuple[str, ...]) -> tuple[DataFrame, list[Column]]:
    """``docs`` with all columns but ``used`` under names of no other meaning, and the columns to select to get it back.

    Operators that return whole documents may then add columns of their own without a clash.
    """
    names = {c: c if c in used else f"_kept_{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), [F.col(new).alias(old) for old, new in names.items()]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, also inside higher-order functions."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order; NULL and blank texts give an empty array."""
    core = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(core == "", F.array().cast("array<string>")).otherwise(F.split(core, r"[\x20\x09-\x0D]+"))


def without(text: Column, characters: str) -> Column:
    """The text with every occurrence of the given characters taken out."""
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def utf8(text: Column) -> Column:
    """The text's UTF-8 bytes; NULL counts as the empty text."""
    return F.coalesce(text, F.lit("")).cast("binary")


def pickled_broadcast(spark: SparkSession, value: object) -> Broadcast[bytes]:
    """Send an object to all tasks together with its class; tasks read it with ``pickle.loads``.

    A plain broadcast names the class only, so that workers would need the package installed.
    """
    return spark.sparkContext.broadcast(cloudpickle.dumps(value))


def hashed_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` of the rows, or all if there are no more, chosen by a hash of ``key``.

    The choice depends on the keys alone.  Tasks keep only chosen rows, so collecting the result
    takes no more memory with more tasks, unlike an ordered limit.
    """
    share = size / max(rows.count(), 1)
    place = F.shiftrightunsigned(F.xxhash64(key, F.lit(size)), 11) / F.lit(float(2**53))
    return rows.where(place < share) if share < 1 else rows
