"""Product codes that stand for one article, because a code or description was typed differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import strip_space
from tillroll.operators.linking import linked_groups


def _without(text: Column, at: Column) -> Column:
    """``text`` without its character at position ``at`` (from 1); 0 leaves it whole."""
    return F.when(at == 0, text).otherwise(F.concat(text.substr(F.lit(1), at - 1), text.substr(at + 1, F.length(text))))


def slips(texts: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of the distinct values of ``text`` that one slip of the keyboard turns into each other.

    A slip adds, leaves out or replaces one character, or swaps two neighbours; digits must agree in
    order.  Two such texts become equal when each loses at most one character, so texts meet by the
    hash of what is left, and only those that meet are compared.
    """
    text = F.col("text")
    digits = F.regexp_replace(text, "[^0-9]", "")
    places = F.transform(
        F.sequence(F.lit(0), F.length(text)), lambda at: F.struct(at.alias("at"), F.xxhash64(_without(text, at), digits).alias("rest"))
    )
    cut = texts.select("text", digits.alias("digits"), F.explode(places).alias("_p")).select("text", "digits", "_p.at", "_p.rest")
    a, b = cut.alias("a"), cut.alias("b")
    a_text, b_text, a_at, b_at = (F.col(c) for c in ("a.text", "b.text", "a.at", "b.at"))
    swapped = (F.abs(a_at - b_at) == 1) & (a_text.substr(a_at, F.lit(1)) == b_text.substr(b_at, F.lit(1)))
    same_rest = (F.col("a.digits") == F.col("b.digits")) & (_without(a_text, a_at) == _without(b_text, b_at))
    one_slip = (a_at == 0) | (b_at == 0) | (a_at == b_at) | swapped
    met = a.join(b, (F.col("a.rest") == F.col("b.rest")) & (a_text < b_text) & one_slip & same_rest)
    return met.select(a_text.alias("a"), b_text.alias("b")).distinct()


def same_articles(products: DataFrame) -> DataFrame:
    """Stock codes linked to another one: ``stockcode, article`` (smallest code of the group), ``codes`` in the group.

    Codes are linked if they differ only in case, or if descriptions of theirs are equal or one slip
    apart, without outer white space and case.  NULL and blank descriptions link nothing.  Codes with
    the same description are linked through the smallest of them, so a description that most products
    share costs a row per product.
    """
    coded = products.where(F.col("stockcode").isNotNull()).select("stockcode", F.lower(strip_space(F.col("description"))).alias("text"))
    described = coded.where(F.col("text") != "").distinct()
    holders = described.groupBy("text").agg(F.min("stockcode").alias("holder"))
    by_text = described.join(holders, "text").select("stockcode", "holder")
    codes = coded.select("stockcode", F.lower("stockcode").alias("folded")).distinct()
    by_case = codes.join(codes.groupBy("folded").agg(F.min("stockcode").alias("holder")), "folded").select("stockcode", "holder")
    near = slips(holders.select("text"))
    near = near.join(holders.toDF("a", "stockcode"), "a").join(holders.toDF("b", "holder"), "b").select("stockcode", "holder")
    groups = linked_groups(by_text.union(by_case).union(near)).toDF("stockcode", "article")
    return groups.join(groups.groupBy("article").agg(F.count(F.lit(1)).alias("codes")), "article").select("stockcode", "article", "codes")
