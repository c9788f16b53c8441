"""Which product codes a customer is most likely to buy next, learned from what all customers bought.

Purchases are factorised with alternating least squares: customers and codes get short vectors whose
product is high where customers with similar purchases bought a code.  Every customer is then scored
against every code they haven't bought, a block of codes at a time, and only the best of each
block leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll import runtime
from tillroll.operators.ranking import with_global_rank

# Strong regularisation: with weaker, rare joint purchases outweigh what most customers buy.
TRAITS = 16
REGULARISATION = 0.5
SEED = 42
# Codes whose vectors are sent to the tasks at a time (16 MB), and codes and customers scored at once.
CODES_PER_PASS = 250_000
CODES_AT_ONCE = 4_096
CUSTOMERS_AT_ONCE = 1_024


def numbered_codes(bought: DataFrame, codes: DataFrame) -> DataFrame:
    """Every code with its number of buyers and its ``item`` number: most buyers first, then by code."""
    buyers = bought.groupBy("stockcode").agg(F.count(F.lit(1)).alias("buyers"))
    known = codes.where(F.col("stockcode").isNotNull()).select("stockcode").distinct().join(buyers, "stockcode", "left")
    ordered = known.fillna(0, ["buyers"]).withColumn("_minus_buyers", -F.col("buyers"))
    ranked = with_global_rank(ordered, ["_minus_buyers", "stockcode"], "_rank")
    return ranked.select((F.col("_rank") - 1).cast("int").alias("item"), "stockcode", "buyers")


def _best_unbought(traits: np.ndarray, first: int, n: int):
    """Per customer the ``n`` best of the codes from number ``first`` on; equal scores go to the lower number."""

    def best(customers: pd.DataFrame) -> pd.DataFrame:
        taste = np.array(customers["taste"].to_list(), dtype=float)
        row = np.repeat(np.arange(len(customers)), customers["bought"].map(len))
        item = np.concatenate(customers["bought"].to_list()) - first
        scores, items = np.empty((len(customers), 0)), np.empty((len(customers), 0), dtype=int)
        for start in range(0, len(traits), CODES_AT_ONCE):
            block = traits[start : start + CODES_AT_ONCE]
            fresh = np.maximum(taste @ block.T, 0.0).round(6)
            inside = (item >= start) & (item < start + len(block))
            fresh[row[inside], item[inside] - start] = -1.0
            scores = np.hstack([scores, fresh])
            items = np.hstack([items, np.broadcast_to(np.arange(start, start + len(block)), fresh.shape)])
            order = np.argsort(-scores, axis=1, kind="stable")[:, :n]
            scores, items = np.take_along_axis(scores, order, 1), np.take_along_axis(items, order, 1)
        found = pd.DataFrame(
            {"customer_id": np.repeat(customers["customer_id"].to_numpy(), scores.shape[1]),
             "item": items.ravel() + first, "score": scores.ravel()}
        )
        return found[found["score"] >= 0]

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), CUSTOMERS_AT_ONCE):
                yield best(batch.iloc[start : start + CUSTOMERS_AT_ONCE])

    return per_partition


def top_unbought(customers: DataFrame, codes: DataFrame, n: int) -> DataFrame:
    """(customer_id, rank, stockcode, score): the ``n`` unbought codes whose ``traits`` suit the customer's ``taste`` best.

    ``customers`` has the ``item`` numbers each one ``bought``.  Scores are never below 0; equal ones go to
    the code with more buyers.
    """
    runtime.ship_with_tasks(__name__)
    count = codes.count()
    found = None
    for first in range(0, count, CODES_PER_PASS):
        block = codes.where(F.col("item").between(first, first + CODES_PER_PASS - 1)).select("item", "traits").toPandas()
        traits = np.array(block.sort_values("item")["traits"].to_list(), dtype=float)
        best = customers.select("customer_id", "bought", "taste").mapInPandas(
            _best_unbought(traits, first, n), "customer_id long, item int, score double"
        )
        found = best if found is None else found.unionByName(best)
    if found is None:
        found = customers.select("customer_id", F.lit(0).alias("item"), F.lit(0.0).alias("score")).limit(0)
    order = Window.partitionBy("customer_id").orderBy(F.desc("score"), "item")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.join(codes.select("item", "stockcode"), "item").select("customer_id", "rank", "stockcode", "score")


def _baskets(bought: DataFrame, codes: DataFrame) -> DataFrame:
    numbered = bought.join(codes.select("stockcode", "item"), "stockcode")
    return numbered.groupBy("customer_id").agg(F.collect_list("item").alias("bought"))


def best_sellers(bought: DataFrame, codes: DataFrame, n: int) -> DataFrame:
    """Per customer the ``n`` unbought codes with most buyers; ``codes`` as numbered by :func:`numbered_codes`."""
    customers = _baskets(bought, codes).withColumn("taste", F.array(F.lit(1.0)))
    return top_unbought(customers, codes.withColumn("traits", F.array(F.col("buyers").cast("double"))), n)


def recommend(bought: DataFrame, codes: DataFrame, n: int = 10, seed: int = SEED) -> DataFrame:
    """Per customer the ``n`` unbought codes they are most likely to buy next.

    ``bought`` has distinct pairs of customer_id and stockcode, none of them null, and is read several
    times; ``codes`` is numbered by :func:`numbered_codes`.  A customer gets fewer rows only where
    fewer codes are left.
    """
    if bought.isEmpty():
        return top_unbought(_baskets(bought, codes).withColumn("taste", F.array(F.lit(0.0))), codes.limit(0), n)
    users = with_global_rank(bought.select("customer_id").distinct(), ["customer_id"], "_rank").select(
        "customer_id", F.col("_rank").cast("int").alias("user")
    )
    pairs = bought.join(users, "customer_id").join(codes, "stockcode").select("user", "item", F.lit(1.0).alias("weight"))
    # A fixed order of rows, so that the same purchases give the same vectors.
    pairs = pairs.repartition("user").sortWithinPartitions("user", "item")
    model = ALS(
        userCol="user", itemCol="item", ratingCol="weight", implicitPrefs=True, rank=TRAITS, regParam=REGULARISATION, seed=seed
    ).fit(pairs)
    tastes = model.userFactors.select(F.col("id").alias("user"), F.col("features").alias("taste"))
    traits = model.itemFactors.select(F.col("id").alias("item"), F.col("features").alias("traits"))
    unsold = F.array_repeat(F.lit(0.0).cast("float"), TRAITS)
    suited = codes.join(traits, "item", "left").withColumn("traits", F.coalesce("traits", unsold))
    return top_unbought(_baskets(bought, codes).join(users, "customer_id").join(tastes, "user"), suited, n)


def without_last_invoice(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Purchases before the last invoice of every customer with several, and the new codes on that invoice.

    ``purchases`` has customer_id, stockcode, invoice_no and time_id.  Both results are distinct pairs of
    customer_id and stockcode.
    """
    last = purchases.where(F.col("invoice_no").isNotNull()).groupBy("customer_id").agg(
        F.max_by("invoice_no", F.struct("time_id", "invoice_no")).alias("_last"), F.count_distinct("invoice_no").alias("_invoices")
    )
    marked = purchases.join(last.where(F.col("_invoices") > 1), "customer_id", "left")
    hidden = F.coalesce(F.col("invoice_no") == F.col("_last"), F.lit(False))
    # Both sides follow from one aggregation: a code is new if only the last invoice has it.
    pairs = marked.groupBy("customer_id", "stockcode").agg(F.min(hidden).alias("_new"))
    return pairs.where(~F.col("_new")).drop("_new"), pairs.where("_new").drop("_new")


def hidden_codes_found(recommended: DataFrame, hidden: DataFrame) -> int:
    return recommended.join(hidden, ["customer_id", "stockcode"], "left_semi").count()
