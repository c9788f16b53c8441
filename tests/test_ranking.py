import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators.ranking import exact_quantiles, with_global_rank, with_running


@pytest.mark.parametrize("partitions", [None, 1, 6])
def test_global_rank_matches_row_number(spark, partitions):
    rnd = random.Random(7)
    rows = [(rnd.choice(["a", "b", "10", "9", None]), rnd.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, v int, id long").repartition(5)
    ranked = with_global_rank(df, ["k", "v", "id"], "rk", partitions=partitions)
    expect = df.withColumn("e", F.row_number().over(Window.orderBy("k", "v", "id")))
    joined = ranked.join(expect, "id")
    assert joined.where(F.col("rk") != F.col("e")).count() == 0
    assert ranked.count() == 3000


@pytest.mark.parametrize("partitions", [None, 3])
def test_running_max(spark, partitions):
    rows = [(i, float(v) if v is not None else None) for i, v in enumerate([3, None, 1, 7, 2, None, 9, 4])]
    df = spark.createDataFrame(rows, "i long, v double")
    got = {r["i"]: r["m"] for r in with_running(df, ["i"], "v", "m", kind="max", partitions=partitions).collect()}
    assert [got[i] for i in range(8)] == [None, 3.0, 3.0, 3.0, 7.0, 7.0, 7.0, 9.0]


def test_exact_quantiles_interpolate(spark):
    values = [1, 2, 3, 4, 5, 6, 7, 13, 14]
    df = spark.createDataFrame([(v,) for v in values], "x long")
    row = exact_quantiles(df, "x", [0.25, 0.75]).first()
    assert (row["q_0"], row["q_1"]) == (3.0, 7.0)
    rnd = np.random.default_rng(3)
    data = rnd.integers(0, 40, 1001).astype(float)
    df = spark.createDataFrame([(float(v),) for v in data], "x double")
    probs = [0.1, 0.25, 0.5, 0.75, 0.9]
    row = exact_quantiles(df, "x", probs).first()
    assert [row[f"q_{i}"] for i in range(len(probs))] == pytest.approx(list(np.quantile(data, probs)))


def test_exact_quantiles_empty(spark):
    df = spark.createDataFrame([], "x double")
    row = exact_quantiles(df, "x", [0.25]).first()
    assert row["n"] == 0 and row["q_0"] is None
