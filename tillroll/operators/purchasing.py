"""How often customers will buy again.

The BG/NBD model: while active, a customer buys at random at a steady rate, and after each repeat
purchase leaves for good with some chance.  Rates follow a gamma distribution over all customers and
chances a beta distribution.  The four parameters are fitted by maximum likelihood.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll import runtime

# Log-parameter distance of the points from which slopes and curvature are taken.
_STEP = 5e-3
# A start is done once a step adds less than this to the mean log-likelihood of a customer.
_GAIN = 1e-10
_STARTS = 3
# Logarithms of parameters stay within this bound; beyond it the likelihood is flat.
_BOUND = 12.0


class PurchaseModel(NamedTuple):
    """``rate_shape`` and ``rate_scale`` (days) of the buying rate, ``leave`` and ``stay`` of the chance of leaving."""

    rate_shape: float
    rate_scale: float
    leave: float
    stay: float


def purchase_figures(days: DataFrame, cutoff: Column) -> DataFrame:
    """Per customer with a buying day up to ``cutoff``: ``repeats, recency, age`` in days, and ``value_per_day``.

    ``days`` has one row per customer and date: ``customer_id, invoice_date, total_price``.  ``actual_days``
    counts the buying days after ``cutoff``.
    """
    known = F.col("invoice_date") <= cutoff
    first = F.min(F.when(known, F.col("invoice_date")))
    held = F.count_if(known)
    figures = days.groupBy("customer_id").agg(
        (held - 1).alias("repeats"),
        F.datediff(F.max(F.when(known, F.col("invoice_date"))), first).cast("long").alias("recency"),
        F.datediff(F.max(cutoff), first).cast("long").alias("age"),
        (F.coalesce(F.sum(F.when(known, F.col("total_price"))), F.lit(0.0)) / F.nullif(held, F.lit(0))).alias("value_per_day"),
        F.count_if(~known).alias("actual_days"),
    )
    return figures.where(F.col("repeats") >= 0)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after moving the argument up by eight."""
    y = x + 8.0
    below = np.zeros_like(y)
    for i in range(8):
        below += np.log(x + i)
    series = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - 1 / (1680 * y**7)
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + series - below


def log_likelihood(repeats: np.ndarray, recency: np.ndarray, age: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Log-likelihood of each customer (columns) under each row of four parameters (rows)."""
    r, alpha, a, b = (points[:, i, None] for i in range(4))
    buying = _log_gamma(r + repeats) - _log_gamma(r + 0 * repeats) + r * np.log(alpha)
    staying = _log_gamma(a + b) + _log_gamma(b + repeats) - _log_gamma(b) - _log_gamma(a + b + repeats)
    active = -(r + repeats) * np.log(alpha + age)
    repeated = repeats > 0
    left = np.log(a) - np.log(np.where(repeated, b + repeats - 1, 1.0)) - (r + repeats) * np.log(alpha + recency)
    return buying + staying + np.logaddexp(active, np.where(repeated, left, -np.inf))


def _mean_likelihood(counts: DataFrame, customers: int) -> Callable[[np.ndarray], np.ndarray]:
    """A function giving the mean log-likelihood at each row of log-parameters, in one pass over ``counts``."""

    def evaluate(logs: np.ndarray) -> np.ndarray:
        points = np.exp(logs)

        def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            totals = np.zeros(len(points))
            for batch in batches:
                figures = [batch[c].to_numpy(float) for c in ("repeats", "recency", "age")]
                totals += log_likelihood(*figures, points) @ batch["customers"].to_numpy(float)
            yield pd.DataFrame({"point": np.arange(len(points)), "total": totals})

        found = counts.mapInPandas(add_up, "point long, total double").groupBy("point").agg(F.sum("total")).collect()
        values = np.empty(len(points))
        for point, total in found:
            values[point] = total / customers
        return np.where(np.isfinite(values), values, -np.inf)

    return evaluate


def _slopes(values: np.ndarray, pairs: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and Hessian from the values at the points that :func:`_around` lays out."""
    here, up, down = values[0], values[1:5], values[5:9]
    gradient = (up - down) / (2 * _STEP)
    hessian = np.diag((up + down - 2 * here) / _STEP**2)
    for (i, j), high, low in zip(pairs, values[9::2], values[10::2], strict=True):
        mixed = (high + low - up[i] - up[j] - down[i] - down[j] + 2 * here) / (2 * _STEP**2)
        hessian[i, j] = hessian[j, i] = mixed
    return gradient, hessian


def _around(centre: np.ndarray, pairs: list[tuple[int, int]]) -> np.ndarray:
    unit = np.eye(4) * _STEP
    both = [sign * (unit[i] + unit[j]) for i, j in pairs for sign in (1, -1)]
    return centre + np.vstack([np.zeros(4), unit, -unit, both])


def _newton_steps(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """Uphill steps from bold to careful; none changes the parameters by more than a factor of about seven."""
    curvature, axes = np.linalg.eigh(-hessian)
    size = np.abs(curvature)
    steps = []
    for damping in (0.0, 1e-3, 1e-2, 1e-1, 1.0, 10.0):
        step = axes @ ((axes.T @ gradient) / (size + damping * size.max() + 1e-12))
        steps.append(step * min(1.0, 2.0 / max(np.linalg.norm(step), 1e-300)))
    return np.array(steps)


def fit_purchases(figures: DataFrame) -> PurchaseModel | None:
    """The parameters that make ``repeats, recency, age`` of all customers likeliest; None without customers.

    Customers with equal figures are counted once.  Each pass over the counts rates many candidate
    parameters together: first a grid, then Newton steps from its best points until none gains.
    """
    spark = figures.sparkSession
    with runtime.passing_work_dir(spark, "purchases") as work:
        figures.groupBy("repeats", "recency", "age").agg(F.count(F.lit(1)).alias("customers")).write.parquet(f"{work}/counts")
        counts = spark.read.parquet(f"{work}/counts")
        totals = counts.agg(F.sum("customers").alias("customers"), F.max("age").alias("age")).first()
        if not totals["customers"]:
            return None
        evaluate = _mean_likelihood(counts, totals["customers"])
        span = max(float(totals["age"]), 1.0)
        grid = itertools.product((0.2, 1.0, 5.0), (0.02 * span, 0.2 * span, 2 * span), (0.1, 1.0), (0.5, 5.0))
        starts = np.log(np.array(list(grid)))
        rated = evaluate(starts)
        best = np.argsort(-rated)[:_STARTS]
        logs, values = starts[best], rated[best]
        pairs = list(itertools.combinations(range(4), 2))
        moving = list(range(len(logs)))
        while moving:
            near = evaluate(np.vstack([_around(logs[s], pairs) for s in moving])).reshape(len(moving), -1)
            tried = np.array([np.clip(logs[s] + _newton_steps(*_slopes(v, pairs)), -_BOUND, _BOUND)
                              for s, v in zip(moving, near, strict=True)])
            reached = evaluate(tried.reshape(-1, 4)).reshape(len(moving), -1)
            still = []
            for s, points, found in zip(moving, tried, reached, strict=True):
                top = int(np.argmax(found))
                if found[top] > values[s] + _GAIN:
                    logs[s], values[s] = points[top], found[top]
                    still.append(s)
            moving = still
    return PurchaseModel(*(float(p) for p in np.exp(logs[np.argmax(values)])))


def _hypergeometric(a: np.ndarray, b: np.ndarray, c: np.ndarray, z: np.ndarray) -> np.ndarray:
    """The Gauss series, added up until its terms vanish; ``0 <= z < 1``."""
    total, term, n = np.ones_like(z), np.ones_like(z), 0
    while np.any(np.abs(term) > 1e-14 * np.abs(total)):
        term = term * (a + n) * (b + n) / ((c + n) * (n + 1)) * z
        total = total + term
        n += 1
    return total


def expected_purchases(
    model: PurchaseModel, repeats: np.ndarray, recency: np.ndarray, age: np.ndarray, horizon: float
) -> np.ndarray:
    """Expected purchases in the ``horizon`` days after the figures were taken, given a customer's figures."""
    r, alpha, a, b = model
    if abs(a - 1) < 1e-7:
        a = 1 + 1e-7
    x, z = repeats, horizon / (alpha + age + horizon)
    c = a + b + x - 1
    # Two forms of the same function; each is used where its terms stay small.
    direct = a > 1 + r + x
    series = _hypergeometric(np.where(direct, r + x, a + b - 1 - r), np.where(direct, b + x, a - 1), c, z)
    remaining = 1 - (1 - z) ** np.where(direct, r + x, a - 1) * series
    gone = np.exp((r + x) * np.log((alpha + age) / (alpha + recency))) * a / np.where(x > 0, b + x - 1, 1.0)
    return c / (a - 1) * remaining / (1 + np.where(x > 0, gone, 0.0))


def with_expected_days(figures: DataFrame, model: PurchaseModel, horizon: int) -> DataFrame:
    """``figures`` with ``expected_days``, the expected buying days in the next ``horizon`` days."""
    parameters = tuple(model)

    @F.pandas_udf("double")
    def expected(repeats: pd.Series, recency: pd.Series, age: pd.Series) -> pd.Series:
        taken = [s.to_numpy(float) for s in (repeats, recency, age)]
        return pd.Series(expected_purchases(parameters, *taken, horizon))

    return figures.withColumn("expected_days", expected("repeats", "recency", "age"))


runtime.ship_with_tasks(__name__)
