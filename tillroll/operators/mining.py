"""Customer mining: features from the stored facts, k-means segments, spend regression, forecast.

Only fitted parameters reach the driver (means, deviations, centres, coefficients); the
customer table itself stays distributed.  k-means runs ten
seeded starts per k at once (each Lloyd step is one aggregation over the customers for all
starts) and keeps the best; a single k-means|| run can land far above the best partition on
heavily skewed spend.  Runs end at a stable partition: every customer is nearest to its own
segment's mean.  The regression uses MLlib's normal-equation solver.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillroll import runtime
from tillroll.operators.ranking import exact_quantiles, with_global_rank

SEGMENT_FEATURES = ("total_price", "transaction_count")
REGRESSORS = ("avg_sales", "transaction_count", "purchase_frequency", "time", "month_sin", "month_cos")
TARGET = "total_price"
SEED = 42
ELBOW_KS = tuple(range(1, 10))
# Seeded k-means starts per k, and the centre shift below which no assignment has changed.
KMEANS_STARTS = 10
SAME_CENTRE = 1e-12
# Keeps the draws of different starts apart, whatever number of centres is drawn.
DRAWS_PER_START = 1_000_003


def customer_features(fact: DataFrame, times: DataFrame) -> DataFrame:
    """One row per customer: spend, mean line total, line count, first/last purchase, lifetime, frequency.

    Fact rows without a time row are dropped; repeated fact rows count each time.  The
    lifetime is whole days elapsed, rounded down, with 0 replaced by 1.
    """
    t = times.select(F.col("time_id").alias("_time_id"), "invoice_date")
    joined = fact.join(t, fact["time_id"] == F.col("_time_id"))
    per_customer = joined.groupBy("customer_id").agg(
        F.sum("total_price").alias("total_price"),
        F.avg("total_price").alias("avg_sales"),
        F.count("invoice_no").alias("transaction_count"),
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
    )
    # The difference of zone-less times has no time zone either, so no clock change counts.
    days = F.expr("extract(DAY FROM last_purchase - first_purchase)")
    lifetime = F.when(days == 0, F.lit(1)).otherwise(days).cast("long")
    return per_customer.select(
        "customer_id",
        "total_price",
        "avg_sales",
        "transaction_count",
        "first_purchase",
        "last_purchase",
        F.month("first_purchase").alias("month"),
        F.year("first_purchase").alias("year"),
        lifetime.alias("customer_lifetime"),
        (F.col("transaction_count") / lifetime).alias("purchase_frequency"),
    )


@dataclass(frozen=True)
class Scaler:
    """Population means and standard deviations of the segmentation features."""

    means: tuple[float, ...]
    sds: tuple[float, ...]
    columns: tuple[str, ...] = SEGMENT_FEATURES

    @classmethod
    def fit(cls, features: DataFrame, columns: tuple[str, ...] = SEGMENT_FEATURES) -> "Scaler":
        aggs = []
        for c in columns:
            aggs += [F.avg(F.col(c).cast("double")), F.stddev_pop(F.col(c).cast("double"))]
        row = features.agg(*aggs).first()
        means = tuple(float(row[2 * i] or 0.0) for i in range(len(columns)))
        sds = tuple(float(row[2 * i + 1] or 0.0) for i in range(len(columns)))
        return cls(means, sds, columns)

    def z(self, i: int) -> Column:
        """Z-score of column i; a constant column (sd 0) gives 0."""
        c = F.col(self.columns[i]).cast("double")
        if self.sds[i] == 0.0:
            return F.lit(0.0)
        return (c - F.lit(self.means[i])) / F.lit(self.sds[i])

    def transform(self, features: DataFrame, key: str = "customer_id") -> DataFrame:
        return features.select(key, *[self.z(i).alias(f"z_{c}") for i, c in enumerate(self.columns)])


def _z_cols(scaler: Scaler) -> list[str]:
    return [f"z_{c}" for c in scaler.columns]


def nearest(centres: list[tuple[float, ...]], z_cols: list[str]) -> tuple[Column, Column]:
    """(segment, squared distance) of the nearest centre; ties go to the lower segment."""
    d = [
        sum(((F.col(c) - F.lit(float(centre[j]))) ** 2 for j, c in enumerate(z_cols)), F.lit(0.0))
        for centre in centres
    ]
    seg: Column = F.lit(0)
    best = d[0]
    for i in range(1, len(d)):
        seg = F.when(d[i] < best, F.lit(i)).otherwise(seg)
        best = F.least(best, d[i])
    return seg, best


def _uniform(ids: np.ndarray, seed: int) -> np.ndarray:
    """A number in (0, 1) for each id, from a mixing hash (splitmix64) of the id and the seed."""
    x = ids.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)).astype(float) / 2**53 + 2.0**-54


def seed_centres(z: DataFrame, z_cols: list[str], count: int, starts: int, seed: int) -> list[np.ndarray]:
    """``starts`` lists of ``count`` k-means++ centres, drawn from all points.

    Each next centre is drawn with probability proportional to the squared distance to the centres
    before it.  The draw is an exponential race: every point gets a waiting time from a hash of
    its customer id, divided by its weight, and the first one wins.  So one pass draws for all
    starts, and the order and partitioning of the rows don't matter.
    """
    chosen = [np.empty((0, len(z_cols))) for _ in range(starts)]

    def race(step: int):
        def per_partition(batches):
            for pdf in batches:
                x, ids = pdf[z_cols].to_numpy(dtype=float), pdf["customer_id"].to_numpy()
                for start, centres in enumerate(chosen if len(x) else []):
                    weight = ((x[:, None] - centres[None]) ** 2).sum(-1).min(1) if step else np.ones(len(x))
                    wait = -np.log(_uniform(ids, (seed * starts + start) * DRAWS_PER_START + step))
                    # Points on a centre can't win while any other point is left.
                    wait = np.divide(wait, weight, out=np.full(len(x), np.inf), where=weight > 0)
                    first = np.lexsort((ids, wait))[0]
                    yield pd.DataFrame([(start, wait[first], ids[first], *x[first])], columns=["start", "wait", "id", *z_cols])

        return per_partition

    schema = "start int, wait double, id long, " + ", ".join(f"{c} double" for c in z_cols)
    for step in range(count):
        winners = z.select("customer_id", *z_cols).mapInPandas(race(step), schema)
        first = winners.groupBy("start").agg(F.min(F.struct("wait", "id", *z_cols)).alias("first")).collect()
        for row in first:
            centre = [[row["first"][c] for c in z_cols]]
            chosen[row["start"]] = np.concatenate([chosen[row["start"]], np.array(centre, dtype=float)])
    return chosen


def _cell_sums(z_cols: list[str], runs: dict[int, np.ndarray]):
    """Per-partition numpy pass: for every run, sums, squared norms and counts per nearest centre."""
    centres = np.concatenate(list(runs.values()))
    ends = np.cumsum([len(c) for c in runs.values()])
    cells = [(run, seg) for run, c in runs.items() for seg in range(len(c))]

    def per_partition(batches):
        sums = np.zeros((len(z_cols) + 2, len(centres)))
        for pdf in batches:
            x = pdf[z_cols].to_numpy(dtype=float).T
            distances = sum((centres[:, j, None] - x[j]) ** 2 for j in range(len(x)))
            weights = [*x, (x ** 2).sum(0), np.ones(x.shape[1])]
            for run_centres, end in zip(runs.values(), ends):
                k = len(run_centres)
                label = distances[end - k : end].argmin(0)
                for row, weight in zip(sums, weights):
                    row[end - k : end] += np.bincount(label, weight, k)
        rows = [(*cell, *values) for cell, values in zip(cells, sums.T) if values[-1]]
        yield pd.DataFrame(rows, columns=["run", "seg", *[f"_s{j}" for j in range(len(z_cols))], "_sq", "_n"])

    return per_partition


def multi_start_kmeans(
    z: DataFrame, z_cols: list[str], ks, seed: int = SEED, starts: int = KMEANS_STARTS
) -> dict[int, tuple[list[tuple[float, ...]], float]]:
    """Best of ``starts`` seeded k-means runs for every k in ``ks``: k → (centres, inertia).

    All starts are seeded from the whole table and refined on it.  Each Lloyd step is one pass
    over the partitions (numpy inside the task) for all runs together, and one aggregation of
    per-(run, segment) sums, squared norms and counts, from which both the new centres and the
    inertia (squared distances to the members' means) follow.  A run ends when no customer
    changes segment, so its centres are its members' means.  A run that comes to centres which
    another run has had would only repeat it, so it is dropped.  Runs that leave a segment empty are
    not chosen while another run uses all k segments.
    """
    runtime.ship_with_tasks(__name__)
    if not ks:
        return {}
    seeds = seed_centres(z, z_cols, max(ks), starts, seed)
    runs: dict[int, tuple[int, np.ndarray]] = {}
    for k in ks:
        # With one centre every start ends at the mean.
        for centres in seeds[: starts if k > 1 else 1]:
            runs[len(runs)] = (k, centres[:k])
    state = {run: {"centres": c, "inertia": math.inf, "sizes": (), "done": False} for run, (_, c) in runs.items()}
    cols = ", ".join(f"_s{j} double" for j in range(len(z_cols)))
    schema = f"run int, seg int, {cols}, _sq double, _n double"
    points = z.select(*z_cols)
    visited: dict[tuple, int] = {}
    while active := {run: st["centres"] for run, st in state.items() if not st["done"]}:
        sums = (
            points.mapInPandas(_cell_sums(z_cols, active), schema)
            .groupBy("run", "seg")
            .agg(*[F.sum(f"_s{j}").alias(f"_s{j}") for j in range(len(z_cols))], F.sum("_sq").alias("_sq"), F.sum("_n").alias("_n"))
            .collect()
        )
        cells: dict[int, dict[int, object]] = {}
        for row in sums:
            cells.setdefault(row["run"], {})[row["seg"]] = row
        for run, centres in active.items():
            st = state[run]
            means = centres.copy()
            inertia = 0.0
            for seg, row in cells.get(run, {}).items():
                total = np.array([row[f"_s{j}"] for j in range(len(z_cols))], dtype=float)
                means[seg] = total / row["_n"]
                inertia += row["_sq"] - float((total ** 2).sum()) / row["_n"]
            st["sizes"] = tuple(cells.get(run, {}).get(s, {"_n": 0})["_n"] for s in range(len(centres)))
            st["done"] = float(np.abs(means - centres).max()) <= SAME_CENTRE
            st["centres"] = means
            st["inertia"] = max(inertia, 0.0)
            place = tuple(sorted(map(tuple, means.round(12))))
            if visited.setdefault(place, run) != run:
                del state[run]
    best: dict[int, tuple[list[tuple[float, ...]], float]] = {}
    for k in ks:
        candidates = [state[run] for run, (rk, _) in runs.items() if rk == k and run in state]
        full = [st for st in candidates if all(n > 0 for n in st["sizes"])] or candidates
        # Runs that end alike differ in the last digits only; the first of them is taken.
        chosen = min(full, key=lambda st: float(f"{st['inertia']:.9g}"))
        best[k] = ([tuple(float(v) for v in c) for c in chosen["centres"]], chosen["inertia"])
    return best


@dataclass(frozen=True)
class SegmentModel:
    """A fitted segmentation: the scaler and the centres (z units), numbered by ascending spend."""

    scaler: Scaler
    centres: tuple[tuple[float, ...], ...]

    @property
    def k(self) -> int:
        return len(self.centres)

    def assign(self, features: DataFrame, key: str = "customer_id") -> DataFrame:
        """customer_id, segment and distance to the segment's centre, using the stored scaling."""
        z = self.scaler.transform(features, key)
        seg, dist = nearest(list(self.centres), _z_cols(self.scaler))
        return z.select(key, seg.cast("int").alias("segment"), F.sqrt(dist).alias("distance"))

    def centres_in_units(self) -> list[tuple[int, tuple[float, ...]]]:
        s = self.scaler
        return [
            (i, tuple(c[j] * s.sds[j] + s.means[j] for j in range(len(c)))) for i, c in enumerate(self.centres)
        ]

    def to_json(self) -> str:
        return json.dumps(
            {"columns": list(self.scaler.columns), "means": self.scaler.means, "sds": self.scaler.sds,
             "centres": [list(c) for c in self.centres]}
        )

    @classmethod
    def from_json(cls, text: str) -> "SegmentModel":
        d = json.loads(text)
        return cls(Scaler(tuple(d["means"]), tuple(d["sds"]), tuple(d["columns"])), tuple(tuple(c) for c in d["centres"]))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.to_json(),)], "model string").coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SegmentModel":
        return cls.from_json(spark.read.parquet(path).first()["model"])


def distinct_points(z: DataFrame, z_cols: list[str]) -> int:
    return z.select(*z_cols).distinct().count()


def fit_partitions(features: DataFrame, ks, seed: int = SEED) -> tuple[Scaler, dict[int, tuple[list[tuple[float, ...]], float]]]:
    """Standardise spend and line count and fit k-means for every k: the scaling, and k → (centres, inertia).

    Each k above the number of distinct customers is left out; that number takes its place if no k is left.
    """
    scaler = Scaler.fit(features)
    z_cols = _z_cols(scaler)
    z = scaler.transform(features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_points = distinct_points(z, z_cols)
        usable = sorted({k for k in ks if k <= n_points}) or [max(1, n_points)]
        return scaler, multi_start_kmeans(z, z_cols, usable, seed)
    finally:
        z.unpersist()


def segment_model(scaler: Scaler, centres: list[tuple[float, ...]]) -> SegmentModel:
    """Segments numbered by ascending mean spend."""
    return SegmentModel(scaler, tuple(sorted(centres, key=lambda c: c[0])))


def fit_segments(features: DataFrame, k: int = 3, seed: int = SEED) -> SegmentModel:
    """Standardise spend and line count, fit k-means, number segments by ascending mean spend."""
    scaler, fitted = fit_partitions(features, [k], seed)
    return segment_model(scaler, next(iter(fitted.values()))[0])


def elbow(features: DataFrame, ks=ELBOW_KS, seed: int = SEED) -> list[tuple[int, float]]:
    """Within-cluster sum of squares for each k (k above the number of distinct points skipped)."""
    _, fitted = fit_partitions(features, ks, seed)
    return [(k, fitted[k][1]) for k in ks if k in fitted]


def segment_summary(features: DataFrame, segments: DataFrame) -> DataFrame:
    """Per segment: mean spend, line count and purchase frequency in original units, and size."""
    return (
        features.join(segments.select("customer_id", "segment"), "customer_id")
        .groupBy("segment")
        .agg(
            F.avg("total_price").alias("total_price"),
            F.avg("transaction_count").alias("transaction_count"),
            F.avg("purchase_frequency").alias("purchase_frequency"),
            F.count(F.lit(1)).alias("customers"),
        )
    )


def nearest_stored_segment(features: DataFrame, model: list[Row]) -> DataFrame:
    """Features with ``stored_segment``, the nearest centre of a stored model (ties: the lower number).

    A model row holds a centre in standard units and the means and deviations of its fit; a
    deviation of 0 makes the standard value 0.
    """
    options = []
    for m in model:
        squares = []
        for c in SEGMENT_FEATURES:
            sd = m[f"sd_{c}"]
            z = (F.col(c) - F.lit(m[f"mean_{c}"])) / F.lit(sd) if sd else F.lit(0.0)
            squares.append((z - F.lit(m[f"z_{c}"])) ** 2)
        options.append(F.struct((squares[0] + squares[1]).alias("distance"), F.lit(int(m["segment"])).alias("segment")))
    return features.withColumn("stored_segment", F.array_min(F.array(*options))["segment"])


def segment_drift(stored: DataFrame, refit: DataFrame) -> DataFrame:
    """Customers, mean spend and mean line count per pair of stored and new segment."""
    new = refit.select("customer_id", F.col("segment").alias("new_segment"))
    return (
        stored.join(new, "customer_id")
        .groupBy("stored_segment", "new_segment")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.avg("total_price").alias("total_price"),
            F.avg("transaction_count").alias("transaction_count"),
        )
    )


def segment_centres(features: DataFrame, segments: DataFrame, scaler: Scaler) -> DataFrame:
    """Members' mean z-scores mapped back to spend and line count (z × sd + mean)."""
    z = scaler.transform(features).join(segments.select("customer_id", "segment"), "customer_id")
    cols = []
    for i, c in enumerate(scaler.columns):
        cols.append((F.avg(f"z_{c}") * F.lit(scaler.sds[i]) + F.lit(scaler.means[i])).alias(c))
    return z.groupBy("segment").agg(*cols)


# -- regression -------------------------------------------------------------------------------


def with_time_features(df: DataFrame) -> DataFrame:
    """time = year + (month − 1)/12 and the month's position on the unit circle."""
    angle = F.lit(2 * math.pi) * F.col("month") / F.lit(12.0)
    return df.withColumns(
        {
            "time": F.col("year") + (F.col("month") - F.lit(1)) / F.lit(12.0),
            "month_sin": F.sin(angle),
            "month_cos": F.cos(angle),
        }
    )


def holdout_split(features: DataFrame, test_size: float = 0.3, seed: int = SEED) -> DataFrame:
    """customer_id and is_test: exactly ceil(test_size · n) customers, chosen by seed and id alone."""
    keyed = features.select("customer_id", F.xxhash64(F.lit(seed), F.col("customer_id")).alias("_h"))
    ranked = with_global_rank(keyed, ["_h", "customer_id"], "_rank")
    # Exact decimal arithmetic: ceil(0.3 × 10) is 3, not 4 as in binary floating point.
    share = F.lit(Decimal(repr(test_size))).cast("decimal(20,10)")
    n_test = features.agg(F.ceil(F.count(F.lit(1)).cast("decimal(20,0)") * share).alias("_n_test"))
    return ranked.crossJoin(F.broadcast(n_test)).select(
        "customer_id", (F.col("_rank") <= F.col("_n_test")).alias("is_test")
    )


def regression_rows(features: DataFrame, split: DataFrame) -> DataFrame:
    return with_time_features(features).join(split, "customer_id")


def fit_regression(train: DataFrame, regressors=REGRESSORS) -> LinearRegressionModel:
    """Ordinary least squares with intercept (normal equations, aggregated in one distributed pass)."""
    assembled = VectorAssembler(inputCols=list(regressors), outputCol="_features").transform(train)
    lr = LinearRegression(
        featuresCol="_features", labelCol=TARGET, solver="normal", regParam=0.0, elasticNetParam=0.0,
        fitIntercept=True, standardization=False,
    )
    return lr.fit(assembled)


def coefficients(model: LinearRegressionModel, regressors=REGRESSORS) -> list[tuple[str, float]]:
    return [("intercept", float(model.intercept))] + [
        (name, float(v)) for name, v in zip(regressors, model.coefficients.toArray())
    ]


def predict(model: LinearRegressionModel, rows: DataFrame, regressors=REGRESSORS) -> DataFrame:
    assembled = VectorAssembler(inputCols=list(regressors), outputCol="_features").transform(rows)
    return model.transform(assembled).withColumnRenamed("prediction", "predicted").drop("_features")


def regression_metrics(predictions: DataFrame) -> DataFrame:
    """Test rows, mean squared error, R² about the test mean (NULL without variance), range of actuals."""
    err = (F.col("actual") - F.col("predicted")) ** 2
    agg = predictions.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(err).alias("mse"),
        F.var_pop("actual").alias("_var"),
        F.min("actual").alias("min_actual"),
        F.max("actual").alias("max_actual"),
    )
    r2 = F.when(F.col("_var") > 0, F.lit(1.0) - F.col("mse") / F.col("_var"))
    return agg.select("test_rows", "mse", r2.alias("r2"), "min_actual", "max_actual")


# -- forecast ---------------------------------------------------------------------------------


def forecast_months(features: DataFrame, periods: int = 12, anchor: str = "independent_max") -> DataFrame:
    """Month-ends of the horizon, starting in the anchor month.

    The default anchor takes the largest first-purchase year and, separately, the largest
    first-purchase month, so it can lie after every first purchase; ``anchor="latest"`` uses the
    latest first-purchase month instead.
    """
    if anchor == "latest":
        a = features.agg(F.max(F.make_date("year", "month", F.lit(1))).alias("_start"))
    else:
        a = features.agg(F.make_date(F.max("year"), F.max("month"), F.lit(1)).alias("_start"))
    months = a.select(F.explode(F.sequence(F.lit(0), F.lit(periods - 1))).alias("_i"), "_start").select(
        F.add_months("_start", F.col("_i")).alias("_first")
    )
    ends = months.select(F.last_day("_first").alias("month_end"))
    return ends.select("month_end", F.year("month_end").alias("year"), F.month("month_end").alias("month"))


def spend_forecast(features: DataFrame, model: LinearRegressionModel, periods: int = 12) -> DataFrame:
    """Predicted spend of an average customer first buying in each forecast month (not clipped)."""
    means = features.agg(
        F.avg("avg_sales").alias("avg_sales"),
        F.avg("transaction_count").alias("transaction_count"),
        F.avg("purchase_frequency").alias("purchase_frequency"),
    )
    rows = with_time_features(forecast_months(features, periods).select("month", "year")).crossJoin(F.broadcast(means))
    scored = predict(model, rows)
    return scored.select(
        "month", "year", "time", "avg_sales", "transaction_count", "purchase_frequency", "month_sin", "month_cos",
        F.col("predicted").alias("predicted_sales"),
    )


def quantile_table(df: DataFrame, columns: tuple[str, ...], probabilities: tuple[float, ...]) -> DataFrame:
    """Exact interpolated quantiles of several columns, one row per probability."""
    frames = [exact_quantiles(df, c, probabilities) for c in columns]
    joined = frames[0].select(*[F.col(f"q_{i}").alias(f"{columns[0]}_{i}") for i in range(len(probabilities))])
    for c, f in zip(columns[1:], frames[1:]):
        joined = joined.crossJoin(f.select(*[F.col(f"q_{i}").alias(f"{c}_{i}") for i in range(len(probabilities))]))
    rows = F.array(
        *[
            F.struct(F.lit(float(p)).alias("p"), *[F.col(f"{c}_{i}").alias(c) for c in columns])
            for i, p in enumerate(probabilities)
        ]
    )
    return joined.select(F.explode(rows).alias("_r")).select("_r.*")
