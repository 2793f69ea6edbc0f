"""Two-stage risk models: scaling, L2 logistic regression, ridge regression.

Fits run on MLlib (distributed L-BFGS for the logistic model, the normal
equations for ridge); only a handful of coefficients reach the driver.
Predictions are plain column expressions built from those coefficients, so
scoring stays inside whole-stage code generation and needs no join back.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class LinearFit:
    """A fitted linear model on scaled features: ``b + sum(w_j * x_j / s_j)``."""

    kind: str
    features: list[str]
    scales: list[float]
    coefficients: list[float]
    intercept: float
    n_rows: int = 0
    extra: dict = field(default_factory=dict)

    def linear(self, cols: dict[str, Column] | None = None) -> Column:
        cols = cols or {}
        expr = F.lit(float(self.intercept))
        for name, s, w in zip(self.features, self.scales, self.coefficients):
            c = cols.get(name, F.col(name))
            expr = expr + F.lit(float(w)) * (c / F.lit(float(s)))
        return expr

    def predict(self, cols: dict[str, Column] | None = None) -> Column:
        z = self.linear(cols)
        if self.kind == "logistic":
            if math.isinf(self.intercept):
                return F.lit(1.0 if self.intercept > 0 else 0.0)
            return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
        return z

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [(f, float(s), float(w)) for f, s, w in zip(self.features, self.scales, self.coefficients)]
        rows.append(("(intercept)", None, float(self.intercept)))
        return spark.createDataFrame(rows, "feature string, scale double, coefficient double")


def population_scales(df: DataFrame, features: Sequence[str], extra: Sequence[Column] = ()) -> tuple[list[float], list]:
    """Population standard deviation of each feature over ``df`` (0 or undefined gives 1).

    ``extra`` aggregates ride along in the same job; their values are returned second.
    """
    aggs = [F.stddev_pop(F.col(f)).alias(f"_s{i}") for i, f in enumerate(features)] + list(extra)
    row = df.agg(*aggs).first()
    scales = []
    for i in range(len(features)):
        s = row[f"_s{i}"]
        scales.append(1.0 if s is None or s == 0 or math.isnan(s) else float(s))
    return scales, [row[len(features) + j] for j in range(len(extra))]


def _assembled(df: DataFrame, features: Sequence[str], scales: Sequence[float], label: str) -> DataFrame:
    scaled = [(F.col(f) / F.lit(float(s))).alias(f"_x{i}") for i, (f, s) in enumerate(zip(features, scales))]
    staged = df.select(*scaled, F.col(label).cast("double").alias("_y"))
    if not features:
        return staged.withColumn("_features", F.array().cast("array<double>"))
    assembler = VectorAssembler(inputCols=[f"_x{i}" for i in range(len(features))], outputCol="_features")
    return assembler.transform(staged).select("_features", "_y")


def fit_logistic(df: DataFrame, features: Sequence[str], label: str, scales: Sequence[float] | None = None,
                 c: float = 1.0, max_iter: int = 1000, tol: float = 1e-14) -> LinearFit:
    """Binary logistic regression minimising summed log-loss + ``1/(2c)`` * squared weights.

    Features are divided by ``scales`` (default: their population standard
    deviation over ``df``).  A single class gives zero weights and the
    intercept ln(rate / (1 - rate)).
    """
    features = list(features)
    stats = [F.count(F.lit(1)).alias("_n"), F.sum(F.col(label).cast("double")).alias("_pos")]
    if scales is None:
        scales, (n, pos) = population_scales(df, features, stats)
    else:
        row = df.agg(*stats).first()
        n, pos = row["_n"], row["_pos"]
    if not n:
        raise ValueError("no rows to fit")
    pos = pos or 0.0
    if pos == 0 or pos == n:
        intercept = math.inf if pos == n else -math.inf
        return LinearFit("logistic", features, list(scales), [0.0] * len(features), intercept, int(n))
    full = _assembled(df, features, scales, label).persist()
    data = fit_partitions(full, n)
    lr = LogisticRegression(featuresCol="_features", labelCol="_y", family="binomial", regParam=1.0 / (c * n),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True,
                            maxIter=max_iter, tol=tol)
    model = lr.fit(data)
    full.unpersist()
    return LinearFit("logistic", features, list(scales), [float(v) for v in model.coefficients],
                     float(model.intercept), int(n))


def fit_ridge(df: DataFrame, features: Sequence[str], label: str, scales: Sequence[float] | None = None,
              alpha: float = 1.0) -> LinearFit:
    """Ridge regression minimising squared error + ``alpha`` * squared weights, free intercept.

    MLlib's normal-equation solver standardises the label internally, which
    rescales the penalty by the label's population deviation; ``regParam`` is
    set so that the objective above is what gets minimised.
    """
    features = list(features)
    stats = [F.count(F.lit(1)).alias("_n"), F.stddev_pop(F.col(label)).alias("_sy")]
    if scales is None:
        scales, (n, sy) = population_scales(df, features, stats)
    else:
        row = df.agg(*stats).first()
        n, sy = row["_n"], row["_sy"]
    if not n:
        raise ValueError("no rows to fit")
    if not sy or not features:
        mean = df.agg(F.avg(F.col(label))).first()[0]
        return LinearFit("ridge", features, list(scales), [0.0] * len(features), float(mean), int(n))
    data = _assembled(df, features, scales, label)
    lr = LinearRegression(featuresCol="_features", labelCol="_y", solver="normal", regParam=alpha * sy / n,
                          elasticNetParam=0.0, standardization=False, fitIntercept=True)
    model = lr.fit(data)
    return LinearFit("ridge", features, list(scales), [float(v) for v in model.coefficients],
                     float(model.intercept), int(n))


# Rows per partition of the data an iterative fit passes over.  Each L-BFGS
# iteration is one Spark job, so tiny inputs run in few tasks; larger ones use
# every core, in partitions of bounded size.
LEAST_FIT_ROWS, MOST_FIT_ROWS = 10_000, 500_000


def fit_partitions(df: DataFrame, n_rows: int) -> DataFrame:
    """The cached ``df`` in one partition per core, but in fewer or more if these held too few or too many rows.

    The cache is filled first, so that rows are computed in all partitions of ``df``.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    want = max(1, min(cores, int(n_rows) // LEAST_FIT_ROWS), -(-int(n_rows) // MOST_FIT_ROWS))
    df.count()
    return df.coalesce(want) if want <= df.rdd.getNumPartitions() else df.repartition(want)


def complete_rows(df: DataFrame, cols: Sequence[str]) -> Column:
    """True where every column in ``cols`` is present."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond
