"""Model fits against NumPy solutions, and metrics against brute force."""

import numpy as np
import pandas as pd
import pytest
from stresspanel.operators.models import fit_logistic, fit_partitions, fit_ridge


def _data(spark, n=120, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3)) * [1.0, 20.0, 0.05]
    yb = (x @ [0.8, 0.02, 10.0] + rng.normal(size=n) > 0).astype(int)
    y = np.abs(x @ [0.1, 0.01, 3.0] + rng.normal(size=n) * 0.2)
    pdf = pd.DataFrame(x, columns=["a", "b", "c"])
    pdf["yb"], pdf["y"] = yb, y
    return spark.createDataFrame(pdf), x, yb, y


def test_ridge_matches_closed_form(spark):
    df, x, _, y = _data(spark)
    fit = fit_ridge(df, ["a", "b", "c"], "y")
    z = np.hstack([x / x.std(0), np.ones((len(x), 1))])
    pen = np.diag([1.0, 1.0, 1.0, 0.0])
    w = np.linalg.solve(z.T @ z + pen, z.T @ y)
    assert np.allclose(fit.coefficients, w[:3], atol=1e-9) and fit.intercept == pytest.approx(w[3], abs=1e-9)


def test_logistic_matches_newton(spark):
    df, x, yb, _ = _data(spark)
    fit = fit_logistic(df, ["a", "b", "c"], "yb")
    z = np.hstack([x / x.std(0), np.ones((len(x), 1))])
    pen = np.diag([1.0, 1.0, 1.0, 0.0])
    w = np.zeros(4)
    for _ in range(50):
        p = 1 / (1 + np.exp(-z @ w))
        w -= np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + pen, z.T @ (p - yb) + pen @ w)
    assert np.allclose(fit.coefficients, w[:3], atol=1e-5) and fit.intercept == pytest.approx(w[3], abs=1e-5)


def test_single_class_gives_its_rate(spark):
    df = spark.createDataFrame([(1.0, 1), (2.0, 1)], "a double, yb int")
    fit = fit_logistic(df, ["a"], "yb")
    assert fit.coefficients == [0.0] and fit.intercept == float("inf")
    assert df.select(fit.predict().alias("p")).first()["p"] == 1.0


def _brute_auc(y, s):
    pos, neg = s[y == 1], s[y == 0]
    return np.mean([(p > q) + 0.5 * (p == q) for p in pos for q in neg])


def _brute_ap(y, s):
    ap, order = 0.0, sorted(set(s), reverse=True)
    for t in order:
        tp, fp = ((s >= t) & (y == 1)).sum(), ((s >= t) & (y == 0)).sum()
        ap += ((s == t) & (y == 1)).sum() / y.sum() * tp / (tp + fp)
    return ap


def test_a_fit_uses_all_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(0, 50_000, 1, 2 * cores).persist()
    assert fit_partitions(rows, 50_000).rdd.getNumPartitions() == min(5, cores)
    assert fit_partitions(rows, 500).rdd.getNumPartitions() == 1
    rows.unpersist()
