"""Report, view and approximate jobs checked against brute force in pandas and NumPy."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stresspanel.operators.geo import LAEA_LAT0, LAEA_LON0, LAEA_RADIUS
from stresspanel.plans import approx, bank, news, reports, scoring, state, views


def _slope_corr(x, y):
    m = ~(pd.isna(x) | pd.isna(y))
    x, y = np.asarray(x[m], float), np.asarray(y[m], float)
    n = len(x)
    if n < 2:
        return None, None, n
    sxx, syy = ((x - x.mean()) ** 2).sum(), ((y - y.mean()) ** 2).sum()
    if sxx <= 0 or syy <= 0:
        return None, None, n
    sxy = ((x - x.mean()) * (y - y.mean())).sum()
    return sxy / sxx, sxy / math.sqrt(sxx * syy), n


def _close(a, b, tol=1e-9):
    if a is None or b is None or (isinstance(b, float) and math.isnan(b)):
        return a is None and (b is None or (isinstance(b, float) and math.isnan(b)))
    return abs(a - b) <= tol * max(1.0, abs(b))


@pytest.fixture(scope="module")
def joined(spark, sf001):
    return scoring.panel_with_index(spark, sf001).toPandas()


def test_sensitivity_against_numpy(spark, sf001, joined):
    got = {r["STNAME"]: r for r in reports.state_sentiment_sensitivity(spark, sf001).collect()}
    win = joined[(joined.YEAR >= 2014) & (joined.YEAR <= 2020)].sort_values(["STNAME", "YEAR"])
    for name, g in win.groupby("STNAME"):
        r = got[name]
        neg_l1 = g["sent_neg_share"].shift(1)
        pos_l1 = g["sent_mean"].shift(1)
        for key, x in (("neg_t", g["sent_neg_share"]), ("neg_l1", neg_l1), ("pos_t", g["sent_mean"]), ("pos_l1", pos_l1)):
            beta, corr, n = _slope_corr(x.reset_index(drop=True), g["DROA"].reset_index(drop=True))
            assert r[f"n_{key}"] == n
            assert _close(r[f"beta_{key}"], beta) and _close(r[f"corr_{key}"], corr)
        assert r["n_years"] == len(g)


def test_lead_lag_against_numpy(spark, sf001, joined):
    index = news.headline_sentiment_index(spark, sf001).toPandas().set_index("YEAR")["sent_neg_share"]
    got = {r["horizon"]: r for r in reports.lead_lag_sentiment_correlation(spark, sf001).collect()}
    panel = joined.dropna(subset=["DROA"])
    for h in range(-2, 3):
        x = panel["YEAR"].map(lambda y: index.get(y - h, np.nan))
        beta, corr, n = _slope_corr(x.reset_index(drop=True), panel["DROA"].reset_index(drop=True))
        assert got[h]["n"] == n and _close(got[h]["beta"], beta) and _close(got[h]["corr"], corr)


def test_smoothed_index_against_pandas(spark, sf001):
    index = news.headline_sentiment_index(spark, sf001).toPandas().set_index("YEAR")
    for r in reports.smoothed_sentiment_index(spark, sf001).collect():
        rows = index.loc[[y for y in index.index if r["YEAR"] - 2 <= y <= r["YEAR"]]]
        assert r["years"] == len(rows) and r["news_3y"] == rows["news_count"].sum()
        assert _close(r["sent_mean_3y"], rows["sent_mean"].mean())


def test_state_index_against_pandas(spark, sf001):
    lo, hi = state.news_window(spark, sf001)
    latest = news.latest_headlines(spark, sf001).filter(F.col("YEAR").between(lo, hi)).toPandas()
    listings = spark.read.parquet(f"{sf001}/listings.parquet").toPandas().dropna(subset=["STNAME"])
    m = latest.merge(listings[["stock", "STNAME"]], on="stock")
    want = m.groupby(["STNAME", "YEAR"]).agg(all_count=("headline_id", "size"), news_count=("is_policy", "sum"))
    got = {(r["STNAME"], r["YEAR"]): r for r in news.state_sentiment_index(spark, sf001).collect()}
    assert len(got) == len(want)
    for (s, y), w in want.iterrows():
        g = got[(s, int(y))]
        assert g["all_count"] == w["all_count"] and g["news_count"] == w["news_count"]
        assert (g["sent_mean"] is None) == (w["news_count"] == 0)


def test_exposure_weights_sum_to_one_per_year(spark, sf001):
    rows = reports.exposure_weighted_stress(spark, sf001).toPandas()
    sums = rows.dropna(subset=["weight"]).groupby("YEAR")["weight"].sum()
    assert np.allclose(sums.values, 1.0)


def test_label_points_against_numpy(spark, sf001):
    regions = {r["NAME"].strip(): r for r in spark.read.parquet(f"{sf001}/regions.parquet").collect()}
    phi1, lam0 = math.radians(LAEA_LAT0), math.radians(LAEA_LON0)

    def proj(lon, lat):
        phi, lam = math.radians(lat), math.radians(lon) - lam0
        k = math.sqrt(2 / (1 + math.sin(phi1) * math.sin(phi) + math.cos(phi1) * math.cos(phi) * math.cos(lam)))
        return (LAEA_RADIUS * k * math.cos(phi) * math.sin(lam),
                LAEA_RADIUS * k * (math.cos(phi1) * math.sin(phi) - math.sin(phi1) * math.cos(phi) * math.cos(lam)))

    for r in views.region_label_points(spark, sf001).collect():
        a = mx = my = 0.0
        for poly in regions[r["NAME"]]["geometry"]:
            for i, ring in enumerate(poly):
                pts = [proj(p["lon"], p["lat"]) for p in ring]
                ra = sum(x0 * y1 - x1 * y0 for (x0, y0), (x1, y1) in zip(pts, pts[1:])) / 2
                cx = sum((x0 + x1) * (x0 * y1 - x1 * y0) for (x0, y0), (x1, y1) in zip(pts, pts[1:])) / 6
                cy = sum((y0 + y1) * (x0 * y1 - x1 * y0) for (x0, y0), (x1, y1) in zip(pts, pts[1:])) / 6
                sign = (1 if ra >= 0 else -1) * (1 if i == 0 else -1)
                a, mx, my = a + sign * ra, mx + sign * cx, my + sign * cy
        assert r["area_m2"] == pytest.approx(a, rel=1e-9)
        assert r["x"] == pytest.approx(mx / a, rel=1e-9, abs=1e-3) and r["y"] == pytest.approx(my / a, rel=1e-9, abs=1e-3)


def _rank_ok(values, v, lo_rank, hi_rank):
    s = sorted(values)
    return any(s[i - 1] == v for i in range(max(1, lo_rank), min(len(s), hi_rank) + 1))


def test_approx_quantiles_within_rank_error(spark, sf001):
    panel = bank.bank_panel_from(bank.merged_filings(spark, sf001)).toPandas().dropna(subset=["DROA"])
    for r in approx.approx_state_droa_quantiles(spark, sf001).collect():
        vals = panel[panel.STNAME == r["STNAME"]]["DROA"].tolist()
        n = len(vals)
        assert r["n"] == n
        tol = max(1, int(0.01 * n))
        for p, key in ((0.1, "p10"), (0.2, "p20"), (0.5, "p50")):
            target = p * (n - 1) + 1
            assert _rank_ok(vals, r[key], math.floor(target - tol), math.ceil(target + tol))


def test_approx_labels_respect_bounds(spark, sf001):
    panel = bank.bank_panel_from(bank.merged_filings(spark, sf001)).toPandas()
    got = {(r["CERT"], r["YEAR"]): r["bad_year"] for r in approx.approx_bad_year_labels(spark, sf001).collect()}
    for cert, g in panel.groupby("CERT"):
        vals = sorted(g["DROA"].dropna())
        n = len(vals)
        if n == 0:
            assert all(got[(cert, y)] == 0 for y in g["YEAR"])
            continue
        lo = vals[min(n, max(1, math.floor(0.19 * (n - 1)) + 1)) - 1]
        hi = vals[min(n, max(1, math.ceil(0.21 * (n - 1)) + 1)) - 1]
        for _, row in g.iterrows():
            label = got[(cert, row["YEAR"])]
            if pd.isna(row["DROA"]):
                assert label == 0
            elif row["DROA"] < lo:
                assert label == 1
            elif row["DROA"] >= hi:
                assert label == 0


def test_approx_distinct_titles_close_to_exact(spark, sf001):
    latest = news.parsed_latest(spark, sf001, with_title=True).filter(F.col("title").isNotNull())
    exact = {r["YEAR"]: (r["n"], r["d"]) for r in latest.groupBy("YEAR").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct(F.lower(F.trim("title"))).alias("d")).collect()}
    for r in approx.approx_distinct_titles_per_year(spark, sf001).collect():
        n, d = exact[r["YEAR"]]
        assert r["headlines"] == n and abs(r["distinct_titles"] - d) <= 0.02 * d


def test_heavy_tickers_are_exactly_the_heavy_ones(spark, sf001):
    parsed = news.parsed_latest(spark, sf001).toPandas()
    counts = parsed.groupby(["YEAR", "stock"]).size()
    totals = parsed.groupby("YEAR").size()
    want = {k for k, c in counts.items() if c >= 0.01 * totals[k[0]]}
    got = {(r["YEAR"], r["stock"]) for r in approx.approx_heavy_tickers(spark, sf001).collect()}
    assert got == want


def test_policy_dispersion_against_pandas(spark, sf001):
    lo, hi = state.news_window(spark, sf001)
    model = news.train_classifier(spark, sf001)
    scored = news.score_headlines(news.policy_headline_filter(spark, sf001), model).toPandas()
    latest = news.latest_headlines(spark, sf001).filter(F.col("YEAR").between(lo, hi)).toPandas()
    got = {r["YEAR"]: r for r in news.policy_news_dispersion(spark, sf001).collect()}
    for y, g in latest.groupby("YEAR"):
        r = got[int(y)]
        s = scored[scored.YEAR == y]["sent_score"]
        assert r["all_count"] == len(g) and r["news_count"] == g["is_policy"].sum() == len(s)
        assert r["sent_std"] == pytest.approx(float(np.std(s)), abs=1e-9)
