"""Forecast, monitors, paired test and CSV import against brute force and hand-made files."""

from datetime import datetime, timezone
from math import hypot, sqrt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stresspanel.plans import news, reports, scoring, views
from stresspanel.sources.tables import import_csv, scan_headlines, scan_labelled_phrases, scan_state_summary


def test_forecast_learns_from_the_following_year(spark, sf0001):
    joined = scoring.panel_with_index(spark, sf0001).toPandas()
    feats = list(scoring.FORECAST_FEATURES)
    following = joined[["STNAME", "YEAR", "bad_year", "severity"]].assign(YEAR=joined.YEAR - 1)
    train = joined[["STNAME", "YEAR", *feats]].merge(following, on=["STNAME", "YEAR"]).dropna()
    models = scoring.fit_stress_models(spark.createDataFrame(train), feats)
    last = joined[joined.YEAR == joined.YEAR.max()]
    want = scoring.apply_scores(spark.createDataFrame(last[["STNAME", *feats]].dropna()), models, F.lit(True))
    want = {r["STNAME"]: r["StressScore"] for r in want.collect()}
    rows = scoring.forecast_next_year_stress(spark, sf0001).collect()
    assert {r["STNAME"] for r in rows} == set(last.STNAME) and {r["YEAR"] for r in rows} == {joined.YEAR.max() + 1}
    assert {r["STNAME"]: r["StressScore"] for r in rows if r["StressScore"] is not None} == pytest.approx(want, abs=1e-6)
    scores = [r["StressScore"] for r in rows if r["StressScore"] is not None]
    assert scores == sorted(scores, reverse=True) and all(r["StressScore"] is None for r in rows[len(scores):])


def test_ticker_monitor_averages_days_with_headlines(spark, sf0001):
    got = news.ticker_sentiment_monitor(spark, sf0001).toPandas()
    latest = news.parsed_latest(spark, sf0001, with_title=True).where("title IS NOT NULL")
    scored = news.train_classifier(spark, sf0001).polarity(latest.selectExpr("stock", "date(published_at) AS day", "title"), "title").toPandas()
    daily = scored.groupby(["stock", "day"]).sent_score.agg(["size", "mean", lambda x: x.std(ddof=0)])
    daily.columns = ["n", "mean", "spread"]
    got = got.set_index(["stock", "day"]).sort_index()
    daily = daily.sort_index()
    assert got.index.equals(daily.index) and (got.n == daily.n).all()
    assert np.allclose(got.sent_mean, daily["mean"]) and np.allclose(got.sent_dispersion, daily.spread)
    busiest = daily.groupby("stock").size().idxmax()
    means = daily.loc[busiest, "mean"]
    means.index = pd.to_datetime(means.index)
    for days in (3, 7, 14):
        assert np.allclose(got.loc[busiest, f"ma_{days}d"], means.rolling(f"{days}D").mean())


def test_spatial_clusters_against_brute_force(spark, sf0001):
    points = {r["NAME"]: (r["x"], r["y"]) for r in views.region_label_points(spark, sf0001).collect()}
    share = {r["NAME"]: r["bad_year_share"] for r in views.exposure_map(spark, sf0001).collect() if r["NAME"] in points}
    mean = np.mean(list(share.values()))
    spread = np.mean([(x - mean) ** 2 for x in share.values()])
    local = {}
    got = {r["NAME"]: r for r in reports.spatial_stress_clusters(spark, sf0001, k=4).collect()}
    for name, (x, y) in points.items():
        near = sorted((hypot(a - x, b - y), other) for other, (a, b) in points.items() if other != name)[:4]
        around = np.mean([share[other] for _, other in near])
        local[name] = (share[name] - mean) * (around - mean) / spread
        sides = ["high" if v > mean else "low" for v in (share[name], around)]
        assert got[name]["neighbour_share"] == pytest.approx(around) and got[name]["cluster"] == "-".join(sides)
        assert got[name]["local_i"] == pytest.approx(local[name])
    assert set(got) == set(points) and {round(r["moran_i"], 9) for r in got.values()} == {round(np.mean(list(local.values())), 9)}


def test_csv_files_become_tables(spark, tmp_path):
    # Invented files with quotes, line breaks, empty and missing fields.
    (tmp_path / "state_summary.csv").write_text("YEAR,NETINC,STNAME,ASSET\n2014.0,Infinity,\" Almere\",10.5\nn/a,oops,,\n")
    (tmp_path / "headlines.csv").write_text('title,headline_id,ingested_at,stock,date\n"Fed, ""again""\nup",1,2020-01-02T03:04:05.000007Z,A,"2020-01-02"\n"",2,2020-01-02T03:04:05Z,B,\n,3,2020-01-02T03:04:05Z,C,\n')
    (tmp_path / "labelled_phrases.csv").write_bytes("positive,\"Profit €5, “up”\"\nneutral,\n".encode("cp1252"))
    folder = import_csv(spark, str(tmp_path), str(tmp_path / "tables"))
    assert [tuple(r) for r in scan_state_summary(spark, folder).select("STNAME", "YEAR", "ASSET", "NETINC").collect()] == [
        (" Almere", "2014.0", 10.5, float("inf")), (None, "n/a", None, None)]
    rows = scan_headlines(spark, folder).orderBy("headline_id").collect()
    assert [r["title"] for r in rows] == ['Fed, "again"\nup', "", None] and [r["date"] for r in rows] == ["2020-01-02", None, None]
    assert rows[0]["ingested_at"].astimezone(timezone.utc) == datetime(2020, 1, 2, 3, 4, 5, 7, timezone.utc)
    assert [(r["label"], r["text"]) for r in scan_labelled_phrases(spark, folder).orderBy("phrase_id").collect()] == [
        ("positive", "Profit €5, “up”"), ("neutral", "")]
