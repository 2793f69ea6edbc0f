"""Streaming jobs: results after a stop and restart equal the batch results."""

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stresspanel.functions.dates import published_at
from stresspanel.plans import bank, news, state
from stresspanel.sources.tables import scan_call_reports, scan_headlines
from stresspanel.streaming import call_reports as filings_stream
from stresspanel.streaming import headlines as feed


def _split(df, order, folder, parts):
    """Write ``df`` as ``parts`` Parquet files in ``order``; return their paths in arrival order."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/part-{i:03d}"
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _arrive(paths, inbox, upto):
    """Move the first ``upto`` parts' data files into the stream's inbox folder."""
    import glob
    import os
    import shutil
    os.makedirs(inbox, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for f in glob.glob(f"{p}/*.parquet"):
            target = f"{inbox}/{i:03d}-{os.path.basename(f)}"
            if not os.path.exists(target):
                shutil.copy(f, target)


@pytest.fixture(scope="module")
def feed_parts(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("feed"))
    return _split(scan_headlines(spark, sf0001), "ingested_at", folder, 4)


def test_ingest_restart_equals_batch(spark, sf0001, feed_parts, tmp_dir):
    inbox, out = f"{tmp_dir}/inbox", f"{tmp_dir}/out"
    _arrive(feed_parts, inbox, 2)
    feed.ingest_headlines(spark, inbox, out, files_per_trigger=1)
    _arrive(feed_parts, inbox, 4)
    got = feed.ingest_headlines(spark, inbox, out, files_per_trigger=1)
    rows = scan_headlines(spark, sf0001)
    deliveries = rows.groupBy("headline_id").agg(F.countDistinct("ingested_at").alias("deliveries"))
    latest = news.latest_delivery(rows.select("headline_id", "title", "date", "stock", "ingested_at"))
    good = latest.filter(F.col("title").isNotNull() & (F.trim("title") != "") & published_at("date").isNotNull())
    want = good.join(deliveries, "headline_id").select("headline_id", "ingested_at", "deliveries")
    assert sorted(got.select("headline_id", "ingested_at", "deliveries").collect()) == sorted(want.collect())


def test_policy_counts_restart_equals_batch(spark, sf0001, feed_parts, tmp_dir):
    inbox, out = f"{tmp_dir}/inbox", f"{tmp_dir}/out"
    _arrive(feed_parts, inbox, 3)
    feed.policy_news_counts(spark, inbox, out, files_per_trigger=1)
    _arrive(feed_parts, inbox, 4)
    got = {r["YEAR"]: r["news_count"] for r in feed.policy_news_counts(spark, inbox, out, files_per_trigger=1).collect()}
    latest = news.policy_candidates(spark, sf0001).filter(F.col("is_policy") & F.col("YEAR").isNotNull())
    want = {r["YEAR"]: r["n"] for r in latest.groupBy("YEAR").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == want


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_daily_ticker_counts_against_pandas(spark, sf0001, feed_parts, tmp_dir, zone):
    inbox, out = f"{tmp_dir}/inbox", f"{tmp_dir}/out"
    _arrive(feed_parts, inbox, 4)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = {(str(r["day"]), r["stock"]): r["count"]
               for r in feed.daily_ticker_counts(spark, inbox, out, files_per_trigger=2).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    pdf = scan_headlines(spark, sf0001).select(
        "headline_id", "stock", "ingested_at", published_at("date").alias("pub")).toPandas()
    pdf = pdf.dropna(subset=["pub"])
    pdf["day"] = pd.to_datetime(pdf["pub"]).dt.tz_localize(None).dt.normalize() if pdf["pub"].dt.tz is None \
        else pdf["pub"].dt.tz_convert("UTC").dt.tz_localize(None).dt.normalize()
    ing = pdf["ingested_at"].dt.tz_convert("UTC").dt.tz_localize(None) if pdf["ingested_at"].dt.tz is not None \
        else pdf["ingested_at"]
    pdf["ontime"] = ing <= pdf["day"] + pd.Timedelta(hours=72)
    first = pdf[pdf["ontime"]].sort_values("ingested_at").drop_duplicates("headline_id")
    want = first.groupby([first["day"].dt.strftime("%Y-%m-%d"), "stock"]).size().to_dict()
    assert got == want


def test_filings_upsert_equals_batch_merge(spark, sf0001, tmp_dir):
    parts = _split(scan_call_reports(spark, sf0001), "FILED_AT", f"{tmp_dir}/parts", 3)
    inbox, out = f"{tmp_dir}/inbox", f"{tmp_dir}/out"
    _arrive(parts, inbox, 1)
    filings_stream.upsert_call_reports(spark, inbox, out, files_per_trigger=1)
    _arrive(parts, inbox, 3)
    got = filings_stream.upsert_call_reports(spark, inbox, out, files_per_trigger=1)
    want = bank.merged_filings(spark, sf0001)
    assert sorted(got.collect()) == sorted(want.collect())


def test_streams_run_no_python(spark, sf0001, tmp_dir):
    """Merges of both yearly streams stay in the engine's own aggregations."""
    stream = spark.createDataFrame([(1, 5, 2020, 0.5, 0.1)], "headline_id long, ts long, YEAR int, s double, neg double")
    plan = feed.latest_contributions(stream, stream)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan and "Aggregate" in plan


def test_streamed_tone_equals_the_batch_index(spark, sf0001, feed_parts, tmp_dir):
    inbox, out = f"{tmp_dir}/inbox", f"{tmp_dir}/out"
    model, (lo, hi) = news.train_classifier(spark, sf0001), state.news_window(spark, sf0001)
    for upto in (2, 4):
        _arrive(feed_parts, inbox, upto)
        got = feed.sentiment_index(spark, inbox, out, model, lo, hi, files_per_trigger=1)
    want = {r["YEAR"]: tuple(r) for r in news.headline_sentiment_index(spark, sf0001).select(*got.columns).collect()}
    assert {r["YEAR"]: tuple(r) for r in got.collect()} == {year: pytest.approx(row, abs=1e-9) for year, row in want.items()}
