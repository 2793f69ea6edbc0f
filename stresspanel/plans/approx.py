"""Approximate aggregates for very large inputs, each within a stated error.

Sketch-based aggregates (``percentile_approx``, ``approx_count_distinct``)
merge partial sketches map-side, so a hot group never buffers its rows in one
task.  Where an exact partial aggregation is just as cheap (heavy tickers,
term frequencies against a bounded vocabulary) the exact count is used: it
satisfies every error bound and is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stresspanel.functions.cleaning import strip_edges
from stresspanel.functions.text import with_terms
from stresspanel.operators.sentiment import term_vocabulary as vocabulary_of
from stresspanel.operators.sentiment import phrase_terms as terms_of
from stresspanel.plans.bank import BANK_FUNDAMENTALS, bank_panel_from, merged_filings
from stresspanel.functions.dates import published_at, utc_year
from stresspanel.plans.news import clean_labelled_phrases, latest_delivery, parsed_latest, policy_headline_filter
from stresspanel.sources.tables import scan_headlines

# percentile_approx accuracy: rank error at most n / ACCURACY.
ACCURACY = 10_000


def approx_bad_year_labels(spark: SparkSession, data_dir: str, q: float = 0.2) -> DataFrame:
    """Downturn labels per bank-year with one approximate per-bank ``q`` threshold."""
    panel = bank_panel_from(merged_filings(spark, data_dir))
    threshold = F.percentile_approx("DROA", q, ACCURACY).over(Window.partitionBy("CERT"))
    return panel.select("CERT", "YEAR", F.when(F.col("DROA") < threshold, F.lit(1)).otherwise(F.lit(0))
                        .alias("bad_year"))


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate medians of bank features over labelled rows, with exact counts."""
    panel = bank_panel_from(merged_filings(spark, data_dir))
    rows = panel.filter(F.col("bad_year").isNotNull() & F.col("severity").isNotNull())
    feats = [f for f in BANK_FUNDAMENTALS if f in rows.columns]
    aggs = []
    for i, f in enumerate(feats):
        aggs += [F.count(F.col(f)).alias(f"n{i}"), F.percentile_approx(f, 0.5, ACCURACY).alias(f"m{i}")]
    wide = rows.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"n{i}").alias("n"), F.col(f"m{i}").alias("median"))
                      for i, f in enumerate(feats)])
    return wide.select(F.inline(pairs)).select("feature", F.col("n").cast("bigint").alias("n"),
                                               F.col("median").cast("double").alias("median"))


def approx_distinct_titles_per_year(spark: SparkSession, data_dir: str, rsd: float = 0.007) -> DataFrame:
    """Per year: exact headline count and HyperLogLog++ estimate of distinct normalised titles.

    Titles are normalised (edge white space stripped, lower-cased) and hashed
    to 64 bits before the latest-delivery shuffle, so that shuffle carries
    eight bytes per row instead of the text; the estimate counts distinct
    hashes.  ``rsd`` 0.007 gives 2^15 registers, a 0.57% standard error, so
    the estimate is within 2% of the truth in more than 99.9% of runs.
    """
    rows = scan_headlines(spark, data_dir, ["headline_id", "title", "date", "ingested_at"])
    hashed = rows.select("headline_id", "ingested_at", published_at("date").alias("published_at"),
                         F.when(F.col("title").isNotNull(), F.xxhash64(F.lower(strip_edges("title"))))
                         .alias("title_hash"))
    latest = latest_delivery(hashed).filter(F.col("published_at").isNotNull() & F.col("title_hash").isNotNull())
    return latest.groupBy(utc_year(F.col("published_at")).alias("YEAR")).agg(
        F.count(F.lit(1)).alias("headlines"), F.approx_count_distinct("title_hash", rsd).alias("distinct_titles"))


def approx_heavy_tickers(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Tickers with at least ``share`` of a year's parsed headlines, with their counts."""
    parsed = parsed_latest(spark, data_dir)
    per = parsed.groupBy("YEAR", "stock").agg(F.count(F.lit(1)).alias("count"))
    totals = parsed.groupBy("YEAR").agg(F.count(F.lit(1)).alias("_n"))
    # One row per year.
    return per.join(F.broadcast(totals), "YEAR").filter(F.col("count") >= F.lit(share) * F.col("_n")) \
        .select("YEAR", "stock", "count")


def approx_headline_term_frequency(spark: SparkSession, data_dir: str, min_share: float = 0.001) -> DataFrame:
    """Document frequency of vocabulary terms among policy headlines, for terms above ``min_share``."""
    clean = clean_labelled_phrases(spark, data_dir).persist()
    vocab = vocabulary_of(terms_of(clean), clean.count()).select("term")
    policy = policy_headline_filter(spark, data_dir).persist()
    n = policy.count()
    titled = with_terms(policy.select("headline_id", "title"), "title", "terms")
    doc_terms = titled.select("headline_id", F.explode(F.array_distinct("terms")).alias("term"))
    # The vocabulary is capped at its feature limit, so it is broadcast.
    hits = doc_terms.join(F.broadcast(vocab), "term").groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return hits.filter(F.col("df") >= F.lit(min_share * n)).select(
        "term", "df", (F.col("df") / F.lit(float(n))).alias("share"))


def approx_state_droa_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 20th and 50th percentiles of bank DROA per home state."""
    panel = bank_panel_from(merged_filings(spark, data_dir)).filter(F.col("DROA").isNotNull())
    agg = panel.groupBy("STNAME").agg(F.count(F.lit(1)).alias("n"),
                                      F.percentile_approx("DROA", [0.1, 0.2, 0.5], ACCURACY).alias("_p"))
    return agg.select("STNAME", "n", F.col("_p")[0].alias("p10"), F.col("_p")[1].alias("p20"),
                      F.col("_p")[2].alias("p50"))
