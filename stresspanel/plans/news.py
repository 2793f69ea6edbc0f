"""Headline jobs: latest deliveries, date parsing, the policy filter, tone scoring and indices.

The feed re-delivers articles, so every job first keeps each headline_id's
latest delivery.  That is a shuffle on headline_id over the whole feed; to
keep it small, the per-row work (policy test, date parse) runs before the
shuffle and only policy titles travel through it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stresspanel.functions.cleaning import fold_case, strip_edges
from stresspanel.functions.dates import published_at, utc_date, utc_year
from stresspanel.functions.keywords import POLICY_KEYWORDS, contains_any
from stresspanel.operators.sentiment import SentimentModel, clean_phrases, fit_sentiment
from stresspanel.plans.state import news_window
from stresspanel.session import scratch_path
from stresspanel.sources.sinks import sink_parquet, write_side_output
from stresspanel.operators.joins import broadcast_if_bounded
from stresspanel.sources.tables import scan_headlines, scan_labelled_phrases, scan_listings


def latest_delivery(rows: DataFrame, key: str = "headline_id", order: str = "ingested_at") -> DataFrame:
    """Each key's row with the largest ``order`` value (ties are exact copies).

    ``max_by`` aggregates partially before the shuffle, so repeated deliveries
    collapse map-side.
    """
    payload = [c for c in rows.columns if c != key]
    agg = rows.groupBy(key).agg(F.max_by(F.struct(*payload), F.col(order)).alias("_r"))
    return agg.select(key, *[F.col(f"_r.{c}").alias(c) for c in payload])


def latest_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date as written and publication instant of every headline's latest delivery."""
    rows = scan_headlines(spark, data_dir, ["headline_id", "date", "ingested_at"])
    return latest_delivery(rows.select("headline_id", "ingested_at", "date", published_at("date").alias("published_at")))


def parse_headline_dates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publication instant and UTC year of every headline's latest delivery; ok flags parsable dates.

    Headlines whose latest delivery has no parsable date are written to a quarantine.
    """
    table = sink_parquet(latest_dates(spark, data_dir), f"{scratch_path(spark, 'headline-dates')}/latest.parquet")
    latest = spark.read.parquet(table)
    write_side_output(latest.filter(F.col("published_at").isNull()).select("headline_id", "date", "ingested_at"),
                      out_dir, "headline_date_quarantine")
    return latest.select("headline_id", "published_at", utc_year(F.col("published_at")).alias("YEAR"),
                         F.col("published_at").isNotNull().alias("ok"))


def parsed_latest(spark: SparkSession, data_dir: str, with_title: bool = False) -> DataFrame:
    """Latest delivery per headline with a parsable date: headline_id, published_at, YEAR, stock."""
    cols = ["headline_id", "date", "stock", "ingested_at"] + (["title"] if with_title else [])
    rows = scan_headlines(spark, data_dir, cols)
    extra = [F.col("title")] if with_title else []
    rows = rows.select("headline_id", "ingested_at", "stock", published_at("date").alias("published_at"), *extra)
    latest = latest_delivery(rows).filter(F.col("published_at").isNotNull())
    return latest.withColumn("YEAR", utc_year(F.col("published_at")))


def policy_candidates(spark: SparkSession, data_dir: str, keywords: Sequence[str] = POLICY_KEYWORDS) -> DataFrame:
    """Latest delivery per headline with its policy flag and UTC year, over all years.

    Non-policy deliveries keep only their id, arrival time and flag, so the
    de-duplicating shuffle carries titles of policy rows only.
    """
    rows = scan_headlines(spark, data_dir, ["headline_id", "title", "date", "stock", "ingested_at"])
    is_policy = contains_any("title", keywords)
    rows = rows.select(
        "headline_id", "ingested_at", is_policy.alias("is_policy"),
        F.when(is_policy, utc_year(published_at("date"))).alias("YEAR"),
        F.when(is_policy, F.col("stock")).alias("stock"),
        F.when(is_policy, F.col("title")).alias("title"),
    )
    return latest_delivery(rows)


def policy_headlines_in(spark: SparkSession, data_dir: str, lo: int | None, hi: int | None,
                        keywords: Sequence[str] = POLICY_KEYWORDS) -> DataFrame:
    latest = policy_candidates(spark, data_dir, keywords).filter(F.col("is_policy") & F.col("YEAR").isNotNull())
    if lo is not None:
        latest = latest.filter(F.col("YEAR") >= lo)
    if hi is not None:
        latest = latest.filter(F.col("YEAR") <= hi)
    return latest.select("headline_id", "title", F.col("YEAR").cast("int").alias("YEAR"), "stock")


def policy_headline_filter(spark: SparkSession, data_dir: str, keywords: Sequence[str] = POLICY_KEYWORDS) -> DataFrame:
    """Policy and regulation headlines inside the news window, with their UTC year."""
    lo, hi = news_window(spark, data_dir)
    return policy_headlines_in(spark, data_dir, lo, hi, keywords)


def clean_labelled_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training corpus with labels stripped and lower-cased, rows lacking label or text removed."""
    return clean_phrases(scan_labelled_phrases(spark, data_dir))


def train_classifier(spark: SparkSession, data_dir: str, **params) -> SentimentModel:
    """Fit the tone classifier on the labelled phrase corpus."""
    return fit_sentiment(clean_labelled_phrases(spark, data_dir), **params)


def train_sentiment_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fitted classifier as a table: per (term, class) its df, idf and weight, plus intercepts.

    The fitted model is also saved under ``out_dir`` (``SentimentModel.load`` reads it back).
    """
    model = train_classifier(spark, data_dir)
    model.save(f"{out_dir or scratch_path(spark, 'tone-model')}/model")
    return model.weights(spark)


def score_headlines(policy: DataFrame, model: SentimentModel) -> DataFrame:
    """Class probabilities and polarity of each policy headline (title as stored)."""
    scored = model.polarity(policy.select("headline_id", "YEAR", "title"), "title")
    return scored.select("headline_id", "YEAR", "p_negative", "p_positive", "sent_score")


def score_policy_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    model = train_classifier(spark, data_dir)
    return score_headlines(policy_headline_filter(spark, data_dir), model)


def sentiment_index_of(scored: DataFrame) -> DataFrame:
    """Per year: mean polarity, mean negative probability and headline count."""
    return scored.groupBy("YEAR").agg(
        F.avg("sent_score").alias("sent_mean"),
        F.avg("p_negative").alias("sent_neg_share"),
        F.count(F.lit(1)).alias("news_count"),
    )


def headline_sentiment_index(spark: SparkSession, data_dir: str, model: SentimentModel | None = None) -> DataFrame:
    """Yearly tone index of policy headlines inside the news window, scored by ``model`` or a newly trained one.

    Its few rows are stored: jobs use them several times, and would score all headlines anew each time.
    """
    model = model or train_classifier(spark, data_dir)
    index = sentiment_index_of(score_headlines(policy_headline_filter(spark, data_dir), model))
    return spark.read.schema(index.schema).parquet(sink_parquet(index, scratch_path(spark, "tone-index")))


def policy_news_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: policy headline count and distinct tickers concerned."""
    policy = policy_headline_filter(spark, data_dir)
    return policy.groupBy("YEAR").agg(F.count(F.lit(1)).alias("news_count"),
                                      F.countDistinct("stock").alias("tickers"))


def keyword_year_hits(spark: SparkSession, data_dir: str, keywords: Sequence[str] = POLICY_KEYWORDS) -> DataFrame:
    """Matches per keyword and year among policy headlines; one headline can hit several keywords."""
    policy = policy_headline_filter(spark, data_dir, keywords)
    flags = F.array(*[F.when(contains_any("title", [k]), F.lit(k)) for k in keywords])
    hits = policy.select("YEAR", F.explode(F.filter(flags, lambda k: k.isNotNull())).alias("keyword"))
    per = hits.groupBy("keyword", "YEAR").agg(F.count(F.lit(1)).alias("hits"))
    totals = policy.groupBy("YEAR").agg(F.count(F.lit(1)).alias("_n"))
    # One row per year: bounded by the news window.
    return per.join(F.broadcast(totals), "YEAR").select(
        "keyword", "YEAR", "hits", (F.col("hits") / F.col("_n")).alias("share"))


def ticker_year_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed headlines per ticker and year, each ticker's share of the year and its rank."""
    parsed = parsed_latest(spark, data_dir)
    per = parsed.groupBy("stock", "YEAR").agg(F.count(F.lit(1)).alias("headlines"))
    w = Window.partitionBy("YEAR")
    ranked = per.select(
        "stock", "YEAR", "headlines",
        (F.col("headlines") / F.sum("headlines").over(w)).alias("share"),
        F.row_number().over(w.orderBy(F.desc("headlines"), F.asc("stock"))).cast("int").alias("rank"),
    )
    return ranked


def headline_feed_quality(spark: SparkSession, data_dir: str, late_days: int = 3) -> DataFrame:
    """Daily data-quality report of the feed by UTC arrival date.

    Rows of one headline_id with the same arrival time are copies.  Flags of
    titles and dates are set first, so only ids, arrival times and flags are
    shuffled, once by headline_id, and sorted once by arrival.
    """
    pub = published_at("date")
    rows = scan_headlines(spark, data_dir).select(
        "headline_id", "ingested_at", utc_date(F.col("ingested_at")).alias("ingest_day"),
        (F.col("title").isNull() | (strip_edges("title") == "")).alias("bad_title"),
        pub.isNull().alias("bad_date"),
        (pub.isNotNull() & (F.unix_micros("ingested_at") - F.unix_micros(pub) > int(late_days) * 86_400_000_000)).alias("late"))
    by_arrival = Window.partitionBy("headline_id").orderBy("ingested_at")
    later = F.row_number().over(by_arrival) > 1

    def as_before(c: str):
        return later & F.lag(c).over(by_arrival).eqNullSafe(F.col(c))

    marked = rows.select(
        "ingest_day", "bad_title", "bad_date", "late",
        (F.col("ingested_at") > F.min("ingested_at").over(by_arrival)).alias("redelivery"),
        as_before("ingested_at").alias("copy"), (~as_before("ingest_day")).alias("first_of_day"))

    def flag(c: str):
        return F.sum(F.col(c).cast("long"))

    return marked.groupBy("ingest_day").agg(
        F.count(F.lit(1)).alias("rows"), flag("first_of_day").alias("ids"), flag("redelivery").alias("redeliveries"),
        flag("copy").alias("exact_copies"), flag("bad_title").alias("null_or_empty_title"),
        flag("bad_date").alias("bad_date"), flag("late").alias("late"))


def latest_headlines(spark: SparkSession, data_dir: str, keywords: Sequence[str] = POLICY_KEYWORDS) -> DataFrame:
    """Latest delivery per headline: policy flag, UTC year and ticker of every row, title of policy rows."""
    rows = scan_headlines(spark, data_dir, ["headline_id", "title", "date", "stock", "ingested_at"])
    is_policy = contains_any("title", keywords)
    rows = rows.select("headline_id", "ingested_at", is_policy.alias("is_policy"),
                       utc_year(published_at("date")).alias("YEAR"), "stock",
                       F.when(is_policy, F.col("title")).alias("title"))
    return latest_delivery(rows)


def state_sentiment_index(spark: SparkSession, data_dir: str, fold_names: bool = False) -> DataFrame:
    """Per state and year: headlines of the state's tickers, policy share and policy tone.

    With ``fold_names``, names that differ only in case or outer white space are
    one state, given in folded form.
    """
    lo, hi = news_window(spark, data_dir)
    latest = latest_headlines(spark, data_dir).filter(F.col("YEAR").between(lo, hi))
    listings = scan_listings(spark, data_dir).filter(F.col("STNAME").isNotNull()).select(
        "stock", fold_case(strip_edges("STNAME")).alias("STNAME") if fold_names else F.col("STNAME"))
    mapped = latest.join(broadcast_if_bounded(listings), "stock", "inner")
    model = train_classifier(spark, data_dir)
    # Titles are kept for policy rows only, so the other rows score as empty
    # texts and are masked; one pass, no self-join.
    scored = model.polarity(mapped.select("headline_id", "YEAR", "STNAME", "is_policy", "title"), "title")
    rows = scored.select("YEAR", "STNAME", "is_policy",
                         F.when(F.col("is_policy"), F.col("sent_score")).alias("sent_score"),
                         F.when(F.col("is_policy"), F.col("p_negative")).alias("p_negative"))
    agg = rows.groupBy("STNAME", "YEAR").agg(
        F.count(F.lit(1)).alias("all_count"),
        F.sum(F.col("is_policy").cast("long")).alias("news_count"),
        F.avg("sent_score").alias("sent_mean"),
        F.avg("p_negative").alias("sent_neg_share"),
    )
    return agg.select("STNAME", F.col("YEAR").cast("int").alias("YEAR"), "all_count", "news_count",
                      (F.col("news_count") / F.col("all_count")).alias("policy_news_share"),
                      "sent_mean", "sent_neg_share")


def sector_year_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policy-news tone per listed sector and year."""
    policy = policy_headline_filter(spark, data_dir)
    listings = scan_listings(spark, data_dir).filter(F.col("sector").isNotNull()).select("stock", "sector")
    mapped = policy.join(broadcast_if_bounded(listings), "stock", "inner")
    scored = train_classifier(spark, data_dir).polarity(mapped.select("headline_id", "YEAR", "sector", "title"),
                                                        "title")
    return scored.groupBy("sector", "YEAR").agg(
        F.count(F.lit(1)).alias("news_count"), F.avg("sent_score").alias("sent_mean"),
        F.avg("p_negative").alias("sent_neg_share"))


def policy_news_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year of the news window: how much policy-news tone disagrees, and how much of the news is policy.

    Over each headline's latest delivery with a parsed UTC year: all_count
    headlines, news_count policy headlines, policy_share = news_count /
    all_count, and the population standard deviations of polarity and of the
    negative probability among policy headlines (NULL without any).  One pass
    over the feed: non-policy rows are scored as empty texts and masked.
    """
    lo, hi = news_window(spark, data_dir)
    latest = latest_headlines(spark, data_dir).filter(F.col("YEAR").between(lo, hi))
    model = train_classifier(spark, data_dir)
    scored = model.polarity(latest.select("headline_id", "YEAR", "is_policy", "title"), "title")
    rows = scored.select("YEAR", "is_policy", F.when(F.col("is_policy"), F.col("sent_score")).alias("s"),
                         F.when(F.col("is_policy"), F.col("p_negative")).alias("neg"))
    agg = rows.groupBy("YEAR").agg(
        F.count(F.lit(1)).alias("all_count"), F.sum(F.col("is_policy").cast("long")).alias("news_count"),
        F.stddev_pop("s").alias("sent_std"), F.stddev_pop("neg").alias("neg_std"))
    return agg.select(F.col("YEAR").cast("int").alias("YEAR"), "all_count", "news_count",
                      (F.col("news_count") / F.col("all_count")).alias("policy_share"), "sent_std", "neg_std")


def ticker_sentiment_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily tone and disagreement of each ticker's headlines, with averages over 3, 7 and 14 calendar days.

    The averages weigh the days that have headlines equally.  Deliveries are
    scored before the latest is chosen, so no title is shuffled.
    """
    rows = scan_headlines(spark, data_dir)
    rows = rows.withColumn("day", utc_date(published_at("date")))
    scored = train_classifier(spark, data_dir).polarity(rows, "title")
    score = F.when(F.col("title").isNotNull(), F.col("sent_score")).alias("score")
    latest = latest_delivery(scored.select("headline_id", "ingested_at", "stock", "day", score)).where("day IS NOT NULL AND score IS NOT NULL")
    daily = latest.groupBy("stock", "day").agg(
        F.count("*").alias("n"), F.avg("score").alias("sent_mean"), F.stddev_pop("score").alias("sent_dispersion"))
    by_day = Window.partitionBy("stock").orderBy(F.unix_date("day"))
    return daily.select("*", *[F.avg("sent_mean").over(by_day.rangeBetween(1 - days, 0)).alias(f"ma_{days}d") for days in (3, 7, 14)])
