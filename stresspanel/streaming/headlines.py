"""Streaming jobs over the headline feed.

* ``ingest_headlines`` merges deliveries into the current headline table and
  sets bad rows aside with a reason.
* ``policy_news_counts`` and ``sentiment_index`` keep, per headline_id, what its
  latest delivery adds to a year, and yearly totals that follow from it.
* ``daily_ticker_counts`` counts each headline once on its first on-time
  delivery, with state bounded by a watermark, and sets late rows aside.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stresspanel.functions.cleaning import strip_edges
from stresspanel.functions.dates import published_at, utc_date, utc_year
from stresspanel.functions.keywords import POLICY_KEYWORDS, contains_any
from stresspanel.operators.sentiment import SentimentModel
from stresspanel.plans.news import train_classifier
from stresspanel.plans.state import news_window
from stresspanel.session import scratch_path
from stresspanel.sources.keyed import KeyedTable
from stresspanel.sources.tables import HEADLINES_SCHEMA, table_path
from stresspanel.streaming.common import read_log, read_stream, run_available, write_batch

CURRENT_SCHEMA = "headline_id bigint, title string, published_at timestamp, YEAR int, stock string, " \
                 "ingested_at timestamp, deliveries bigint"


def tag_deliveries(stream: DataFrame) -> DataFrame:
    """Parse the date and give the reason a delivery is bad (NULL when good)."""
    pub = published_at("date")
    bad_title = F.col("title").isNull() | (strip_edges("title") == "")
    reason = F.when(bad_title, F.lit("bad_title")).when(pub.isNull(), F.lit("bad_date"))
    return stream.select(*HEADLINES_SCHEMA.fieldNames(), pub.alias("published_at"),
                         utc_year(pub).alias("YEAR"), reason.alias("reason"))


def merge_headlines(new: DataFrame, old: DataFrame | None) -> DataFrame:
    """Per headline its latest delivery, good or bad, and the arrival times of all."""
    values = F.struct("title", "published_at", "YEAR", "stock", "ingested_at", "reason").alias("latest")
    rows = new.select("headline_id", values, F.array("ingested_at").alias("arrivals"))
    if old is not None:
        rows = rows.unionByName(old.select("headline_id", values, "arrivals"))
    merged = rows.groupBy("headline_id").agg(F.max_by("latest", "latest.ingested_at").alias("latest"),
                                             F.array_distinct(F.flatten(F.collect_set("arrivals"))).alias("arrivals"))
    return merged.select("headline_id", "latest.*", "arrivals")


def headline_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, folder, ["headline_id"], merge_headlines)


def current_headlines(table: KeyedTable) -> DataFrame:
    """Headlines whose latest delivery is good."""
    rows = table.read()
    if rows is None:
        return table.spark.createDataFrame([], CURRENT_SCHEMA)
    return rows.where("reason IS NULL").select("headline_id", "title", "published_at", "YEAR", "stock", "ingested_at",
                                               F.size("arrivals").cast("bigint").alias("deliveries"))


def ingest_headlines(spark: SparkSession, source: str, out_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Merge the headlines that arrive in ``source`` into the current table and return it; bad rows go to a quarantine.

    Restarting with the same ``out_dir`` resumes from the checkpoint.  The table
    and the quarantine don't depend on where the stream stopped or how its
    batches are cut, and each batch replaces only the parts of the table that it touches.
    """
    table = headline_table(spark, f"{out_dir}/current")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch.filter(F.col("reason").isNotNull()), f"{out_dir}/quarantine", batch_id)
        table.upsert(batch)
        batch.unpersist()

    run_available(tag_deliveries(read_stream(spark, source, HEADLINES_SCHEMA, files_per_trigger)), f"{out_dir}/checkpoint", handle)
    return current_headlines(table)


def stream_ingest_headlines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the headline table as a stream into the current headline table."""
    return ingest_headlines(spark, table_path(data_dir, "headlines"), out_dir or scratch_path(spark, "ingest"))


# ---------------------------------------------------------------------------
# Yearly totals that follow the latest delivery of each headline.


def latest_contributions(new: DataFrame, old: DataFrame | None) -> DataFrame:
    """Per headline what its latest delivery adds to a year; a NULL ``YEAR`` adds nothing."""
    rows = new if old is None else new.unionByName(old)
    merged = rows.groupBy("headline_id").agg(F.max_by(F.struct("ts", "YEAR", "s", "neg"), "ts").alias("latest"))
    return merged.select("headline_id", "latest.*")


def yearly_totals(spark: SparkSession, contributions: DataFrame, out_dir: str) -> DataFrame:
    """Sums by ``YEAR`` of a stream of contributions (``headline_id``, ``ts``, ``YEAR``, ``s``, ``neg``).

    The latest contribution of each headline is kept in a table, so a
    re-delivery replaces what the headline added before.
    """
    table = KeyedTable(spark, f"{out_dir}/latest", ["headline_id"], latest_contributions, total_keys=["YEAR"],
                       totals=lambda rows: [F.count("YEAR").alias("n"), F.sum("s").alias("s"), F.sum("neg").alias("neg")])
    run_available(contributions, f"{out_dir}/checkpoint", lambda batch, _: table.upsert(batch))
    totals = table.read_totals()
    if totals is None:
        return spark.createDataFrame([], "YEAR int, n bigint, s double, neg double")
    return totals.where("YEAR IS NOT NULL").groupBy("YEAR").agg(*(F.sum(name).alias(name) for name in ("n", "s", "neg")))


def policy_news_counts(spark: SparkSession, source: str, out_dir: str,
                       keywords: Sequence[str] = POLICY_KEYWORDS, files_per_trigger: int | None = None) -> DataFrame:
    """Running yearly policy-headline counts, each headline counted by its latest delivery."""
    stream = read_stream(spark, source, HEADLINES_SCHEMA, files_per_trigger)
    is_policy = contains_any("title", keywords)
    contrib = stream.select("headline_id", F.unix_micros("ingested_at").alias("ts"),
                            F.when(is_policy, utc_year(published_at("date"))).alias("YEAR"),
                            F.lit(0.0).alias("s"), F.lit(0.0).alias("neg"))
    return yearly_totals(spark, contrib, out_dir).select("YEAR", F.col("n").alias("news_count"))


def stream_policy_news_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Yearly policy-headline counts over the streamed headline table (all years)."""
    return policy_news_counts(spark, table_path(data_dir, "headlines"), out_dir or scratch_path(spark, "policy-counts"))


def sentiment_index(spark: SparkSession, source: str, out_dir: str, model: SentimentModel, lo: int, hi: int,
                    keywords: Sequence[str] = POLICY_KEYWORDS, files_per_trigger: int | None = None) -> DataFrame:
    """Yearly tone index kept up to date as headlines arrive, with a classifier fitted beforehand."""
    stream = read_stream(spark, source, HEADLINES_SCHEMA, files_per_trigger)
    year = utc_year(published_at("date"))
    counts = contains_any("title", keywords) & year.between(lo, hi)
    staged = stream.select("headline_id", F.unix_micros("ingested_at").alias("ts"),
                           F.when(counts, year).alias("YEAR"), F.when(counts, F.col("title")).alias("title"))
    scored = model.polarity(staged, "title")
    contrib = scored.select("headline_id", "ts", "YEAR", F.when(F.col("YEAR").isNotNull(), F.col("sent_score")).alias("s"),
                            F.when(F.col("YEAR").isNotNull(), F.col("p_negative")).alias("neg"))
    totals = yearly_totals(spark, contrib, out_dir)
    return totals.select("YEAR", (F.col("s") / F.col("n")).alias("sent_mean"),
                         (F.col("neg") / F.col("n")).alias("sent_neg_share"), F.col("n").alias("news_count"))


def stream_sentiment_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streamed yearly tone index; the classifier is trained once in batch before the stream starts."""
    model = train_classifier(spark, data_dir)
    lo, hi = news_window(spark, data_dir)
    return sentiment_index(spark, table_path(data_dir, "headlines"), out_dir or scratch_path(spark, "tone"),
                           model, lo, hi)


# ---------------------------------------------------------------------------
# Daily ticker counts in event time.

LATE_LIMIT_HOURS = 48

ONTIME_SCHEMA = T.StructType([T.StructField("headline_id", T.LongType()), T.StructField("day", T.DateType()),
                              T.StructField("stock", T.StringType()), T.StructField("ingested_at", T.TimestampType())])
LATE_SCHEMA = ONTIME_SCHEMA


def daily_ticker_counts(spark: SparkSession, source: str, out_dir: str, files_per_trigger: int | None = None,
                        late_hours: int = LATE_LIMIT_HOURS) -> DataFrame:
    """Count each headline once, on the day and ticker of its first on-time delivery.

    A delivery is late when it arrives more than ``late_hours`` after the end
    of its UTC publication day; headlines with late deliveries only go to a
    side output.  Each micro-batch is written once, split by lateness.  The
    earliest delivery by arrival time is chosen from what was written, so
    neither the order of processing nor a wrong publication date of another
    headline can change a count.
    """
    stream = read_stream(spark, source, HEADLINES_SCHEMA, files_per_trigger)
    rows = stream.select("headline_id", "stock", "ingested_at", utc_date(published_at("date")).alias("day")).filter(F.col("day").isNotNull())
    day = F.col("day")
    day_start = F.make_timestamp(F.year(day), F.month(day), F.dayofmonth(day), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    allowed = (24 + late_hours) * 3600 * 1_000_000
    rows = rows.withColumn("late", F.unix_micros("ingested_at") - F.unix_micros(day_start) > allowed)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        for late, folder in ((False, "ontime"), (True, "late")):
            write_batch(batch.filter(F.col("late") == late).select("headline_id", "day", "stock", "ingested_at"), f"{out_dir}/{folder}", batch_id)
        batch.unpersist()

    run_available(rows, f"{out_dir}/checkpoint-daily", handle)
    first = F.min(F.struct("ingested_at", "day", "stock")).alias("first")
    counted = read_log(spark, f"{out_dir}/ontime", ONTIME_SCHEMA).groupBy("headline_id").agg(first).select("headline_id", "first.day", "first.stock")
    late = read_log(spark, f"{out_dir}/late", LATE_SCHEMA)
    late.join(counted.select("headline_id"), "headline_id", "left_anti") \
        .write.mode("overwrite").parquet(f"{out_dir}/late_only")
    return counted.groupBy("day", "stock").agg(F.count(F.lit(1)).alias("count"))


def stream_daily_ticker_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily per-ticker headline counts over the streamed headline table."""
    return daily_ticker_counts(spark, table_path(data_dir, "headlines"), out_dir or scratch_path(spark, "daily"))
