"""Jobs follow their inputs, whatever ran before them in the session."""

import shutil
from datetime import date, datetime, timezone

import pytest

from stresspanel.functions.dates import published_at
from stresspanel.plans import news, state, views
from stresspanel.session import ensure_checkpoint_dir
from stresspanel.sources.tables import HEADLINES_SCHEMA
from stresspanel.streaming.headlines import daily_ticker_counts


def test_rewritten_input_gives_a_new_window(spark, sf0001, tmp_dir):
    source = spark.read.parquet(f"{sf0001}/state_summary.parquet")
    source.where("try_cast(YEAR AS double) <= 2015").write.parquet(f"{tmp_dir}/state_summary.parquet")
    before = state.news_window(spark, tmp_dir)
    source.write.mode("overwrite").parquet(f"{tmp_dir}/state_summary.parquet")
    after = state.news_window(spark, tmp_dir)
    assert before == (2005, 2015) and after[1] > 2015


def test_views_read_their_own_tables(spark, sf0001, sf001, tmp_dir):
    for table in ("state_summary", "headlines", "labelled_phrases"):
        shutil.copyfile(f"{sf0001}/{table}.parquet", f"{tmp_dir}/{table}.parquet")
    small = {tuple(x) for x in views.explore_scatter(spark, tmp_dir).collect()}
    shutil.copyfile(f"{sf001}/headlines.parquet", f"{tmp_dir}/headlines.parquet")
    spark.catalog.clearCache()
    assert {tuple(x) for x in views.explore_scatter(spark, tmp_dir).collect()} != small


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_first_delivery_in_time_counts(spark, tmp_dir, zone):
    def at(*when):
        return datetime(*when, tzinfo=timezone.utc)

    rows = [
        (1, "a", "2021-03-12", "NEW", at(2021, 3, 14, 5)), (1, "a", "2021-03-11", "OLD", at(2021, 3, 12, 5)),  # the later delivery comes first
        (2, "b", "2029-01-01", "FAR", at(2021, 3, 13)),  # a wrong date far ahead
        (3, "c", "2021-03-13", "ON", at(2021, 3, 16)), (4, "d", "2021-03-13", "LATE", at(2021, 3, 16, 0, 0, 1)),  # across a clock change
        (5, "e", "2021-03-14", "NEXT", at(2021, 3, 15)),
    ]
    for number, row in enumerate(rows):
        spark.createDataFrame([row], HEADLINES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/in")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = {(x["day"], x["stock"]): x["count"] for x in daily_ticker_counts(spark, f"{tmp_dir}/in", f"{tmp_dir}/out", files_per_trigger=1).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert found == {(date(2021, 3, 11), "OLD"): 1, (date(2029, 1, 1), "FAR"): 1, (date(2021, 3, 13), "ON"): 1, (date(2021, 3, 14), "NEXT"): 1}


def test_a_date_ends_where_its_text_ends(spark):
    found = spark.createDataFrame([("2020-01-01",), ("2020-01-01\n",)], "date string").select(published_at("date").alias("at")).collect()
    assert [x["at"] is None for x in found] == [False, True]


def test_a_cluster_needs_shared_scratch_storage():
    class Context:
        master, applicationId = "spark://host:7077", "x"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(Session())


def test_the_yearly_index_is_scored_once(spark, sf0001):
    index = news.headline_sentiment_index(spark, sf0001)
    assert not [x for x in index.inputFiles() if "headlines" in x]
    assert index.columns == ["YEAR", "sent_mean", "sent_neg_share", "news_count"] and index.count() > 0
