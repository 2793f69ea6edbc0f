"""Tables that batches are merged into: batches in any cut equal one merge, and untouched parts stay."""

import pytest
from pyspark.sql import functions as F

from stresspanel.plans import bank
from stresspanel.sources.keyed import KeyedTable
from stresspanel.sources.tables import scan_call_reports, scan_headlines
from stresspanel.streaming import headlines as feed

ROWS = "k long, v long"


def latest(new, old):
    rows = new if old is None else new.unionByName(old)
    return rows.groupBy("k").agg(F.max("v").alias("v"))


def by_year(rows):
    return [F.sum("v").alias("v"), F.count("*").alias("n")]


def test_batches_replace_only_the_parts_they_touch(spark, tmp_dir):
    table = KeyedTable(spark, tmp_dir, ["k"], latest, by_year, parts=8)
    assert table.read() is None and table.read_totals() is None
    table.upsert(spark.range(100).selectExpr("id AS k", "id AS v"))
    files = {f for f in spark.read.parquet(f"{tmp_dir}/table").inputFiles()}
    table.upsert(spark.createDataFrame([(3, 1000), (3, 1)], ROWS))
    kept = files & {f for f in spark.read.parquet(f"{tmp_dir}/table").inputFiles()}
    assert len(kept) == len(files) - 1
    assert sorted(map(tuple, table.read().collect())) == [(k, 1000 if k == 3 else k) for k in range(100)]
    assert table.read_totals().agg(F.sum("v"), F.sum("n")).first() == (4950 - 3 + 1000, 100)
    table.upsert(spark.createDataFrame([], ROWS))
    assert table.read().count() == 100


def test_a_run_that_died_is_finished_when_the_table_is_opened(spark, tmp_dir):
    table = KeyedTable(spark, tmp_dir, ["k"], latest, parts=2)
    table.upsert(spark.createDataFrame([(1, 1), (2, 2)], ROWS))

    def die():
        raise RuntimeError("the process ended here")

    table._put_in_place = die
    with pytest.raises(RuntimeError):
        table.upsert(spark.createDataFrame([(1, 5), (3, 3)], ROWS))
    assert sorted(map(tuple, table.read().collect())) == [(1, 1), (2, 2)]
    again = KeyedTable(spark, tmp_dir, ["k"], latest, parts=2)
    assert sorted(map(tuple, again.read().collect())) == [(1, 5), (2, 2), (3, 3)]


def test_filings_in_two_batches_equal_one_merge(spark, sf0001, tmp_dir):
    rows = scan_call_reports(spark, sf0001)
    rows = rows.union(rows.limit(3).withColumn("YEAR", F.lit("unknown")))
    for name, some in (("one", rows.where("CERT % 2 = 0 OR month(FILED_AT) < 3")), ("two", rows.where("month(FILED_AT) >= 2")), ("whole", rows)):
        some.coalesce(1).write.parquet(f"{tmp_dir}/{name}/call_reports.parquet")
    for name in ("one", "two", "two"):
        found = bank.merge_call_report_amendments(spark, f"{tmp_dir}/{name}", out_dir=f"{tmp_dir}/out")
    want = bank.merge_call_report_amendments(spark, f"{tmp_dir}/whole", out_dir=f"{tmp_dir}/other")
    assert sorted(found.collect()) == sorted(want.collect()) and want.count() > 0
    bad = [spark.read.parquet(f"{tmp_dir}/{x}/quarantine/table").drop("part").collect() for x in ("out", "other")]
    assert sorted(bad[0], key=str) == sorted(bad[1], key=str) and bad[0]


def test_headlines_in_two_batches_equal_one_merge(spark, sf0001, tmp_dir):
    rows = feed.tag_deliveries(scan_headlines(spark, sf0001))
    parts = [rows.where("headline_id % 3 = 0 OR month(ingested_at) < 5"), rows.where("month(ingested_at) >= 4"), rows]
    tables = [feed.headline_table(spark, f"{tmp_dir}/{name}") for name in ("some", "whole")]
    for table, batch in zip([tables[0], tables[0], tables[1]], parts):
        table.upsert(batch)
    some, whole = (feed.current_headlines(table).collect() for table in tables)
    assert sorted(some) == sorted(whole) and whole
