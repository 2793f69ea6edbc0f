"""Region geometry and the shape of physical plans."""

import pytest
from pyspark.sql import functions as F

from stresspanel.operators.geo import area_centroid, boundary_stats, laea
from stresspanel.plans import news, scoring, state


def _square(lon, lat, d, clockwise=False):
    pts = [(lon, lat), (lon + d, lat), (lon + d, lat + d), (lon, lat + d), (lon, lat)]
    return list(reversed(pts)) if clockwise else pts


def _geom(spark, polys):
    data = [([[[{"lon": float(a), "lat": float(b)} for a, b in ring] for ring in poly] for poly in polys],)]
    return spark.createDataFrame(data, "g array<array<array<struct<lon:double,lat:double>>>>")


def test_projection_centre_is_origin(spark):
    df = spark.createDataFrame([({"lon": -100.0, "lat": 45.0},)], "p struct<lon:double,lat:double>")
    r = df.select(laea(F.col("p")).alias("xy")).first()["xy"]
    assert abs(r["x"]) < 1e-6 and abs(r["y"]) < 1e-6


def test_centroid_ignores_orientation_and_subtracts_holes(spark):
    shell = _square(-101.0, 44.0, 2.0)
    hole = _square(-100.5, 44.5, 1.0, clockwise=True)
    solid = _geom(spark, [[shell]]).select(area_centroid(F.col("g")).alias("c")).first()["c"]
    flipped = _geom(spark, [[list(reversed(shell))]]).select(area_centroid(F.col("g")).alias("c")).first()["c"]
    holed = _geom(spark, [[shell, list(reversed(hole))]]).select(area_centroid(F.col("g")).alias("c")).first()["c"]
    assert solid["area_m2"] > 0 and flipped["area_m2"] == pytest.approx(solid["area_m2"])
    assert flipped["x"] == pytest.approx(solid["x"]) and flipped["y"] == pytest.approx(solid["y"])
    assert 0 < holed["area_m2"] < solid["area_m2"]
    # A centred hole barely moves the centroid of a symmetric shell.
    assert abs(holed["x"] - solid["x"]) < 2000 and abs(holed["y"] - solid["y"]) < 2000


def test_island_adds_area(spark):
    main = _square(-101.0, 44.0, 2.0)
    island = _square(-95.0, 40.0, 0.5)
    one = _geom(spark, [[main]]).select(area_centroid(F.col("g")).alias("c")).first()["c"]
    two = _geom(spark, [[main], [island]]).select(area_centroid(F.col("g")).alias("c")).first()["c"]
    assert two["area_m2"] > one["area_m2"] and two["x"] > one["x"]


def test_boundary_counts(spark):
    g = _geom(spark, [[_square(0, 0, 1), _square(0.2, 0.2, 0.1)], [_square(5, 5, 1)]])
    s = boundary_stats(F.col("g"))
    r = g.select(*[s[k].alias(k) for k in ("polygons", "rings", "holes", "vertices", "closed")]).first()
    assert (r["polygons"], r["rings"], r["holes"], r["vertices"], r["closed"]) == (2, 3, 1, 15, True)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_state_panel_has_one_shuffle_and_no_python(spark, sf001):
    plan = _plan(state.state_panel(spark, sf001))
    assert plan.count("Exchange") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_prunes_columns(spark, sf001):
    df = news.latest_dates(spark, sf001)
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(mode)
    assert "ReadSchema: struct<headline_id:bigint,date:string,ingested_at:timestamp>" in text


def test_index_join_is_broadcast(spark, sf001):
    panel = state.build_state_panel(spark, sf001)
    index = spark.createDataFrame([(2020, 0.1, 0.2, 5)], "YEAR int, sent_mean double, sent_neg_share double, news_count bigint")
    assert "BroadcastHashJoin" in _plan(scoring.attach_index(panel, index))


def _exchanges(df) -> int:
    plan = _plan(df)
    return plan.count("Exchange hashpartitioning") + plan.count("Exchange rangepartitioning") \
        + plan.count("Exchange RoundRobinPartitioning") + plan.count("Exchange SinglePartition")


def test_feed_quality_shuffles_the_feed_once(spark, sf001):
    from stresspanel.plans import news
    plan = _plan(news.headline_feed_quality(spark, sf001))
    assert plan.count("Exchange hashpartitioning(headline_id") == 1


def test_bank_panel_has_one_shuffle(spark, sf001):
    from stresspanel.plans import bank
    df = bank.bank_panel_from(bank.merged_filings(spark, sf001))
    assert _exchanges(df) == 1
