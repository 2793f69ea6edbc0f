"""Holdout evaluation: the pieces agree with each other and with brute force."""

import pytest
from pyspark.sql import functions as F

from stresspanel.plans import scoring, views


def test_latest_scored_year_needs_no_model(spark, sf001):
    scored = scoring.scored_state_panel(spark, sf001)
    want = scored.filter(F.col("StressScore").isNotNull()).agg(F.max("YEAR")).first()[0]
    assert views.latest_scored_year(spark, sf001).first()["year"] == want


def test_scores_are_probability_times_severity(spark, sf001):
    rows = scoring.scored_state_panel(spark, sf001).filter(F.col("StressScore").isNotNull()).collect()
    assert rows
    for r in rows:
        assert 0.0 <= r["p_bad_year"] <= 1.0 and r["sev_hat"] >= 0.0
        assert r["StressScore"] == pytest.approx(r["p_bad_year"] * r["sev_hat"])


def test_ranking_orders_scores(spark, sf001):
    ranks = views.explore_state_ranking(spark, sf001).orderBy("rank").collect()
    scores = [r["StressScore"] for r in ranks]
    present = [s for s in scores if s is not None]
    assert present == sorted(present, reverse=True)
    assert scores[: len(present)] == present
