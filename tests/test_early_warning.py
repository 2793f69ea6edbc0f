"""Forecasts with what was known at the time, against tables cut down to it and plain numpy fits."""

from datetime import datetime, timezone

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stresspanel.plans import bank, early_warning, news, state
from stresspanel.sources.tables import scan_call_reports


def test_versions_count_until_a_newer_one_is_known(spark):
    def at(year, month, day):
        return datetime(year, month, day, tzinfo=timezone.utc)

    rows = [(1, 2010, "first", at(2011, 3, 31)), (1, 2010, "amended", at(2013, 4, 1)), (1, 2010, "amended", at(2013, 4, 1)),
            (2, 2011, "replaced in time", at(2012, 1, 1)), (2, 2011, "last", at(2012, 2, 1)), (3, 2012, "late", at(2014, 5, 1)), (4, 2012, "never", None)]
    versions = early_warning.with_known_span(spark.createDataFrame(rows, "id int, YEAR int, text string, arrived timestamp"), ["id", "YEAR"], "arrived", 4, 1)
    found = {(x["id"], x["text"], x["hindsight"], x["known"]) for x in early_warning.at_each_year(versions, 2014).collect()}
    want = {(1, "first", False, y) for y in (2010, 2011, 2012)} | {(1, "amended", False, y) for y in (2013, 2014)} | {(1, "amended", True, y) for y in range(2010, 2015)}
    want |= {(2, "last", mode, y) for mode in (False, True) for y in range(2011, 2015)} | {(3, "late", False, 2014)} | {(3, "late", True, y) for y in (2012, 2013, 2014)}
    assert found == want


@pytest.mark.parametrize("year", [2013, 2019])
def test_panels_and_news_are_those_of_the_tables_at_the_time(spark, sf0001, tmp_dir, year):
    cutoff = F.lit(datetime(year + 1, 4, 1, tzinfo=timezone.utc))
    columns = ["CERT", "YEAR", "ROA", "DROA", "DASSET", "DDEP", "NIM", "bad_year", "severity"]
    filings = bank.parse_filings(scan_call_reports(spark, sf0001)).where(F.col("YEAR") <= year)
    panels = early_warning.known_bank_panels(spark, sf0001, 2023, 4, 1).select("bank.*", *columns[1:]).where(F.col("known") == year)
    for hindsight, rows in ((False, filings.where(F.col("FILED_AT") < cutoff)), (True, filings)):
        want = bank.bank_panel_from(bank.merge_filings(rows)).select(columns).toPandas().sort_values(["CERT", "YEAR"])
        got = panels.where(F.col("hindsight") == hindsight).select(columns).toPandas().sort_values(["CERT", "YEAR"])
        pd.testing.assert_frame_equal(got.reset_index(drop=True), want.reset_index(drop=True))

    headlines = spark.read.parquet(f"{sf0001}/headlines.parquet")
    headlines.where(F.col("ingested_at") < cutoff).write.parquet(f"{tmp_dir}/headlines.parquet")
    index = early_warning.known_news_index(spark, sf0001, 2023, 4, 1).where(F.col("known") == year)
    model = news.train_classifier(spark, sf0001)
    for hindsight, folder in ((False, tmp_dir), (True, sf0001)):
        want = news.sentiment_index_of(news.score_headlines(news.policy_headlines_in(spark, folder, year - 10, year), model)).orderBy("YEAR").toPandas()
        got = index.where(F.col("hindsight") == hindsight).select(*want.columns).orderBy("YEAR").toPandas()
        pd.testing.assert_frame_equal(got, want, check_dtype=False)


def bad_year_chances(train, labels, test):
    """Logistic regression with squared weights by Newton's method, after median imputation and scaling."""
    median = np.nanmedian(train, axis=0)
    train, test = np.where(np.isnan(train), median, train), np.where(np.isnan(test), median, test)
    scale = train.std(axis=0)
    scale[scale == 0] = 1
    x = np.column_stack([train / scale, np.ones(len(train))])
    penalty, weights = np.diag([1.0] * train.shape[1] + [0.0]), np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (p - labels) + penalty @ weights)
    return 1 / (1 + np.exp(-np.column_stack([test / scale, np.ones(len(test))]) @ weights))


def test_signals_two_years_ahead_match_plain_fits(spark, sf0001):
    panel = state.state_panel(spark, sf0001).toPandas()
    index = news.state_sentiment_index(spark, sf0001).toPandas()
    for table in (panel, index):
        table["state"] = table.STNAME.str.strip().str.lower()
    target = panel[panel.severity.notna()][["STNAME", "YEAR", "bad_year"]].assign(YEAR=lambda x: x.YEAR - 2)
    rows = panel.drop(columns="bad_year").merge(index[index.sent_neg_share.notna()].drop(columns="STNAME"), on=["state", "YEAR"]).merge(target, on=["STNAME", "YEAR"])
    assert not rows.duplicated(["STNAME", "YEAR"]).any()
    found = {x["setup"]: x for x in early_warning.signal_decay_by_horizon(spark, sf0001, horizons=(2,)).collect()}
    for name, feats in early_warning.SIGNALS:
        labels, chances = [], []
        for year in sorted(set(rows.YEAR)):
            train, test = rows[rows.YEAR + 2 <= year], rows[rows.YEAR == year]
            if len(train):
                one_class = train.bad_year.nunique() == 1
                chances += [float(train.bad_year.iloc[0])] * len(test) if one_class else list(bad_year_chances(*(x[list(feats)].to_numpy(float) if k != 1 else x.bad_year.to_numpy() for k, x in enumerate((train, train, test)))))
                labels += list(test.bad_year)
        labels, chances = np.array(labels), np.array(chances)
        gap = chances[labels == 1][:, None] - chances[labels == 0][None, :]
        gap[np.abs(gap) < 1e-9] = 0  # equal rows get chances that differ in their last digits here
        assert found[name]["n_test"] == len(labels)
        assert found[name]["AUC_bad_year"] == pytest.approx(((gap > 0) + (gap == 0) / 2).mean(), abs=1e-4)
