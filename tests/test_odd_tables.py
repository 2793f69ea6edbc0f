"""Behaviour on the small tables with nulls, repeated rows and repeated keys."""

import pytest
from pyspark.sql import functions as F

from stresspanel.plans import bank, news, state


@pytest.fixture(scope="module")
def odd(data_root) -> str:
    return str(data_root / "odd")


def test_conflicting_state_years_are_quarantined(spark, odd, tmp_dir):
    panel = state.build_state_panel(spark, odd, out_dir=tmp_dir)
    keys = panel.groupBy("STNAME", "YEAR").count()
    assert keys.filter(F.col("count") > 1).count() == 0 and panel.count() > 0
    conflicts = spark.read.parquet(f"{tmp_dir}/state_conflicts")
    assert conflicts.select("STNAME", "YEAR").distinct().join(panel, ["STNAME", "YEAR"], "left_semi").count() == 0


def test_validation_flags_every_conflict(spark, odd):
    rows = state.validate_state_summary(spark, odd)
    assert rows.count() == spark.read.parquet(f"{odd}/state_summary.parquet").count()
    assert rows.filter("conflict").count() > 0


def test_headline_and_bank_jobs_run(spark, odd):
    dates = news.parse_headline_dates(spark, odd)
    assert dates.count() == dates.select("headline_id").distinct().count()
    merged = bank.merge_call_report_amendments(spark, odd)
    assert merged.groupBy("CERT", "YEAR").count().filter(F.col("count") > 1).count() == 0
    assert bank.build_bank_panel(spark, odd).count() > 0
