"""Panel derivation: cleaning, lags across gaps, growth, tail labels and key checks."""

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from conftest import write_table
from stresspanel.plans import state

SUMMARY = ("STNAME string, YEAR string, ASSET double, NETINC double, DEP double, BANKS double, NIM double, "
           "EQ double, LNLSNET double")


def _rows(entity="Alpha"):
    # One entity with ASSET 100 throughout and 2016 absent.
    out = []
    for year, netinc in ((2014, 2.0), (2015, 3.0), (2017, 0.0), (2018, -1.0), (2019, 1.0)):
        out.append((entity, str(year), 100.0, netinc, 50.0, 10.0, 3.0, 1.0, 2.0))
    return out


def test_gap_lags_labels_and_severity(spark, tmp_dir):
    write_table(spark, _rows(), SUMMARY, tmp_dir, "state_summary")
    panel = {r["YEAR"]: r for r in state.build_state_panel(spark, tmp_dir).collect()}
    assert panel[2014]["DROA"] is None and panel[2014]["bad_year"] == 0 and panel[2014]["severity"] is None
    assert panel[2015]["DROA"] == pytest.approx(0.01)
    assert panel[2015]["severity"] == 0.0 and math.copysign(1.0, panel[2015]["severity"]) == 1.0
    assert panel[2017]["ROA_L1"] == pytest.approx(0.03)
    assert panel[2017]["DROA"] == pytest.approx(-0.03) and panel[2017]["bad_year"] == 1
    assert panel[2017]["severity"] == pytest.approx(0.03)
    assert panel[2018]["bad_year"] == 0 and panel[2018]["severity"] == pytest.approx(0.01)
    assert panel[2019]["bad_year"] == 0 and panel[2019]["severity"] == 0.0
    assert panel[2017]["DROA_L1"] == pytest.approx(0.01)


def test_year_text_zero_assets_and_growth(spark, tmp_dir):
    rows = [
        ("Beta", "2014.0", 100.0, 1.0, None, None, -2.0, None, None),
        ("Beta", "2015", 0.0, 1.0, None, None, -1.0, None, None),
        ("Beta", "2016", 100.0, 1.0, None, None, -1.0, None, None),
        ("Beta", "n/a", 100.0, 1.0, None, None, 1.0, None, None),
        ("\tGamma ", "2014", 100.0, 1.0, None, None, 1.0, None, None),
        (None, "2014", 100.0, 1.0, None, None, 1.0, None, None),
        ("Gamma", "2015", float("nan"), 1.0, None, None, 1.0, None, None),
        ("Gamma", "2016", 100.0, float("inf"), None, None, 1.0, None, None),
    ]
    write_table(spark, rows, SUMMARY, tmp_dir, "state_summary")
    panel = {(r["STNAME"], r["YEAR"]): r for r in state.build_state_panel(spark, tmp_dir).collect()}
    assert set(panel) == {("Beta", 2014), ("Beta", 2015), ("Beta", 2016), ("Gamma", 2014)}
    assert panel[("Beta", 2015)]["ROA"] is None
    assert panel[("Beta", 2016)]["DROA"] is None
    assert panel[("Beta", 2016)]["DASSET"] is None
    assert panel[("Beta", 2015)]["DNIM"] == pytest.approx(-0.5)


def test_absent_optional_column(spark, tmp_dir):
    rows = [("Delta", "2014", 100.0, 1.0), ("Delta", "2015", 110.0, 2.0)]
    write_table(spark, rows, "STNAME string, YEAR string, ASSET double, NETINC double", tmp_dir, "state_summary")
    panel = state.build_state_panel(spark, tmp_dir)
    assert "DDEP" not in panel.columns and "DEP_L1" not in panel.columns
    assert "DASSET" in panel.columns


def test_exact_copies_collapse_and_conflicts_can_fail(spark, tmp_dir):
    rows = _rows() + [_rows()[0]]
    write_table(spark, rows, SUMMARY, tmp_dir, "state_summary")
    assert state.build_state_panel(spark, tmp_dir).count() == 5
    conflict = _rows() + [("Alpha", "2014", 100.0, 9.0, 50.0, 10.0, 3.0, 1.0, 2.0)]
    write_table(spark, conflict, SUMMARY, tmp_dir, "state_summary")
    with pytest.raises((PySparkException, CapturedException, Exception)) as err:
        state.build_state_panel(spark, tmp_dir, on_conflict="fail").collect()
    assert "conflicting rows" in str(err.value)


def test_validate_reasons_and_conflicts(spark, tmp_dir):
    rows = [
        (" ", "2014", 1.0, 1.0, None, None, None, None, None),
        ("A", "x", 1.0, 1.0, None, None, None, None, None),
        ("A", "2014", float("nan"), 1.0, None, None, None, None, None),
        ("A", "2015", 1.0, None, None, None, None, None, None),
        ("B", "2014", 1.0, 1.0, None, None, None, None, None),
        ("B", "2014.0", 1.0, 1.0, None, None, None, None, None),
        ("C", "2014", 1.0, 1.0, None, None, None, None, None),
        ("C", "2014", 1.0, 2.0, None, None, None, None, None),
    ]
    write_table(spark, rows, SUMMARY, tmp_dir, "state_summary")
    out = state.validate_state_summary(spark, tmp_dir).collect()
    reasons = sorted((r["STNAME"] or "", r["YEAR_raw"], r["reason"] or "", r["conflict"]) for r in out)
    assert reasons == sorted([
        ("", "2014", "missing_name", False), ("A", "x", "bad_year", False),
        ("A", "2014", "missing_asset", False), ("A", "2015", "missing_netinc", False),
        ("B", "2014", "", False), ("B", "2014.0", "", False),
        ("C", "2014", "", True), ("C", "2014", "", True),
    ])


def test_summary_worst_year_earliest_on_ties(spark, tmp_dir):
    rows = [("E", str(y), 100.0, n, None, None, None, None, None)
            for y, n in ((2014, 3.0), (2015, 1.0), (2016, 3.0), (2017, 1.0))]
    write_table(spark, rows, SUMMARY, tmp_dir, "state_summary")
    r = state.state_stress_summary(spark, tmp_dir).first()
    assert r["worst_year"] == 2015 and r["worst_droa"] == pytest.approx(-0.02)
    assert r["n_years"] == 4 and r["cumulative_negative_droa"] == pytest.approx(0.04)


def test_conflicting_keys_get_no_row_and_are_kept_for_review(spark, tmp_dir):
    conflict = _rows() + [("Alpha", "2014", 100.0, 9.0, 50.0, 10.0, 3.0, 1.0, 2.0), _rows("Beta")[0]]
    write_table(spark, conflict, SUMMARY, tmp_dir, "state_summary")
    panel = state.build_state_panel(spark, tmp_dir, out_dir=f"{tmp_dir}/out")
    keys = {(r["STNAME"], r["YEAR"]) for r in panel.collect()}
    assert ("Alpha", 2014) not in keys and ("Alpha", 2015) in keys and ("Beta", 2014) in keys
    review = spark.read.parquet(f"{tmp_dir}/out/state_conflicts").collect()
    assert sorted(r["NETINC"] for r in review) == [2.0, 9.0]


def test_the_news_window_ends_with_the_panel(spark, tmp_dir):
    rows = [("A", "2018", 1.0, 1.0), ("A", "2019", 1.0, 1.0), ("A", "2019", 1.0, 2.0)]  # 2019 has no valid row
    write_table(spark, rows, "STNAME string, YEAR string, ASSET double, NETINC double", tmp_dir, "state_summary")
    assert state.news_window(spark, tmp_dir) == (2008, 2018) == tuple(state.news_window_bounds(spark, tmp_dir).first())
