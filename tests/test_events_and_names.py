"""Windows around moments, slope intervals and similar names against plain versions."""

import itertools
import random

import numpy as np
import pytest

from conftest import write_table
from stresspanel.functions.cleaning import fold_case
from stresspanel.operators.bootstrap import slope_intervals
from stresspanel.operators.similar_names import names_within
from stresspanel.operators.windows_around import DAY, sums_around
from stresspanel.plans import bank, views


@pytest.mark.parametrize("width", [DAY // 3, DAY, 5 * DAY + 7])
def test_sums_around_moments(spark, width):
    chance = random.Random(width)
    spread = lambda: chance.choice([chance.randrange(-10 * DAY, 10 * DAY), chance.randrange(-10, 10) * DAY])
    moments = [(chance.choice("ab"), spread()) for _ in range(60)]
    points = [(chance.choice("abc"), chance.choice(moments)[1] + chance.choice([0, -width, width, -1, width - 1]) if k % 2 else spread(), float(k)) for k in range(300)]
    found = sums_around(spark.createDataFrame(moments + moments[:5], "of string, at long"), spark.createDataFrame(points, "of string, at long, value double"), width)
    got = {(x["of"], x["at"]): tuple(x[c] or 0 for c in ("n_before", "sum_before", "n_after", "sum_after")) for x in found.collect()}
    for of, at in moments:
        before = [v for o, t, v in points if o == of and at - width <= t < at]
        after = [v for o, t, v in points if o == of and at <= t < at + width]
        assert got.get((of, at), (0, 0, 0, 0)) == (len(before), sum(before), len(after), sum(after))


def test_intervals_against_all_resamples(spark):
    """Five pairs have 3125 equally likely resamples."""
    chance = np.random.default_rng(2)
    rows, want = [], {}
    for name in "abcd":
        x, y = np.round(chance.normal(size=5), 2), chance.normal(size=5)
        x[0] = x[1]
        rows += [(name, k, float(a), float(b)) for k, (a, b) in enumerate(zip(x, y))]
        drawn = np.array(list(itertools.product(range(5), repeat=5)))
        drawn = drawn[(x[drawn] != x[drawn[:, :1]]).any(axis=1)]
        dx = x[drawn] - x[drawn].mean(axis=1, keepdims=True)
        want[name] = (dx * y[drawn]).sum(axis=1) / (dx * dx).sum(axis=1)
    rows += [("one", 0, 1.0, 1.0), ("flat", 0, 1.0, 1.0), ("flat", 1, 1.0, 2.0), ("a", 9, None, 1.0)]
    schema = "name string, year int, x double, y double"
    found = {x["name"]: x for x in slope_intervals(spark.createDataFrame(rows, schema), ["name"], "year").collect()}
    assert set(found) == set("abcd")
    for name, slopes in want.items():
        lower, upper = found[name]["lower"], found[name]["upper"]
        assert (slopes < lower - 1e-9).mean() <= 0.035 and (slopes <= lower + 1e-9).mean() >= 0.015
        assert (slopes < upper - 1e-9).mean() <= 0.985 and (slopes <= upper + 1e-9).mean() >= 0.965
    random.Random(1).shuffle(rows)
    again = slope_intervals(spark.createDataFrame(rows, schema).repartition(7), ["name"], "year").collect()
    assert {x["name"]: x for x in again} == found


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("edits", [0, 1, 2, 3])
def test_all_names_within_the_distance_are_found(spark, edits):
    chance = random.Random(edits)
    names, known = ({"".join(chance.choice("abé") for _ in range(chance.randrange(0, 8))) for _ in range(90)} for _ in range(2))
    tables = [spark.createDataFrame([(x,) for x in side], f"{column} string") for side, column in ((names, "form"), (known, "known"))]
    found = sorted(map(tuple, names_within(*tables, edits).collect()))
    assert found == sorted((a, b, edit_distance(a, b)) for a in names for b in known if edit_distance(a, b) <= edits)


def test_suggested_regions(spark, tmp_dir):
    write_table(spark, [("STRAẞE ", "SS", []), ("Alba", "AL", []), ("Alda", "AD", [])], "NAME string, STUSPS string, geometry array<array<array<struct<lon double, lat double>>>>", tmp_dir, "regions")
    write_table(spark, [(" strasse", "2020"), ("ALBA", "2020"), ("Alxa", "2020"), ("alxa", "2021"), ("alxa", "2021"), (None, "2020"), (" ", "2020"), ("All Institutions", "2020")],
                "STNAME string, YEAR string", tmp_dir, "state_summary")
    write_table(spark, [("Straxse",)], "STNAME string", tmp_dir, "call_reports")
    write_table(spark, [("X", "Albaxx")], "stock string, STNAME string", tmp_dir, "listings")
    assert sorted(map(tuple, views.suggest_region_names(spark, tmp_dir).collect())) == [
        ("Albaxx", 1, "Alba", 2), ("All Institutions", 1, None, None), ("Alxa", 3, "Alba", 1), ("Straxse", 1, "STRAẞE", 1)]


def test_texts_that_differ_in_case_share_a_form(spark):
    words = ["STRAẞE", "straße", "Strasse", "ΟΔΟΣ", "οδοσ", "οδος", "ı", "I"]
    forms = [x[0] for x in spark.createDataFrame([(k, w) for k, w in enumerate(words)], "k int, w string").orderBy("k").select(fold_case("w")).collect()]
    assert len(set(forms[:3])) == 1 and len(set(forms[3:6])) == 1 and forms[6] != forms[7]


def test_filing_events_against_a_plain_loop(spark, sf0001):
    found = bank.filing_event_sentiment(spark, sf0001).collect()
    news = bank.home_state_tone(spark, sf0001).collect()
    assert len(found) == spark.read.parquet(f"{sf0001}/call_reports.parquet").select("CERT", "FILED_AT").distinct().count()
    rows = spark.read.parquet(f"{sf0001}/call_reports.parquet").selectExpr("CERT", "FILED_AT", "lower(trim(STNAME)) AS of", "unix_micros(FILED_AT) AS at").distinct().collect()
    got, seen = {(x["CERT"], x["FILED_AT"]): x for x in found}, 0
    for row in rows[:400]:
        before = [x["value"] for x in news if x["of"] == row["of"] and row["at"] - 30 * DAY <= x["at"] < row["at"]]
        after = [x["value"] for x in news if x["of"] == row["of"] and row["at"] <= x["at"] < row["at"] + 30 * DAY]
        own = got[row["CERT"], row["FILED_AT"]]
        assert (own["n_before"], own["n_after"]) == (len(before), len(after))
        assert own["sent_before"] == (pytest.approx(np.mean(before)) if before else None)
        seen += bool(before)
    assert seen
