"""Column expressions: dates, keywords, terms, encodings, white space."""

from pyspark.sql import functions as F

from stresspanel.functions.cleaning import strip_to_null, whole_number
from stresspanel.functions.dates import published_at, utc_year
from stresspanel.functions.keywords import contains_any
from stresspanel.functions.text import english_stop_words, with_terms
from stresspanel.sources.tables import scan_labelled_csv


def test_dates_are_read_in_utc(spark):
    cases = [("2019-12-31 22:30:00-04:00", 2020), ("2019-12-31", 2019), ("2019-12-31T23:59:59Z", 2019),
             ("2020-01-01 00:30:00+05:00", 2019), ("2019-02-30", None), ("junk", None), ("", None), (None, None),
             ("0000-00-00", None), ("2019-13-45 00:00:00", None), (" 2019-01-01", None)]
    df = spark.createDataFrame([(d,) for d, _ in cases], "d string")
    got = [r[0] for r in df.select(utc_year(published_at("d"))).collect()]
    assert got == [y for _, y in cases]


def test_dates_are_matched_once_for_each_row():
    assert str(published_at("d")).count("(?:[ T](") == 1


def test_dates_with_every_combination_of_parts(spark):
    offsets = {"": 0, "Z": 0, "+05:30": -330, "-04:00": 240}
    cases = {f"2020-03-01{clock}{offset}": minutes + late for clock, minutes in {"": 0, " 10:20:00": 620, "T10:20:00": 620}.items() for offset, late in offsets.items()}
    df = spark.createDataFrame([(d,) for d in cases], "d string")
    start = published_at(F.lit("2020-03-01"))
    found = df.select("d", ((F.unix_seconds(published_at("d")) - F.unix_seconds(start)) / 60).cast("int")).collect()
    assert {d: minutes for d, minutes in found} == cases
    odd = spark.createDataFrame([(d,) for d in ("2020-03-01 10:20", "2020-03-01T", "2020-03-01 Z", "2020-03-01 10:20:00+5", "2020-03-01\n")], "d string")
    assert odd.where(published_at("d").isNotNull()).count() == 0


def test_year_is_zone_independent(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([("2019-12-31 22:30:00-04:00",)], "d string")
        assert df.select(utc_year(published_at("d"))).first()[0] == 2020
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_keywords_are_plain_case_insensitive_substrings(spark):
    titles = ["Second quarter", "FedEx rises", "Oil falls", "ＦＥＤ holds", None, "REGIONAL BANK woes", "bank-run"]
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    assert [r[0] for r in df.select(contains_any("t")).collect()] == [True, True, False, False, False, True, False]
    assert df.select(contains_any("t", [])).first()[0] is True


def test_terms_tokens_stop_words_and_bigrams(spark):
    df = spark.createDataFrame([("The Bank's loss , rose 5 % in Q1 and x_y",), (None,), ("a b",)], "t string")
    out = [r["terms"] for r in with_terms(df, "t").collect()]
    assert out[0] == ["bank", "loss", "rose", "q1", "x_y", "bank loss", "loss rose", "rose q1", "q1 x_y"]
    assert out[1] == [] and out[2] == []
    assert len(english_stop_words()) == 318


def test_whole_number_years_and_stripping(spark):
    df = spark.createDataFrame([("2014.0",), ("2014.5",), ("n/a",), ("inf",), (" 2015 ",)], "y string")
    assert [r[0] for r in df.select(whole_number("y")).collect()] == [2014, None, None, None, 2015]
    names = spark.createDataFrame([("\tTexas ",), (" ",), (None,)], "n string")
    assert [r[0] for r in names.select(strip_to_null("n")).collect()] == ["Texas", None, None]


def test_cp1252_corpus_bytes(spark, tmp_dir):
    # A made-up two-line corpus in the Windows-1252 code page.
    path = f"{tmp_dir}/corpus.csv"
    with open(path, "wb") as fh:
        fh.write("positive,“profit” up €5\nnegative,loss\n".encode("cp1252"))
    rows = scan_labelled_csv(spark, path).collect()
    assert rows[0]["text"] == "“profit” up €5"
    assert rows[1]["label"] == "negative"


# Made-up titles mixing keyword fragments with characters that have unusual case mappings.
_ALPHABET = list("fdicsegulatonbrkFDICSEGULATONBRK ") + ["ſ", "ı", "İ", "K", "Ｆ", "ß"]


def test_fast_keyword_match_equals_regex(spark):
    from hypothesis import given, settings, strategies as st
    from stresspanel.functions.keywords import contains_any_regex

    texts = []

    @settings(max_examples=400, deadline=None)
    @given(st.text(alphabet=_ALPHABET, min_size=0, max_size=24))
    def collect(t):
        texts.append(t)

    collect()
    texts += ["Second quarter", "ſec filing", "Regulatİon", "Key bank run", "BANKı RUN", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(contains_any("t").alias("a"), contains_any_regex("t").alias("b")).collect()
    assert all(r["a"] == r["b"] for r in rows)
