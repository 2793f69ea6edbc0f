"""Revised filings, their totals by state, and reports of mapped states, on small made-up rows."""

from datetime import datetime

from stresspanel.plans import bank, reports

FILING = "CERT long, YEAR string, NAME string, STNAME string, ASSET double, NETINC double, DEP double, NIM double, FILED_AT timestamp"


def filings(spark):
    first, later = datetime(2020, 2, 1), datetime(2021, 6, 1)
    rows = [(1, "2018", "A", "Ohio", 100.0, 5.0, 50.0, 1.0, first), (1, "2019", "A", " OHIO", 100.0, 4.0, None, 1.0, first),
            (1, "2019", "A", " OHIO", 100.0, 4.0, None, 1.0, first), (1, "2019", "A", " OHIO", 100.0, 6.0, 60.0, 1.0, later),
            (2, "2019.0", "B", "Ohio", 200.0, None, None, 1.0, first), (2, "n/a", "B", "Ohio", 1.0, 1.0, 1.0, 1.0, first)]
    return bank.parse_filings(spark.createDataFrame(rows, FILING))


def test_revision_impact(spark):
    found = {(x.CERT, x.YEAR): x for x in bank.revision_impact(filings(spark)).collect()}
    assert set(found) == {(1, 2018), (1, 2019)}  # bank 2 has no income, so no panel row
    same, revised = found[1, 2018], found[1, 2019]
    assert (same.amended, same.ROA_revision) == (False, 0.0)
    assert revised.amended and (revised.ROA_first, revised.ROA_latest) == (0.04, 0.06)
    assert abs(revised.ROA_revision - 0.02) < 1e-12


def test_totals_against_the_summary(spark):
    panel = spark.createDataFrame([("Ohio", 2019, 310.0, 7.0, None, 3.0), ("OHIO", 2019, 1.0, None, None, None), ("Utah", 2019, 1.0, 1.0, 1.0, 1.0)],
                                  "STNAME string, YEAR int, ASSET double, NETINC double, DEP double, BANKS double")
    found = {(x.STNAME, x.YEAR): x for x in bank.reconcile(bank.merge_filings(filings(spark)), panel).collect()}
    assert set(found) == {("OHIO", 2018), ("OHIO", 2019), ("UTAH", 2019)}
    ohio = found["OHIO", 2019]
    assert (ohio.filed_ASSET, ohio.filed_NETINC, ohio.filed_DEP, ohio.filed_BANKS) == (300.0, 6.0, 60.0, 2)
    assert (ohio.asset_gap, ohio.netinc_gap, ohio.dep_gap, ohio.banks_gap) == (-11.0, -1.0, None, -1.0)
    assert found["OHIO", 2018].ASSET is None and found["UTAH", 2019].filed_BANKS is None


def test_states_get_their_region(spark):
    report = spark.createDataFrame([("Port Of X", 1), ("Total", 2), ("Y", 3)], "STNAME string, value int")
    regions = spark.createDataFrame([("Port of X ", "PX"), ("y", "LO"), ("Y ", "UP"), ("Z", "ZZ")], "NAME string, STUSPS string")
    found = reports.with_region(report, regions).select("STNAME", "value", "region.NAME", "region.STUSPS").collect()
    assert sorted(map(tuple, found)) == [("Port Of X", 1, "Port of X", "PX"), ("Y", 3, "Y", "UP")]
