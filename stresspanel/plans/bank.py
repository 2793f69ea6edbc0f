"""Bank-level jobs: merging amended filings, the bank panel and its scores and reports.

The merge and every panel window share the partitioning by CERT, so the raw
filings are shuffled once for the whole bank panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stresspanel.functions.cleaning import finite_or_null, fold_case, strip_edges, whole_number
from stresspanel.functions.dates import published_at, utc_year
from stresspanel.functions.keywords import POLICY_KEYWORDS, contains_any
from stresspanel.operators.panel import PanelSpec, derive_panel
from stresspanel.operators.windows_around import DAY, sums_around
from stresspanel.plans.evaluation import METRICS_SCHEMA, evaluate_holdout, evaluation_rows, held_out_year, split, watchlist_recall
from stresspanel.plans.news import headline_sentiment_index, latest_delivery, train_classifier
from stresspanel.plans.scoring import SENTIMENT_FEATURES, apply_scores, attach_index, fit_stress_models
from stresspanel.plans.state import REPORT_WINDOW, news_window, sensitivity_of, state_panel, stress_summary_of
from stresspanel.session import scratch_path
from stresspanel.sources.keyed import KeyedTable
from stresspanel.sources.sinks import sink_parquet
from stresspanel.sources.tables import CALL_REPORTS_SCHEMA, scan_call_reports, scan_headlines, scan_listings

BANK = PanelSpec("CERT", "YEAR")
BANK_FUNDAMENTALS = ("ROA_L1", "DROA_L1", "DASSET", "DDEP", "NIM")
BANK_SETUPS = (("FDIC_only", BANK_FUNDAMENTALS), ("FDIC_plus_sentiment", BANK_FUNDAMENTALS + SENTIMENT_FEATURES))
FILING_VALUES = ("NAME", "STNAME", "ASSET", "NETINC", "DEP", "NIM")
CURRENT_COLUMNS = ("CERT", "YEAR", "NAME", "STNAME", "ASSET", "NETINC", "DEP", "NIM", "FILED_AT", "n_filings")


def parse_filings(raw: DataFrame) -> DataFrame:
    """Typed filings with ``YEAR`` parsed (NULL when not a whole number) and ``YEAR_raw`` kept."""
    cols = [F.col("CERT"), F.col("YEAR").alias("YEAR_raw"), whole_number("YEAR").alias("YEAR"),
            F.col("NAME"), strip_edges("STNAME").alias("STNAME")]
    for c in ("ASSET", "NETINC", "DEP", "NIM"):
        cols.append(finite_or_null(F.col(c)).alias(c) if c in raw.columns else F.lit(None).cast("double").alias(c))
    return raw.select(*cols, F.col("FILED_AT"))


def quarantined_filings(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("YEAR").isNull()).withColumn("reason", F.lit("bad_year"))


def merge_filings(filings: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Upsert filings into the current table: per (CERT, YEAR) the latest FILED_AT wins.

    ``current`` is a previous result of this function (with its ``filed_set``
    column).  The merge takes the union of filing times, so merging the same
    filings again, in any batches or order, gives the same table.
    """
    rows = filings.filter(F.col("YEAR").isNotNull()).select(
        "CERT", "YEAR", F.struct(*FILING_VALUES, "FILED_AT").alias("_v"), "FILED_AT",
        F.array("FILED_AT").alias("filed_set"))
    if current is not None:
        rows = rows.unionByName(current.select(
            "CERT", "YEAR", F.struct(*FILING_VALUES, "FILED_AT").alias("_v"), "FILED_AT", "filed_set"))
    merged = rows.repartition("CERT").groupBy("CERT", "YEAR").agg(
        F.max_by("_v", "FILED_AT").alias("_v"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("filed_set")))).alias("filed_set"))
    return merged.select("CERT", "YEAR", *[F.col(f"_v.{c}").alias(c) for c in FILING_VALUES],
                         F.col("_v.FILED_AT").alias("FILED_AT"), F.size("filed_set").cast("bigint").alias("n_filings"),
                         "filed_set")


def filings_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, folder, ["CERT", "YEAR"], merge_filings)


def current_filings(table: KeyedTable) -> DataFrame:
    rows = table.read()
    if rows is None:
        rows = merge_filings(parse_filings(table.spark.createDataFrame([], CALL_REPORTS_SCHEMA)))
    return rows.select(*CURRENT_COLUMNS)


def merge_call_report_amendments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the filings into the current table under ``out_dir`` and return it: the latest filing per bank and year.

    Filings of earlier runs with the same ``out_dir`` stay, so batches can come one
    by one.  Those whose year can't be read are added to the quarantine beside it.
    """
    out_dir = out_dir or scratch_path(spark, "call-reports")
    parsed = parse_filings(scan_call_reports(spark, data_dir))
    table = filings_table(spark, f"{out_dir}/current")
    bad = KeyedTable(spark, f"{out_dir}/quarantine", ["CERT", "YEAR_raw", "FILED_AT"], distinct_rows)
    bad.upsert(quarantined_filings(parsed))
    table.upsert(parsed.where("YEAR IS NOT NULL"))
    return current_filings(table)


def distinct_rows(new: DataFrame, old: DataFrame | None) -> DataFrame:
    return (new if old is None else new.unionByName(old)).distinct()


def merged_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged filings, computed lazily (no table written)."""
    return merge_filings(parse_filings(scan_call_reports(spark, data_dir))).select(*CURRENT_COLUMNS)


def bank_panel_from(merged: DataFrame) -> DataFrame:
    rows = merged.select("CERT", "YEAR", "NAME", "STNAME", "ASSET", "NETINC", "DEP", "NIM") \
        .filter(F.col("ASSET").isNotNull() & F.col("NETINC").isNotNull())
    return derive_panel(rows, BANK, measures=("ASSET", "DEP", "NIM"))


def build_bank_panel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-bank lags, growth, downturn labels and severity, written as the bank panel table."""
    out_dir = out_dir or scratch_path(spark, "bank-panel")
    panel = bank_panel_from(merged_filings(spark, data_dir))
    sink_parquet(panel, f"{out_dir}/bank_panel")
    return spark.read.parquet(f"{out_dir}/bank_panel")


def bank_stress_summary(spark: SparkSession, data_dir: str, lo: int = REPORT_WINDOW[0],
                        hi: int = REPORT_WINDOW[1]) -> DataFrame:
    """Per-bank downturn record over a year window."""
    return stress_summary_of(bank_panel_from(merged_filings(spark, data_dir)), "CERT", lo, hi)


def bank_panel_with_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return attach_index(bank_panel_from(merged_filings(spark, data_dir)), headline_sentiment_index(spark, data_dir))


def score_bank_panel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Two-stage stress score per bank-year with bank fundamentals and the national index."""
    out_dir = out_dir or scratch_path(spark, "bank-scores")
    joined = bank_panel_with_index(spark, data_dir).persist()
    scored = apply_scores(joined, fit_stress_models(joined, BANK_FUNDAMENTALS + SENTIMENT_FEATURES))
    out = scored.select("CERT", "YEAR", "sent_mean", "sent_neg_share", "news_count", "p_bad_year", "sev_hat",
                        "StressScore")
    sink_parquet(out, f"{out_dir}/scored_bank_panel")
    joined.unpersist()
    return spark.read.parquet(f"{out_dir}/scored_bank_panel")


def evaluate_bank_feature_sets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Holdout comparison of the two feature sets at bank grain; writes the metrics table."""
    out_dir = out_dir or scratch_path(spark, "bank-evaluation")
    rows = evaluation_rows(bank_panel_with_index(spark, data_dir)).persist()
    test_year = held_out_year(rows)
    train, test = split(rows, test_year)
    metrics = spark.createDataFrame(evaluate_holdout(train, test, test_year, BANK_SETUPS), METRICS_SCHEMA)
    sink_parquet(metrics, f"{out_dir}/bank_metrics")
    return spark.read.parquet(f"{out_dir}/bank_metrics")


def bank_sentiment_sensitivity(spark: SparkSession, data_dir: str, lo: int = REPORT_WINDOW[0],
                               hi: int = REPORT_WINDOW[1]) -> DataFrame:
    """Per-bank slope and correlation of ROA change on same-year and lagged tone."""
    return sensitivity_of(bank_panel_with_index(spark, data_dir), "CERT", lo, hi, with_summary=False)


def bank_watchlist_recall_stress_score(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per home state and year, watch the ``k`` banks with the highest stress score.

    Shows which downturns, and how much of their severity, a budget of ``k`` inspections would have caught.
    Home states that differ only in case are one.
    """
    panel = bank_panel_from(merged_filings(spark, data_dir)).select("CERT", "YEAR", F.upper("STNAME").alias("STNAME"), "bad_year", "severity")
    rows = panel.join(score_bank_panel(spark, data_dir).select("CERT", "YEAR", "StressScore"), ["CERT", "YEAR"], "left")
    candidates = rows.filter(F.col("StressScore").isNotNull())
    return watchlist_recall(rows, candidates, "CERT", [F.desc("StressScore"), F.asc("CERT")], k, group=("STNAME", "YEAR"))


def filing_revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How amended filings change each bank-year's return on assets and downturn label.

    Compares the bank panel built from first filings with that built from the
    latest ones; columns of a version without the bank-year are NULL.
    """
    return revision_impact(parse_filings(scan_call_reports(spark, data_dir)))


def revision_impact(filings: DataFrame) -> DataFrame:
    """As :func:`filing_revision_impact`, for parsed filings."""
    values = F.struct(*FILING_VALUES)
    versions = filings.filter(F.col("YEAR").isNotNull()).groupBy("CERT", "YEAR").agg(
        F.min_by(values, "FILED_AT").alias("first"), F.max_by(values, "FILED_AT").alias("latest"),
        (F.min("FILED_AT") < F.max("FILED_AT")).alias("amended"))

    def version(name: str) -> DataFrame:
        panel = bank_panel_from(versions.select("CERT", "YEAR", f"{name}.*"))
        return panel.select("CERT", "YEAR", F.col("ROA").alias(f"ROA_{name}"), F.col("bad_year").alias(f"bad_year_{name}"), F.lit(True).alias(f"in_{name}"))

    both = versions.select("CERT", "YEAR", "amended").join(version("first"), ["CERT", "YEAR"], "left").join(version("latest"), ["CERT", "YEAR"], "left")
    return both.filter("in_first OR in_latest").select(
        "CERT", "YEAR", "amended", "ROA_first", "ROA_latest", (F.col("ROA_latest") - F.col("ROA_first")).alias("ROA_revision"),
        "bad_year_first", "bad_year_latest", (F.col("bad_year_first") != F.col("bad_year_latest")).alias("label_changed"))


def reconcile_filings_with_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bank filings added up by home state and year, against the state panel's own figures.

    Gaps are filed minus summary values; state-years that one side lacks keep NULLs there.
    """
    return reconcile(merged_filings(spark, data_dir), state_panel(spark, data_dir))


def reconcile(merged: DataFrame, panel: DataFrame) -> DataFrame:
    """As :func:`reconcile_filings_with_summary`, for merged filings and a state panel."""
    place = [F.upper("STNAME").alias("STNAME"), "YEAR"]
    measures = ("ASSET", "NETINC", "DEP")
    filed = merged.groupBy(*place).agg(*(F.sum(c).alias(f"filed_{c}") for c in measures), F.count("*").alias("filed_BANKS"))
    summary = panel.groupBy(*place).agg(*(F.sum(c).alias(c) for c in (*measures, "BANKS")))
    gaps = [(F.col(f"filed_{c}") - F.col(c)).alias(f"{c.lower()}_gap") for c in (*measures, "BANKS")]
    return filed.join(summary, ["STNAME", "YEAR"], "full").select("*", *gaps)


def home_state_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tone of each policy headline in the news window: ``of`` (home state of its ticker, without case), ``at`` and ``value``."""
    lo, hi = news_window(spark, data_dir)
    rows = scan_headlines(spark, data_dir, ["headline_id", "title", "date", "stock", "ingested_at"])
    policy = F.when(contains_any("title", POLICY_KEYWORDS), F.col("title")).alias("title")
    latest = latest_delivery(rows.select("headline_id", "ingested_at", "stock", published_at("date").alias("published"), policy))
    latest = latest.where(F.col("title").isNotNull() & utc_year(F.col("published")).between(lo, hi))
    states = scan_listings(spark, data_dir).select("stock", fold_case(strip_edges("STNAME")).alias("of")).where("of IS NOT NULL")
    scored = train_classifier(spark, data_dir).polarity(latest.join(states, "stock").select("of", "published", "title"), "title")
    return scored.select("of", F.unix_micros("published").alias("at"), F.col("sent_score").alias("value"))


def filing_event_sentiment(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Tone of the home state's policy news in the ``days`` before and after each bank filing.

    Each filing has a row, amended ones too; ``sent_shift`` is the tone after it less that before.
    """
    filings = scan_call_reports(spark, data_dir).dropDuplicates(["CERT", "FILED_AT"])
    filings = filings.select("CERT", "FILED_AT", whole_number("YEAR").alias("YEAR"), fold_case(strip_edges("STNAME")).alias("of"), F.unix_micros("FILED_AT").alias("at"))
    labels = bank_panel_from(merged_filings(spark, data_dir)).select("CERT", "YEAR", "bad_year")
    tone = sums_around(filings, home_state_tone(spark, data_dir), days * DAY)
    rows = filings.join(tone, ["of", "at"], "left").join(labels, ["CERT", "YEAR"], "left")
    rows = rows.select("CERT", "FILED_AT", "YEAR", "bad_year", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_before", "n_after")),
                       *(F.try_divide(f"sum_{side}", f"n_{side}").alias(f"sent_{side}") for side in ("before", "after")))
    return rows.withColumn("sent_shift", F.col("sent_after") - F.col("sent_before"))
