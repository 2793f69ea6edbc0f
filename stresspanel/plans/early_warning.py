"""How early and how well downturns can be foreseen, judged as it would have been at the time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stresspanel.functions.cleaning import fold_case, strip_edges
from stresspanel.functions.dates import published_at, utc_date, utc_year
from stresspanel.functions.keywords import POLICY_KEYWORDS, contains_any
from stresspanel.operators.concurrency import parallel_map
from stresspanel.operators.metrics import roc_auc
from stresspanel.operators.models import complete_rows, fit_logistic
from stresspanel.operators.panel import PanelSpec, derive_panel
from stresspanel.plans.bank import FILING_VALUES, bank_panel_from, merged_filings, parse_filings
from stresspanel.plans.evaluation import HoldoutFit, years_of
from stresspanel.plans.news import state_sentiment_index, train_classifier
from stresspanel.plans.scoring import FORECAST_FEATURES, TARGETS, present
from stresspanel.plans.state import state_panel
from stresspanel.session import scratch_path
from stresspanel.sources.tables import scan_call_reports, scan_headlines

NEWS_SPAN = 10  # years of news before the year of the forecast
BANK_FORECAST_FEATURES = tuple(f for f in FORECAST_FEATURES if f != "DBANKS")
CURRENT_FUNDAMENTALS = ("ROA", "DROA", "DASSET", "DDEP", "DBANKS", "NIM")
HOME_NEWS = ("sent_mean", "sent_neg_share", "policy_news_share", "news_count")
SIGNALS = (("FDIC_only", CURRENT_FUNDAMENTALS), ("sentiment_only", HOME_NEWS), ("FDIC_plus_sentiment", CURRENT_FUNDAMENTALS + HOME_NEWS))


def with_known_span(rows: DataFrame, keys: list[str], arrived: str, month: int, day: int) -> DataFrame:
    """Add ``since`` and ``until``: the years for which a row is the newest known version of its key.

    What is known for a year is what arrived before the given day of the next
    one (UTC).  ``until`` is NULL for the last version.  Versions that are
    replaced in time have ``until`` < ``since``, as have all but one of exact copies.
    """
    date = utc_date(F.col(arrived))
    since = F.year(date) - F.when(date < F.make_date(F.year(date), F.lit(month), F.lit(day)), 1).otherwise(0)
    newer = Window.partitionBy(*keys).orderBy(arrived)
    return rows.where(F.col(arrived).isNotNull()).withColumn("since", since).withColumn("until", F.lead("since").over(newer) - 1)


def at_each_year(rows: DataFrame, last: int, span: int | None = None) -> DataFrame:
    """Each row once for every year ``known`` up to ``last`` at which it counts, from its own YEAR on.

    With ``hindsight`` the last version counts for all of them, whenever it
    arrived.  With ``span``, rows count for their year and ``span`` more.
    """
    end = F.lit(last) if span is None else F.least(F.lit(last), F.col("YEAR") + span)

    def years(first: Column, to: Column, hindsight: bool) -> Column:
        found = F.when(first <= to, F.sequence(first, to)).otherwise(F.array().cast("array<int>"))
        return F.transform(found, lambda y: F.struct(F.lit(hindsight).alias("hindsight"), y.alias("known")))

    at_the_time = years(F.greatest("since", "YEAR"), F.least(F.col("until"), end), False)
    later = years(F.col("YEAR"), F.when(F.col("until").isNull(), end).otherwise(F.col("YEAR") - 1), True)
    return rows.select(*[c for c in rows.columns if c not in ("since", "until")], F.explode(F.concat(at_the_time, later)).alias("_at")).select("*", "_at.*").drop("_at")


def known_news_index(spark: SparkSession, data_dir: str, last: int, month: int, day: int) -> DataFrame:
    """Yearly policy-news tone as known for each year, and in hindsight; a few rows per pair of years.

    Titles are scored before the newest delivery is chosen, so none is shuffled,
    and headlines are summed up before they are dealt to years.
    """
    rows = scan_headlines(spark, data_dir, ["headline_id", "title", "date", "ingested_at"])
    is_policy = contains_any("title", POLICY_KEYWORDS)
    rows = rows.select("headline_id", "ingested_at", is_policy.alias("is_policy"), F.when(is_policy, utc_year(published_at("date"))).alias("YEAR"), F.when(is_policy, F.col("title")).alias("title"))
    scored = train_classifier(spark, data_dir).polarity(rows, "title").select("headline_id", "ingested_at", "is_policy", "YEAR", "sent_score", "p_negative")
    versions = with_known_span(scored, ["headline_id"], "ingested_at", month, day).where("is_policy AND YEAR IS NOT NULL")
    sums = versions.groupBy("YEAR", "since", "until").agg(F.sum("sent_score").alias("score"), F.sum("p_negative").alias("negative"), F.count("*").alias("n"))
    index = at_each_year(sums, last, NEWS_SPAN).groupBy("hindsight", "known", "YEAR").agg(F.sum("score").alias("score"), F.sum("negative").alias("negative"), F.sum("n").alias("news_count"))
    return index.select("hindsight", "known", "YEAR", (F.col("score") / F.col("news_count")).alias("sent_mean"), (F.col("negative") / F.col("news_count")).alias("sent_neg_share"), "news_count")


def known_bank_panels(spark: SparkSession, data_dir: str, last: int, month: int, day: int) -> DataFrame:
    """The bank panel as known for each year, and in hindsight, with rows up to that year."""
    filings = parse_filings(scan_call_reports(spark, data_dir)).where("YEAR IS NOT NULL").select("CERT", "YEAR", "FILED_AT", *FILING_VALUES)
    versions = with_known_span(filings, ["CERT", "YEAR"], "FILED_AT", month, day).where("ASSET IS NOT NULL AND NETINC IS NOT NULL")
    rows = at_each_year(versions, last).select(F.struct("hindsight", "known", "CERT").alias("bank"), "YEAR", "ASSET", "NETINC", "DEP", "NIM")
    return derive_panel(rows, PanelSpec("bank", "YEAR"), measures=("ASSET", "DEP", "NIM"))


def realtime_bank_backtest(spark: SparkSession, data_dir: str, month: int = 4, day: int = 1) -> DataFrame:
    """How well downturns of banks could be forecast with what was known at the time, and with hindsight.

    For each year, two models forecast the next one: one from filings and
    headlines that had arrived before ``day``.``month`` of that next year (UTC), one from
    the same years as they stand today.  Both are judged on the same banks.
    """
    outcomes = bank_panel_from(merged_filings(spark, data_dir)).where("severity IS NOT NULL").select("CERT", "YEAR", F.col("bad_year").alias("outcome")).persist()
    newest = outcomes.agg(F.max("YEAR")).first()[0]
    schema = "YEAR int, n_test bigint, bad_share double, AUC_realtime double, AUC_hindsight double"
    if newest is None:
        outcomes.unpersist()
        return spark.createDataFrame([], schema)
    panels = known_bank_panels(spark, data_dir, newest - 1, month, day)
    index = known_news_index(spark, data_dir, newest - 1, month, day)
    feats = list(BANK_FORECAST_FEATURES)
    by_bank = Window.partitionBy("bank").orderBy("YEAR")
    follows = F.lead("YEAR").over(by_bank) == F.col("YEAR") + 1
    targets = [F.when(follows, F.lead(c).over(by_bank)).alias(c) for c in TARGETS]
    current = panels.select("bank", "YEAR", *[f for f in feats if f in panels.columns], *targets).select("bank.*", "*").drop("bank")
    # The index has at most 22 rows per year.
    rows = current.join(F.broadcast(index), ["hindsight", "known", "YEAR"])
    rows = rows.where(complete_rows(rows, feats))
    path = scratch_path(spark, "known-panels")
    rows.where("severity IS NOT NULL OR YEAR = known").write.partitionBy("known", "hindsight").parquet(path)
    rows = spark.read.schema(rows.schema).parquet(path)
    sizes = rows.groupBy("known").agg(*[F.count_if(F.expr(f"{mode} hindsight AND {what}")) for mode in ("", "NOT") for what in ("severity IS NOT NULL", "YEAR = known")]).collect()

    def judge(year: int) -> tuple | None:
        tested = outcomes.where(F.col("YEAR") == year + 1).select("CERT", "outcome")
        for hindsight, name in ((False, "p_realtime"), (True, "p_hindsight")):
            own = rows.where((F.col("known") == year) & (F.col("hindsight") == hindsight))
            model = fit_logistic(own.where("severity IS NOT NULL"), feats, "bad_year")
            tested = tested.join(own.where("YEAR = known").select("CERT", model.predict().alias(name)), "CERT")
        tested = tested.persist()
        n, share = tested.agg(F.count("*"), F.avg("outcome")).first()
        found = (year + 1, n, share, roc_auc(tested, "outcome", "p_realtime"), roc_auc(tested, "outcome", "p_hindsight")) if n else None
        tested.unpersist()
        return found

    found = parallel_map(judge, sorted(known for known, *counts in sizes if all(counts)))
    outcomes.unpersist()
    return spark.createDataFrame([x for x in found if x], schema)


def signal_decay_by_horizon(spark: SparkSession, data_dir: str, horizons: tuple[int, ...] = (1, 2)) -> DataFrame:
    """How well fundamentals, news about a state's companies, or both foretell its downturns some years ahead.

    Each year is forecast by models that learn from targets known by then; all
    forecasts of a horizon are judged together.
    """
    by_state = Window.partitionBy("STNAME").orderBy("YEAR")
    panel = state_panel(spark, data_dir)
    ahead = [F.max(F.when(F.col("severity").isNotNull(), F.col("bad_year"))).over(by_state.rangeBetween(h, h)).alias(f"bad_{h}") for h in horizons]
    panel = panel.select("*", *ahead, fold_case(strip_edges("STNAME")).alias("_state"))
    index = state_sentiment_index(spark, data_dir, fold_names=True).select(F.col("STNAME").alias("_state"), "YEAR", *HOME_NEWS)
    path = scratch_path(spark, "home-news-panel")
    panel.join(index, ["_state", "YEAR"]).where("sent_neg_share IS NOT NULL").drop("_state").coalesce(1).write.parquet(path)
    rows = spark.read.parquet(path).persist()

    feats = present(rows, SIGNALS[-1][1])
    tasks = []
    for horizon in horizons:
        known = rows.where(F.col(f"bad_{horizon}").isNotNull()).withColumn("bad_year", F.col(f"bad_{horizon}"))
        years = years_of(known)
        tested = [year for year in years if years[0] + horizon <= year]
        # One row per state and year at most, so all medians fit into one aggregate.
        medians = known.agg(F.count("*"), *[F.median(F.when(F.col("YEAR") + horizon <= year, F.col(f))) for year in tested for f in feats]).first()[1:]
        for k, year in enumerate(tested):
            own = dict(zip(feats, medians[k * len(feats):], strict=False))
            tasks += [(horizon, name, known, year, [f for f in feats if f in wanted], own) for name, wanted in SIGNALS]

    def chance(task: tuple) -> Column:
        horizon, _, known, year, wanted, medians = task
        fit = HoldoutFit(known.where(F.col("YEAR") + horizon <= year), wanted, with_severity=False, medians=medians)
        return F.when(F.col("YEAR") == year, fit.probability())

    chances = list(zip(tasks, parallel_map(chance, tasks), strict=True))

    def judge(item: tuple[int, str]) -> tuple:
        own = [(task[3], p) for task, p in chances if task[:2] == item]
        judged = rows.where(F.col(f"bad_{item[0]}").isNotNull() & F.col("YEAR").isin([year for year, _ in own])) \
            .select(F.col(f"bad_{item[0]}").alias("bad_year"), F.coalesce(F.lit(None).cast("double"), *[p for _, p in own]).alias("p"))
        return *item, judged.count(), roc_auc(judged, "bad_year", "p")

    found = parallel_map(judge, [(h, name) for h in horizons for name, _ in SIGNALS])
    rows.unpersist()
    return spark.createDataFrame(found, "horizon int, setup string, n_test bigint, AUC_bad_year double")
