"""Two-stage stress scores: P(bad year) from logistic regression times E[severity] from ridge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stresspanel.operators.models import LinearFit, complete_rows, fit_logistic, fit_ridge
from stresspanel.plans.news import headline_sentiment_index
from stresspanel.plans.state import state_panel
from stresspanel.session import scratch_path
from stresspanel.operators.quantiles import exact_medians
from stresspanel.sources.sinks import sink_csv, sink_parquet
from stresspanel.sources.tables import import_csv, scan_csv

FUNDAMENTAL_FEATURES = ("ROA_L1", "DROA_L1", "DASSET", "DDEP", "DBANKS", "NIM")
SENTIMENT_FEATURES = ("sent_mean", "sent_neg_share", "news_count")
SCORE_FEATURES = FUNDAMENTAL_FEATURES + SENTIMENT_FEATURES
TARGETS = ("bad_year", "severity")
FORECAST_FEATURES = ("ROA", "DROA", "DASSET", "DDEP", "DBANKS", "NIM") + SENTIMENT_FEATURES


def attach_index(panel: DataFrame, index: DataFrame) -> DataFrame:
    """Left-join the yearly index on YEAR; years without news get NULL.

    The index has one row per year of the news window, so it is broadcast.
    """
    return panel.join(F.broadcast(index.select("YEAR", "sent_mean", "sent_neg_share", "news_count")), "YEAR", "left") \
        .select(*panel.columns, "sent_mean", "sent_neg_share", "news_count")


def present(df: DataFrame, features: Sequence[str]) -> list[str]:
    return [f for f in features if f in df.columns]


def model_ready(df: DataFrame, features: Sequence[str]):
    return complete_rows(df, list(features) + list(TARGETS))


class StressModels:
    """The two fitted stages over one set of model rows."""

    def __init__(self, event: LinearFit | None, severity: LinearFit | None, features: list[str]):
        self.event = event
        self.severity = severity
        self.features = features


def fit_stress_models(df: DataFrame, features: Sequence[str]) -> StressModels:
    """Fit both stages on the rows of ``df`` that have every feature and both targets."""
    feats = present(df, features)
    rows = df.filter(model_ready(df, feats)).select(*feats, *TARGETS).persist()
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("bad_year").alias("bad")).first()
    if not stats["n"]:
        rows.unpersist()
        return StressModels(None, None, feats)
    event = fit_logistic(rows, feats, "bad_year")
    fit_rows = rows.filter(F.col("bad_year") == 1) if stats["bad"] else rows
    severity = fit_ridge(fit_rows, feats, "severity")
    rows.unpersist()
    return StressModels(event, severity, feats)


def apply_scores(df: DataFrame, models: StressModels, ready: Column | None = None) -> DataFrame:
    """Add p_bad_year, sev_hat and StressScore where ``ready``, by default for model-ready rows (NULL elsewhere)."""
    if models.event is None:
        null = F.lit(None).cast("double")
        return df.select("*", null.alias("p_bad_year"), null.alias("sev_hat"), null.alias("StressScore"))
    ready = model_ready(df, models.features) if ready is None else ready
    p = F.when(ready, models.event.predict())
    raw = models.severity.predict()
    sev = F.when(ready, F.when(raw < 0, F.lit(0.0)).otherwise(raw))
    out = df.select("*", p.alias("p_bad_year"), sev.alias("sev_hat"))
    return out.withColumn("StressScore", F.col("p_bad_year") * F.col("sev_hat"))


def panel_with_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state panel joined to the yearly policy-news tone index."""
    return attach_index(state_panel(spark, data_dir), headline_sentiment_index(spark, data_dir))


def score_state_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample two-stage stress score for every state-year."""
    joined = panel_with_index(spark, data_dir).persist()
    models = fit_stress_models(joined, SCORE_FEATURES)
    return apply_scores(joined, models)


def forecast_next_year_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stress score of every state for the year after the panel ends, highest first.

    Both models learn from state-years whose next calendar year is known: this
    year's fundamentals and tone against next year's downturn and severity.
    """
    joined = panel_with_index(spark, data_dir)
    feats = present(joined, FORECAST_FEATURES)
    by_state = Window.partitionBy("STNAME").orderBy("YEAR")
    follows = F.lead("YEAR").over(by_state) == F.col("YEAR") + 1
    targets = [F.when(follows, F.lead(c).over(by_state)).alias(c) for c in TARGETS]
    rows = joined.select("STNAME", "YEAR", *feats, *targets).persist()
    models = fit_stress_models(rows, FORECAST_FEATURES)
    last = rows.agg(F.max("YEAR")).first()[0]
    scored = apply_scores(rows.where(F.col("YEAR") == F.lit(last)), models, complete_rows(rows, feats))
    return scored.select("STNAME", (F.col("YEAR") + 1).cast("int").alias("YEAR"), "p_bad_year", "sev_hat", "StressScore") \
        .orderBy(F.desc_nulls_last("StressScore"), "STNAME")


def fit_bad_year_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the downturn-probability model on scaled features."""
    joined = panel_with_index(spark, data_dir)
    feats = present(joined, SCORE_FEATURES)
    rows = joined.filter(model_ready(joined, feats)).persist()
    if rows.limit(1).count() == 0:
        return spark.createDataFrame([], "feature string, scale double, coefficient double")
    return fit_logistic(rows, feats, "bad_year").table(spark)


def fit_severity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the severity ridge model fitted on bad-year rows."""
    joined = panel_with_index(spark, data_dir)
    feats = present(joined, SCORE_FEATURES)
    rows = joined.filter(model_ready(joined, feats)).persist()
    bad = rows.filter(F.col("bad_year") == 1)
    fit_rows = bad if bad.limit(1).count() else rows
    if fit_rows.limit(1).count() == 0:
        return spark.createDataFrame([], "feature string, scale double, coefficient double")
    return fit_ridge(fit_rows, feats, "severity").table(spark)


SCORED_SCHEMA = T.StructType(
    [T.StructField("STNAME", T.StringType()), T.StructField("YEAR", T.IntegerType())]
    + [T.StructField(c, T.DoubleType()) for c in (
        "ASSET", "NETINC", "DEP", "BANKS", "NIM", "EQ", "LNLSNET", "ROA", "ROA_L1", "DROA", "DROA_L1", "ASSET_L1",
        "DASSET", "DEP_L1", "DDEP", "BANKS_L1", "DBANKS", "NIM_L1", "DNIM")]
    + [T.StructField("bad_year", T.IntegerType()), T.StructField("severity", T.DoubleType()),
       T.StructField("sent_mean", T.DoubleType()), T.StructField("sent_neg_share", T.DoubleType()),
       T.StructField("news_count", T.LongType()), T.StructField("p_bad_year", T.DoubleType()),
       T.StructField("sev_hat", T.DoubleType()), T.StructField("StressScore", T.DoubleType())]
)


def write_scored_panel(scored: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the scored panel as Parquet partitioned by YEAR and as header CSV, replacing earlier output.

    The scored rows are computed once and persisted for the two writes.  Year
    partitions let single-year views read only their folder.
    """
    scored = scored.persist()
    table = sink_parquet(scored, f"{out_dir}/scored_panel.parquet", partition_by=("YEAR",))
    csv = sink_csv(scored, f"{out_dir}/scored_panel.csv")
    scored.unpersist()
    return table, csv


def read_scored_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a scored panel table back with its columns in the schema's order; a partition column would come last."""
    df = spark.read.parquet(table)
    known = [f.name for f in SCORED_SCHEMA.fields if f.name in df.columns]
    return df.select(*known, *[c for c in df.columns if c not in known])


def build_scored_state_panel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """End-to-end build: panel, news window, classifier, index and scores, written twice.

    Returns the rows read back from the written table, so the result is
    exactly what was stored and its lineage is cut.
    """
    out_dir = out_dir or scratch_path(spark, "scored-state-panel")
    scored = score_state_panel(spark, data_dir)
    table, _ = write_scored_panel(scored, out_dir)
    return read_scored_table(spark, table)


def build_scored_panel_from_csv(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> DataFrame:
    """The end-to-end build from raw CSV files; see :func:`stresspanel.sources.tables.import_csv` for their form."""
    return build_scored_state_panel(spark, import_csv(spark, csv_dir, scratch_path(spark, "csv-tables")), out_dir)


def read_scored_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a scored panel CSV: text columns by header name, cast to the declared types.

    Columns the panel did not have (optional inputs) are simply absent.
    """
    raw = scan_csv(spark, path)
    types = {f.name: f.dataType for f in SCORED_SCHEMA.fields}
    cols = [F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c) for c in raw.columns]
    return raw.select(*cols)


def scored_panel_folder(spark: SparkSession, data_dir: str) -> str:
    """A new folder with the scored panel of the current inputs, as Parquet and CSV."""
    out_dir = scratch_path(spark, "scored-state-panel")
    write_scored_panel(score_state_panel(spark, data_dir), out_dir)
    return out_dir


def scored_state_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored panel of the current inputs, written and read back."""
    return read_scored_table(spark, f"{scored_panel_folder(spark, data_dir)}/scored_panel.parquet")


def feature_scaling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and population deviation of each fundamental feature over labelled panel rows."""
    panel = state_panel(spark, data_dir)
    feats = present(panel, FUNDAMENTAL_FEATURES)
    rows = panel.filter(F.col("bad_year").isNotNull() & F.col("severity").isNotNull()).persist()
    medians = exact_medians(rows, feats)
    devs = rows.agg(*[F.stddev_pop(F.col(f)).alias(f) for f in feats]).first() if feats else None
    out = []
    for f in feats:
        n, med = medians[f]
        sd = devs[f] if n else None
        scale = None if sd is None else (1.0 if sd == 0 else float(sd))
        out.append((f, int(n), med, sd, scale))
    return spark.createDataFrame(out, "feature string, n bigint, median double, stddev double, scale double")
