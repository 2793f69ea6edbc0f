"""State-by-year fundamentals: cleaning, validation, the panel and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stresspanel.functions.cleaning import finite_or_null, strip_to_null, whole_number
from stresspanel.operators.panel import PanelSpec, conflicting_keys, unique_keys, derive_panel, period_window
from stresspanel.operators.regression import sensitivity_columns
from stresspanel.session import scratch_path
from stresspanel.sources.sinks import sink_parquet, write_side_output
from stresspanel.sources.tables import scan_state_summary

STATE = PanelSpec("STNAME", "YEAR")
REQUIRED = ("STNAME", "YEAR", "ASSET", "NETINC")
REPORT_WINDOW = (2014, 2020)


def clean_fundamentals(raw: DataFrame, spec: PanelSpec = STATE) -> DataFrame:
    """Strip keys, read whole-number years, make non-finite measures NULL, drop incomplete rows."""
    cols = []
    for field in raw.schema.fields:
        name = field.name
        if name == spec.entity:
            cols.append(strip_to_null(name).alias(name))
        elif name == spec.period:
            cols.append(whole_number(name).alias(name))
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(finite_or_null(F.col(name).cast("double")).alias(name))
        else:
            cols.append(F.col(name))
    need = [spec.entity, spec.period, "ASSET", "NETINC"]
    return raw.select(*cols).dropna(subset=need)


def build_state_panel(spark: SparkSession, data_dir: str, on_conflict: str = "drop",
                      out_dir: str | None = None) -> DataFrame:
    """Write the state-year panel as Parquet under ``out_dir`` and return it; see :func:`state_panel`.

    The rows of conflicting keys are written beside it, as ``state_conflicts``.
    """
    out_dir = out_dir or scratch_path(spark, "state-panel")
    if on_conflict == "drop":
        clean = clean_fundamentals(scan_state_summary(spark, data_dir), STATE)
        write_side_output(conflicting_keys(clean, STATE), out_dir, "state_conflicts")
    panel = state_panel(spark, data_dir, on_conflict)
    return spark.read.schema(panel.schema).parquet(sink_parquet(panel, f"{out_dir}/state_panel.parquet"))


def state_panel(spark: SparkSession, data_dir: str, on_conflict: str = "drop") -> DataFrame:
    """State-year panel: cleaned fundamentals plus lags, growth, downturn labels and severity.

    Exact repeated rows count once; a (STNAME, YEAR) with differing rows gets
    no row.  With ``on_conflict="fail"`` it fails the job when the plan runs.
    """
    clean = clean_fundamentals(scan_state_summary(spark, data_dir), STATE)
    return derive_panel(unique_keys(clean, STATE, on_conflict=on_conflict), STATE)


def validate_state_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every raw row with the first reason it cannot enter the panel, and key conflicts.

    reason is one of missing_name, bad_year, missing_asset, missing_netinc, or
    NULL when the row passes; conflict marks passing rows whose key is shared by
    a passing row with other values.
    """
    raw = scan_state_summary(spark, data_dir)
    clean_cols = []
    for field in raw.schema.fields:
        if field.name in ("STNAME", "YEAR"):
            continue
        clean_cols.append(finite_or_null(F.col(field.name)).alias(field.name))
    rows = raw.select(strip_to_null("STNAME").alias("STNAME"), F.col("YEAR").alias("YEAR_raw"),
                      whole_number("YEAR").alias("YEAR"), *clean_cols)
    reason = (F.when(F.col("STNAME").isNull(), F.lit("missing_name"))
              .when(F.col("YEAR").isNull(), F.lit("bad_year"))
              .when(F.col("ASSET").isNull(), F.lit("missing_asset"))
              .when(F.col("NETINC").isNull(), F.lit("missing_netinc")))
    rows = rows.withColumn("reason", reason)
    values = F.struct(*[F.col(f.name) for f in raw.schema.fields if f.name not in ("STNAME", "YEAR")])
    key = Window.partitionBy("STNAME", "YEAR", F.col("reason").isNull())
    lo = F.min(values).over(key)
    hi = F.max(values).over(key)
    conflict = F.col("reason").isNull() & ~lo.eqNullSafe(hi)
    checked = rows.select("STNAME", "YEAR_raw", "YEAR", "reason", F.coalesce(conflict, F.lit(False)).alias("conflict"))
    checked = checked.persist()
    write_side_output(checked.filter(F.col("reason").isNotNull() | F.col("conflict")), out_dir, "state_quarantine")
    return checked


def stress_summary_of(panel: DataFrame, entity: str, lo: int | None, hi: int | None) -> DataFrame:
    """Per-entity downturn record over ``[lo, hi]``."""
    rows = period_window(panel, "YEAR", lo, hi)
    droa = F.col("DROA")
    worst = F.min(F.when(droa.isNotNull(), F.struct(droa.alias("d"), F.col("YEAR").alias("y"))))
    agg = rows.groupBy(entity).agg(
        F.count(F.lit(1)).alias("n_years"),
        F.sum("bad_year").cast("bigint").alias("bad_year_count"),
        F.avg("ROA").alias("avg_roa"),
        F.avg("DROA").alias("avg_droa"),
        F.avg("severity").alias("avg_severity"),
        F.sum("severity").alias("cumulative_negative_droa"),
        F.min("DROA").alias("worst_droa"),
        F.avg(F.when(F.col("bad_year") == 1, F.col("severity"))).alias("avg_severity_bad_year"),
        worst.alias("_worst"),
    )
    return agg.select(
        entity, "n_years", "bad_year_count",
        (F.col("bad_year_count") / F.col("n_years")).alias("bad_year_share"),
        "avg_roa", "avg_droa", "avg_severity", "cumulative_negative_droa", "worst_droa",
        "avg_severity_bad_year", F.col("_worst.y").alias("worst_year"),
        F.col("worst_droa").alias("worst_droa_year_value"),
    )


def state_stress_summary(spark: SparkSession, data_dir: str, lo: int = REPORT_WINDOW[0],
                         hi: int = REPORT_WINDOW[1], out_dir: str | None = None) -> DataFrame:
    """Per-state downturn record over a year window, worst shares first; also written as CSV."""
    summary = stress_summary_of(state_panel(spark, data_dir), "STNAME", lo, hi)
    ordered = summary.orderBy(F.desc_nulls_last("bad_year_share"), F.desc_nulls_last("cumulative_negative_droa"),
                              F.asc("STNAME"))
    return write_side_output(ordered, out_dir, f"state_stress_summary_{lo}_{hi}", "csv")


TONE_PREDICTORS = ("neg_t", "neg_l1", "pos_t", "pos_l1")


def with_tone(panel_with_index: DataFrame, entity: str, lo: int, hi: int) -> DataFrame:
    """Panel rows of ``[lo, hi]`` with the tone of the same year and of the entity's previous row."""
    rows = period_window(panel_with_index, "YEAR", lo, hi)
    w = Window.partitionBy(entity).orderBy("YEAR")
    return rows.select(entity, "YEAR", "DROA", "bad_year", "severity",
                       F.col("sent_neg_share").alias("neg_t"), F.col("sent_mean").alias("pos_t"),
                       F.lag("sent_neg_share").over(w).alias("neg_l1"), F.lag("sent_mean").over(w).alias("pos_l1"))


def sensitivity_of(panel_with_index: DataFrame, entity: str, lo: int, hi: int, with_summary: bool = True) -> DataFrame:
    """Per-entity slopes, correlations and pair counts of DROA on same-year and lagged tone."""
    rows = with_tone(panel_with_index, entity, lo, hi)
    aggs = [F.count(F.lit(1)).alias("n_years")]
    for name in TONE_PREDICTORS:
        aggs += sensitivity_columns("DROA", name)
    if with_summary:
        aggs += [F.sum("bad_year").alias("_bad"), F.sum("severity").alias("cumulative_negative_droa"),
                 F.avg("DROA").alias("avg_droa")]
    out = rows.groupBy(entity).agg(*aggs)
    cols = [entity, "n_years"]
    for name in ("neg_t", "neg_l1", "pos_t", "pos_l1"):
        cols += [f"beta_{name}", f"corr_{name}", f"n_{name}"]
    if with_summary:
        cols += [
            (F.lit(0.1) * F.col("beta_neg_l1")).alias("d_droa_if_neg_news_plus_10pp_l1"),
            (F.lit(0.1) * F.col("beta_pos_t")).alias("d_droa_if_pos_sent_plus_0p1_t"),
            (F.col("beta_pos_t") - F.col("beta_pos_l1")).alias("early_positive_response_score"),
            (F.col("_bad") / F.col("n_years")).alias("bad_year_share"),
            "cumulative_negative_droa", "avg_droa",
        ]
    return out.select(*cols)


def rolling_roa_volatility(spark: SparkSession, data_dir: str, rows: int = 3) -> DataFrame:
    """Sample volatility of ROA over each row and the state's previous ``rows - 1`` rows."""
    panel = state_panel(spark, data_dir)
    w = STATE.ordered().rowsBetween(-(rows - 1), 0)
    n_obs = F.count("ROA").over(w)
    return panel.select(
        "STNAME", "YEAR", "ROA", n_obs.cast("int").alias("n_obs"),
        F.when(n_obs > 0, F.avg("ROA").over(w)).alias("roa_mean"),
        F.when(n_obs >= rows, F.stddev_samp("ROA").over(w)).alias("roa_vol"),
    )


def news_window_bounds_of(panel: DataFrame, span: int = 10, empty: tuple[int, int] = (2010, 2024)) -> DataFrame:
    """One row (lo, hi): the panel's last year and ``span`` years before it."""
    hi = F.max("YEAR")
    agg = panel.agg(hi.alias("hi"))
    return agg.select(
        F.coalesce(F.col("hi") - span, F.lit(empty[0])).cast("int").alias("lo"),
        F.coalesce(F.col("hi"), F.lit(empty[1])).cast("int").alias("hi"),
    )


def news_window_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The year range of headlines to score."""
    return news_window_bounds_of(state_panel(spark, data_dir))


def news_window(spark: SparkSession, data_dir: str) -> tuple[int, int]:
    """``news_window_bounds`` as two integers.

    The panel's years are those of the cleaned rows without conflicting keys,
    so its windows are not needed here.
    """
    cleaned = clean_fundamentals(scan_state_summary(spark, data_dir), STATE)
    row = news_window_bounds_of(unique_keys(cleaned, STATE, cluster_by_entity=False)).first()
    return int(row["lo"]), int(row["hi"])


def panel_year_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct years of the panel with the first and last year."""
    years = state_panel(spark, data_dir).select("YEAR").distinct()
    agg = years.agg(F.sort_array(F.collect_list("YEAR")).alias("years"))
    return agg.select(
        F.coalesce(F.col("years"), F.array().cast("array<int>")).alias("years"),
        F.element_at(F.col("years"), 1).alias("min_year"),
        F.element_at(F.col("years"), -1).alias("max_year"),
    ).select("years", F.when(F.size("years") > 0, F.col("min_year")).alias("min_year"),
             F.when(F.size("years") > 0, F.col("max_year")).alias("max_year"))
