"""Report tables: sentiment sensitivity, top-10 lists, smoothed and lead-lag tone, exposure weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stresspanel.functions.cleaning import fold_case, strip_edges
from stresspanel.operators.bootstrap import slope_intervals
from stresspanel.operators.joins import broadcast_if_bounded
from stresspanel.operators.neighbours import nearest_neighbours
from stresspanel.operators.regression import sensitivity_columns
from stresspanel.plans.news import headline_sentiment_index
from stresspanel.plans.scoring import panel_with_index, scored_state_panel
from stresspanel.plans.state import REPORT_WINDOW, TONE_PREDICTORS, sensitivity_of, state_panel, stress_summary_of, with_tone
from stresspanel.plans.views import bad_year_shares, region_label_points, regions_stripped
from stresspanel.session import scratch_path
from stresspanel.sources.sinks import sink_parquet, write_side_output
from stresspanel.sources.tables import scan_regions


def state_sentiment_sensitivity(spark: SparkSession, data_dir: str, lo: int = REPORT_WINDOW[0],
                                hi: int = REPORT_WINDOW[1], out_dir: str | None = None) -> DataFrame:
    """Per-state slope, correlation and pair count of DROA on same-year and lagged tone.

    Only the panel and the yearly index enter these columns, so no model is fitted.
    """
    out = sensitivity_of(panel_with_index(spark, data_dir), "STNAME", lo, hi)
    ordered = out.orderBy(F.asc_nulls_last("beta_neg_l1"), F.asc("STNAME"))
    return write_side_output(ordered, out_dir, f"state_sentiment_sensitivity_{lo}_{hi}", "csv")


def state_sensitivity_intervals(spark: SparkSession, data_dir: str, lo: int = REPORT_WINDOW[0], hi: int = REPORT_WINDOW[1],
                                resamples: int = 10_000, seed: int = 1) -> DataFrame:
    """Bootstrap 95 percent intervals of each state's slopes of ROA change on news tone.

    An interval without zero speaks for a sensitivity that is more than chance.
    """
    path = sink_parquet(with_tone(panel_with_index(spark, data_dir), "STNAME", lo, hi), scratch_path(spark, "tone-pairs"))
    rows = spark.read.parquet(path).unpivot(["STNAME", "YEAR", "DROA"], list(TONE_PREDICTORS), "predictor", "tone")
    slopes = rows.groupBy("STNAME", "predictor").agg(*sensitivity_columns("DROA", "tone"))
    found = slope_intervals(rows.select("STNAME", "predictor", "YEAR", F.col("tone").alias("x"), F.col("DROA").alias("y")), ["STNAME", "predictor"], "YEAR", resamples, seed=seed)
    known = F.col("beta_tone").isNotNull()
    ends = [F.when(known, F.col(c)).alias(c) for c in ("lower", "upper")]
    return slopes.join(found, ["STNAME", "predictor"], "left").select(
        "STNAME", "predictor", F.col("n_tone").alias("n"), F.col("beta_tone").alias("beta"), *ends, F.when(known, (F.col("lower") > 0) | (F.col("upper") < 0)).alias("excludes_zero"))


def with_region(report: DataFrame, regions: DataFrame) -> DataFrame:
    """The report's rows whose state is on the map, with ``region`` (``NAME``, ``STUSPS``).

    Names are compared without case; of several regions that fit, one with
    the very same name comes first, then the smallest name as stored.
    """
    named = regions.select(fold_case(strip_edges("NAME")).alias("_k"), F.struct(strip_edges("NAME").alias("NAME"), "STUSPS", F.col("NAME").alias("stored")).alias("region"))
    fitting = named.groupBy("_k").agg(F.collect_list("region").alias("_all"))
    best = F.array_min(F.transform("_all", lambda r: F.struct((r["NAME"] != F.col("STNAME")).alias("other"), r["stored"].alias("stored"), r.alias("region"))))
    return report.withColumn("_k", fold_case(F.col("STNAME"))).join(fitting, "_k").withColumn("region", best["region"]).drop("_k", "_all")


def region_stress_summary(spark: SparkSession, data_dir: str, lo: int = REPORT_WINDOW[0], hi: int = REPORT_WINDOW[1],
                          out_dir: str | None = None) -> DataFrame:
    """The stress summary of states on the map, without territories and totals; also written as CSV."""
    summary = stress_summary_of(state_panel(spark, data_dir), "STNAME", lo, hi)
    mapped = with_region(summary, scan_regions(spark, data_dir)).select("STNAME", "region.NAME", "region.STUSPS", *summary.columns[1:])
    ordered = mapped.orderBy(F.desc_nulls_last("bad_year_share"), F.desc_nulls_last("cumulative_negative_droa"), F.asc("STNAME"))
    return write_side_output(ordered, out_dir, f"region_stress_summary_{lo}_{hi}", "csv")


def state_sentiment_sensitivity_by_region(spark: SparkSession, data_dir: str, lo: int = REPORT_WINDOW[0],
                                          hi: int = REPORT_WINDOW[1], out_dir: str | None = None) -> DataFrame:
    """The tone sensitivity of states on the map, without territories and totals; also written as CSV."""
    out = sensitivity_of(panel_with_index(spark, data_dir), "STNAME", lo, hi)
    ordered = with_region(out, scan_regions(spark, data_dir)).select(out.columns).orderBy(F.asc_nulls_last("beta_neg_l1"), F.asc("STNAME"))
    return write_side_output(ordered, out_dir, f"state_sentiment_sensitivity_by_region_{lo}_{hi}", "csv")


def top_hurt_states(spark: SparkSession, data_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """The ``k`` states whose ROA change falls most with last year's negative news share."""
    sens = sensitivity_of(panel_with_index(spark, data_dir), "STNAME", *REPORT_WINDOW)
    top = sens.orderBy(F.asc_nulls_last("beta_neg_l1"), F.asc("STNAME")).limit(k)
    return write_side_output(top, out_dir, "top_states_hurt_by_negative_sentiment", "csv")


def top_early_response_states(spark: SparkSession, data_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """The ``k`` states whose ROA change rises most with same-year positive tone."""
    sens = sensitivity_of(panel_with_index(spark, data_dir), "STNAME", *REPORT_WINDOW)
    top = sens.orderBy(F.desc_nulls_last("beta_pos_t"), F.asc("STNAME")).limit(k)
    return write_side_output(top, out_dir, "top_states_early_positive_response", "csv")


def smoothed_sentiment_index(spark: SparkSession, data_dir: str, years: int = 3) -> DataFrame:
    """Trailing ``years``-year unweighted average of the yearly tone index (calendar years)."""
    index = headline_sentiment_index(spark, data_dir)
    # One row per year of the news window: the frame runs over a handful of rows.
    w = Window.orderBy("YEAR").rangeBetween(-(years - 1), 0)
    return index.select(
        "YEAR",
        F.avg("sent_mean").over(w).alias("sent_mean_3y"),
        F.avg("sent_neg_share").over(w).alias("sent_neg_share_3y"),
        F.sum("news_count").over(w).cast("bigint").alias("news_3y"),
        F.count(F.lit(1)).over(w).cast("int").alias("years"),
    )


def lead_lag_sentiment_correlation(spark: SparkSession, data_dir: str, horizons: int = 2) -> DataFrame:
    """Pooled correlation and slope of DROA on news negativity ``h`` years earlier, h in -2..2."""
    panel = state_panel(spark, data_dir).filter(F.col("DROA").isNotNull()).select("YEAR", "DROA")
    index = headline_sentiment_index(spark, data_dir).filter(F.col("sent_neg_share").isNotNull()) \
        .select(F.col("YEAR").alias("_iy"), "sent_neg_share")
    hs = F.array(*[F.lit(h) for h in range(-horizons, horizons + 1)])
    shifted = panel.select("DROA", F.explode(hs).alias("horizon"), "YEAR") \
        .withColumn("_iy", F.col("YEAR") - F.col("horizon"))
    pairs = shifted.join(F.broadcast(index), "_iy")
    cols = sensitivity_columns("DROA", "sent_neg_share", "x")
    out = pairs.groupBy("horizon").agg(*cols)
    all_h = panel.sparkSession.createDataFrame([(h,) for h in range(-horizons, horizons + 1)], "horizon int")
    return all_h.join(out, "horizon", "left").select(
        "horizon", F.coalesce(F.col("n_x"), F.lit(0)).cast("bigint").alias("n"),
        F.col("corr_x").alias("corr"), F.col("beta_x").alias("beta"))


def exposure_weighted_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stress score weighted by the state's share of national assets among mapped states that year."""
    scored = scored_state_panel(spark, data_dir)
    names = regions_stripped(spark, data_dir).select(F.col("NAME").alias("STNAME"), F.lit(True).alias("_mapped"))
    joined = scored.join(broadcast_if_bounded(names.distinct()), "STNAME", "left")
    mapped = F.coalesce(F.col("_mapped"), F.lit(False))
    # One row per year: the totals are broadcast back instead of windowing every year's rows in one task.
    totals = joined.groupBy("YEAR").agg(F.sum(F.when(mapped, F.col("ASSET"))).alias("_total"))
    weight = F.when(mapped, F.try_divide("ASSET", "_total"))
    return joined.join(F.broadcast(totals), "YEAR").select(
        "STNAME", "YEAR", weight.alias("weight"), (F.col("StressScore") * weight).alias("weighted_score"))


def spatial_stress_clusters(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Moran's I of downturn shares: each region against its ``k`` nearest neighbours by distance of label points."""
    lo, hi = REPORT_WINDOW
    shares = bad_year_shares(state_panel(spark, data_dir), lo, hi).withColumnRenamed("STNAME", "NAME")
    points = region_label_points(spark, data_dir, lo, hi).where("x IS NOT NULL AND y IS NOT NULL").join(shares, "NAME")
    share = F.col("bad_year_share")
    path = sink_parquet(points.select("NAME", "x", "y", "bad_year_share"), scratch_path(spark, "region-shares"))
    points = spark.read.parquet(path)
    mean, spread, varied = points.agg(F.avg(share), F.var_pop(share), F.min(share) < F.max(share)).first()
    near = nearest_neighbours(points.select(F.col("NAME").alias("name"), "x", "y"), k)
    around = near.join(points.select(F.col("NAME").alias("other"), share.alias("share")), "other")
    around = around.groupBy(F.col("name").alias("NAME")).agg(F.avg("share").alias("neighbour_share"))
    sides = [F.when(F.col(c) > F.lit(mean), "high").otherwise("low") for c in ("bad_year_share", "neighbour_share")]
    local = (share - F.lit(mean)) * (F.col("neighbour_share") - F.lit(mean)) / F.lit(spread) if varied else F.lit(None).cast("double")
    rows = points.join(around, "NAME", "left").select("NAME", "bad_year_share", "neighbour_share", local.alias("local_i"),
                                                      F.when(F.lit(bool(varied)), F.concat_ws("-", *sides)).alias("cluster"))
    return rows.withColumn("moran_i", F.lit(rows.agg(F.avg("local_i")).first()[0]).cast("double"))
