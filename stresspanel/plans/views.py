"""Map-, chart- and table-ready views of the panels and region boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stresspanel.functions.cleaning import fold_case, strip_edges
from stresspanel.operators.geo import area_centroid, boundary_stats
from stresspanel.operators.joins import broadcast_if_bounded
from stresspanel.operators.models import complete_rows
from stresspanel.operators.similar_names import names_within
from stresspanel.plans.news import policy_news_volume
from stresspanel.plans.scoring import SCORE_FEATURES, TARGETS, present, scored_state_panel
from stresspanel.plans.state import REPORT_WINDOW, state_panel
from stresspanel.sources.sinks import write_side_output
from stresspanel.sources.tables import read_table, scan_regions

MAP_METRICS = ("StressScore", "p_bad_year", "sev_hat", "DROA", "ROA", "sent_neg_share", "news_count")
RANKING_COLUMNS = ("STNAME", "YEAR", "ROA", "DROA", "bad_year", "severity", "p_bad_year", "sev_hat", "StressScore",
                   "sent_mean", "sent_neg_share", "news_count")


def regions_stripped(spark: SparkSession, data_dir: str) -> DataFrame:
    regions = scan_regions(spark, data_dir)
    return regions.withColumn("NAME", strip_edges("NAME"))


def latest_scored_year_of(scored: DataFrame) -> DataFrame:
    """One row: the last year with a stress score, else the last year, NULL for an empty panel."""
    y = F.col("YEAR")
    agg = scored.agg(F.max(F.when(F.col("StressScore").isNotNull(), y)).alias("s"), F.max(y).alias("m"))
    return agg.select(F.coalesce("s", "m").cast("int").alias("year"))


def latest_scored_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default year for the views, from which rows would be scored (no model values needed).

    A row gets a score when it has every model feature and both targets; the
    sentiment features are present exactly in years with policy headlines.
    """
    panel = state_panel(spark, data_dir)
    news_years = policy_news_volume(spark, data_dir).select("YEAR", F.lit(1.0).alias("sent_mean"),
                                                            F.lit(1.0).alias("sent_neg_share"),
                                                            F.lit(1).alias("news_count"))
    joined = panel.join(F.broadcast(news_years), "YEAR", "left")
    feats = present(joined, SCORE_FEATURES)
    ready = complete_rows(joined, list(feats) + list(TARGETS))
    return latest_scored_year_of(joined.withColumn("StressScore", F.when(ready, F.lit(1.0))))


def _default_year(scored: DataFrame, year: int | None) -> int | None:
    if year is not None:
        return year
    return latest_scored_year_of(scored).first()["year"]


def explore_scatter(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """State-years with both news negativity and ROA change; optionally the five years up to ``year``."""
    scored = scored_state_panel(spark, data_dir)
    rows = scored.filter(F.col("sent_neg_share").isNotNull() & F.col("DROA").isNotNull())
    if year is not None:
        rows = rows.filter(F.col("YEAR").between(year - 5, year))
    return rows.select("STNAME", "YEAR", "sent_neg_share", "DROA", "ROA", "bad_year", "StressScore")


def explore_sentiment_trend(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """Long-form yearly sent_mean and sent_neg_share for the ten years up to ``year``."""
    scored = scored_state_panel(spark, data_dir).persist()
    year = _default_year(scored, year)
    index = scored.filter(F.col("YEAR").isNotNull()) \
        .select("YEAR", "sent_mean", "sent_neg_share", "news_count").distinct()
    if year is not None:
        index = index.filter(F.col("YEAR").between(year - 10, year))
    return index.unpivot(["YEAR"], ["sent_mean", "sent_neg_share"], "metric", "value") \
        .select("YEAR", "metric", F.col("value").cast("double").alias("value"))


def explore_region_map(spark: SparkSession, data_dir: str, year: int | None = None,
                       metric: str = "StressScore") -> DataFrame:
    """Every region with one metric of one year; regions without a matching state keep NULL."""
    metric = metric if metric in MAP_METRICS else "StressScore"
    scored = scored_state_panel(spark, data_dir).persist()
    year = _default_year(scored, year)
    values = scored.filter(F.col("YEAR") == F.lit(year)) \
        .select(F.col("STNAME").alias("NAME"), F.col(metric).cast("double").alias("value"))
    regions = regions_stripped(spark, data_dir)
    return regions.join(broadcast_if_bounded(values), "NAME", "left").select("NAME", "STUSPS", "geometry", "value")


def explore_state_ranking(spark: SparkSession, data_dir: str, year: int | None = None) -> DataFrame:
    """All states of one year ranked by stress score, highest first, unscored last."""
    scored = scored_state_panel(spark, data_dir).persist()
    year = _default_year(scored, year)
    rows = scored.filter(F.col("YEAR") == F.lit(year)).select(*RANKING_COLUMNS)
    w = Window.partitionBy("YEAR").orderBy(F.desc_nulls_last("StressScore"), F.asc("STNAME"))
    return rows.withColumn("rank", F.row_number().over(w).cast("int"))


def bad_year_shares(panel: DataFrame, lo: int, hi: int) -> DataFrame:
    return panel.filter(F.col("YEAR").between(lo, hi)).groupBy("STNAME") \
        .agg(F.avg("bad_year").alias("bad_year_share"))


def exposure_map(spark: SparkSession, data_dir: str, lo: int = REPORT_WINDOW[0], hi: int = REPORT_WINDOW[1]) -> DataFrame:
    """Share of bad years per map region over ``[lo, hi]``, with the overall maximum."""
    shares = bad_year_shares(state_panel(spark, data_dir), lo, hi).withColumnRenamed("STNAME", "NAME")
    regions = regions_stripped(spark, data_dir).select("NAME", "STUSPS")
    joined = regions.join(broadcast_if_bounded(shares), "NAME", "left")
    return joined.select("NAME", "STUSPS", "bad_year_share",
                         F.max("bad_year_share").over(Window.partitionBy()).alias("max_share"))


def region_label_points(spark: SparkSession, data_dir: str, lo: int = REPORT_WINDOW[0],
                        hi: int = REPORT_WINDOW[1]) -> DataFrame:
    """Equal-area centroid and two-letter code of each region that has a bad-year share."""
    shares = bad_year_shares(state_panel(spark, data_dir), lo, hi) \
        .filter(F.col("bad_year_share").isNotNull()).select(F.col("STNAME").alias("NAME"))
    regions = regions_stripped(spark, data_dir).join(broadcast_if_bounded(shares), "NAME", "left_semi")
    c = area_centroid(F.col("geometry"))
    return regions.select("NAME", "STUSPS", c["x"].alias("x"), c["y"].alias("y"), c["area_m2"].alias("area_m2"))


def region_boundary_checks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Polygon, ring, hole and vertex counts per region, closure, validity and trimmed names.

    Invalid regions are written, with their geometry, to a quarantine.
    """
    regions = scan_regions(spark, data_dir)
    stats = boundary_stats(F.col("geometry"))
    stripped = strip_edges("NAME")
    valid = stats["closed"] & (stats["min_ring"] >= 4)
    write_side_output(regions.filter(~F.coalesce(valid, F.lit(False))), out_dir, "region_quarantine")
    return regions.select(
        stripped.alias("NAME"), (stripped != F.col("NAME")).alias("trimmed"),
        stats["polygons"].alias("polygons"), stats["rings"].alias("rings"), stats["holes"].alias("holes"),
        stats["vertices"].alias("vertices"), stats["closed"].alias("closed"),
        (stats["closed"] & (stats["min_ring"] >= 4)).alias("valid"))


def unmatched_region_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names failing the exact state-to-region match, with a match ignoring case if there is one."""
    panel_names = state_panel(spark, data_dir).select(F.col("STNAME").alias("name")).distinct()
    region_names = regions_stripped(spark, data_dir).select(F.col("NAME").alias("name")).distinct()

    def side(label: str, mine: DataFrame, theirs: DataFrame) -> DataFrame:
        unmatched = mine.join(theirs, "name", "left_anti")
        other = theirs.select(F.col("name").alias("other"), fold_case(F.col("name")).alias("_k"))
        found = unmatched.withColumn("_k", fold_case(F.col("name"))).join(other, "_k", "left")
        return found.groupBy("name").agg(F.min("other").alias("other")) \
            .select(F.lit(label).alias("side"), "name", "other")

    return side("panel", panel_names, region_names).unionByName(side("regions", region_names, panel_names))


def suggest_region_names(spark: SparkSession, data_dir: str, edits: int = 2) -> DataFrame:
    """State names of any table that fit no map region, with the region probably meant.

    Names are compared without case.  ``distance`` counts the single-character edits to
    the suggestion; both are NULL where no region is within ``edits``, as for national totals.
    """
    tables = [read_table(spark, data_dir, table).select(strip_edges("STNAME").alias("name")) for table in ("state_summary", "call_reports", "listings")]
    counts = tables[0].union(tables[1]).union(tables[2]).where("name != ''").groupBy("name").agg(F.count("*").alias("rows"))
    names = counts.groupBy(fold_case(F.col("name")).alias("form")).agg(F.min("name").alias("name"), F.sum("rows").alias("rows"))
    regions = regions_stripped(spark, data_dir).select("NAME", fold_case(F.col("NAME")).alias("known"))
    unmatched = names.join(regions, F.col("form") == F.col("known"), "left_anti")
    near = names_within(unmatched, regions, edits).join(regions, "known")
    best = near.groupBy("form").agg(F.min(F.struct("distance", "NAME")).alias("best"))
    return unmatched.join(best, "form", "left").select("name", "rows", F.col("best.NAME").alias("suggestion"), F.col("best.distance").alias("distance"))
