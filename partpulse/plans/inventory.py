"""Inventory rating: broker offers tagged with their part's demand rating."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partpulse.operators import demand as dm
from partpulse.operators import extract as ex
from partpulse.operators import inventory as inv
from partpulse.operators.snapshots import select_snapshots
from partpulse.operators.suspects import keep_listed

DEFAULT_K = 10
DEFAULT_THRESHOLD = 1.0


def rate_inventory_tables(offers: DataFrame, demand: DataFrame) -> DataFrame:
    """Cleaned offers of each run rated with the same run's chart."""
    return inv.rate_offers(inv.clean_offers(offers), demand)


def rated_runs(offers: DataFrame, demand: DataFrame) -> DataFrame:
    """One row per rated (run, part): rating, offer count, chart capture time."""
    cleaned = inv.clean_offers(offers)
    scores = inv.in_stock_scores(cleaned, demand)
    per_run = cleaned.groupBy(*dm.CHART).agg(F.count(F.lit(1)).alias("offers"))
    return per_run.join(scores.select(*dm.CHART, "rating", "captured_max").hint("merge"), dm.CHART, "left")


def hottest(runs: DataFrame, k: int = DEFAULT_K, threshold: float | None = None) -> DataFrame:
    """Parts ranked by the rating of their latest run, best first, ties by id."""
    latest = inv.latest_run_per_part(runs).where(F.col("rating").isNotNull())
    if threshold is not None:
        latest = latest.where(F.col("rating") > threshold)
    return inv.top_k(latest, k, [F.col("rating").desc(), F.col("part_id").asc()])


def newest_page_only(rows: DataFrame, keys=dm.CHART) -> DataFrame:
    """Rows of the newest page (highest seq, then snap_id) of each run and part.

    A window over the run and part picks the page inside the partition that
    scoring or joining on the same keys needs anyway, so choosing the page
    costs no shuffle of its own."""
    newest = F.max(F.struct("seq", "snap_id")).over(Window.partitionBy(*keys))
    return (rows.withColumn("_newest", newest)
            .where(F.col("_newest.snap_id") == F.col("snap_id")).drop("_newest"))


def page_scores(chart_pages: DataFrame) -> DataFrame:
    """Rating of the newest chart page (highest seq, then snap_id) of each run and part, as of its capture date.

    A page holds a whole chart and is rated where it is read, so that no points are moved or
    sorted. A chart whose points all failed has a null rating."""
    charts = ex.charts_of_pages(chart_pages).withColumn("as_of", F.to_date("captured_at"))
    rated = dm.score_arrays(charts, ["snap_id", "seq", *dm.CHART])
    newest = F.max_by(F.struct("as_of", "dormant", "rating"), F.struct("seq", "snap_id"))
    return rated.groupBy(*dm.CHART).agg(newest.alias("_newest")).select(*dm.CHART, "_newest.*")


def newest_pages(pages: DataFrame) -> DataFrame:
    """The ``snap_id`` of the newest page (highest seq, then snap_id) of each kind, run and part.

    Reads page keys only, so pages without any offer count as well."""
    return (pages.groupBy("kind", "crawl_id", "subject").agg(F.max(F.struct("seq", "snap_id")).alias("_newest"))
            .select("_newest.snap_id"))


def page_demand_scores(chart_pages: DataFrame) -> DataFrame:
    """Rating of every captured chart (newest page per run and part)."""
    return page_scores(chart_pages)


def rate_inventory(snapshots: DataFrame, watch_parts: DataFrame) -> DataFrame:
    """Offers of watched parts from stock pages, rated from the same run's chart.

    The work list is a set matched exactly to page subjects; the newest page
    per run and part is read. Bodies of all other pages stay where they are stored.
    Parts with no usable offer are omitted."""
    work = watch_parts.select("part_id").where(F.col("part_id").isNotNull()).distinct()
    keys = snapshots.where(F.col("kind").isin("stock", "chart")).select("kind", "crawl_id", "subject", "seq", "snap_id")
    pages = keep_listed(snapshots, "snap_id", newest_pages(select_snapshots(keys, work)))
    offers = inv.clean_offers(ex.extract_stock_offers(pages.where(F.col("kind") == "stock")).select(*inv.OFFER_COLUMNS))
    # Charts of the work list are scored without first filtering them to runs
    # with offers: that filter would parse the stock pages a second time, while
    # a chart is scored from its page alone.
    return inv.attach_rating(offers, page_scores(pages.where(F.col("kind") == "chart")))
