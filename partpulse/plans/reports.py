"""Reports over offers, demand charts and watch lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partpulse.functions.text import parse_plain_quantity
from partpulse.operators import demand as dm
from partpulse.operators import inventory as inv

# Relative standard deviation asked of the distinct-count sketch; the
# published bound of 5% is then five standard errors away.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 1000


def broker_coverage(cleaned: DataFrame) -> DataFrame:
    """Per company: offers, distinct parts, runs and countries."""
    return cleaned.groupBy("company").agg(
        F.count(F.lit(1)).alias("offers"),
        F.count_distinct("part_id").alias("parts"),
        F.count_distinct("crawl_id").alias("runs"),
        F.count_distinct("country").alias("countries"))


def stock_by_country(cleaned: DataFrame) -> DataFrame:
    """Per country: offers, distinct parts and companies."""
    return cleaned.groupBy("country").agg(
        F.count(F.lit(1)).alias("offers"),
        F.count_distinct("part_id").alias("parts"),
        F.count_distinct("company").alias("companies"))


def approx_distinct_parts_per_company(offers: DataFrame) -> DataFrame:
    """Sketch-based distinct part count per company with exact offer counts.

    HyperLogLog++ merges map-side, so a company holding a large share of the
    offers never needs its part ids in one place."""
    return offers.groupBy("company").agg(
        F.approx_count_distinct("part_id", DISTINCT_RSD).cast("double").alias("parts_estimate"),
        F.count(F.lit(1)).alias("offers"))


def parsed_quantity_totals(cleaned: DataFrame) -> DataFrame:
    """Per run and part: offers, offers with a plain quantity, their total."""
    q = parse_plain_quantity("quantity")
    return cleaned.groupBy(*dm.CHART).agg(
        F.count(F.lit(1)).alias("offers"),
        F.count(q).alias("parsed"),
        F.coalesce(F.sum(q), F.lit(0)).cast("bigint").alias("total"))


def top_parts_per_manufacturer(rated: DataFrame, n: int = 3) -> DataFrame:
    """Each offer manufacturer's ``n`` best-rated parts.

    Ratings are first reduced to one row per (manufacturer, part); the
    ranking window then only sees those rows. ``row_number`` with a limit is
    planned as a per-partition top-k, so a manufacturer with many parts does
    not buffer them all."""
    best = (rated.where(F.col("rating").isNotNull())
            .groupBy("manufacturer", "part_id").agg(F.max("rating").alias("rating")))
    w = Window.partitionBy("manufacturer").orderBy(F.col("rating").desc(), F.col("part_id").asc())
    return (best.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n)
            .select("manufacturer", "rank", "part_id", "rating"))


def dormant_in_stock_parts(cleaned: DataFrame, demand: DataFrame) -> DataFrame:
    """Dormant charts whose run and part have usable offers."""
    charts = dm.in_stock_demand(dm.flag_dormant(demand).where(F.col("dormant")), cleaned)
    per_chart = cleaned.groupBy(*dm.CHART).agg(
        F.count(F.lit(1)).alias("offers"), F.count_distinct("company").alias("companies"))
    return per_chart.join(charts.select(*dm.CHART), dm.CHART, "left_semi")


def latest_chart_per_part(demand: DataFrame) -> DataFrame:
    """Per part, the run of its last captured chart (ties: greatest crawl_id).

    Charts are first reduced to one row each, then to one per part, so a part
    charted in every run costs one small row per run."""
    charts = demand.groupBy(*dm.CHART).agg(F.max("captured_at").alias("captured_max"))
    return (charts.groupBy("part_id")
            .agg(F.max_by("crawl_id", F.struct("captured_max", "crawl_id")).alias("crawl_id")))


def weekly_search_totals(demand: DataFrame) -> DataFrame:
    """Weekly (Monday-start) points and searches of each part's latest chart."""
    pts = (demand.where(dm.usable_point())
           .join(latest_chart_per_part(demand), dm.CHART, "left_semi"))
    return (pts.groupBy("part_id", F.date_trunc("week", "day").cast("date").alias("week_start"))
            .agg(F.any_value("crawl_id").alias("crawl_id"),
                 F.count(F.lit(1)).alias("points"),
                 F.sum("searches").alias("searches"))
            .select("part_id", "week_start", "crawl_id", "points", "searches"))


def approx_search_quantiles(demand: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each part's latest chart."""
    pts = (demand.where(F.col("searches").isNotNull())
           .join(latest_chart_per_part(demand), dm.CHART, "left_semi"))
    q = F.percentile_approx("searches", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (pts.groupBy("part_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("part_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def demand_quality_report(demand: DataFrame) -> DataFrame:
    """Per chart: defects scoring must tolerate.

    ``out_of_order`` counts points dated before some earlier-positioned point,
    found with a running maximum over ``point_pos``."""
    w = Window.partitionBy(*dm.CHART).orderBy("point_pos").rowsBetween(
        Window.unboundedPreceding, -1)
    marked = demand.withColumn("_prev_max", F.max("day").over(w))
    report = marked.groupBy(*dm.CHART).agg(
        F.count(F.lit(1)).alias("points"),
        F.count_if(F.col("day").isNull()).alias("null_days"),
        F.count_if(F.col("searches").isNull()).alias("null_searches"),
        (F.count("day") - F.count_distinct("day")).alias("repeated_days"),
        F.count_if(F.col("day") < F.col("_prev_max")).alias("out_of_order"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count_distinct("day").alias("_days"))
    missing = F.when(F.col("first_day").isNotNull(),
                     F.datediff("last_day", "first_day") + 1 - F.col("_days")).cast("bigint")
    return report.withColumn("missing_days", missing).drop("_days")


def unusable_points(demand: DataFrame) -> DataFrame:
    """Points with a null day or count, with their chart and position."""
    return (demand.where(F.col("day").isNull() | F.col("searches").isNull())
            .select(*dm.CHART, "point_pos", "day", "searches"))


def rating_change_between_runs(demand: DataFrame) -> DataFrame:
    """For parts charted in several runs, the rating change from run to run.

    The window runs over one row per chart, not over points."""
    scores = dm.chart_scores(demand)
    w = Window.partitionBy("part_id").orderBy("captured_max", "crawl_id")
    return (scores
            .withColumn("prev_crawl_id", F.lag("crawl_id").over(w))
            .withColumn("prev_rating", F.lag("rating").over(w))
            .where(F.col("prev_crawl_id").isNotNull())
            .select("part_id", "crawl_id", "prev_crawl_id", "rating", "prev_rating",
                    (F.col("rating") - F.col("prev_rating")).alias("change")))


def offers_for_watch_list(watch_parts: DataFrame, runs: DataFrame) -> DataFrame:
    """Latest rated run of each watched part (ids trimmed of spaces)."""
    watched = watch_parts.select(F.trim("part_id").alias("part_id")).where(
        F.col("part_id").isNotNull()).distinct()
    latest = inv.latest_run_per_part(runs)
    return (watched.join(latest, "part_id", "left")
            .select("part_id", "crawl_id", "rating",
                    F.coalesce("offers", F.lit(0)).cast("bigint").alias("offers")))


def watched_parts_without_stock(watch_parts: DataFrame, stock_pages: DataFrame,
                                usable_offers: DataFrame) -> DataFrame:
    """Watched parts with no usable offer on any stock page: never captured
    (``no_page``) or captured without offers (``no_stock``)."""
    requests = (watch_parts.where(F.col("part_id").isNotNull())
                .groupBy("part_id").agg(F.count(F.lit(1)).alias("requests")))
    captured = stock_pages.select(F.col("subject").alias("part_id")).distinct() \
        .withColumn("_page", F.lit(True))
    in_stock = usable_offers.select("part_id").distinct()
    return (requests.join(in_stock, "part_id", "left_anti")
            .join(captured, "part_id", "left")
            .select("part_id", F.when(F.col("_page"), F.lit("no_stock"))
                    .otherwise(F.lit("no_page")).alias("status"), "requests"))


def _with_quantity(offers: DataFrame) -> DataFrame:
    """``offers`` with ``_number``, the quantity read (else null), and ``_least``, whether it is a lower bound.

    A quantity is 1 to 12 digits, plain or in comma-separated groups of three, then
    optionally K for thousands and a plus sign; spaces around it do not count."""
    text = F.trim("quantity")
    digits = F.replace(F.regexp_extract(text, r"^([0-9,]+)[Kk]?\+?$", 1), F.lit(","), F.lit(""))
    shaped = F.regexp_like(text, F.lit(r"^([0-9]+|[0-9]{1,3}(,[0-9]{3})+)[Kk]?\+?\z"))
    thousands = F.when(F.regexp_like(text, F.lit("[Kk]")), 1000).otherwise(1)
    number = F.when(shaped & F.length(digits).between(1, 12), digits.try_cast("bigint") * thousands)
    return offers.withColumns({"_number": number, "_least": text.endswith("+")})


def broker_stock_totals(offers: DataFrame) -> DataFrame:
    """Per run, part and country: offers, the sum of the quantities read, how many
    are lower bounds (a plus sign) and how many texts could not be read."""
    return _with_quantity(offers).groupBy("crawl_id", "part_id", "country").agg(
        F.count("*").alias("offers"), F.coalesce(F.sum("_number"), F.lit(0)).cast("bigint").alias("quantity"),
        F.count_if(F.col("_number").isNotNull() & F.col("_least")).alias("at_least"), F.count_if(F.col("_number").isNull()).alias("unread"))


def broker_stock_moves(offers: DataFrame, demand: DataFrame) -> DataFrame:
    """Per part, run after its first one, and company that offers it in this run or the one before: offers and quantity of both, and the ``move``.

    A part's runs are those with an offer or a chart of it, in the order of their latest chart capture; runs without
    any come first, and ties go by ``crawl_id``. No company is one company."""
    times = demand.groupBy("crawl_id").agg(F.max("captured_at").alias("time"))
    pairs = offers.select("part_id", "crawl_id").unionByName(demand.select("part_id", "crawl_id")).distinct()
    order = Window.partitionBy("part_id").orderBy("time", "crawl_id")
    runs = pairs.join(times, "crawl_id", "left").withColumns({"prev_crawl_id": F.lag("crawl_id").over(order), "next_crawl_id": F.lead("crawl_id").over(order)})
    stock = (_with_quantity(offers).groupBy("part_id", "crawl_id", "company")
             .agg(F.count("*").alias("n"), F.coalesce(F.sum("_number"), F.lit(0)).cast("bigint").alias("total")).join(runs, ["part_id", "crawl_id"]))
    zero = F.lit(0).cast("bigint")
    # Each company's stock counts once for its own run and once, as the earlier stock, for the next.
    now = stock.where("prev_crawl_id is not null").select(
        "part_id", "crawl_id", "company", "prev_crawl_id", zero.alias("prev_offers"), F.col("n").alias("offers"), zero.alias("prev_quantity"), F.col("total").alias("quantity"))
    before = stock.where("next_crawl_id is not null").select(
        "part_id", F.col("next_crawl_id").alias("crawl_id"), "company", F.col("crawl_id").alias("prev_crawl_id"),
        F.col("n").alias("prev_offers"), zero.alias("offers"), F.col("total").alias("prev_quantity"), zero.alias("quantity"))
    counts = ("prev_offers", "offers", "prev_quantity", "quantity")
    move = (F.when(F.col("prev_offers") == 0, "new").when(F.col("offers") == 0, "gone").when(F.col("quantity") > F.col("prev_quantity"), "more")
            .when(F.col("quantity") < F.col("prev_quantity"), "less").otherwise("same"))
    return (now.unionByName(before).groupBy("part_id", "crawl_id", "company", "prev_crawl_id")
            .agg(*(F.sum(c).alias(c) for c in counts)).withColumn("move", move))


def part_demand_history(demand: DataFrame) -> DataFrame:
    """One row per part and day with a usable point in any chart: the newest chart's
    searches, and how many charts have the day and how far they disagree.

    Charts are as new as their latest capture; ties go to the greatest run, and
    within a chart to the last point of the day. Points are first reduced per chart
    and day, so a part that is in every run never meets in one task whole."""
    counted = F.col("searches").isNotNull()
    days = (demand.groupBy(*dm.CHART, "day")
            .agg(F.max("captured_at").alias("newest"), F.max_by("searches", F.when(counted, F.col("point_pos"))).alias("searches"),
                 F.min("searches").alias("lowest"), F.max("searches").alias("highest"))
            .withColumn("newest", F.max("newest").over(Window.partitionBy(*dm.CHART))).where("day is not null and lowest is not null"))
    return (days.groupBy("part_id", "day")
            .agg(F.max(F.struct("newest", "crawl_id", "searches")).alias("last"), F.count("*").alias("charts"),
                 F.min("lowest").alias("lowest"), F.max("highest").alias("highest"))
            .select("part_id", "day", "last.searches", "last.crawl_id", "charts", "lowest", "highest"))
