"""Demand scoring of daily search charts.

A chart is the search-count series read for one part in one rating run,
keyed by ``(crawl_id, part_id)``. Its ``as_of`` day is the date of its latest
capture. The rating of a chart is

* 0.0 when the part is dormant: the share of zero-search points exceeds 0.9
  over the three calendar months up to ``as_of`` and 0.71 over the last week
  (``as_of`` minus 7 days), both strictly;
* otherwise the last value of the unadjusted exponentially weighted mean
  (``a = 2 / (span + 1)``) over the points of the six months up to ``as_of``,
  ordered by ``(day, point_pos)``; null when that window is empty.

Shares count points (rows), not calendar days: repeated days count twice and
missing days are not filled. An empty window has share 0.

The mean is recursive, ``y1 = x1, yi = (1 - a) y(i-1) + a xi``, so no window
frame computes it directly. Its closed form is used instead: with ``age`` 0 at
the newest point, ``yn = sum(x * (1 - a)^age * w)`` where ``w`` is 1 for the
oldest point and ``a`` for the others. All windows over a chart have the same
keys and order, and the aggregate on the same keys reuses their partitioning, so
scoring needs a single shuffle and a single sort of the demand rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHART = ["crawl_id", "part_id"]
DEFAULT_SPAN = 30
WEEK_DAYS = 7
QUARTER_MONTHS = 3
HALF_YEAR_MONTHS = 6
QUARTER_ZERO_SHARE = 0.9
WEEK_ZERO_SHARE = 0.71


def alpha(span: int = DEFAULT_SPAN) -> float:
    return 2.0 / (span + 1.0)


def _whole_group(keys):
    """All points of a group, in the order that scoring needs: one sort then serves both."""
    return (Window.partitionBy(*keys).orderBy("day", "point_pos")
            .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))


def with_chart_as_of(demand: DataFrame, keys=CHART) -> DataFrame:
    """Add ``as_of`` (date of the chart's latest capture) and ``captured_max``."""
    w = _whole_group(keys)
    return (demand
            .withColumn("captured_max", F.max("captured_at").over(w))
            .withColumn("as_of", F.to_date("captured_max")))


def usable_point() -> F.Column:
    return F.col("day").isNotNull() & F.col("searches").isNotNull()


def trailing_window(days: int = 0, months: int = 0) -> F.Column:
    """Points of the window ``[as_of - months - days, as_of]``."""
    return usable_point() & (F.col("day") >= _cutoff(days, months)) & (F.col("day") <= F.col("as_of"))


def _cutoff(days: int = 0, months: int = 0) -> F.Column:
    return F.date_sub(F.add_months(F.col("as_of"), -months), days)


def score_points(points: DataFrame, keys, span: int = DEFAULT_SPAN) -> DataFrame:
    """Score groups of points that carry an ``as_of`` column.

    ``points`` has the group ``keys``, ``as_of``, ``day``, ``point_pos`` and
    ``searches``; rows with a null day or count are kept only to make their
    group appear. Output: one row per group with the window counts, shares,
    ``dormant`` and ``rating``.
    """
    a = alpha(span)
    in_half = trailing_window(months=HALF_YEAR_MONTHS)
    in_quarter = trailing_window(months=QUARTER_MONTHS)
    in_week = trailing_window(days=WEEK_DAYS)
    is_zero = F.col("searches") == 0

    so_far = Window.partitionBy(*keys).orderBy("day", "point_pos").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (points
              .withColumn("_in_half", in_half)
              .withColumn("_rank", F.count_if("_in_half").over(so_far))
              .withColumn("_n_half", F.count_if("_in_half").over(_whole_group(keys))))
    weight = (F.pow(F.lit(1.0 - a), (F.col("_n_half") - F.col("_rank")).cast("double"))
              * F.when(F.col("_rank") == 1, F.lit(1.0)).otherwise(F.lit(a)))
    carried = [] if "as_of" in keys else [F.max("as_of").alias("as_of")]
    if "captured_max" in points.columns:
        carried.append(F.max("captured_max").alias("captured_max"))
    agg = ranked.groupBy(*keys).agg(
        *carried,
        F.count_if(in_week).alias("week_points"),
        F.count_if(in_week & is_zero).alias("week_zeros"),
        F.count_if(in_quarter).alias("quarter_points"),
        F.count_if(in_quarter & is_zero).alias("quarter_zeros"),
        F.count_if(F.col("_in_half")).alias("half_points"),
        F.sum(F.when(F.col("_in_half"), F.col("searches") * weight)).alias("_ewma"),
    )
    return _rated(agg)


def _rated(counted: DataFrame) -> DataFrame:
    """Shares, ``dormant`` and ``rating`` from the window counts and the mean ``_ewma``."""
    week_share = F.coalesce(F.try_divide(F.col("week_zeros").cast("double"), F.col("week_points")), F.lit(0.0))
    quarter_share = F.coalesce(F.try_divide(F.col("quarter_zeros").cast("double"), F.col("quarter_points")), F.lit(0.0))
    return (counted
            .withColumn("week_zero_share", week_share)
            .withColumn("quarter_zero_share", quarter_share)
            .withColumn("dormant", (F.col("quarter_zero_share") > QUARTER_ZERO_SHARE)
                        & (F.col("week_zero_share") > WEEK_ZERO_SHARE))
            .withColumn("rating", F.when(F.col("dormant"), F.lit(0.0))
                        .when(F.col("half_points") == 0, F.lit(None).cast("double"))
                        .otherwise(F.col("_ewma")))
            .drop("_ewma"))


def chart_scores(demand: DataFrame, span: int = DEFAULT_SPAN) -> DataFrame:
    """Score every chart of a demand table (``crawl_id, part_id, point_pos, day,
    searches, captured_at``); ``captured_max`` is kept for ordering runs."""
    pts = with_chart_as_of(demand.select("crawl_id", "part_id", "point_pos", "day",
                                         "searches", "captured_at"))
    return score_points(pts, CHART, span)


def demand_score(demand: DataFrame, span: int = DEFAULT_SPAN) -> DataFrame:
    """One rating per chart, with its window shares."""
    pts = with_chart_as_of(demand.select("crawl_id", "part_id", "point_pos", "day",
                                         "searches", "captured_at"))
    return score_points(pts, CHART, span).select(
        *CHART, "as_of", "week_zero_share", "quarter_zero_share", "dormant", "rating")


def flag_dormant(demand: DataFrame) -> DataFrame:
    """Window point and zero counts of each chart and its dormancy flag."""
    pts = with_chart_as_of(demand.select("crawl_id", "part_id", "point_pos", "day",
                                         "searches", "captured_at"))
    return score_points(pts, CHART).select(
        *CHART, "week_points", "week_zeros", "quarter_points", "quarter_zeros", "dormant")


def ewma_series(demand: DataFrame, span: int = DEFAULT_SPAN) -> DataFrame:
    """The unadjusted exponentially weighted mean at every usable point.

    Points are ordered by ``(day, point_pos)`` and cut into blocks. Within a
    block of ``n`` points and at position ``i``, ``yi = S(i) / (1 - a)^(n - i)``
    where ``S(i)`` is the running sum of ``x * w * (1 - a)^(n - j)``, plus what
    the block before weighs by then. Blocks are so long that anything older
    weighs less than a double can show, and so short that no power underflows.
    """
    a = alpha(span)
    pts = demand.where(usable_point()).select(*CHART, "point_pos", "day", "searches")
    ordered = Window.partitionBy(*CHART).orderBy("day", "point_pos")
    block = int(60 / a) + 1
    decay = F.lit(1.0 - a)
    place = F.row_number().over(ordered) - 1
    pts = pts.withColumns({"_first": place == 0, "_block": F.floor(place / block), "_left": (block - 1 - place % block).cast("double")})
    pts = pts.withColumn("_term", F.col("searches") * F.when(F.col("_first"), 1.0).otherwise(a) * F.pow(decay, "_left"))
    # The sums within blocks come first: the sums over blocks can use their order, so the points are sorted once less.
    own = F.sum("_term").over(Window.partitionBy(*CHART, "_block").orderBy("day", "point_pos").rowsBetween(Window.unboundedPreceding, 0))
    blocks = Window.partitionBy(*CHART).orderBy("_block")
    before = F.coalesce(F.sum("_term").over(blocks.rangeBetween(-1, -1)), F.lit(0.0))
    return (pts.withColumn("_own", own).withColumn("_before", before)
            .withColumn("ewma", F.col("_own") / F.pow(decay, "_left") + F.col("_before") * F.pow(decay, F.lit(float(block)) - F.col("_left")))
            .select(*CHART, "point_pos", "day", "searches", "ewma"))


def trailing_demand(demand: DataFrame, days: int = 0, months: int = HALF_YEAR_MONTHS) -> DataFrame:
    """Points of each chart between ``as_of - months - days`` and ``as_of``."""
    pts = with_chart_as_of(demand)
    return (pts.where(trailing_window(days=days, months=months))
            .select(*CHART, "point_pos", "day", "searches"))


def search_distribution(demand: DataFrame, months: int = QUARTER_MONTHS) -> DataFrame:
    """Share of points at each distinct search count over the trailing months."""
    w = Window.partitionBy(*CHART)
    pts = (with_chart_as_of(demand.select(*CHART, "point_pos", "day", "searches", "captured_at"))
           .where(trailing_window(months=months))
           .withColumn("_all", F.count(F.lit(1)).over(w)))
    return (pts.groupBy(*CHART, "searches")
            .agg(F.count(F.lit(1)).alias("points"), F.max("_all").alias("_all"))
            .withColumn("share", F.col("points") / F.col("_all"))
            .drop("_all"))


def in_stock_demand(demand: DataFrame, usable_offers: DataFrame) -> DataFrame:
    """Demand rows of charts whose run and part have a usable offer.

    The keys are few beside the points, so each task looks them up in a hash table and does not sort its points."""
    keys = usable_offers.select(*CHART).hint("shuffle_hash")
    return demand.join(keys, CHART, "left_semi")


def month_ends(first: str, last: str) -> F.Column:
    """Month-end dates from the month of ``first`` to that of ``last``."""
    return F.expr(f"transform(sequence(trunc(DATE'{first}', 'MM'), trunc(DATE'{last}', 'MM'), "
                  f"interval 1 month), m -> last_day(m))")


def score_history(demand: DataFrame, first_month_end: str = "2024-01-31",
                  last_month_end: str = "2024-12-31", span: int = DEFAULT_SPAN) -> DataFrame:
    """Rating of each chart as of every month end up to its capture date.

    The usable points of a chart are gathered in one sorted array, from which every month
    end takes its six months. So no point is copied, shuffled or sorted again for
    each month end whose window holds it. A month end without points has a null rating.
    """
    points = F.collect_list(F.when(usable_point(), F.struct("day", "point_pos", "searches")))
    charts = demand.groupBy(*CHART).agg(F.to_date(F.max("captured_at")).alias("_captured"), F.sort_array(points).alias("_points"))
    months = F.filter(month_ends(first_month_end, last_month_end), lambda m: m <= F.col("_captured"))
    dated = charts.select(*CHART, "_points", F.explode(months).alias("as_of"))
    return score_arrays(dated, CHART, span).select(*CHART, "as_of", "dormant", "rating")


def score_arrays(charts: DataFrame, keep, span: int = DEFAULT_SPAN) -> DataFrame:
    """Score rows that each have a whole chart: ``as_of`` and its usable points, sorted, in the array ``_points``.

    Output: the columns ``keep`` and ``as_of``, and those of :func:`score_points`."""
    a = alpha(span)
    dated = (charts
             .withColumns({"_half": _cutoff(months=HALF_YEAR_MONTHS), "_quarter": _cutoff(months=QUARTER_MONTHS), "_week": _cutoff(days=WEEK_DAYS)})
             .withColumn("_points", F.filter("_points", lambda p: (p["day"] >= F.col("_half")) & (p["day"] <= F.col("as_of")))))

    def count(since, zeros=False):
        return F.size(F.filter("_points", lambda p: (p["day"] >= F.col(since)) & (p["searches"] == 0 if zeros else F.lit(True))))

    # The closed form in the order of score_points, so that both give the same last digits.
    terms = F.transform("_points", lambda p, i: p["searches"] * (F.pow(F.lit(1.0 - a), (F.size("_points") - 1 - i).cast("double"))
                                                                 * F.when(i == 0, F.lit(1.0)).otherwise(F.lit(a))))
    mean = F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)
    counted = dated.select(*keep, "as_of", count("_week").alias("week_points"), count("_week", True).alias("week_zeros"),
                           count("_quarter").alias("quarter_points"), count("_quarter", True).alias("quarter_zeros"),
                           F.size("_points").alias("half_points"), mean.alias("_ewma"))
    return _rated(counted)
