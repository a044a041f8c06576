"""Forecast of next week's searches, tested on the last known week.

The forecast is a mean of a part's daily searches in which a day counts half as
much for every ``half-life`` that it lies back; a plain mean is among the choices. The half-life
is the one that would have forecast the weeks before the last one best, over all parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partpulse.sources.tables import written

#: Days after which a day counts half; None counts all days alike.
HALF_LIVES = (None, 112, 56, 28, 14, 7)
#: Weeks before the last one on which the half-life is chosen.
TRIED_WEEKS = 6


def _mean_before(week: int, half_life: int | None) -> F.Column:
    """The forecast for a week (0: the last known one, -1: the coming one) from all days before it."""
    weight = F.lit(1.0) if half_life is None else F.pow(F.lit(2.0), -F.col("back") / half_life)
    weight = F.when(F.col("back") >= 7 * (week + 1), weight)
    return F.try_divide(F.sum(weight * F.col("searches")), F.sum(weight))


def _mean_of(week: int) -> F.Column:
    return F.avg(F.when(F.col("back").between(7 * week, 7 * week + 6), F.col("searches")))


def best_half_life(days: DataFrame) -> int | None:
    """The half-life with the smallest sum of errors over the tried weeks of all parts; the longest of equal ones."""
    weeks = range(1, TRIED_WEEKS + 1)
    tried = days.groupBy("part_id").agg(*(_mean_of(w).alias(f"actual{w}") for w in weeks),
                                        *(_mean_before(w, h).alias(f"forecast{w}_{k}") for w in weeks for k, h in enumerate(HALF_LIVES)))
    errors = tried.agg(*(F.sum(sum((F.coalesce(F.abs(F.col(f"forecast{w}_{k}") - F.col(f"actual{w}")), F.lit(0.0)) for w in weeks), F.lit(0.0)))
                         for k in range(len(HALF_LIVES)))).first()
    return min(zip((e or 0.0 for e in errors), range(len(HALF_LIVES)), HALF_LIVES))[2]


def forecast_searches(history: DataFrame) -> DataFrame:
    """For every part of a daily history (``part_id``, ``day``, ``searches``) its ``last_day``, and mean daily searches:

    ``actual`` of the week that ends then, ``baseline`` of all days before that week, ``predicted`` for that week from the
    same days, and ``next_week`` for the week to come. Without earlier days ``baseline`` and ``predicted`` are null.

    The days are written once, since the choice of the half-life and the forecast both read them."""
    days = history.where("part_id is not null").select("part_id", "day", "searches", F.max("day").over(Window.partitionBy("part_id")).alias("last_day"))
    days = written(days.select("part_id", "last_day", "searches", F.datediff("last_day", "day").alias("back")), "forecast-days")
    half_life = best_half_life(days)
    # Days so far back that their weights vanish still have a plain mean.
    forecast = lambda week: F.coalesce(_mean_before(week, half_life), _mean_before(week, None))
    return days.groupBy("part_id", "last_day").agg(
        _mean_of(0).alias("actual"), _mean_before(0, None).alias("baseline"), forecast(0).alias("predicted"), forecast(-1).alias("next_week"))
