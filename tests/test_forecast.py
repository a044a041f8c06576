import datetime as dt

import pytest
from pyspark.sql import functions as F

from partpulse import jobs
from partpulse.plans.forecast import best_half_life, forecast_searches
from tests.conftest import data_dir

LAST = dt.date(2024, 9, 30)


def table(spark, rows):
    """Made-up histories from (part, days back, searches)."""
    return spark.createDataFrame([(p, LAST - dt.timedelta(b), n) for p, b, n in rows], "part_id string, day date, searches long")


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
def test_better_than_the_mean_of_all_days(spark, sf):
    found = jobs.forecast_searches(spark, data_dir(sf)).toPandas()
    known = found[found.baseline.notna()]
    assert len(known) and (known.predicted - known.actual).abs().sum() <= (known.baseline - known.actual).abs().sum()
    assert found.next_week.notna().all() and (found.next_week >= 0).all() and (found.predicted.isna() == found.baseline.isna()).all()


def test_growing_searches_are_followed(spark):
    rows = [("up", b, 200 - b) for b in range(200)] + [("new", b, 5) for b in range(3)] + [("gap", 0, 9), ("gap", 9000, 4)]
    history = table(spark, rows)
    found = {r.part_id: r for r in forecast_searches(history).collect()}
    assert found["up"].actual == 197 and found["up"].baseline < found["up"].predicted < found["up"].next_week < 200
    expected = sum((200 - b) * 2 ** (-b / 7) for b in range(7, 200)) / sum(2 ** (-b / 7) for b in range(7, 200))
    assert found["up"].predicted == pytest.approx(expected)
    assert (found["new"].baseline, found["new"].predicted, found["new"].next_week) == (None, None, 5)
    assert found["gap"].predicted == 4 and found["gap"].next_week == pytest.approx(9)
    other = history.withColumn("searches", F.when(F.col("day") > LAST - dt.timedelta(7), 1000).otherwise(F.col("searches")))
    assert {r.part_id: r.predicted for r in forecast_searches(other).collect()} == {p: r.predicted for p, r in found.items()}


def test_no_history(spark):
    assert forecast_searches(table(spark, [])).count() == 0
    assert best_half_life(table(spark, []).select("part_id", "searches", F.lit(0).alias("back"))) is None


def test_history_is_computed_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(n):
        seen.add(1)
        return n

    history = table(spark, [("A", b, b % 5) for b in range(60)]).withColumn("searches", F.udf(count, "long")("searches"))
    assert forecast_searches(history).count() == 1 and seen.value == 60
