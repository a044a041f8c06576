"""Properties: scoring equals pandas on random charts, results ignore input
partitioning, and the plans keep their shape (one shuffle to score charts,
no Python step to read chart pages)."""

import datetime as dt

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from partpulse.operators import demand as dm
from partpulse.operators import extract as ex
from partpulse.sources.tables import read_table
from tests.conftest import data_dir

END = dt.date(2024, 12, 31)

charts = st.lists(
    st.tuples(st.integers(min_value=0, max_value=400),        # days before the end
              st.one_of(st.just(0), st.integers(min_value=0, max_value=50))),
    min_size=1, max_size=120)


def pandas_rating(points):
    """Scoring stated with pandas: windows by calendar, EWMA by ``ewm``."""
    df = pd.DataFrame(points, columns=["pos", "day", "x"]).sort_values(["day", "pos"])
    df = df[df.day <= END]

    def share(cut):
        w = df[df.day >= cut]
        return (w.x == 0).mean() if len(w) else 0.0

    week = share(END - dt.timedelta(days=7))
    quarter = share(dt.date(2024, 9, 30))
    if quarter > 0.9 and week > 0.71:
        return 0.0
    half = df[df.day >= dt.date(2024, 6, 30)]
    if half.empty:
        return None
    return float(half.x.astype(float).ewm(span=30, adjust=False).mean().iloc[-1])


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(charts)
def test_rating_equals_pandas(spark, chart):
    points = [(i, END - dt.timedelta(days=d), x) for i, (d, x) in enumerate(chart)]
    rows = [("P", "r", i, day, x, dt.datetime(2024, 12, 31, 9)) for i, day, x in points]
    df = spark.createDataFrame(rows, "part_id string, crawl_id string, point_pos int, day date, "
                                     "searches bigint, captured_at timestamp")
    got = dm.demand_score(df).collect()[0]["rating"]
    want = pandas_rating(points)
    if want is None:
        assert got is None
    else:
        assert got == pytest.approx(want, rel=1e-9, abs=1e-9)


def test_scores_ignore_input_partitioning(spark):
    demand = read_table(spark, data_dir("sf0.01"), "demand")
    a = sorted(map(tuple, dm.demand_score(demand).collect()))
    b = sorted(map(tuple, dm.demand_score(demand.repartition(7, "point_pos")).collect()))
    c = sorted(map(tuple, dm.demand_score(demand.coalesce(1)).collect()))
    assert a == b == c


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_chart_scoring_shuffles_once(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(dm.demand_score(read_table(spark, data_dir("sf0.01"), "demand")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange") == 1


def test_chart_pages_read_without_python(spark):
    pages = read_table(spark, data_dir("sf0.01"), "snapshots").where(F.col("kind") == "chart")
    plan = plan_of(ex.extract_demand_series(pages))
    for python_node in ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas"):
        assert python_node not in plan


def test_scan_prunes_columns_and_pushes_filters(spark):
    pages = read_table(spark, data_dir("sf0.01"), "snapshots").where(F.col("kind") == "chart")
    plan = plan_of(pages.select("snap_id", "subject"))
    assert "PushedFilters: [IsNotNull(kind), EqualTo(kind,chart)]" in plan
    assert "html" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_jobs_do_not_depend_on_the_session_zone(spark):
    from partpulse import jobs
    folder = data_dir("sf0.01")
    utc = sorted(map(tuple, jobs.demand_score(spark, folder).collect()))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        shifted = sorted(map(tuple, jobs.demand_score(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc
