"""Work on whole charts grows by more tasks, not by larger ones."""

import datetime as dt

import pytest

from partpulse import jobs
from partpulse.operators import demand as dm
from partpulse.operators import extract as ex
from partpulse.plans import inventory as inventory_plan
from partpulse.sources import tables
from tests import pages
from tests.conftest import data_dir


def plan(df):
    return df._jdf.queryExecution().toString()


def test_month_ends_are_rated_without_copies_of_points(spark):
    # Made-up chart: one point a day for 200 days up to its capture on a month end.
    last = dt.date(2024, 6, 30)
    points = spark.createDataFrame([("run", "P1", i, last - dt.timedelta(199 - i), i * 7 % 11, dt.datetime(2024, 6, 30, 5)) for i in range(200)],
                                   "crawl_id string, part_id string, point_pos int, day date, searches long, captured_at timestamp")
    history = dm.score_history(points)
    found = {r.as_of: r.rating for r in history.collect()}
    assert len(found) == 6 and found[last] == pytest.approx(dm.demand_score(points).first().rating, rel=1e-12)
    assert "Window" not in plan(history)


@pytest.mark.parametrize("job", [
    "score_history",
    "top_parts_per_manufacturer",
    "demand_quality_report",
    "rating_change_between_runs",
    "append_inventory_csv",
    "rate_inventory_tables",
    "union_inventory",
    "update_inventory_store",
    "part_market_view",
    "demand_score",
    "ewma_series",
    "hot_parts",
    "hottest_catalog_parts",
    "hottest_in_stock_parts",
    "hottest_parts",
    "offers_for_watch_list",
])
def test_tasks_hold_a_number_of_points(spark, monkeypatch, job):
    monkeypatch.setattr(tables, "POINTS_PER_TASK", 1000)
    plans, rate = [], jobs.inventory_plan.rate_inventory_tables

    def rated(*args):
        plans.append(plan(rate(*args)))
        return rate(*args)

    monkeypatch.setattr(jobs.inventory_plan, "rate_inventory_tables", rated)
    plans.append(plan(getattr(jobs, job)(spark, data_dir("sf0.001"))))
    assert any("RepartitionByExpression" in p for p in plans)


def test_offers_of_one_file_are_dealt_to_tasks(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(tables, "OFFERS_PER_TASK", 100)
    # Made-up offers.
    spark.range(1000).selectExpr("'P' part_id", "'run' crawl_id", "cast(id as int) row_pos", "'5' quantity").coalesce(1).write.parquet(str(tmp_path / "offers.parquet"))
    sizes = tables.read_offers(spark, str(tmp_path)).rdd.glom().map(len).collect()
    assert sum(sizes) == 1000 and len(sizes) == 10 and max(sizes) < 200


@pytest.mark.parametrize("rated", ["rate_inventory_tables", "rated_runs"])
def test_offers_are_not_sent_to_every_task(spark, rated):
    offers, demand = (tables.read_table(spark, data_dir("sf0.001"), name) for name in ("offers", "demand"))
    rows = getattr(inventory_plan, rated)(offers, demand).where("rating is not null")
    assert "BroadcastHashJoin" not in rows._jdf.queryExecution().executedPlan().toString()


def test_models_are_not_sent_to_every_task(spark, monkeypatch):
    plans, hottest = [], inventory_plan.hottest
    monkeypatch.setattr(inventory_plan, "hottest", lambda runs, *args: plans.append(runs._jdf.queryExecution().executedPlan().toString()) or hottest(runs, *args))
    jobs.hottest_catalog_parts(spark, data_dir("sf0.001"))
    assert len(plans) == 1 and "BroadcastHashJoin" not in plans[0]


def test_pages_are_rated_without_moving_points(spark):
    # Made-up chart pages: two of one part, the later one stored twice, and one without a payload.
    def page(i, part, searches):
        html = pages.chart_page(part, [("2024", "5", str(d), str((d * searches) % 11)) for d in range(1, 30)]) if searches else "none"
        return i, "run", "chart", part, i, "u", html, dt.datetime(2024, 6, 30, 5)
    rows = [page(1, "P1", 3), page(2, "P1", 7), page(2, "P1", 7), page(3, "P2", 0)]
    df = spark.createDataFrame(rows, "snap_id long, crawl_id string, kind string, subject string, seq int, url string, html string, captured_at timestamp")
    rated = inventory_plan.page_demand_scores(df)
    want = dm.demand_score(ex.extract_demand_series(df.where("snap_id = 2"))).first().rating
    assert {r.part_id: r.rating for r in rated.collect()} == {"P1": pytest.approx(want, rel=1e-12), "P2": None}
    assert "Window" not in plan(rated)


@pytest.mark.parametrize("job", [
    "top_parts_per_manufacturer",
    "hottest_parts",
    "hottest_in_stock_parts",
    "offers_for_watch_list",
])
def test_jobs_drop_copies_of_offers_in_small_tasks(spark, monkeypatch, job):
    monkeypatch.setattr(tables, "OFFERS_PER_TASK", 10)
    assert "monotonically_increasing_id" in plan(getattr(jobs, job)(spark, data_dir("sf0.001")))


@pytest.mark.parametrize("job", [
    "hottest_in_stock_parts",
    "offers_for_watch_list",
])
def test_points_are_dealt_to_tasks_before_offers_are_looked_up(spark, monkeypatch, job):
    monkeypatch.setattr(tables, "POINTS_PER_TASK", 1000)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for offers too many to send to every task
    try:
        optimized = getattr(jobs, job)(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert 0 < optimized.index("Join LeftSemi") < optimized.index("RepartitionByExpression")
