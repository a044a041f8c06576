"""Small made-up tables that hold what stored tables rarely do."""

import datetime as dt
import json

import pandas as pd
import pytest

from partpulse import jobs, schemas
from partpulse.functions.text import fold_name
from partpulse.operators.demand import ewma_series
from partpulse.operators.extract import extract_stock_offers
from partpulse.plans import resumable, stored
from partpulse.plans.inventory import rate_inventory
from partpulse.sources.tables import append_table, read_table, table_path
from tests.pages import stock_page

DAY = dt.datetime(2024, 9, 1)


def snapshot(snap_id, subject, seq, html, kind="stock", crawl="run1"):
    return (snap_id, crawl, kind, subject, seq, "http://parts.example/x", html, DAY)


def offers_page(*quantities):
    return stock_page([(q, "Acme", "Broker", "US") for q in quantities])


def listing(crawl, seq, has_next, *products):
    return [(crawl, seq, i + 1, has_next, {"Price": "1"}, p, p, p, None, None, None, None, DAY) for i, p in enumerate(products)]


def test_newest_stock_page_without_offers_leaves_the_part_out(spark):
    pages = spark.createDataFrame([snapshot(1, "A", 1, offers_page("50")), snapshot(2, "A", 2, offers_page()),
                                   snapshot(3, "B", 1, offers_page()), snapshot(4, "B", 2, offers_page("7"))], schemas.SNAPSHOTS)
    work = spark.createDataFrame([(1, "A", None, DAY), (2, "B", None, DAY)], schemas.WATCH_PARTS)
    assert [(r.part_id, r.quantity) for r in rate_inventory(pages, work).collect()] == [("B", "7")]


def test_part_with_stock_on_one_of_two_pages_is_in_stock(spark, tmp_path):
    pages = [snapshot(1, "A", 1, offers_page("")), snapshot(2, "A", 2, offers_page("50")), snapshot(3, "B", 1, offers_page(""))]
    append_table(spark.createDataFrame(pages, schemas.SNAPSHOTS), table_path(str(tmp_path), "snapshots"))
    append_table(spark.createDataFrame([(1, "A", None, DAY), (2, "B", None, DAY)], schemas.WATCH_PARTS), table_path(str(tmp_path), "watch_parts"))
    assert [(r.part_id, r.status) for r in jobs.watched_parts_without_stock(spark, str(tmp_path)).collect()] == [("B", "no_stock")]


def test_stray_end_tags_lose_no_rows(spark):
    html = offers_page("1", "2", "3").replace("</td>", "</div></p></td>", 12)
    page = spark.createDataFrame([snapshot(1, "A", 1, f"<div>{html}</div>")], schemas.SNAPSHOTS)
    assert sorted(r.quantity for r in extract_stock_offers(page).collect()) == ["1", "2", "3"]


def test_later_crawls_and_other_chunk_counts_after_a_finished_run(spark, tmp_path):
    out = str(tmp_path / "store")
    build = lambda rows, **more: sorted(r.product_id for r in resumable.resume_catalog_build(spark, spark.createDataFrame(rows, schemas.LISTING_ROWS), out, **more).collect())
    rows = [r for i in range(6) for r in listing(f"c{i}", 1, False, f"p{i}")] + listing("open", 1, True, "q1")
    assert build(rows, chunks=4) == [f"p{i}" for i in range(6)]
    commits = resumable.committed(spark, out)
    assert build(rows, chunks=7) == [f"p{i}" for i in range(6)]
    assert resumable.committed(spark, out) == commits
    rows += listing("open", 2, False, "q2") + listing("new", 1, False, "n")
    assert build(rows, chunks=3) == ["n", *(f"p{i}" for i in range(6)), "q1", "q2"]


def test_odd_documents(spark):
    docs = ['{"Product_Name": "x\\ud83d", "Price": 2}', '{"Price": 1' + "0" * 400 + "}", "[" * 200_000, '{"Price": 1e999}', '{"Product_Name": "\\ud83d\\ude00"}']
    rows = spark.createDataFrame([(str(i), d, DAY) for i, d in enumerate(docs)], schemas.STORED_PRODUCTS)
    found = {r.doc_id: r for r in stored.read_stored_catalog(rows).collect()}
    assert [found[str(i)].valid for i in range(5)] == [True, True, False, True, True]
    assert (found["0"].product_name, found["0"].price) == ("x�", 2.0)
    assert found["1"].price is None and found["3"].price is None and found["4"].product_name == json.loads('"\\ud83d\\ude00"')
    plan = stored.read_stored_catalog(rows).where("valid")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_mean_of_a_very_long_chart(spark):
    searches = [(i * 7919) % 50 for i in range(13_000)]
    start = dt.date(1990, 1, 1)
    frame = pd.DataFrame({"part_id": "A", "crawl_id": "r", "point_pos": range(13_000), "day": [start + dt.timedelta(i) for i in range(13_000)],
                          "searches": searches, "captured_at": DAY})
    found = ewma_series(spark.createDataFrame(frame, schemas.DEMAND)).orderBy("point_pos").toPandas().ewma
    expected = pd.Series(searches).ewm(span=30, adjust=False).mean()
    assert (found - expected).abs().max() < 1e-9


def test_names_that_differ_in_case_only(spark):
    names = [("µChip", "μCHIP"), ("ΟΣ", "οσ"), ("A  b", " a B ")]
    rows = spark.createDataFrame(names, "a string, b string").select(fold_name("a").alias("a"), fold_name("b").alias("b")).collect()
    assert all(r.a == r.b for r in rows)


def test_table_never_written_is_empty(spark, tmp_path):
    assert read_table(spark, str(tmp_path), "categories").count() == 0


def test_planning_runs_no_job(spark, tmp_path):
    pages = spark.createDataFrame([snapshot(1, "A", 1, offers_page("1"))], schemas.SNAPSHOTS)
    append_table(pages, table_path(str(tmp_path), "snapshots"))
    pages = read_table(spark, str(tmp_path), "snapshots")
    spark.sparkContext.setJobGroup("planning", "planning")
    rate_inventory(pages, spark.createDataFrame([], schemas.WATCH_PARTS)).explain()
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("planning")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_quantities_read_as_lower_bounds(spark, tmp_path):
    shown = ["1,500", " 5K+ ", "2k", "1,50", "many", "1234567890123"]
    rows = [("A", "r", i, q, "", "B", "US") for i, q in enumerate(shown)] + [("A", "r", 9, "3", "", "B", None)]
    append_table(spark.createDataFrame(rows, schemas.OFFERS), table_path(str(tmp_path), "offers"))
    found = {r.country: tuple(r)[3:] for r in jobs.broker_stock_totals(spark, str(tmp_path)).collect()}
    assert found == {"US": (6, 8500, 1, 3), None: (1, 3, 0, 0)}


@pytest.mark.parametrize("later", ["r2", "r0"])
def test_newest_chart_wins_a_day(spark, tmp_path, later):
    day = dt.date(2024, 8, 1)
    rows = [("A", "r1", 0, day, 5, DAY), ("A", later, 0, day, 7, DAY + dt.timedelta(1)), ("A", later, 1, day, 6, DAY + dt.timedelta(1)),
            ("A", "r1", 1, day + dt.timedelta(1), 9, DAY), ("A", later, 2, None, 1, DAY)]
    append_table(spark.createDataFrame(rows, schemas.DEMAND), table_path(str(tmp_path), "demand"))
    found = sorted(tuple(r)[1:] for r in jobs.part_demand_history(spark, str(tmp_path)).collect())
    assert found == [(day, 6, later, 2, 5, 7), (day + dt.timedelta(1), 9, "r1", 1, 9, 9)]
