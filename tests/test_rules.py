"""Edge cases of the column rules, scoring and crawl logic on small built rows."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from partpulse.functions.dates import chart_day
from partpulse.functions.text import (clean_text, coerce_price, fold_name, parse_count,
                                      parse_plain_quantity, percent_encode)
from partpulse.operators import catalog as cat
from partpulse.operators import demand as dm
from partpulse.operators import inventory as inv
from partpulse.operators import registry as reg

AS_OF = dt.date(2024, 12, 31)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_text_deletes_breaks_and_collapses_spaces(spark):
    got = one_col(spark, ["a\nb", "  a \t b  ", "x  y", None, "  ", "a  \r\n  b"], clean_text)
    assert got == ["ab", "a b", "x  y", None, "", "a b"]


def test_clean_text_is_idempotent(spark):
    values = ["  a  \n  b\t\tc  ", "   x  ", "\r\n"]
    once = one_col(spark, values, clean_text)
    assert one_col(spark, once, clean_text) == once


def test_parse_count_labels(spark):
    got = one_col(spark, ["(1,234 Items)", "(7)", "( 12)", "1.5", "(— Items)", "12\n", None],
                  parse_count)
    assert got == [1234, 7, None, None, None, None, None]


def test_coerce_price_plain_numbers_only(spark):
    texts = ["0.52", "1e3", "12", ".5", "5.", "-2.5E-4", "$0.52", "1,234.5", "", "nan",
             "inf", "1_000", "1.5d", "0x1p3", " 1", "Call for price"]
    got = one_col(spark, texts, coerce_price)
    assert got[:6] == [0.52, 1000.0, 12.0, 0.5, 5.0, -2.5e-4]
    assert got[6:] == [None] * 10


def test_plain_quantities(spark):
    got = one_col(spark, ["1,500", " 2,500 ", "250", "5K+", "1,50", "12,345,678"],
                  parse_plain_quantity)
    assert got == [1500, 2500, 250, None, None, 12345678]


def test_percent_encode_keeps_unreserved_only(spark):
    got = one_col(spark, ["A B#&/-_.~*+é"], percent_encode)
    assert got == ["A%20B%23%26%2F-_.~%2A%2B%C3%A9"]


def test_fold_name(spark):
    assert one_col(spark, [" Acme  Parts ", "ACME PARTS"], fold_name) == ["acme parts"] * 2


def test_chart_day_zero_based_month(spark):
    df = spark.createDataFrame([(2021, 0, 31), (2021, 12, 1), (2021, 1, 30), (2024, 1, 29)],
                               "y int, m int, d int")
    got = [r[0] for r in df.select(chart_day(F.col("y"), F.col("m"), F.col("d"))).collect()]
    assert got == [dt.date(2021, 1, 31), None, None, dt.date(2024, 2, 29)]


def daily(spark, values, end=AS_OF, crawl="r1", part="P"):
    """A made-up daily chart ending on ``end``."""
    start = end - dt.timedelta(days=len(values) - 1)
    rows = [(part, crawl, i, start + dt.timedelta(days=i), v, dt.datetime(2024, 12, 31, 12))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "part_id string, crawl_id string, point_pos int, "
                                       "day date, searches bigint, captured_at timestamp")


@pytest.mark.parametrize("values, rating", [
    ([0] * 366, 0.0),
    ([0] * 364 + [31, 31], 0.0),
    ([0] * 363 + [31, 31, 31], 5.621228),
    ([0] * 9 + [31], 2.0),
    ([5] * 366, 5.0),
])
def test_demand_score_edges(spark, values, rating):
    got = dm.demand_score(daily(spark, values)).collect()[0]
    assert got["rating"] == pytest.approx(rating, abs=1e-6)


def test_no_point_in_six_months_gives_null(spark):
    got = dm.demand_score(daily(spark, [3, 4], end=dt.date(2024, 5, 1))
                          .withColumn("captured_at", F.lit(dt.datetime(2024, 12, 31)))).collect()[0]
    assert got["rating"] is None and got["dormant"] is False


def test_ewma_series_example(spark):
    got = dm.ewma_series(daily(spark, [31, 0, 0])).orderBy("point_pos").collect()
    assert [round(r["ewma"], 6) for r in got] == [31.0, 29.0, 27.129032]


def test_ewma_last_value_equals_rating(spark):
    values = [(i * 7) % 13 for i in range(300)]
    demand = daily(spark, values)
    rating = dm.demand_score(demand).collect()[0]["rating"]
    window = dm.trailing_demand(demand)
    last = dm.ewma_series(window).orderBy(F.col("day").desc()).first()["ewma"]
    assert rating == pytest.approx(last, rel=1e-12)
    expected = pd.Series(values[-len(window.collect()):], dtype=float).ewm(span=30, adjust=False).mean()
    assert rating == pytest.approx(expected.iloc[-1], rel=1e-12)


def listing(spark, rows):
    """Made-up listing rows: (crawl, seq, row_pos, has_next, product_id, price)."""
    data = [(c, s, r, n, {"Price": p} if p is not None else {}, pid) for c, s, r, n, pid, p in rows]
    return spark.createDataFrame(data, "crawl_id string, seq int, row_pos int, has_next boolean, "
                                       "attrs map<string,string>, product_id string") \
        .withColumn("product_model", F.col("product_id")).withColumn("product_name", F.lit("n"))


def test_stale_pages_a_a_b_a(spark):
    rows = [("c", 1, 1, True, "1", None), ("c", 1, 2, True, "2", None),
            ("c", 2, 1, True, "2", None), ("c", 2, 2, True, "1", None),
            ("c", 4, 1, True, "3", None),
            ("c", 5, 1, False, "1", None), ("c", 5, 2, False, "2", None)]
    flags = {r["seq"]: r["accepted"] for r in cat.drop_stale_pages(listing(spark, rows)).collect()}
    assert flags == {1: True, 2: False, 4: True, 5: True}


def test_crawl_without_last_page_yields_nothing(spark):
    rows = [("c", 1, 1, True, "1", None), ("c", 2, 1, True, "2", None)]
    assert cat.catalog_from_rows(listing(spark, rows)).count() == 0


def test_last_seen_price_wins(spark):
    rows = [("c", 1, 1, True, "7", "1"), ("c", 2, 1, False, "7", "2"), ("c", 2, 2, False, "8", "3")]
    got = {r["product_id"]: r["price"] for r in cat.catalog_from_rows(listing(spark, rows)).collect()}
    assert got == {"7": 2.0, "8": 3.0}


def test_page_with_null_id_is_rejected(spark):
    rows = [("c", 1, 1, False, "1", None), ("c", 1, 2, False, None, None),
            ("c", 2, 1, False, "2", None)]
    got = cat.catalog_from_rows(listing(spark, rows)).collect()
    assert [r["product_id"] for r in got] == ["2"]


def test_empty_ids_collapse_to_one_product(spark):
    rows = [("c", 1, 1, False, "", "1"), ("c", 1, 2, False, "", "2")]
    got = cat.catalog_from_rows(listing(spark, rows)).collect()
    assert len(got) == 1 and got[0]["price"] == 2.0


def test_new_categories_is_a_true_anti_join(spark):
    known = spark.createDataFrame([("M", "A"), ("M", "B")], "manufacturer string, name string")
    found = spark.createDataFrame([("M", "C"), ("M", "A"), ("M", "C")], "manufacturer string, name string")
    assert sorted(r["name"] for r in reg.new_categories(found, known).collect()) == ["C", "C"]


def test_remove_manufacturer_by_exact_name(spark):
    registry = spark.createDataFrame([("1", "Acme"), ("2", "acme"), ("3", "Acme ")],
                                     "doc_id string, manufacturer string")
    got = sorted(r["manufacturer"] for r in reg.remove_manufacturers(registry, ["Acme"]).collect())
    assert got == ["Acme ", "acme"]


def test_add_manufacturers_twice_changes_nothing(spark):
    registry = spark.createDataFrame([("1", "Acme")], "doc_id string, manufacturer string")
    names = spark.createDataFrame([("Acme",), ("Beta",), ("Beta",), (None,)], "manufacturer string")
    once = reg.add_manufacturers(registry, names)
    twice = reg.add_manufacturers(once, names)
    assert sorted(r["manufacturer"] for r in twice.collect()) == ["Acme", "Beta"]


def test_clean_offers_keeps_rows_whole(spark):
    offers = spark.createDataFrame(
        [("P", "r", 4, "1,500", "", "Parts Ltd", None),
         ("P", "r", 5, None, "M", "X", "Japan"),
         ("P", "r", 6, "", "M", "X", "Japan"),
         ("P", "r", 7, " 9 ", None, "", "")],
        "part_id string, crawl_id string, row_pos int, quantity string, manufacturer string, "
        "company string, country string")
    got = {r["row_pos"]: r for r in inv.clean_offers(offers).collect()}
    assert set(got) == {4, 7}
    assert got[4]["manufacturer"] == "N/A" and got[4]["country"] is None
    assert got[7]["quantity"] == " 9 " and got[7]["company"] is None and got[7]["manufacturer"] == "N/A"


def test_parse_json_uses_spark_grammar(spark):
    from partpulse.functions import json_string, parse_json
    # Made-up documents: valid, malformed, NaN, repeated key.
    df = spark.createDataFrame([('{"Supplier": "Acme"}',), ('{"a":',), ('{"a": NaN}',),
                                ('{"a": 1, "a": 2}',)], "d string")
    got = [r[0] for r in df.select(json_string(parse_json("d"), "Supplier")).collect()]
    assert got == ["Acme", None, None, None]
    valid = [r[0] for r in df.select(parse_json("d").isNotNull()).collect()]
    assert valid == [True, False, False, False]


def test_chart_record_fields(spark):
    from partpulse.functions import chart_record_fields
    recs = ['{"Part":"AB-100/N","Date":new Date(2024, 0, 31, 0, 0, 0, 0),"Searches":3}',
            '{"Part":"X","Date":new Date(2021, 12, 1, 0, 0, 0, 0),"Searches":-3}',
            '{"Part":"Y","Date":"soon","Searches":2.5}']
    df = spark.createDataFrame([(r,) for r in recs], "r string")
    got = [tuple(r[0]) for r in df.select(chart_record_fields("r")).collect()]
    assert got == [("AB100N", dt.date(2024, 1, 31), 3), ("X", None, None), ("Y", None, None)]


def test_column_jobs_chain_with_transform(spark):
    from partpulse.operators import columns as cols
    # Made-up rows with page-like whitespace, labels, prices and chart dates.
    df = spark.createDataFrame(
        [(" a \n b ", "(1,234 Items)", "0.52", "2021,0,31", "/x.pdf", '{"k": 1}'),
         ("c", "( 12)", "$1", "2021,12,1", "//h.example/y", "{")],
        "t string, label string, p string, d string, href string, j string")
    out = (df.transform(cols.normalize_text, ["t"])
             .transform(cols.parse_counts, "label", "n")
             .transform(cols.coerce_prices, "p")
             .transform(cols.decode_chart_dates, "d")
             .transform(cols.parse_json, "j", "v")).collect()
    assert [r["t"] for r in out] == ["a b", "c"]
    assert [r["n"] for r in out] == [1234, None]
    assert [r["price"] for r in out] == [0.52, None]
    assert [r["day"] for r in out] == [dt.date(2021, 1, 31), None]
    assert [r["v"] is None for r in out] == [False, True]
    rec = spark.createDataFrame([('{"Part":"A-1","Date":new Date(2024, 1, 29, 0),"Searches":4}',)], "r string")
    got = rec.transform(cols.parse_chart_fields, "r").first()
    assert (got["chart_part"], got["day"], got["searches"]) == ("A1", dt.date(2024, 2, 29), 4)


def test_product_in_two_crawls_is_stored_twice(spark):
    from partpulse.plans.catalog import catalog_price_moves
    # Made-up crawls: product 7 in both complete crawls, crawl c3 never ends.
    rows = [("c1", 1, 1, False, "7", "1.5"), ("c1", 1, 2, False, "8", "2"),
            ("c2", 1, 1, False, "7", "$2"), ("c2", 1, 2, False, "", "3"),
            ("c3", 1, 1, True, "7", "9")]
    base = listing(spark, rows)
    times = {"c1": dt.datetime(2024, 9, 1), "c2": dt.datetime(2024, 10, 1), "c3": dt.datetime(2024, 11, 1)}
    stamped = base.withColumn("captured_at", F.create_map(*[x for k, v in times.items()
                                                            for x in (F.lit(k), F.lit(v))])[F.col("crawl_id")])
    many = cat.products_in_many_crawls(cat.catalog_from_rows(base)).collect()
    assert [(r["product_id"], r["crawls"], r["crawl_ids"], r["models"]) for r in many] == \
        [("7", 2, ["c1", "c2"], ["7"])]
    moves = catalog_price_moves(stamped).collect()
    assert [(r["product_id"], r["crawl_id"], r["prev_crawl_id"], r["price_text"],
             r["prev_price_text"], r["price"], r["prev_price"], r["change"]) for r in moves] == \
        [("7", "c2", "c1", "$2", "1.5", None, 1.5, None)]
