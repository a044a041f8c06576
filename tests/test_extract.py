"""Extraction of captured pages: sample pages with known values, and round
trips that render table rows as pages and read them back."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from partpulse.operators import extract as ex
from partpulse.plans import catalog as catalog_plan
from partpulse.sources.tables import read_table
from tests import pages
from tests.conftest import data_dir

PAGE_SCHEMA = ("snap_id bigint, crawl_id string, kind string, subject string, seq int, "
               "url string, html string, captured_at timestamp")
T0 = dt.datetime(2024, 12, 1, 8, 0)


def snaps(spark, rows):
    """rows: (snap_id, crawl_id, kind, subject, seq, url, html)."""
    return spark.createDataFrame([r + (T0,) for r in rows], PAGE_SCHEMA)


SAMPLE_LISTING = """
<table class="MuiTable-root" id="data-table-0">
  <thead><tr><th>Mfr Part #</th><th>Price</th><th>Part Status</th><th>Supplier</th><th>Package</th></tr></thead>
  <tbody>
    <tr>
      <td data-atag="tr-product">
        <div track-data="asset_type=Datasheet"><a href="//cdn.example/ab100.pdf"></a></div>
        <img data-testid="product-image" src="//cdn.example/ab100.jpg">
        <a data-product-id="101" href="/p/101">AB-100/N</a>
        <div data-testid="product-description">Dual  op amp</div>
      </td>
      <td>0.52</td><td>Active</td><td data-atag="tr-supplier"><a href="/s/acme">Acme</a></td>
      <td><span><div>Reel</div><div>Tube</div></span></td>
    </tr>
    <tr><td>advert</td></tr>
  </tbody>
</table>
<div data-testid="pagination-container"><button title="Next Page"></button></div>
"""


def test_sample_listing_page(spark):
    df = snaps(spark, [(1, "c", "listing", "u", 1, "https://shop.example/c/amps", SAMPLE_LISTING)])
    rows = ex.extract_listing_rows(df).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["row_pos"] == 1 and r["has_next"] is True
    assert r["product_id"] == "101" and r["product_model"] == "AB-100/N"
    assert r["product_name"] == "Dual op amp"
    assert r["product_url"] == "https://shop.example/p/101"
    assert r["specs_url"] == "https://cdn.example/ab100.pdf"
    assert r["image_url"] == "https://cdn.example/ab100.jpg"
    assert r["supplier_url"] == "https://shop.example/s/acme"
    assert r["attrs"]["Package"] == "Reel\nTube" and r["attrs"]["Price"] == "0.52"
    assert r["attrs"]["Mfr Part #"] == "AB-100/N Dual op amp"


def test_listing_edge_rows(spark):
    html = ('<table class="MuiTable-root" id="x-data-table-1"><thead><tr><th> A </th><th>A</th>'
            '<th>B</th></tr></thead><tbody>'
            '<tr><td>1</td><td>2</td><td data-atag="tr-product"><a href="/p">no id</a></td></tr>'
            '<tr><td>1</td><td>2</td><td>3</td></tr></tbody></table>'
            '<div data-testid="pagination-container"><span><button title="Next Page"></button></span></div>')
    rows = ex.extract_listing_rows(snaps(spark, [(2, "c", "listing", "u", 1, "https://h.example/a", html)])) \
        .orderBy("row_pos").collect()
    assert [dict(r["attrs"]) for r in rows] == [{"A": "2", "B": "no id"}, {"A": "2", "B": "3"}]
    assert rows[0]["product_id"] == "" and rows[0]["product_url"] == ""
    assert rows[1]["product_id"] is None and rows[1]["supplier_url"] is None
    assert rows[0]["has_next"] is False


def test_page_without_table_has_no_rows(spark):
    df = snaps(spark, [(3, "c", "listing", "u", 1, "https://h.example/", "<html><body>loading</body></html>")])
    assert ex.extract_listing_rows(df).count() == 0


def test_sample_search_page(spark):
    html = ('<table><tbody><tr><td class="MuiTableCell-root MuiTableCell-body jss123">'
            '<a href="/c/amps">Amplifiers</a><span><span>(1,234 Items)</span></span></td></tr>'
            '<tr><td class="MuiTableCell-root MuiTableCell-body jss123"><a href="https://x.example/c/b">'
            '  Big \n Boxes </a><span><span>( 12)</span></span></td></tr>'
            '<tr><td class="MuiTableCell-root MuiTableCell-body jss123"><a href="c/rel">Last</a></td></tr>'
            '</tbody></table>')
    df = snaps(spark, [(4, "d", "search", "Acme", 1, "https://shop.example/s", html)])
    got = ex.extract_categories(df).orderBy("link_pos").collect()
    assert [(r["name"], r["url"], r["num_of_products"], r["label"]) for r in got] == [
        ("Amplifiers", "https://shop.example/c/amps", 1234, "(1,234 Items)"),
        ("Big Boxes", "https://x.example/c/b", None, "( 12)"),
        ("Last", "https://shop.example/c/rel", None, None)]
    assert all(r["manufacturer"] == "Acme" for r in got)


def test_sample_stock_page(spark):
    html = ('<table id="searchResults"><tbody><tr></tr><tr></tr><tr></tr>'
            '<tr><td></td><td></td><td></td><td><div>1,500</div></td><td><div></div></td><td></td><td></td>'
            '<td><div><span><img title="Japan"></span></div></td><td></td><td><div>Parts Ltd</div></td></tr>'
            '<tr><td></td><td></td><td></td><td><div> 2,500 </div></td></tr>'
            '</tbody></table>')
    df = snaps(spark, [(5, "r", "stock", "AB-1", 1, "https://b.example/s", html)])
    got = ex.extract_stock_offers(df).orderBy("row_pos").collect()
    assert [(r["row_pos"], r["quantity"], r["manufacturer"], r["company"], r["country"]) for r in got] == [
        (4, "1,500", "", "Parts Ltd", "Japan"), (5, "2,500", None, None, None)]


def test_sample_chart_page(spark):
    html = ('{"_dataSource":"[{\\"Part\\":\\"AB-100/N\\",\\"Date\\":new Date(2024, 0, 31, 0, 0, 0, 0),'
            '\\"Searches\\":3},{\\"Part\\":\\"AB-100/N\\",\\"Date\\":new Date(2024, 11, 1, 0, 0, 0, 0),'
            '\\"Searches\\":0},{\\"Part\\":\\"AB-100/N\\",\\"Date\\":new Date(2024, 12, 1, 0, 0, 0, 0),'
            '\\"Searches\\":-3}]","_layout":1}')
    df = snaps(spark, [(6, "r", "chart", "AB-100/N", 1, "u", html),
                       (7, "r", "chart", "X", 2, "u", "no payload")])
    got = ex.extract_demand_series(df).orderBy("snap_id", "point_pos").collect()
    assert [(r["point_pos"], r["chart_part"], r["day"], r["searches"], r["error"]) for r in got] == [
        (0, "AB100N", dt.date(2024, 1, 31), 3, None),
        (1, "AB100N", dt.date(2024, 12, 1), 0, None),
        (2, "AB100N", None, None, "date,count")]
    assert got[0]["part_id"] == "AB-100/N"


def test_listing_round_trip(spark):
    """Stored listing rows rendered as pages read back to the same rows."""
    src = read_table(spark, data_dir("sf0.01"), "listing_rows").dropDuplicates(
        ["crawl_id", "seq", "row_pos"]).toPandas()
    page_rows = []
    for i, ((crawl, seq), g) in enumerate(src.groupby(["crawl_id", "seq"])):
        g = g.sort_values("row_pos")
        if g["row_pos"].tolist() != list(range(1, len(g) + 1)):
            continue
        headers = list(dict(g.iloc[0]["attrs"]).keys())
        if any(list(dict(a).keys()) != headers for a in g["attrs"]):
            continue
        rows = [dict(r._asdict(), attrs=dict(r.attrs)) for r in g.itertuples()]
        html = pages.listing_page(headers, rows, bool(g["has_next"].any()))
        page_rows.append((i, crawl, "listing", "start", int(seq), "https://shop.example/c/x", html))
    assert len(page_rows) > 50
    got = ex.extract_listing_rows(snaps(spark, page_rows)).toPandas()
    keyed = src.set_index(["crawl_id", "seq", "row_pos"])
    compared = 0
    for r in got.itertuples():
        s = keyed.loc[(r.crawl_id, r.seq, r.row_pos)]
        # The product cell's text is built from the product fields, checked below.
        assert {k: v for k, v in dict(r.attrs).items() if k != "Product"} == \
            {k: v for k, v in dict(s["attrs"]).items() if k != "Product"}
        for col in ("product_id", "product_model", "product_name", "product_url", "specs_url",
                    "image_url", "supplier_url"):
            a, b = getattr(r, col), s[col]
            assert (a is None and b is None) or a == b, (col, a, b)
        compared += 1
    assert compared == len(got) > 1000


def test_chart_round_trip(spark):
    """Stored demand points rendered as chart pages read back to the same points."""
    demand = read_table(spark, data_dir("sf0.01"), "demand").where(
        F.col("day").isNotNull() & F.col("searches").isNotNull()).toPandas()
    page_rows = []
    for i, ((crawl, part), g) in enumerate(demand.groupby(["crawl_id", "part_id"])):
        g = g.drop_duplicates("point_pos").sort_values("point_pos")
        pts = [(d.year, d.month - 1, d.day, s) for d, s in zip(g["day"], g["searches"])]
        page_rows.append((i, crawl, "chart", part, 1, "u", pages.chart_page(part, pts)))
    got = ex.extract_demand_series(snaps(spark, page_rows)).toPandas()
    assert got["error"].isna().all()
    want = (demand.drop_duplicates(["crawl_id", "part_id", "point_pos"])
            .sort_values(["crawl_id", "part_id", "point_pos"]))
    got = got.sort_values(["crawl_id", "part_id", "day", "searches"]).reset_index(drop=True)
    want = want.sort_values(["crawl_id", "part_id", "day", "searches"]).reset_index(drop=True)
    assert len(got) == len(want)
    assert (got["day"].astype(str) == want["day"].astype(str)).all()
    assert (got["searches"] == want["searches"]).all()


def test_stock_round_trip(spark):
    """Stored offers rendered as stock pages read back with the same cells."""
    offers = read_table(spark, data_dir("sf0.01"), "offers").dropDuplicates(
        ["crawl_id", "part_id", "row_pos"]).toPandas()
    page_rows, expected = [], []
    for i, ((crawl, part), g) in enumerate(offers.groupby(["crawl_id", "part_id"])):
        g = g.sort_values("row_pos")
        rows = [(q, m, c, n) for q, m, c, n in zip(g.quantity, g.manufacturer, g.company, g.country)]
        page_rows.append((i, crawl, "stock", part, 1, "u", pages.stock_page(rows)))
        for pos, (q, m, c, n) in enumerate(rows, start=4):
            expected.append((i, pos, q, m, c, n))
    got = ex.extract_stock_offers(snaps(spark, page_rows)).toPandas()
    clean = spark.createDataFrame(pd.DataFrame(expected, columns=["i", "p", "q", "m", "c", "n"]))
    from partpulse.functions.text import clean_text
    want = clean.select("i", "p", *[clean_text(c).alias(c) for c in "qmcn"]).toPandas()
    got_rows = sorted(got[["snap_id", "row_pos", "quantity", "manufacturer", "company", "country"]]
                      .itertuples(index=False, name=None), key=repr)
    want_rows = sorted(want.itertuples(index=False, name=None), key=repr)
    assert [tuple(None if pd.isna(x) else x for x in r) for r in got_rows] == \
        [tuple(None if pd.isna(x) else x for x in r) for r in want_rows]


def test_search_round_trip(spark):
    """Stored categories rendered as search pages give the same links and counts."""
    cats = read_table(spark, data_dir("sf0.01"), "categories").where(
        F.col("name").isNotNull() & F.col("url").isNotNull()).toPandas()
    page_rows, expected = [], []
    for i, (m, g) in enumerate(cats.groupby("manufacturer")):
        links, counts = [], []
        for r in g.itertuples():
            label = None if pd.isna(r.num_of_products) else f"({int(r.num_of_products):,} Items)"
            links.append((r.name, r.url, label))
            if label is not None:
                counts.append(int(r.num_of_products))
        # Labels pair with links by position over the page: a link without
        # a label shifts the later pairs.
        for pos, (_, url, _) in enumerate(links, start=1):
            expected.append((i, pos, url, counts[pos - 1] if pos <= len(counts) else None))
        page_rows.append((i, "d", "search", m, 1, "https://shop.example/search", pages.search_page(links)))
    got = ex.extract_categories(snaps(spark, page_rows)).toPandas()
    got_rows = sorted((int(a), int(b), c, None if pd.isna(d) else int(d))
                      for a, b, c, d in got[["snap_id", "link_pos", "url", "num_of_products"]].itertuples(
                          index=False, name=None))
    assert got_rows == sorted(expected)


def test_build_catalog_matches_rows_pipeline(spark):
    """Catalog from listing pages equals the catalog from the rows they hold."""
    folder = data_dir("sf0.01")
    snapshots = read_table(spark, folder, "snapshots")
    categories = read_table(spark, folder, "categories")
    built = catalog_plan.build_catalog(snapshots, categories)
    pages_ = catalog_plan.crawl_pages(snapshots, categories)
    rows = ex.extract_listing_rows(pages_)
    from partpulse.operators.catalog import catalog_from_rows
    again = catalog_from_rows(rows.select(*catalog_plan.ROW_COLUMNS))
    a = sorted(map(tuple, built.collect()), key=repr)
    b = sorted(map(tuple, again.collect()), key=repr)
    assert a == b and len(a) > 0


def test_category_crawl_yield_by_brute_force(spark):
    """Yield per stored URL recomputed with pandas from the catalog build."""
    folder = data_dir("sf0.01")
    snapshots = read_table(spark, folder, "snapshots")
    categories = read_table(spark, folder, "categories")
    got = catalog_plan.category_crawl_yield(snapshots, categories).toPandas()
    built = catalog_plan.build_catalog(snapshots, categories).toPandas()
    pages_ = (snapshots.where((F.col("kind") == "listing")).select("crawl_id", "subject", "captured_at")
              .toPandas())
    rows = catalog_plan.crawl_rows(snapshots, categories).select("crawl_id").distinct().toPandas()
    pages_ = pages_[pages_.crawl_id.isin(rows.crawl_id)]
    crawl = pages_.groupby("crawl_id").agg(url=("subject", "max"), cap=("captured_at", "max"))
    products = built.groupby("crawl_id").size().rename("products")
    done = crawl.join(products, how="inner").reset_index()
    newest = done.sort_values(["cap", "crawl_id"]).groupby("url").tail(1)
    cats = categories.toPandas()
    cats = cats[cats.url.notna()].copy()
    cats["known"] = cats.found_at.notna()
    stored = (cats.sort_values(["known", "found_at", "doc_id"]).groupby("url").tail(1)
              .set_index("url")["num_of_products"])
    want = newest.join(stored, on="url", how="inner")
    assert sorted(zip(got.url, got.crawl_id, got.products)) == \
        sorted(zip(want.url, want.crawl_id, want.products))
    assert len(got) > 0
