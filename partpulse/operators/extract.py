"""Extraction of rows from captured pages.

Search, listing and stock pages are HTML and are read by a small Python step
that runs per Arrow batch on the executors (``mapInArrow``): it walks each
page once and emits raw texts, attributes and resolved links. Everything after
that (text cleaning, pairing, maps, counts, deduplication) is Spark
expressions. Chart pages are script text and are read by Spark regular
expressions alone, with no Python stage.

Pages stored more than once (same ``snap_id``) give identical rows, so the
extracted rows are deduplicated rather than the pages: the shuffle moves small
rows instead of page bodies.
"""

from __future__ import annotations

from urllib.parse import urljoin, urlsplit

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

from partpulse.functions.chart import chart_record_fields
from partpulse.functions.text import clean_text, parse_count

# Class of the result cells on a manufacturer search page.
SEARCH_CELL_CLASS = "MuiTableCell-root MuiTableCell-body jss123"
# Listing table: class exactly this, id containing the marker.
LISTING_TABLE_CLASS = "MuiTable-root"
LISTING_TABLE_ID_PART = "data-table"
PRODUCT_CELL_TAG = "tr-product"
SUPPLIER_CELL_TAG = "tr-supplier"
PAGINATION_TESTID = "pagination-container"
NEXT_BUTTON_TITLE = "Next Page"
DESCRIPTION_TESTID_PART = "product-description"
DATASHEET_TRACK_PART = "asset_type=Datasheet"
IMAGE_TESTID_PART = "product-image"
# Stock table id, first offer row (1-based) and the 1-based cells read.
STOCK_TABLE_ID = "searchResults"
STOCK_FIRST_ROW = 4
STOCK_QUANTITY_TD = 4
STOCK_MANUFACTURER_TD = 5
STOCK_COUNTRY_TD = 8
STOCK_COMPANY_TD = 10
# Chart payload markers.
CHART_START = '"_dataSource":"['
CHART_END = ',"_layout"'
# What a task reads from about so many characters of pages is sent on together.
PORTION_CHARS = 1 << 20
# Base of datasheet and image links.
ASSET_BASE = "https://"

_PAGE_IN = ["snap_id", "crawl_id", "subject", "seq", "url", "html", "captured_at"]
_PAGE_KEYS = [StructField("snap_id", LongType()), StructField("crawl_id", StringType()),
              StructField("subject", StringType()), StructField("seq", IntegerType()),
              StructField("url", StringType()), StructField("captured_at", TimestampType())]


def _site_root(url):
    parts = urlsplit(url or "")
    return f"{parts.scheme}://{parts.netloc}/" if parts.scheme else (url or "")


def _join(base, href):
    return None if href is None else urljoin(base, href)


# ---------------------------------------------------------------- search pages

SEARCH_SCHEMA = StructType(_PAGE_KEYS + [
    StructField("links", ArrayType(StructType([StructField("text", StringType()),
                                               StructField("url", StringType())]))),
    StructField("labels", ArrayType(StringType())),
])


def read_search_page(html, page_url):
    """Result links (raw text, resolved href) and count labels of a search page."""
    from partpulse.functions.html import parse
    root = parse(html)
    cells = [n for n in root.descendants() if n.attrs.get("class") == SEARCH_CELL_CLASS]
    links, seen = [], set()
    for cell in cells:
        for a in cell.descendants():
            if a.tag == "a" and id(a) not in seen:
                seen.add(id(a))
                links.append({"text": a.text(), "url": _join(page_url, a.attrs.get("href"))})
    # Labels: texts of spans nested in a span, inside the result cells.
    labels, seen = [], set()
    for cell in cells:
        for outer in cell.descendants():
            if outer.tag != "span":
                continue
            for inner in outer.descendants():
                if inner.tag == "span" and id(inner) not in seen:
                    seen.add(id(inner))
                    labels.append((inner, inner.text()))
    order = {id(n): i for i, n in enumerate(root.descendants())}
    labels.sort(key=lambda x: order[id(x[0])])
    return {"links": links, "labels": [t for _, t in labels]}


# --------------------------------------------------------------- listing pages

_CELL = StructType([StructField("text", StringType()), StructField("divs", ArrayType(StringType()))])
_PRODUCT = StructType([StructField(n, StringType()) for n in
                       ("product_id", "product_model", "product_url", "product_name",
                        "specs_url", "image_url")])
LISTING_SCHEMA = StructType(_PAGE_KEYS + [
    StructField("has_next", BooleanType()),
    StructField("headers", ArrayType(StringType())),
    StructField("rows", ArrayType(StructType([
        StructField("row_pos", IntegerType()),
        StructField("cells", ArrayType(_CELL)),
        StructField("product", _PRODUCT),
        StructField("supplier_url", StringType()),
    ]))),
])


def _product_fields(td, root_url):
    out = {"product_id": "", "product_model": "", "product_url": "", "product_name": "",
           "specs_url": "", "image_url": ""}
    nodes = list(td.descendants())
    link = next((n for n in nodes if n.tag == "a" and "data-product-id" in n.attrs
                 and "href" in n.attrs), None)
    if link is not None:
        out["product_id"] = link.attrs["data-product-id"]
        out["product_model"] = link.text()
        out["product_url"] = urljoin(root_url, link.attrs["href"])
    name = next((n for n in nodes if n.tag == "div"
                 and DESCRIPTION_TESTID_PART in n.attrs.get("data-testid", "")), None)
    if name is not None:
        out["product_name"] = name.text()
    sheet = next((a for n in nodes if n.tag == "div"
                  and DATASHEET_TRACK_PART in n.attrs.get("track-data", "")
                  for a in n.kids("a") if "href" in a.attrs), None)
    if sheet is not None:
        out["specs_url"] = urljoin(ASSET_BASE, sheet.attrs["href"])
    image = next((n for n in nodes if n.tag == "img" and "src" in n.attrs
                  and IMAGE_TESTID_PART in n.attrs.get("data-testid", "")), None)
    if image is not None:
        out["image_url"] = urljoin(ASSET_BASE, image.attrs["src"])
    return out


def read_listing_page(html, page_url):
    """Headers, body rows (raw cells and product fields) and the Next flag."""
    from partpulse.functions.html import body_rows, parse
    root = parse(html)
    root_url = _site_root(page_url)
    tables = [n for n in root.descendants() if n.tag == "table"
              and n.attrs.get("class") == LISTING_TABLE_CLASS
              and LISTING_TABLE_ID_PART in n.attrs.get("id", "")]
    headers, rows = [], []
    for table in tables:
        for head in table.kids("thead"):
            trs = head.kids("tr")
            if trs:
                headers.extend(th.text() for th in trs[0].kids("th"))
    pos = 0
    for table in tables:
        for tr in body_rows(table):
            pos += 1
            cells, product, supplier = [], None, None
            for td in tr.kids("td"):
                divs = [d.text() for s in td.kids("span") if "class" not in s.attrs
                        for d in s.kids("div")]
                cells.append({"text": td.text(), "divs": divs or None})
                tag = td.attrs.get("data-atag")
                if tag == PRODUCT_CELL_TAG:
                    product = _product_fields(td, root_url)
                elif tag == SUPPLIER_CELL_TAG:
                    a = next((a for a in td.kids("a") if "href" in a.attrs), None)
                    supplier = "" if a is None else urljoin(root_url, a.attrs["href"])
            rows.append({"row_pos": pos, "cells": cells, "product": product,
                         "supplier_url": supplier})
    has_next = any(b.attrs.get("title") == NEXT_BUTTON_TITLE
                   for n in root.descendants()
                   if n.tag == "div" and n.attrs.get("data-testid") == PAGINATION_TESTID
                   for b in n.kids("button"))
    return {"headers": headers, "rows": rows, "has_next": has_next}


# ----------------------------------------------------------------- stock pages

STOCK_SCHEMA = StructType(_PAGE_KEYS + [
    StructField("offers", ArrayType(StructType([
        StructField("row_pos", IntegerType()),
        StructField("quantity", StringType()),
        StructField("manufacturer", StringType()),
        StructField("company", StringType()),
        StructField("country", StringType()),
    ]))),
])


def read_stock_page(html, page_url=None):
    """Raw offer cells of the stock table, from its 4th row on."""
    from partpulse.functions.html import body_rows, parse
    root = parse(html)
    table = next((n for n in root.descendants() if n.attrs.get("id") == STOCK_TABLE_ID), None)
    if table is None:
        return {"offers": []}
    rows = body_rows(table)
    offers = []
    for pos in range(STOCK_FIRST_ROW, len(rows) + 1):
        tds = rows[pos - 1].kids("td")

        def div_text(i):
            if len(tds) < i:
                return None
            div = next(iter(tds[i - 1].kids("div")), None)
            return None if div is None else div.text()

        country = None
        if len(tds) >= STOCK_COUNTRY_TD:
            img = next((im for d in tds[STOCK_COUNTRY_TD - 1].kids("div")
                        for s in d.kids("span") for im in s.kids("img")), None)
            country = None if img is None else img.attrs.get("title")
        offers.append({"row_pos": pos, "quantity": div_text(STOCK_QUANTITY_TD),
                       "manufacturer": div_text(STOCK_MANUFACTURER_TD),
                       "company": div_text(STOCK_COMPANY_TD), "country": country})
    return {"offers": offers}


# ------------------------------------------------------------ Arrow plumbing

def _page_reader(reader, schema):
    def run(batches):
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema
        arrow_schema = to_arrow_schema(schema)
        for batch in batches:
            out, size = [], 0
            for i in range(batch.num_rows):
                page = batch.slice(i, 1).to_pylist()[0]
                parsed = reader(page["html"], page["url"])
                row = {k: page[k] for k in ("snap_id", "crawl_id", "subject", "seq", "url",
                                            "captured_at")}
                row.update(parsed)
                out.append(row)
                size += len(page["html"] or "")
                if size >= PORTION_CHARS:
                    yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)
                    out, size = [], 0
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)
    return run


def _read_pages(pages: DataFrame, reader, schema) -> DataFrame:
    return pages.select(*_PAGE_IN).mapInArrow(_page_reader(reader, schema), schema)


def read_search_pages(pages: DataFrame) -> DataFrame:
    return _read_pages(pages, read_search_page, SEARCH_SCHEMA)


def read_listing_pages(pages: DataFrame) -> DataFrame:
    return _read_pages(pages, read_listing_page, LISTING_SCHEMA)


def read_stock_pages(pages: DataFrame) -> DataFrame:
    return _read_pages(pages, read_stock_page, STOCK_SCHEMA)


# ------------------------------------------------------------- Spark side

def extract_categories(search_pages: DataFrame) -> DataFrame:
    """Found category links with their paired count labels, one row per link.

    The i-th link takes the i-th label; a link without one has a null count
    and surplus labels are dropped."""
    parsed = read_search_pages(search_pages)
    links = parsed.select("snap_id", "crawl_id", F.col("subject").alias("manufacturer"),
                          "labels", "captured_at",
                          F.posexplode("links").alias("_i", "_link"))
    label = F.try_element_at(F.col("labels"), F.col("_i") + 1)
    return (links.select("snap_id", "crawl_id", (F.col("_i") + 1).cast("int").alias("link_pos"),
                         "manufacturer", clean_text(F.col("_link.text")).alias("name"),
                         F.col("_link.url").alias("url"), label.alias("label"),
                         parse_count(label).alias("num_of_products"), "captured_at")
            .dropDuplicates(["snap_id", "link_pos"]))


def category_labels(search_pages: DataFrame) -> DataFrame:
    """Every count label of the search pages with its parsed number."""
    parsed = read_search_pages(search_pages)
    return (parsed.select("snap_id", F.posexplode("labels").alias("_i", "label"))
            .select("snap_id", (F.col("_i") + 1).cast("int").alias("label_pos"), "label",
                    parse_count("label").alias("num_of_products"))
            .dropDuplicates(["snap_id", "label_pos"]))


def _cell_value(cell):
    divs = F.transform(cell["divs"], lambda d: clean_text(d))
    return F.when(F.size(F.coalesce(cell["divs"], F.array())) > 0, F.array_join(divs, "\n")) \
        .otherwise(clean_text(cell["text"]))


def _header_map(headers, cells):
    """Header -> cell map; a repeated header keeps its last cell."""
    entries = F.arrays_zip(F.transform(headers, lambda h: clean_text(h)).alias("key"),
                           F.transform(cells, _cell_value).alias("value"))
    last_only = F.filter(entries, lambda e, i: ~F.exists(
        F.slice(entries, i + 2, F.greatest(F.size(entries) - i - 1, F.lit(0))),
        lambda later: later["key"] == e["key"]))
    return F.map_from_entries(last_only)


def extract_listing_rows(listing_pages: DataFrame) -> DataFrame:
    """Header-keyed rows of listing pages with their product fields.

    Rows whose cell count differs from the header count are dropped; a page
    without headers has no rows. Product fields are null where the row has no
    product cell and '' where the cell lacks the element."""
    parsed = read_listing_pages(listing_pages)
    rows = parsed.select("snap_id", "crawl_id", "subject", "seq", "has_next", "headers",
                         "captured_at", F.explode("rows").alias("_r"))
    rows = rows.where((F.size("headers") > 0) & (F.size("_r.cells") == F.size("headers")))
    p = F.col("_r.product")
    return (rows.select(
        "snap_id", "crawl_id", "subject", "seq", F.col("_r.row_pos").alias("row_pos"),
        "has_next", _header_map(F.col("headers"), F.col("_r.cells")).alias("attrs"),
        p["product_id"].alias("product_id"),
        clean_text(p["product_model"]).alias("product_model"),
        clean_text(p["product_name"]).alias("product_name"),
        p["product_url"].alias("product_url"), p["specs_url"].alias("specs_url"),
        p["image_url"].alias("image_url"), F.col("_r.supplier_url").alias("supplier_url"),
        "captured_at")
        .dropDuplicates(["snap_id", "row_pos"]))


def extract_stock_offers(stock_pages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Offer rows of broker stock pages, texts cleaned; the part is the page subject.

    With ``dedupe`` false, copies of a page give repeated rows; callers that
    partition by run and part anyway deduplicate there without a shuffle of
    their own."""
    parsed = read_stock_pages(stock_pages)
    o = F.col("_o")
    out = (parsed.select("snap_id", "crawl_id", F.col("subject").alias("part_id"), "seq",
                         "captured_at", F.explode("offers").alias("_o"))
           .select("snap_id", "crawl_id", "part_id", o["row_pos"].alias("row_pos"),
                    *[clean_text(o[c]).alias(c) for c in ("quantity", "manufacturer",
                                                          "company", "country")],
                    "seq", "captured_at"))
    return out.dropDuplicates(["snap_id", "row_pos"]) if dedupe else out


def _chart_records() -> F.Column:
    """The ``{...}`` groups in the payload of a chart page; null without a payload."""
    html = F.col("html")
    start = F.expr(f"locate('{CHART_START}', html)")
    body_from = start + F.lit(len(CHART_START))
    end = F.expr(f"locate('{CHART_END}', html, locate('{CHART_START}', html) + {len(CHART_START)})")
    payload = F.when((start > 0) & (end > 0), html.substr(body_from, end - body_from))
    return F.regexp_extract_all(payload, F.lit(r"\{[^{}]*\}"), 0)


def charts_of_pages(chart_pages: DataFrame) -> DataFrame:
    """Every chart page with its points that have a day and a count, in one array ``_points`` sorted by day and position."""
    fields = F.transform(F.coalesce(_chart_records(), F.array().cast("array<string>")), chart_record_fields)
    points = F.transform(fields, lambda f, i: F.struct(f["day"].alias("day"), i.alias("point_pos"), f["searches"].alias("searches")))
    usable = F.filter(points, lambda p: p["day"].isNotNull() & p["searches"].isNotNull())
    return chart_pages.select("snap_id", "crawl_id", F.col("subject").alias("part_id"), "seq", "captured_at",
                              F.sort_array(usable).alias("_points"))


def extract_demand_series(chart_pages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Daily search points cut out of chart pages, with Spark expressions only.

    The payload lies between the first ``"_dataSource":"[`` and the next
    ``,"_layout"``; records are its ``{...}`` groups. In a record the part ends
    at the first comma, the count follows the last comma and the date
    ``new Date(y, m, d, ...)`` lies between, with a zero-based month."""
    pages = chart_pages.select("snap_id", "crawl_id", F.col("subject").alias("part_id"), "seq",
                               "captured_at",
                               _chart_records().alias("_recs"))
    # The outer form keeps the optimizer from re-evaluating the payload
    # extraction in an inferred "array not empty" filter.
    recs = (pages.select("snap_id", "crawl_id", "part_id", "seq", "captured_at",
                         F.posexplode_outer("_recs").alias("point_pos", "_rec"))
            .where(F.col("_rec").isNotNull()))
    out = (recs.withColumn("_f", chart_record_fields("_rec"))
           .select("snap_id", "crawl_id", "part_id", F.col("point_pos").cast("int"),
                   "_f.chart_part", "_f.day", "_f.searches", "seq", "captured_at"))
    err = F.concat_ws(",", F.when(F.col("day").isNull(), F.lit("date")),
                      F.when(F.col("searches").isNull(), F.lit("count")))
    out = out.withColumn("error", F.when(err != "", err))
    return out.dropDuplicates(["snap_id", "point_pos"]) if dedupe else out
