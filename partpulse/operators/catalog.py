"""Catalog building from listing rows.

A listing crawl (``crawl_id``) is the sequence of pages (``seq``) captured from
one start URL. Each page carries body rows (``row_pos``) with header-keyed
cells (``attrs``) and product fields. The rules that turn rows into catalog
entries:

* identical rows count once;
* a page's id list is its product ids sorted by code point, repeats kept;
* a page is accepted when it has no row without a product cell (null id),
  its list is non-empty, and the list differs from the most recent accepted
  page's. Since a rejected page always equals the last accepted one, this is a
  comparison with the previous eligible page, which a window can express;
* the crawl ends at the first accepted page without a Next button; later pages
  are ignored and a crawl that never ends yields nothing;
* among the accepted rows up to the end, the last seen row per product id
  (greatest ``(seq, row_pos)``) wins; all empty ids are one product.

Copies are dropped map-side first (partial aggregation), so a row stored many
times is reduced before it moves. Rows are then joined to their page's
acceptance on the page key ``(crawl_id, seq)`` and grouped by product; only the
one-row-per-page summary is shuffled by crawl for the page window. No step
gathers a whole crawl's rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partpulse.functions.text import coerce_price

PAGE = ["crawl_id", "seq"]
ROW = ["crawl_id", "seq", "row_pos"]
PRODUCT = ["crawl_id", "product_id"]

# Listing headers the catalog keeps, with our column names.
CATALOG_HEADERS = {
    "mfr_part": "Mfr Part #",
    "price_text": "Price",
    "part_status": "Part Status",
    "supplier": "Supplier",
}
MANUFACTURER_HEADER = "Manufacturer"
STOCK_HEADER = "Stock"


def attr(name: str) -> F.Column:
    """A cell of the row's ``attrs`` map; null when the header is absent."""
    return F.try_element_at(F.col("attrs"), F.lit(name))


def dedupe_rows(rows: DataFrame) -> DataFrame:
    """One copy of each row. Copies are dropped map-side before the shuffle,
    so a row stored many times never piles up in one task."""
    return rows.dropDuplicates(ROW)


def summarize_pages(rows: DataFrame) -> DataFrame:
    """Per page: sorted id list (nulls left out), null-id flag, Next flag, rows."""
    return rows.groupBy(*PAGE).agg(
        F.array_sort(F.collect_list("product_id")).alias("product_ids"),
        F.bool_or(F.col("product_id").isNull()).alias("has_null_id"),
        F.bool_or(F.col("has_next")).alias("has_next"),
        F.count(F.lit(1)).alias("rows"))


def classify_pages(pages: DataFrame) -> DataFrame:
    """Add ``eligible``, ``accepted`` and the crawl's ``end_seq`` to page summaries."""
    eligible = (~F.col("has_null_id")) & (F.size("product_ids") > 0)
    by_crawl = Window.partitionBy("crawl_id").orderBy("seq")
    before = by_crawl.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("crawl_id")
    prev = F.last(F.when(F.col("eligible"), F.col("product_ids")), ignorenulls=True).over(before)
    classified = (pages.withColumn("eligible", eligible)
              .withColumn("_prev", prev)
              .withColumn("accepted", F.col("eligible")
                          & (F.col("_prev").isNull() | (F.col("_prev") != F.col("product_ids"))))
              .drop("_prev"))
    return classified.withColumn(
        "end_seq", F.min(F.when(F.col("accepted") & ~F.col("has_next"), F.col("seq"))).over(whole))


def drop_stale_pages(rows: DataFrame) -> DataFrame:
    """Acceptance flag of every listing page."""
    return classify_pages(summarize_pages(dedupe_rows(rows))).select(*PAGE, "accepted")


def complete_rows(rows: DataFrame) -> DataFrame:
    """Deduplicated rows of accepted pages up to each crawl's end, with ``end_seq``.

    ``rows`` may carry any extra columns; they are kept.
    """
    deduped = dedupe_rows(rows)
    pages = classify_pages(summarize_pages(deduped))
    kept_pages = (pages.where(F.col("accepted") & (F.col("seq") <= F.col("end_seq")))
                  .select(*PAGE, "end_seq"))
    return deduped.join(kept_pages, PAGE)


def latest_products(kept: DataFrame) -> DataFrame:
    """One row per product id of each crawl: the greatest ``(seq, row_pos)`` wins."""
    cols = [c for c in kept.columns if c not in PRODUCT]
    best = F.max_by(F.struct(*cols), F.struct("seq", "row_pos"))
    return kept.groupBy(*PRODUCT).agg(best.alias("_r")).select(*PRODUCT, "_r.*")


def project_catalog(latest: DataFrame, extra=()) -> DataFrame:
    """Catalog columns from the winning rows; the price is read when plain.
    ``extra`` names further columns of the winning rows to keep."""
    return latest.select(
        *PRODUCT,
        attr(CATALOG_HEADERS["mfr_part"]).alias("mfr_part"),
        "product_model", "product_name",
        coerce_price(attr(CATALOG_HEADERS["price_text"])).alias("price"),
        attr(CATALOG_HEADERS["price_text"]).alias("price_text"),
        attr(CATALOG_HEADERS["part_status"]).alias("part_status"),
        attr(CATALOG_HEADERS["supplier"]).alias("supplier"),
        *extra)


def catalog_from_rows(rows: DataFrame) -> DataFrame:
    """Catalog rows of complete crawls from listing rows."""
    cols = ["crawl_id", "seq", "row_pos", "has_next", "attrs", "product_id",
            "product_model", "product_name"]
    return project_catalog(latest_products(complete_rows(rows.select(*cols)).drop("end_seq")))


def crawl_report(rows: DataFrame) -> DataFrame:
    """Per crawl: pages, accepted, stale, null-id pages, completion and yield.

    The yield is counted from the id lists of the accepted pages up to the
    end, which the page window has already brought together per crawl, so
    no row is shuffled again to count products."""
    cols = ["crawl_id", "seq", "row_pos", "has_next", "product_id"]
    pages = classify_pages(summarize_pages(dedupe_rows(rows.select(*cols))))
    kept_ids = (pages.where(F.col("accepted") & (F.col("seq") <= F.col("end_seq")))
                .select("crawl_id", F.explode("product_ids").alias("product_id")))
    products = kept_ids.groupBy("crawl_id").agg(F.count_distinct("product_id").alias("products"))
    per_crawl = pages.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if("accepted").alias("accepted"),
        F.count_if(F.col("eligible") & ~F.col("accepted")).alias("stale"),
        F.count_if("has_null_id").alias("null_id_pages"),
        F.min("end_seq").alias("end_seq"),
        F.sum("rows").alias("rows"))
    return (per_crawl.join(products, "crawl_id", "left")
            .select("crawl_id", "pages", "accepted", "stale", "null_id_pages",
                    F.col("end_seq").isNotNull().alias("complete"), "end_seq",
                    F.coalesce("products", F.lit(0)).cast("bigint").alias("products"), "rows"))


def repriced_products(kept: DataFrame) -> DataFrame:
    """Products of complete crawls shown at two or more price texts.

    First one row per (product, price text) with its first and last position,
    then one row per product; null is a price value of its own."""
    priced = (kept.where(F.col("product_id") != "")
              .withColumn("price_text", attr(CATALOG_HEADERS["price_text"])))
    pos = F.struct("seq", "row_pos")
    per_price = priced.groupBy(*PRODUCT, "price_text").agg(
        F.min(pos).alias("first_pos"), F.max(pos).alias("last_pos"))
    firsts = F.array_sort(F.collect_list(F.struct(F.col("first_pos"), F.col("price_text"))))
    return (per_price.groupBy(*PRODUCT).agg(
                F.count(F.lit(1)).alias("_n"),
                firsts.alias("_firsts"),
                F.max_by("price_text", "last_pos").alias("kept_price"))
            .where(F.col("_n") >= 2)
            .select(*PRODUCT, F.transform("_firsts", lambda x: x["price_text"]).alias("prices"),
                    "kept_price"))


def products_in_many_crawls(catalog: DataFrame) -> DataFrame:
    """Product ids stored more than once because several crawls listed them."""
    return (catalog.where(F.col("product_id") != "")
            .groupBy("product_id").agg(
                F.count(F.lit(1)).alias("crawls"),
                F.array_sort(F.collect_list("crawl_id")).alias("crawl_ids"),
                F.array_sort(F.collect_set("product_model")).alias("models"))
            .where(F.col("crawls") >= 2))


def manufacturer_catalog_summary(latest: DataFrame) -> DataFrame:
    """Per listed manufacturer: products, active, obsolete, priced, price range."""
    status = attr(CATALOG_HEADERS["part_status"])
    price = coerce_price(attr(CATALOG_HEADERS["price_text"]))
    return (latest.select(attr(MANUFACTURER_HEADER).alias("manufacturer"),
                          status.alias("_status"), price.alias("_price"))
            .groupBy("manufacturer").agg(
                F.count(F.lit(1)).alias("products"),
                F.count_if(F.col("_status") == "Active").alias("active"),
                F.count_if(F.col("_status") == "Obsolete").alias("obsolete"),
                F.count("_price").alias("priced"),
                F.min("_price").alias("min_price"),
                F.max("_price").alias("max_price")))


def supplier_price_summary(catalog: DataFrame) -> DataFrame:
    """Per supplier of the built catalog: counts and price statistics."""
    return catalog.groupBy("supplier").agg(
        F.count(F.lit(1)).alias("products"),
        F.count("price").alias("priced"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
        F.count_if(F.col("price_text").isNotNull() & F.col("price").isNull()).alias("text_prices"))


def coerce_prices(rows: DataFrame) -> DataFrame:
    """Every distinct price text of the listings with its number, if plain."""
    texts = rows.select(attr(CATALOG_HEADERS["price_text"]).alias("price_text")).where(
        F.col("price_text").isNotNull()).distinct()
    return texts.select("price_text", coerce_price("price_text").alias("price"))
