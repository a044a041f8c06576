"""Catalog jobs: from listing crawls (pages or extracted rows) to catalog rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partpulse.operators import catalog as cat
from partpulse.operators import extract as ex
from partpulse.operators.registry import category_urls
from partpulse.sources.tables import written

ROW_COLUMNS = ["crawl_id", "seq", "row_pos", "has_next", "attrs", "product_id",
               "product_model", "product_name", "captured_at"]


def start_urls(categories: DataFrame, manufacturer: str | None = None) -> DataFrame:
    """Distinct stored listing URLs (of one manufacturer, or all), as ``subject``."""
    return (category_urls(categories, manufacturer).where(F.col("url").isNotNull())
            .select(F.col("url").alias("subject")).distinct())


def crawl_pages(snapshots: DataFrame, categories: DataFrame, manufacturer: str | None = None) -> DataFrame:
    """Listing pages whose crawl started at a stored category URL."""
    listing = snapshots.where(F.col("kind") == "listing")
    return listing.join(start_urls(categories, manufacturer), "subject", "left_semi")


def crawl_rows(snapshots: DataFrame, categories: DataFrame,
               manufacturer: str | None = None) -> DataFrame:
    """Extracted rows of the crawls of stored category URLs.

    The restriction to stored URLs is applied to the extracted rows, not the
    pages: the start URLs grow with the store, and if they are too many to
    broadcast the semi-join shuffles rows instead of page bodies. The rows are
    written once, since catalogs use them several times and pages are slow to read."""
    listing = snapshots.where(F.col("kind") == "listing")
    if manufacturer is not None:
        # Few pages qualify; prune them before parsing.
        listing = listing.join(start_urls(categories, manufacturer), "subject", "left_semi")
    rows = ex.extract_listing_rows(listing)
    return written(rows.join(start_urls(categories, manufacturer), "subject", "left_semi"), "listing-rows")


def build_catalog(snapshots: DataFrame, categories: DataFrame,
                  manufacturer: str | None = None) -> DataFrame:
    """Catalog rows of complete crawls of the stored category links."""
    rows = crawl_rows(snapshots, categories, manufacturer)
    return cat.catalog_from_rows(rows.select(*ROW_COLUMNS))


def catalog_with_capture(rows: DataFrame) -> DataFrame:
    """Catalog rows plus the capture time of each winning listing row."""
    kept = cat.complete_rows(rows.select(*ROW_COLUMNS)).drop("end_seq")
    return cat.project_catalog(cat.latest_products(kept), extra=["captured_at"])


def store_catalog(catalog: DataFrame, store_path: str) -> None:
    """Append catalog rows to the catalog store (no uniqueness check)."""
    catalog.write.mode("append").parquet(store_path)


def catalog_price_moves(rows: DataFrame) -> DataFrame:
    """Price of each product id in every complete crawl that lists it, with the
    previous crawl's price (crawls ordered by the capture of the winning row,
    then crawl id) and the change; the first crawl of a product has no row.

    The window runs over one catalog row per crawl of a product."""
    from pyspark.sql import Window
    cat_rows = catalog_with_capture(rows).where(F.col("product_id") != "")
    w = Window.partitionBy("product_id").orderBy("captured_at", "crawl_id")
    return (cat_rows
            .withColumn("prev_crawl_id", F.lag("crawl_id").over(w))
            .withColumn("prev_price_text", F.lag("price_text").over(w))
            .withColumn("prev_price", F.lag("price").over(w))
            .where(F.col("prev_crawl_id").isNotNull())
            .select("product_id", "crawl_id", "prev_crawl_id", "price_text", "prev_price_text",
                    "price", "prev_price", (F.col("price") - F.col("prev_price")).alias("change")))


def category_crawl_yield(snapshots: DataFrame, categories: DataFrame) -> DataFrame:
    """Per stored listing URL with a complete crawl: the newest complete crawl,
    the products it yielded and the count label stored for the URL (from the
    most recently found stored row), with their ratio."""
    rows = crawl_rows(snapshots, categories)
    crawls = rows.groupBy("crawl_id").agg(F.max("subject").alias("url"),
                                          F.max("captured_at").alias("captured_max"))
    built = cat.catalog_from_rows(rows.select(*ROW_COLUMNS)).groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("products"))
    newest = (crawls.join(built, "crawl_id")
              .groupBy("url").agg(F.max_by(F.struct("crawl_id", "products"),
                                           F.struct("captured_max", "crawl_id")).alias("_c"))
              .select("url", "_c.crawl_id", "_c.products"))
    stored = (categories.where(F.col("url").isNotNull()).groupBy("url")
              .agg(F.max_by("num_of_products", F.struct(F.col("found_at").isNotNull(),
                                                        "found_at", "doc_id")).alias("stored_count")))
    return (newest.join(stored, "url")
            .select("url", "crawl_id", "products", "stored_count",
                    F.try_divide(F.col("products").cast("double"), F.col("stored_count"))
                    .alias("coverage")))
