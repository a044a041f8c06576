"""What to capture next, and whether captured pages still yield what they should."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partpulse.operators import catalog as cat
from partpulse.operators import extract as ex
from partpulse.operators.suspects import keep_listed
from partpulse.sources.tables import PAGE_KINDS


def capture_work_list(manufacturers: DataFrame, categories: DataFrame, watch_parts: DataFrame, snapshots: DataFrame,
                      as_of: dt.date, max_age: int) -> DataFrame:
    """Searches, listings and parts never captured, unfinished, or last captured over ``max_age`` days before ``as_of``.

    A listing counts as captured by crawls that reach their last page."""
    sources = {"search": manufacturers.select("manufacturer"), "listing": categories.select("url"), "stock": watch_parts.select("part_id")}
    wanted = reduce(DataFrame.unionByName, (table.toDF("subject").where("subject is not null").distinct().select(F.lit(kind).alias("kind"), "subject")
                                            for kind, table in sources.items()))
    listed = keep_listed(snapshots.where("kind = 'listing'"), "subject", categories.select(F.col("url").alias("subject")))
    rows = ex.extract_listing_rows(listed).select("crawl_id", "seq", "row_pos", "product_id", "has_next")
    complete = (cat.classify_pages(cat.summarize_pages(cat.dedupe_rows(rows))).where("end_seq is not null")
                .select("crawl_id").distinct().withColumn("complete", F.lit(True)))
    crawls = (snapshots.where(F.col("kind").isin(*sources)).groupBy("kind", "subject", "crawl_id").agg(F.max("captured_at").alias("captured_at"))
              .join(complete, "crawl_id", "left"))
    good = F.when((F.col("kind") != "listing") | F.col("complete"), F.to_date("captured_at"))
    seen = crawls.groupBy("kind", "subject").agg(F.max(good).alias("last_good"), F.count("*").alias("crawls"))
    oldest = F.lit(as_of - dt.timedelta(days=max_age))
    reason = (F.when(F.col("crawls").isNull(), "never").when(F.col("last_good").isNull(), "unfinished")
              .when(F.col("last_good") < oldest, "old"))
    return (wanted.join(seen, ["kind", "subject"], "left").withColumn("reason", reason).where("reason is not null")
            .select("kind", "subject", "reason", "last_good", F.coalesce("crawls", F.lit(0)).cast("bigint").alias("crawls")))


def extraction_health(snapshots: DataFrame) -> DataFrame:
    """Per page kind and capture day: pages, pages without rows, rows and faulty rows."""
    of = lambda kind: snapshots.where(F.col("kind") == kind)
    found = [
        ex.extract_categories(of("search")).select("snap_id", F.col("num_of_products").isNull().alias("faulty")),
        ex.extract_listing_rows(of("listing")).select("snap_id", (F.coalesce("product_id", F.lit("")) == "").alias("faulty")),
        ex.extract_stock_offers(of("stock")).select("snap_id", (F.coalesce("quantity", F.lit("")) == "").alias("faulty")),
        ex.extract_demand_series(of("chart")).select("snap_id", F.col("error").isNotNull().alias("faulty")),
    ]
    per_page = reduce(DataFrame.unionByName, found).groupBy("snap_id").agg(F.count("*").alias("rows"), F.count_if("faulty").alias("faulty_rows"))
    pages = (snapshots.where(F.col("kind").isin(*PAGE_KINDS)).select("snap_id", "kind", F.to_date("captured_at").alias("day"))
             .dropDuplicates(["snap_id"]))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    return pages.join(per_page, "snap_id", "left").groupBy("kind", "day").agg(
        F.count("*").alias("pages"), F.count_if(F.col("rows").isNull()).alias("empty_pages"), total("rows"), total("faulty_rows"))
