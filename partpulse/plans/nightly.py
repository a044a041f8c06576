"""The whole project night after night: links, catalog and inventory, each in a store that goes on.

A crawl belongs to the night of its last capture. Nights need not be run one by
one: a pass adds all nights whose pages were captured since the last one, with the
result of running them in turn. A link counts for the first night that shows it, a
listing only if its start URL was stored by its own night. A pass over nights that are
stored adds nothing, and one after a stopped pass adds what is missing.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StructField, StructType

from partpulse import schemas
from partpulse.operators import catalog as cat
from partpulse.operators import extract as ex
from partpulse.plans.catalog import ROW_COLUMNS
from partpulse.plans.discovery import as_category_documents, found_links
from partpulse.plans.inventory import rate_inventory
from partpulse.plans.stores import INVENTORY, read_store
from partpulse.sources.tables import append_table, path_exists, written

_NIGHT = StructField("night", DateType())
#: The stores in a folder, by name. Links stored before the first night have no night.
STORES = {"links": StructType([*schemas.CATEGORIES, _NIGHT]), "products": StructType([*schemas.CATALOG, _NIGHT]),
          "offers": StructType([*INVENTORY.fields[:7], StructField("rating", DoubleType()), _NIGHT])}


def _read(spark: SparkSession, store: str, name: str) -> DataFrame:
    return read_store(spark, os.path.join(store, name), STORES[name])


def _append(rows: DataFrame, store: str, name: str) -> None:
    append_table(rows.select(*STORES[name].names), os.path.join(store, name))


def crawl_nights(snapshots: DataFrame) -> DataFrame:
    """``crawl_id`` and ``night``, the day of its latest capture."""
    return snapshots.groupBy("crawl_id").agg(F.to_date(F.max("captured_at")).alias("night"))


def append_links(spark: SparkSession, store: str, snapshots: DataFrame, manufacturers: DataFrame, nights: DataFrame) -> None:
    """Add the links of registered manufacturers that the store lacks, all copies from the first night that shows them."""
    link = ["manufacturer", "name"]
    new = found_links(snapshots, manufacturers).join(nights, "crawl_id").join(_read(spark, store, "links").select(*link), link, "left_anti")
    new = written(new, "nightly-links")
    first = new.groupBy(*link).agg(F.min("night").alias("night")).select(*(F.col(c).alias(f"_{c}") for c in (*link, "night")))
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*link, "night")))
    kept = new.join(first, same, "left_semi")
    _append(as_category_documents(kept, ["night"]), store, "links")


def append_products(spark: SparkSession, store: str, snapshots: DataFrame, nights: DataFrame) -> None:
    """Add the products of complete crawls that the store lacks and whose start URL was stored by their night."""
    urls = _read(spark, store, "links").where("url is not null").groupBy(F.col("url").alias("subject")).agg(
        F.min(F.coalesce("night", F.lit("0001-01-01").cast("date"))).alias("since"))
    rows = ex.extract_listing_rows(snapshots.where("kind = 'listing'")).join(nights, "crawl_id")
    rows = written(rows.join(urls, "subject").where("since <= night").select(*ROW_COLUMNS), "nightly-rows")
    known = _read(spark, store, "products").select("crawl_id")
    _append(cat.catalog_from_rows(rows).join(known, "crawl_id", "left_anti").join(nights, "crawl_id"), store, "products")


def append_offers(spark: SparkSession, store: str, snapshots: DataFrame, watch_parts: DataFrame, nights: DataFrame) -> None:
    """Add the rated offers of runs and parts that the store lacks."""
    known = _read(spark, store, "offers").select("crawl_id", "part_id").distinct()
    _append(rate_inventory(snapshots, watch_parts).join(known, ["crawl_id", "part_id"], "left_anti").join(nights, "crawl_id"), store, "offers")


def nightly_update(spark: SparkSession, store: str, snapshots: DataFrame, manufacturers: DataFrame, categories: DataFrame,
                   watch_parts: DataFrame) -> DataFrame:
    """Continue the stores, and report for every night what it added and what each store then held.

    A new store of links starts with ``categories``."""
    if not path_exists(spark, os.path.join(store, "links", "_SUCCESS")):
        _append(categories.withColumn("night", F.lit(None).cast("date")), store, "links")
    nights = written(crawl_nights(snapshots), "nights")
    append_links(spark, store, snapshots, manufacturers, nights)
    append_products(spark, store, snapshots, nights)
    append_offers(spark, store, snapshots, watch_parts, nights)
    report = nights.select("night").distinct()
    until = Window.orderBy("night")  # one row a night
    for name in STORES:
        added = _read(spark, store, name).groupBy(F.col("night").alias("_night")).agg(F.count("*").alias(f"new_{name}"))
        before = added.where("_night is null").select(F.col(f"new_{name}").alias("n")).first()
        report = (report.join(added, F.col("night") == F.col("_night"), "left").drop("_night").fillna(0, [f"new_{name}"])
                  .withColumn(f"all_{name}", F.sum(f"new_{name}").over(until) + F.lit(before.n if before else 0)))
    return report.select("night", *(f"new_{name}" for name in STORES), *(f"all_{name}" for name in STORES))
