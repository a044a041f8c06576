"""Streaming jobs: pages or listing rows arriving as Parquet files.

Each job reads its table as a file stream, processes every micro-batch with
the same operators as the batch jobs, and keeps its checkpoint and state under
a folder of the session's checkpoint root. The registered functions run the
stream until all present files are read (``availableNow``) and return the
current result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType)

from partpulse import schemas
from partpulse.operators import catalog as cat
from partpulse.operators import demand as dm
from partpulse.operators import extract as ex
from partpulse.operators.registry import new_categories
from partpulse.plans import discovery
from partpulse.plans.inventory import newest_page_only
from partpulse.plans.stores import read_store
from partpulse.session import fresh_dir, use_table_time_zone
from partpulse.shipping import ship_package
from partpulse.sources.keyed import read_near, write_keyed
from partpulse.sources.tables import path_exists, read_table, stream_table
from partpulse.streaming.incremental import KeyedRecompute, bucket_of

PAGE_SCORE_COLUMNS = ["crawl_id", "part_id", "as_of", "dormant", "rating"]
PAGE_SCORE_SCHEMA = StructType([
    StructField("crawl_id", StringType()), StructField("part_id", StringType()),
    StructField("as_of", DateType()), StructField("dormant", BooleanType()),
    StructField("rating", DoubleType())])


def _run(query_writer, checkpoint: str) -> None:
    q = (query_writer.option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


# ---------------------------------------------------------------- catalog

def catalog_stream(rows: DataFrame, state_dir: str):
    """Writer of the streaming catalog build; returns (writer, handler)."""
    handler = KeyedRecompute(state_dir, ["crawl_id"],
                             lambda staged: cat.catalog_from_rows(staged))
    cols = ["crawl_id", "seq", "row_pos", "has_next", "attrs", "product_id",
            "product_model", "product_name"]
    return rows.select(*cols).writeStream.foreachBatch(handler), handler


def run_catalog_stream(spark: SparkSession, folder: str, state_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the catalog stream over the listing rows folder until all present
    files are read, keeping state in ``state_dir``; returns the current catalog."""
    rows = stream_table(spark, folder, "listing_rows", max_files_per_trigger)
    writer, handler = catalog_stream(rows, state_dir)
    _run(writer, os.path.join(state_dir, "_checkpoint"))
    return handler.current(spark, schemas.CATALOG)


def stream_catalog_build(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog kept current while listing rows arrive."""
    ship_package(spark)
    use_table_time_zone(spark)
    return run_catalog_stream(spark, folder, fresh_dir(spark, "stream-catalog"))


# ----------------------------------------------------------------- demand

def _new_chart_rows(batch: DataFrame, handler: KeyedRecompute, batch_id: int) -> DataFrame:
    """Usable points and one marker per page of the batch's chart pages that
    earlier batches have not staged (a page stored twice is read once)."""
    spark = batch.sparkSession
    pages = batch.where(F.col("kind") == "chart")
    before = handler.staged_before(spark, batch_id)
    if before is not None:
        # Copies of a page share its run and part, hence its bucket: only the
        # buckets this batch touches are read.
        buckets = [r[0] for r in pages.select(bucket_of(["crawl_id", "subject"]))
                   .distinct().collect()]
        seen = before.where(F.col("_bucket").isin(buckets)).select("snap_id").distinct()
        pages = pages.join(seen, "snap_id", "left_anti")
    points = (ex.extract_demand_series(pages).where(F.col("error").isNull())
              .select("snap_id", "seq", *dm.CHART, "point_pos", "day", "searches", "captured_at"))
    markers = (pages.select("snap_id", "seq", "crawl_id", F.col("subject").alias("part_id"),
                            F.lit(None).cast("int").alias("point_pos"),
                            F.lit(None).cast("date").alias("day"),
                            F.lit(None).cast("bigint").alias("searches"), "captured_at")
               .dropDuplicates(["snap_id"]))
    return points.unionByName(markers)


def _score_newest_pages(staged: DataFrame) -> DataFrame:
    """Scores from the newest page (highest seq) of each run and part."""
    pts = (newest_page_only(staged)
           .dropDuplicates([*dm.CHART, "point_pos"])
           .withColumn("as_of", F.to_date("captured_at")))
    return dm.score_points(pts, dm.CHART).select(*PAGE_SCORE_COLUMNS)


def run_demand_stream(spark: SparkSession, folder: str, state_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the chart-rating stream over the captured pages until all present
    files are read, keeping state in ``state_dir``; returns the current ratings."""
    pages = stream_table(spark, folder, "snapshots", max_files_per_trigger)
    handler = KeyedRecompute(state_dir, dm.CHART, _score_newest_pages, prepare=_new_chart_rows)
    _run(pages.where(F.col("kind") == "chart").writeStream.foreachBatch(handler),
         os.path.join(state_dir, "_checkpoint"))
    return handler.current(spark, PAGE_SCORE_SCHEMA)


def stream_demand_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Chart ratings kept current while chart pages arrive."""
    ship_package(spark)
    use_table_time_zone(spark)
    return run_demand_stream(spark, folder, fresh_dir(spark, "stream-demand"))


# ----------------------------------------------------------------- offers

OFFER_COLUMNS = ["snap_id", "crawl_id", "part_id", "row_pos", "quantity", "manufacturer",
                 "company", "country"]
_STORED_OFFERS = StructType([
    StructField("snap_id", LongType()), StructField("crawl_id", StringType()), StructField("part_id", StringType()),
    StructField("row_pos", IntegerType()), *[StructField(c, StringType()) for c in OFFER_COLUMNS[4:]],
    StructField("batch_id", LongType())])


class _OfferBatch:
    """Per batch: the offers of pages that no earlier batch has stored, in a folder of their own.

    Seen pages are known by the ``snap_id`` of the stored offers, so the stream
    keeps no state; a replayed batch writes the same folder again. Copies of a
    page share its run, so only runs that the batch brings are looked up."""

    def __init__(self, table: str):
        self.table = table

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        seen = read_near(batch.sparkSession, self.table, _STORED_OFFERS, "crawl_id", batch).where(F.col("batch_id") < batch_id)
        offers = ex.extract_stock_offers(batch).join(seen.select("snap_id"), "snap_id", "left_anti").select(*OFFER_COLUMNS)
        write_keyed(offers, os.path.join(self.table, f"batch_id={batch_id}"), "crawl_id", "overwrite")


def run_offer_stream(spark: SparkSession, folder: str, out_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Offers of stock pages stored as pages arrive; a page seen in an earlier batch is dropped."""
    pages = stream_table(spark, folder, "snapshots", max_files_per_trigger)
    table = os.path.join(out_dir, "offers")
    _run(pages.where(F.col("kind") == "stock").writeStream.foreachBatch(_OfferBatch(table)), os.path.join(out_dir, "_checkpoint"))
    if not path_exists(spark, table):
        return spark.createDataFrame([], _STORED_OFFERS).drop("batch_id")
    return spark.read.schema(_STORED_OFFERS).parquet(table).select(*OFFER_COLUMNS)


def stream_extract_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Broker offers extracted from stock pages as they arrive."""
    ship_package(spark)
    use_table_time_zone(spark)
    return run_offer_stream(spark, folder, fresh_dir(spark, "stream-offers"))


# -------------------------------------------------------------- discovery

_STORED_LINKS = StructType([*schemas.CATEGORIES, StructField("batch_id", IntegerType())])
_LINK = StructType([_STORED_LINKS["manufacturer"], _STORED_LINKS["name"]])


class _DiscoveryBatch:
    """Per batch: new links of registry manufacturers, appended to the store.

    The store is the category table plus ``appended/batch_id=N``, both by
    manufacturer; a batch compares with what earlier ones stored for its own
    manufacturers and overwrites only its own folder, so a replayed batch
    appends the same rows once."""

    def __init__(self, folder: str, state_dir: str):
        self.folder = folder
        self.known = os.path.join(state_dir, "known")
        self.appended = os.path.join(state_dir, "appended")

    def start(self, spark: SparkSession) -> None:
        """Take the category table over, once. Repeating a copy that was stopped half-way does no harm: names are only looked up."""
        if not path_exists(spark, os.path.join(self.known, "_SUCCESS")):
            write_keyed(read_table(spark, self.folder, "categories").select(*_LINK.names).distinct(), self.known, "manufacturer")

    def store(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Links that were stored before this batch, of manufacturers that may be in it."""
        brought = batch.select(F.col("subject").alias("manufacturer"))
        known, appended = (read_near(batch.sparkSession, path, schema, "manufacturer", brought)
                           for path, schema in ((self.known, _LINK), (self.appended, _STORED_LINKS)))
        return known.unionByName(appended.where(F.col("batch_id") < batch_id).select(*_LINK.names))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        registry = read_table(spark, self.folder, "manufacturers")
        pages = discovery.registry_search_pages(batch, registry)
        found = ex.extract_categories(pages)
        new = new_categories(found, self.store(batch, batch_id))
        write_keyed(discovery.as_category_documents(new), os.path.join(self.appended, f"batch_id={batch_id}"), "manufacturer", "overwrite")


def run_discovery_stream(spark: SparkSession, folder: str, state_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the discovery stream over the captured pages until all present files are read, keeping
    its store in ``state_dir``; returns all links it has appended. The category table is read when the store begins."""
    handler = _DiscoveryBatch(folder, state_dir)
    handler.start(spark)
    pages = stream_table(spark, folder, "snapshots", max_files_per_trigger).where(F.col("kind") == "search")
    _run(pages.writeStream.foreachBatch(handler), os.path.join(state_dir, "_checkpoint"))
    return read_store(spark, handler.appended, _STORED_LINKS)


def stream_category_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """New category links found continuously, appended to the category store
    batch by batch; returns the appended store rows."""
    ship_package(spark)
    use_table_time_zone(spark)
    return run_discovery_stream(spark, folder, fresh_dir(spark, "stream-discovery"))
