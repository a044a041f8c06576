"""Stores that go on from run to run: catalogs, category links, rated inventory and the manufacturer registry.

The registry is stored as versions, since names are removed too. In all others a run appends what the store does not hold yet and changes nothing in it. A
store that was never written is empty, and a repeated run appends nothing.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from partpulse import schemas
from partpulse.operators import catalog as cat
from partpulse.operators import extract as ex
from partpulse.operators.inventory import OFFER_COLUMNS
from partpulse.operators.registry import add_manufacturers, remove_manufacturers
from partpulse.plans.catalog import ROW_COLUMNS, catalog_with_capture, crawl_rows
from partpulse.plans.discovery import registry_search_pages
from partpulse.sources.csv_sink import append_inventory_csv
from partpulse.sources.keyed import read_near, write_keyed
from partpulse.sources.tables import append_table, path_exists, written
from partpulse.sources.versions import commit_version, latest_version, read_version

CATALOG_VERSIONS = StructType([StructField("doc_id", StringType()), *schemas.CATALOG, StructField("stored_at", TimestampType())])
CATEGORY_LINKS = StructType([
    StructField("snap_id", LongType()), StructField("link_pos", IntegerType()), StructField("run", IntegerType()),
    *[StructField(c, StringType()) for c in ("crawl_id", "manufacturer", "name", "url")], StructField("num_of_products", LongType())])
REGISTRY = StructType([StructField("manufacturer", StringType()), StructField("doc_id", StringType()), StructField("added_in", IntegerType())])
MANUFACTURER_CATALOG = StructType([StructField("manufacturer", StringType()), *schemas.CATALOG])
INVENTORY = StructType([
    *[StructField(c, IntegerType() if c == "row_pos" else StringType()) for c in OFFER_COLUMNS], StructField("rating", DoubleType()),
    StructField("run_at", TimestampType()), StructField("batch", StringType())])


def read_store(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of a store; none if it was never written."""
    return spark.read.schema(schema).parquet(path).select(*schema.names) if path_exists(spark, path) else spark.createDataFrame([], schema)


def document_versions(docs: DataFrame) -> DataFrame:
    """Valid stored documents as catalog versions, dated by their export."""
    nothing = F.lit(None).cast("string")
    return (docs.where("valid").withColumns({"crawl_id": nothing, "product_id": nothing, "stored_at": F.col("exported_at")})
            .select(*CATALOG_VERSIONS.names))


def append_crawled(spark: SparkSession, store: str, rows: DataFrame) -> None:
    """Append the products of complete crawls that the store lacks, dated by their listing row."""
    built = catalog_with_capture(rows).withColumns({"doc_id": F.lit(None).cast("string"), "stored_at": F.col("captured_at")})
    known = read_store(spark, store, CATALOG_VERSIONS).select("crawl_id", "product_id").where("crawl_id is not null")
    append_table(built.join(known, ["crawl_id", "product_id"], "left_anti").select(*CATALOG_VERSIONS.names), store)


def newest_versions(versions: DataFrame) -> DataFrame:
    """Per model the version stored last, with the number of versions; an unknown date is the oldest.

    Of equal dates, crawled rows come before documents, then the greatest ids win."""
    columns = [c for c in CATALOG_VERSIONS.names if c != "product_model"]
    order = F.struct("stored_at", F.col("crawl_id").isNotNull(), "crawl_id", "product_id", "doc_id")
    return (versions.where("product_model != ''").groupBy("product_model")
            .agg(F.max_by(F.struct(*columns), order).alias("_v"), F.count("*").alias("versions"))
            .select("product_model", *[f"_v.{c}" for c in ("doc_id", "crawl_id", "product_id", "stored_at", "mfr_part", "product_name",
                                                           "price", "price_text", "part_status", "supplier")], "versions"))


def discovery_runs(search_pages: DataFrame) -> DataFrame:
    """``crawl_id`` and ``run``, the place of every run in the order of first captures.

    Runs are numbered within their day and days by their totals, so no task sees all runs."""
    runs = search_pages.groupBy("crawl_id").agg(F.min("captured_at").alias("started")).withColumn("day", F.to_date("started"))
    days = runs.groupBy("day").agg(F.count("*").alias("runs"))
    before = F.sum("runs").over(Window.orderBy("day")) - F.col("runs")
    days = days.select(F.col("day").alias("_day"), before.alias("before"))
    place = F.row_number().over(Window.partitionBy("day").orderBy("started", "crawl_id"))
    return (runs.withColumn("place", place).join(days, F.col("day").eqNullSafe(F.col("_day")))
            .select("crawl_id", (F.col("before") + F.col("place")).cast("int").alias("run")))


def append_links(spark: SparkSession, store: str, search_pages: DataFrame, manufacturers: DataFrame) -> None:
    """Append each link of a registered manufacturer from the first run that shows its name, unless it is stored."""
    found = ex.extract_categories(registry_search_pages(search_pages, manufacturers))
    found = written(found.join(discovery_runs(search_pages), "crawl_id").select(*CATEGORY_LINKS.names), "found-links")
    link = ["manufacturer", "name"]
    first = found.groupBy(*link).agg(F.min("run").alias("run"))
    known = read_near(spark, store, CATEGORY_LINKS, "manufacturer", found)
    new = found.join(first, [*link, "run"]).join(known.select(*link), link, "left_anti")
    write_keyed(new.select(*CATEGORY_LINKS.names), store, "manufacturer")


def start_registry(spark: SparkSession, store: str, manufacturers: DataFrame) -> None:
    """Begin a registry with the stored manufacturers, unless there is one."""
    if latest_version(spark, store) < 0:
        commit_version(manufacturers.select("manufacturer", "doc_id", F.lit(0).alias("added_in")), store)


def register_names(spark: SparkSession, store: str, names: DataFrame) -> None:
    """Add each name (column ``manufacturer``) that the registry does not hold exactly, once; ``added_in`` is the new version's number."""
    registry = add_manufacturers(read_version(spark, store, REGISTRY), names)
    commit_version(registry.fillna({"added_in": latest_version(spark, store) + 1}), store)


def unregister_names(spark: SparkSession, store: str, names) -> None:
    """Remove every row whose name is exactly one of ``names``."""
    commit_version(remove_manufacturers(read_version(spark, store, REGISTRY), names), store)


def manufacturer_rows(snapshots: DataFrame, categories: DataFrame, manufacturer: str | None = None) -> DataFrame:
    """Listing rows with the manufacturer whose stored link started their crawl, once for each such manufacturer."""
    links = categories.where("url is not null and manufacturer is not null").select(F.col("url").alias("subject"), "manufacturer").distinct()
    if manufacturer is not None:
        links = links.where(F.col("manufacturer") == manufacturer)
    return crawl_rows(snapshots, categories, manufacturer).join(links, "subject")


def append_manufacturer_catalogs(spark: SparkSession, store: str, rows: DataFrame) -> None:
    """Append the products of complete crawls that the store does not hold, with their manufacturer.

    The result is that of one run for each manufacturer in the order of their names: a crawl that several
    manufacturers' links started belongs to the first whose rows complete it."""
    owned = rows.withColumn("crawl_id", F.struct("manufacturer", "crawl_id"))
    built = cat.catalog_from_rows(owned.select(*ROW_COLUMNS)).withColumns({"manufacturer": F.col("crawl_id.manufacturer"), "crawl_id": F.col("crawl_id.crawl_id")})
    built = written(built.select(*MANUFACTURER_CATALOG.names), "manufacturer-catalogs")
    first = built.groupBy("crawl_id").agg(F.min("manufacturer").alias("manufacturer"))
    known = read_store(spark, store, MANUFACTURER_CATALOG).select("crawl_id")
    append_table(built.join(first, ["crawl_id", "manufacturer"], "left_semi").join(known, "crawl_id", "left_anti"), store)


def read_inventory(spark: SparkSession, store: str) -> DataFrame:
    """All offers of an inventory store."""
    return read_store(spark, os.path.join(store, "offers"), INVENTORY)


def append_inventory(spark: SparkSession, store: str, rated: DataFrame, captures: DataFrame) -> None:
    """Append the rated offers of runs and parts that the store does not hold, to its table and to its headerless CSV.

    ``run_at`` is the latest ``captured_at`` of the run in ``captures``. Each run's rows are a batch, and a log
    names the batches whose lines are in the CSV. Lines that a stopped run left out are written by the next one."""
    runs = captures.groupBy("crawl_id").agg(F.max("captured_at").alias("run_at"))
    known = read_inventory(spark, store).select("crawl_id", "part_id").distinct()
    new = rated.join(known, ["crawl_id", "part_id"], "left_anti").join(runs, "crawl_id", "left").withColumn("batch", F.lit(f"b{uuid.uuid4().hex[:12]}"))
    new.select(*INVENTORY.names).write.mode("append").partitionBy("batch").parquet(os.path.join(store, "offers"))
    log, schema = os.path.join(store, "csv_log"), StructType([INVENTORY["batch"]])
    missing = read_inventory(spark, store).select("batch").distinct().join(read_store(spark, log, schema), "batch", "left_anti")
    for row in missing.collect():  # this run's batch, and that of a run that was stopped
        append_inventory_csv(read_inventory(spark, store).where(F.col("batch") == row.batch), os.path.join(store, "inventory_csv"))
        append_table(spark.createDataFrame([row], schema).coalesce(1), log)


def newest_inventory(offers: DataFrame) -> DataFrame:
    """Per part all offers of its newest run, with the number of runs stored for it.

    The newest run is the one captured last; one without a time is the oldest, and the greatest ``crawl_id`` wins ties."""
    runs = offers.groupBy("part_id", "crawl_id").agg(F.max("run_at").alias("run_at"))
    newest = runs.groupBy("part_id").agg(F.max_by("crawl_id", F.struct("run_at", "crawl_id")).alias("crawl_id"), F.count("*").alias("runs"))
    return offers.join(newest, ["part_id", "crawl_id"]).select("part_id", "row_pos", "crawl_id", "run_at", "quantity", "manufacturer", "company", "country", "rating", "runs")
