"""Runnable jobs: each takes a session and the folder holding the tables.

Every job reads the stored tables with their fixed schemas and returns a
DataFrame (nothing is collected). Jobs that also store results (catalog and
category stores, registry versions, CSV exports, quarantine tables) write
under a fresh folder of the session's checkpoint root and return what they
wrote or computed.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partpulse.operators import catalog as cat
from partpulse.operators import demand as dm
from partpulse.operators import extract as ex
from partpulse.operators import inventory as inv
from partpulse.operators import registry as reg
from partpulse.operators import snapshots as snap
from partpulse.plans import captures
from partpulse.plans import catalog as catalog_plan
from partpulse.plans import discovery
from partpulse.plans import forecast
from partpulse.plans import inventory as inventory_plan
from partpulse.plans import market
from partpulse.plans import nightly
from partpulse.plans import reports
from partpulse.plans import stored
from partpulse.plans import stores
from partpulse.session import fresh_dir, use_page_batches, use_table_time_zone
from partpulse.shipping import ship_package
from partpulse.sources import keyed, tables
from partpulse.sources.csv_sink import append_inventory_csv as write_inventory_csv
from partpulse.sources.csv_sink import read_inventory_csv
from partpulse.sources.saved_pages import read_saved_pages

EXAMPLE_MANUFACTURER = "Kelvara Passives"
EXAMPLE_REMOVED = ("Kelvara Passives", "Oldcastle Micro")


def _t(spark, folder, name):
    ship_package(spark)
    use_table_time_zone(spark)
    return tables.read_table(spark, folder, name)


def _offers(spark, folder):
    ship_package(spark)
    use_table_time_zone(spark)
    return tables.read_offers(spark, folder)


def _charts(spark, folder):
    ship_package(spark)
    use_table_time_zone(spark)
    return tables.read_charts(spark, folder)


def _pages(spark, folder, kinds):
    ship_package(spark)
    use_table_time_zone(spark)
    use_page_batches(spark)
    return tables.read_snapshots(spark, folder, kinds)


# ------------------------------------------------------------------ catalog

def build_catalog(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Catalog of complete crawls of every stored category link, appended to
    the catalog store (a new one unless ``store`` names it) and read back from it."""
    built = catalog_plan.build_catalog(_pages(spark, folder, "listing"), _t(spark, folder, "categories"))
    store = store or os.path.join(fresh_dir(spark, "catalog-store"), "catalog")
    catalog_plan.store_catalog(built, store)
    return spark.read.parquet(store)


def _manufacturer_catalogs(spark, folder, manufacturer, store):
    store = store or os.path.join(fresh_dir(spark, "catalog-store"), "catalog")
    rows = stores.manufacturer_rows(_pages(spark, folder, "listing"), _t(spark, folder, "categories"), manufacturer)
    stores.append_manufacturer_catalogs(spark, store, rows)
    return stores.read_store(spark, store, stores.MANUFACTURER_CATALOG)


def build_manufacturer_catalog(spark: SparkSession, folder: str,
                               manufacturer: str = EXAMPLE_MANUFACTURER, store: str | None = None) -> DataFrame:
    """Catalog build limited to one manufacturer's stored links.

    ``store`` names a store of ``update_manufacturer_catalogs`` to continue; crawls that it holds are left out."""
    found = _manufacturer_catalogs(spark, folder, manufacturer, store)
    return found.where(F.col("manufacturer") == manufacturer).drop("manufacturer")


def update_manufacturer_catalogs(spark, folder, store: str | None = None):
    """Catalogs of all manufacturers in one store, each crawl under the first manufacturer whose links led to it.

    ``store`` continues an existing store: crawls that it holds are left as they are."""
    return _manufacturer_catalogs(spark, folder, None, store)


def catalog_from_rows(spark, folder):
    """Catalog rows of complete crawls from the stored listing rows."""
    return cat.catalog_from_rows(_t(spark, folder, "listing_rows"))


def catalog_price_moves(spark, folder):
    """Price moves of each product between the complete crawls listing it."""
    return catalog_plan.catalog_price_moves(_t(spark, folder, "listing_rows"))


def category_crawl_yield(spark, folder):
    """Products of each stored URL's newest complete crawl against its count label."""
    return catalog_plan.category_crawl_yield(_pages(spark, folder, "listing"),
                                             _t(spark, folder, "categories"))


def extract_listing_rows(spark, folder):
    """Header-keyed rows of every captured listing page."""
    rows = ex.extract_listing_rows(_pages(spark, folder, "listing"))
    return rows.select("snap_id", "crawl_id", "seq", "row_pos", "has_next", "attrs")


def extract_product_fields(spark, folder):
    """Product id, model, name and links of every listing page row."""
    rows = ex.extract_listing_rows(_pages(spark, folder, "listing"))
    return rows.select("snap_id", "row_pos", "product_id", "product_model", "product_name",
                       "product_url", "specs_url", "image_url", "supplier_url")


def summarize_pages(spark, folder):
    """Per listing page: sorted product ids, null-id and Next flags, row count."""
    rows = _t(spark, folder, "listing_rows")
    return cat.summarize_pages(cat.dedupe_rows(rows.select(
        "crawl_id", "seq", "row_pos", "product_id", "has_next")))


def drop_stale_pages(spark, folder):
    """Whether each listing page is accepted by its crawl."""
    return cat.drop_stale_pages(_t(spark, folder, "listing_rows").select(
        "crawl_id", "seq", "row_pos", "product_id", "has_next"))


def complete_crawls(spark, folder):
    """Rows of accepted pages up to each crawl's end, with the end page."""
    rows = _t(spark, folder, "listing_rows").select(
        "crawl_id", "seq", "row_pos", "product_id", "has_next")
    return cat.complete_rows(rows).select("crawl_id", "seq", "row_pos", "product_id", "end_seq")


def latest_products(spark, folder):
    """The last-seen row of each product within each complete crawl."""
    kept = cat.complete_rows(_t(spark, folder, "listing_rows").select(
        "crawl_id", "seq", "row_pos", "product_id", "has_next", "attrs"))
    return cat.latest_products(kept.drop("end_seq", "has_next")).select(
        "crawl_id", "product_id", "seq", "row_pos", "attrs")


def coerce_prices(spark, folder):
    """Every distinct listing price text with its number where plain."""
    return cat.coerce_prices(_t(spark, folder, "listing_rows"))


def parse_stock_counts(spark, folder):
    """Every distinct listing stock text read with the count-label rule."""
    from partpulse.functions.text import parse_count
    texts = (_t(spark, folder, "listing_rows")
             .select(cat.attr(cat.STOCK_HEADER).alias("stock_text"))
             .where(F.col("stock_text").isNotNull()).distinct())
    return texts.select("stock_text", parse_count("stock_text").alias("stock"))


def crawl_report(spark, folder):
    """Per crawl: pages seen, accepted and stale, completion and yield."""
    return cat.crawl_report(_t(spark, folder, "listing_rows"))


def repriced_products(spark, folder):
    """Products shown at several prices within one complete crawl."""
    kept = cat.complete_rows(_t(spark, folder, "listing_rows").select(
        "crawl_id", "seq", "row_pos", "product_id", "has_next", "attrs"))
    return cat.repriced_products(kept)


def products_in_many_crawls(spark, folder):
    """Product ids the catalog holds from two or more crawls."""
    return cat.products_in_many_crawls(catalog_from_rows(spark, folder))


def manufacturer_catalog_summary(spark, folder):
    """Per listed manufacturer: products, active, obsolete, priced, price range."""
    kept = cat.complete_rows(_t(spark, folder, "listing_rows").select(
        "crawl_id", "seq", "row_pos", "product_id", "has_next", "attrs"))
    return cat.manufacturer_catalog_summary(cat.latest_products(kept.drop("end_seq")))


def supplier_price_summary(spark, folder):
    """Per catalog supplier: product counts and price statistics."""
    return cat.supplier_price_summary(catalog_from_rows(spark, folder))


def read_stored_catalog(spark, folder):
    """Typed fields of the exported documents; invalid ones are also written,
    with their doc_id and text, to a quarantine table. Documents are parsed
    once: the typed table is written and both outputs read from it."""
    raw = _t(spark, folder, "stored_products")
    base = fresh_dir(spark, "stored-catalog")
    typed_path = os.path.join(base, "documents")
    stored.read_stored_catalog(raw).drop("exported_at").write.parquet(typed_path)
    typed = spark.read.parquet(typed_path)
    (raw.select("doc_id", "doc")
     .join(typed.where(~F.col("valid")).select("doc_id"), "doc_id", "left_semi")
     .write.parquet(os.path.join(base, "invalid_documents")))
    return typed


def catalog_vs_store_changes(spark, folder):
    """Models whose new catalog status or price differs from the store."""
    built = catalog_plan.catalog_with_capture(_t(spark, folder, "listing_rows"))
    docs = stored.read_stored_catalog(_t(spark, folder, "stored_products"))
    return stored.catalog_vs_store_changes(built, docs)


def new_catalog_models(spark, folder):
    """Catalog models the document store does not hold yet."""
    docs = stored.read_stored_catalog(_t(spark, folder, "stored_products"))
    return stored.new_catalog_models(catalog_from_rows(spark, folder), docs)


def update_catalog_store(spark, folder, store: str | None = None):
    """Append newly completed crawls to the catalog store and show every model's newest version.

    A store not written yet (a new one unless ``store`` names it) starts with the exported documents."""
    store = store or os.path.join(fresh_dir(spark, "catalog-store"), "versions")
    if not tables.path_exists(spark, store):
        docs = stored.read_stored_catalog(_t(spark, folder, "stored_products"))
        tables.write_new_table(stores.document_versions(docs), store)
    stores.append_crawled(spark, store, _t(spark, folder, "listing_rows"))
    return stores.newest_versions(stores.read_store(spark, store, stores.CATALOG_VERSIONS))


def part_market_view(spark, folder):
    """Per part its catalog price and status, its demand rating and what brokers offer."""
    return market.part_market_view(update_catalog_store(spark, folder), inv.clean_offers(_offers(spark, folder)),
                                   _charts(spark, folder))


def resolve_part_ids(spark, folder):
    """Known part ids meant by watched ids written in another case or with other punctuation."""
    pages = tables.read_snapshots(spark, folder, ["stock", "chart"], with_html=False)
    docs = stored.read_stored_catalog(_t(spark, folder, "stored_products"))
    return market.resolve_part_ids(_t(spark, folder, "watch_parts"), {
        "pages": pages.select("subject"), "offers": _t(spark, folder, "offers").select("part_id"),
        "demand": _t(spark, folder, "demand").select("part_id"), "catalog": docs.where("valid").select("product_model")})


def normalize_offer_text(spark, folder):
    """Offer texts cleaned with the page whitespace rule."""
    return inv.normalize_offer_text(_t(spark, folder, "offers"))


# ------------------------------------------------------------------- demand

def demand_score(spark, folder):
    """Rating, window shares and dormancy of every demand chart."""
    return dm.demand_score(_charts(spark, folder))


def flag_dormant(spark, folder):
    """Window point and zero counts of every chart and its dormancy."""
    return dm.flag_dormant(_charts(spark, folder))


def ewma_series(spark, folder):
    """The exponentially weighted mean at every chart point."""
    return dm.ewma_series(_charts(spark, folder))


def search_distribution(spark, folder):
    """Share of points at each search count over the trailing three months."""
    return dm.search_distribution(_charts(spark, folder))


def trailing_demand(spark, folder):
    """Chart points of the six months up to each chart's capture day."""
    return dm.trailing_demand(_charts(spark, folder))


def extract_demand_series(spark, folder):
    """Daily points cut out of every chart page, with parse errors."""
    return ex.extract_demand_series(_pages(spark, folder, "chart")).select(
        "snap_id", "crawl_id", "part_id", "point_pos", "chart_part", "day", "searches", "error")


def in_stock_demand(spark, folder):
    """Demand points of charts whose run and part have a usable offer."""
    cleaned = inv.clean_offers(_offers(spark, folder))
    return dm.in_stock_demand(_charts(spark, folder), cleaned).select(
        "crawl_id", "part_id", "point_pos", "day", "searches")


def chart_requests(spark, folder, duration: int = 5,
                   base: str = "https://brokers.example/members/search/PartGraph.aspx"):
    """The chart page address to request for every watched part."""
    from partpulse.functions.text import percent_encode
    parts = _t(spark, folder, "watch_parts").select("part_id").where(
        F.col("part_id").isNotNull()).distinct()
    prefix = f"{base}?region=0&duration={int(duration)}&part="
    return parts.select("part_id", F.concat(F.lit(prefix), percent_encode("part_id")).alias("url"))


def score_history(spark, folder):
    """Each chart's rating as of every month end up to its capture."""
    return dm.score_history(_charts(spark, folder))


def weekly_search_totals(spark, folder):
    """Weekly points and searches of each part's latest chart."""
    return reports.weekly_search_totals(_t(spark, folder, "demand"))


def approx_search_quantiles(spark, folder):
    """Approximate search-count quantiles of each part's latest chart."""
    return reports.approx_search_quantiles(_t(spark, folder, "demand"))


def demand_quality_report(spark, folder):
    """Defect counts per chart; unusable points go to a quarantine table."""
    demand = _charts(spark, folder)
    quarantine = os.path.join(fresh_dir(spark, "demand-quarantine"), "unusable_points")
    reports.unusable_points(demand).write.parquet(quarantine)
    return reports.demand_quality_report(demand)


def rating_change_between_runs(spark, folder):
    """How each part's rating moved between consecutive runs."""
    return reports.rating_change_between_runs(_charts(spark, folder))


def page_demand_scores(spark, folder):
    """Rating of the newest chart page of every run and part."""
    return inventory_plan.page_demand_scores(_pages(spark, folder, "chart"))


# ---------------------------------------------------------------- discovery

def _discover(spark, folder, manufacturer=None, store=None):
    store = store or os.path.join(fresh_dir(spark, "category-store"), "categories")
    pages = _pages(spark, folder, "search")
    brought = pages.select(F.col("subject").alias("manufacturer"))
    brought = brought if manufacturer is None else brought.where(F.col("manufacturer") == manufacturer)
    known = reg.category_urls(_t(spark, folder, "categories"), manufacturer)
    known = known.unionByName(keyed.read_near(spark, store, known.schema, "manufacturer", brought))
    found = tables.written(discovery.discover_categories(pages, _t(spark, folder, "manufacturers"), known, manufacturer), "new-links")
    keyed.write_keyed(discovery.as_category_documents(found), store, "manufacturer")
    return found.drop("captured_at")


def discover_categories(spark, folder, store: str | None = None):
    """Links of registered manufacturers that neither the ``categories`` table nor the store holds.

    They are appended to the store, a new one unless ``store`` names it."""
    return _discover(spark, folder, store=store)


def discover_manufacturer_categories(spark, folder, manufacturer: str = EXAMPLE_MANUFACTURER, store: str | None = None):
    """New category links of one manufacturer, appended to the store."""
    return _discover(spark, folder, manufacturer, store)


def build_category_store(spark, folder, store: str | None = None):
    """Category links of all captured discovery runs, each stored by the first run that shows it.

    ``store`` continues an existing store."""
    store = store or os.path.join(fresh_dir(spark, "category-store"), "links")
    stores.append_links(spark, store, _pages(spark, folder, "search"), _t(spark, folder, "manufacturers"))
    return stores.read_store(spark, store, stores.CATEGORY_LINKS)


def extract_categories(spark, folder):
    """Found category links with their count labels on every search page."""
    return ex.extract_categories(_pages(spark, folder, "search")).select(
        "snap_id", "crawl_id", "link_pos", "manufacturer", "name", "url", "label",
        "num_of_products")


def parse_category_counts(spark, folder):
    """Every count label of the search pages with its number."""
    return ex.category_labels(_pages(spark, folder, "search"))


def category_count_changes(spark, folder):
    """Stored count against the latest found count of known categories."""
    return discovery.category_count_changes(_pages(spark, folder, "search"),
                                            _t(spark, folder, "manufacturers"),
                                            _t(spark, folder, "categories"))


def _registry(spark, folder, store):
    store = store or fresh_dir(spark, "registry")
    stores.start_registry(spark, store, _t(spark, folder, "manufacturers"))
    return store


def register_manufacturers(spark, folder, store: str | None = None):
    """Registry plus the manufacturers named by stored categories, stored as a new version.

    ``store`` continues an existing registry; a new one starts with the ``manufacturers`` table."""
    store = _registry(spark, folder, store)
    stores.register_names(spark, store, _t(spark, folder, "categories"))
    return stores.read_version(spark, store, stores.REGISTRY).select("doc_id", "manufacturer")


def unregister_manufacturers(spark, folder, names=EXAMPLE_REMOVED, store: str | None = None):
    """The registry without the given names, stored as a new version; ``store`` as in ``register_manufacturers``."""
    store = _registry(spark, folder, store)
    stores.unregister_names(spark, store, names)
    return stores.read_version(spark, store, stores.REGISTRY).select("doc_id", "manufacturer")


def update_registry(spark, folder, names=EXAMPLE_REMOVED, store: str | None = None):
    """Three runs over one registry: add the manufacturers of stored categories, remove ``names``, add those that listings show.

    Every run continues the version that the run before stored."""
    store = _registry(spark, folder, store)
    register_manufacturers(spark, folder, store)
    unregister_manufacturers(spark, folder, names, store)
    shown = _t(spark, folder, "listing_rows").select(cat.attr(cat.MANUFACTURER_HEADER).alias("manufacturer")).where("manufacturer != ''")
    stores.register_names(spark, store, shown)
    return stores.read_version(spark, store, stores.REGISTRY)


def category_urls(spark, folder, manufacturer=None):
    """Stored category rows of one manufacturer, or all."""
    return reg.category_urls(_t(spark, folder, "categories"), manufacturer)


def dedupe_categories(spark, folder):
    """One stored row per manufacturer and category name, with copy counts."""
    return reg.dedupe_categories(_t(spark, folder, "categories"))


def categories_without_crawl(spark, folder):
    """Stored category URLs that no listing crawl started from."""
    listing = tables.read_snapshots(spark, folder, "listing", with_html=False)
    return reg.categories_without_crawl(_t(spark, folder, "categories"), listing)


def registry_name_clashes(spark, folder):
    """Registry names that collide once case and spaces are ignored."""
    return reg.registry_name_clashes(_t(spark, folder, "manufacturers"))


def nightly_update(spark, folder, store: str | None = None):
    """Links, catalog and inventory of all captured nights in three stores, with what each night added.

    ``store`` names a folder of such stores to continue."""
    snapshots, watched = _t(spark, folder, "snapshots"), _t(spark, folder, "watch_parts")
    return nightly.nightly_update(spark, store or fresh_dir(spark, "nightly"), snapshots, _t(spark, folder, "manufacturers"), _t(spark, folder, "categories"), watched)


# ---------------------------------------------------------------- snapshots

def ingest_snapshots(spark, folder):
    """Checked intake: good pages (html included) are written by kind, bad
    pages with their reason to a quarantine table.

    Both are written by one job, partitioned by intake status and kind, so
    the pages are deduplicated (a shuffle of page bodies) only once:
    ``intake=accepted`` is the table of good pages by kind and
    ``intake=quarantined`` the quarantine table."""
    checked = snap.page_checks(_t(spark, folder, "snapshots"))
    out = os.path.join(fresh_dir(spark, "ingest"), "pages")
    intake = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("quarantined"))
    checked.withColumn("intake", intake).write.partitionBy("intake", "kind").parquet(out)
    cols = ["snap_id", "crawl_id", "kind", "subject", "seq", "captured_at", "reason"]
    return spark.read.parquet(out).select(*cols)


def load_saved_pages(spark, pages_folder):
    """Load a folder of saved pages with its manifest into a new ``snapshots`` table.

    Files that the manifest does not list are written beside it as ``unlisted_files``."""
    use_table_time_zone(spark)
    pages, unlisted = read_saved_pages(spark, pages_folder)
    out = fresh_dir(spark, "saved-pages")
    tables.write_new_table(pages, tables.table_path(out, "snapshots"))
    tables.write_new_table(unlisted, tables.table_path(out, "unlisted_files"))
    loaded = spark.read.schema(pages.schema).parquet(tables.table_path(out, "snapshots"))
    return loaded.select("snap_id", "crawl_id", "kind", "subject", "seq", "url", "captured_at",
                         F.char_length("html").cast("bigint").alias("html_chars"), F.sha2("html", 256).alias("html_sha256"), "error")


def capture_work_list(spark, folder, as_of: dt.date = dt.date(2024, 12, 31), max_age: int = 30):
    """Searches, listings and watched parts due for capture, with the reason."""
    return captures.capture_work_list(_t(spark, folder, "manufacturers"), _t(spark, folder, "categories"),
                                      _t(spark, folder, "watch_parts"), _t(spark, folder, "snapshots"), as_of, max_age)


def extraction_health(spark, folder):
    """Per page kind and capture day, pages that yield nothing and faulty rows."""
    return captures.extraction_health(_t(spark, folder, "snapshots"))


def dedupe_snapshots(spark, folder):
    """One row per captured page with its copy count and html length."""
    return snap.dedupe_snapshots(_t(spark, folder, "snapshots"))


def latest_snapshot_per_subject(spark, folder):
    """The newest capture of every kind and subject."""
    return snap.latest_snapshot_per_subject(_t(spark, folder, "snapshots"))


def select_snapshots(spark, folder):
    """Stock and chart captures of the watched parts."""
    pages = tables.read_snapshots(spark, folder, ["stock", "chart"], with_html=False)
    return (snap.select_snapshots(pages, _t(spark, folder, "watch_parts"))
            .dropDuplicates(["snap_id"]).select(*snap.PAGE_COLUMNS))


# ---------------------------------------------------------------- inventory

def rate_inventory(spark, folder):
    """Rated offers of the watched parts from stock and chart pages, appended
    to a headerless inventory CSV."""
    rated = inventory_plan.rate_inventory(_pages(spark, folder, ["stock", "chart"]),
                                          _t(spark, folder, "watch_parts"))
    table = os.path.join(fresh_dir(spark, "inventory"), "rated")
    rated.write.parquet(table)
    result = spark.read.schema(rated.schema).parquet(table)
    write_inventory_csv(result, os.path.join(os.path.dirname(table), "inventory_csv"))
    return result


def rate_inventory_tables(spark, folder):
    """Rated offers of every run from the extracted tables, written as a table."""
    rated = inventory_plan.rate_inventory_tables(_offers(spark, folder),
                                                 _charts(spark, folder))
    table = os.path.join(fresh_dir(spark, "inventory"), "rated")
    rated.write.parquet(table)
    return spark.read.schema(rated.schema).parquet(table)


def extract_stock_offers(spark, folder):
    """Offer rows of every captured stock page."""
    return ex.extract_stock_offers(_pages(spark, folder, "stock")).select(
        "snap_id", "crawl_id", "part_id", "row_pos", "quantity", "manufacturer", "company",
        "country")


def clean_offers(spark, folder):
    """Usable offers: one copy, a quantity, blanks normalized."""
    return inv.clean_offers(_offers(spark, folder))


def update_inventory_store(spark, folder, store: str | None = None):
    """Append newly rated pages to the inventory store and its CSV, and show the newest offers of every part.

    A store not written yet (a new one unless ``store`` names it) starts with the offers rated from tables."""
    store = store or fresh_dir(spark, "inventory-store")
    if not tables.path_exists(spark, os.path.join(store, "offers")):
        stores.append_inventory(spark, store, rate_inventory_tables(spark, folder), _t(spark, folder, "demand"))
    pages = _pages(spark, folder, ["stock", "chart"])
    rated = tables.written(inventory_plan.rate_inventory(pages, _t(spark, folder, "watch_parts")), "rated-pages")
    stores.append_inventory(spark, store, rated, _t(spark, folder, "snapshots"))
    return stores.newest_inventory(stores.read_inventory(spark, store))


def append_inventory_csv(spark, folder, store: str | None = None):
    """Rated offers appended to a CSV folder (a new one unless ``store`` names it) and read back with the dialect."""
    rated = inventory_plan.rate_inventory_tables(_offers(spark, folder),
                                                 _charts(spark, folder))
    path = store or os.path.join(fresh_dir(spark, "inventory-csv"), "inventory_csv")
    write_inventory_csv(rated, path)
    return read_inventory_csv(spark, path)


def union_inventory(spark, folder):
    """Rated offers from pages and from tables in one table."""
    pages = rate_inventory(spark, folder).withColumn("source", F.lit("pages"))
    tabs = rate_inventory_tables(spark, folder).withColumn("source", F.lit("tables"))
    return inv.union_inventory(pages, tabs).select(
        "source", "crawl_id", "part_id", "row_pos", "quantity", "manufacturer", "company",
        "country", "rating")


def _runs(spark, folder):
    return inventory_plan.rated_runs(_offers(spark, folder), _charts(spark, folder))


def hot_parts(spark, folder, threshold: float = 1.0):
    """Runs and parts rated above the threshold."""
    return inv.hot_parts(_runs(spark, folder), threshold)


def hottest_parts(spark, folder, k: int = 10):
    """The k best parts by the rating of their latest run."""
    return inventory_plan.hottest(_runs(spark, folder), k).select("rank", "part_id", "rating")


def hottest_in_stock_parts(spark, folder, k: int = 10, threshold: float = 1.0):
    """The k best in-stock parts rated above the threshold."""
    return inventory_plan.hottest(_runs(spark, folder), k, threshold).select(
        "rank", "part_id", "crawl_id", "rating", "offers")


def hottest_catalog_parts(spark, folder, k: int = 10, threshold: float = 1.0):
    """Stored catalog models that are in stock and most sought after."""
    docs = stored.read_stored_catalog(_t(spark, folder, "stored_products"))
    models = (docs.where(F.col("valid") & F.col("product_model").isNotNull()
                         & (F.col("product_model") != ""))
              .groupBy(F.col("product_model").alias("part_id"))
              .agg(F.count(F.lit(1)).alias("stored_docs")))
    runs = _runs(spark, folder).join(models.select("part_id").hint("merge"), "part_id", "left_semi")
    top = inventory_plan.hottest(runs, k, threshold)
    return top.join(models, "part_id").select("rank", "part_id", "rating", "stored_docs")


def broker_coverage(spark, folder):
    """Per broker company: offers, parts, runs and countries."""
    return reports.broker_coverage(inv.clean_offers(_offers(spark, folder)))


def stock_by_country(spark, folder):
    """Per country: offers, parts and companies."""
    return reports.stock_by_country(inv.clean_offers(_offers(spark, folder)))


def broker_stock_totals(spark, folder):
    """Quantity offered per run, part and country, texts such as 5K+ as lower bounds."""
    return reports.broker_stock_totals(inv.clean_offers(_offers(spark, folder)))


def broker_stock_moves(spark, folder):
    """Which brokers came, left, or offer more or less of a part than in the run before."""
    return reports.broker_stock_moves(inv.clean_offers(_offers(spark, folder)), _t(spark, folder, "demand"))


def part_demand_history(spark, folder):
    """One daily search history per part from the charts of all runs, the newest capture winning."""
    return reports.part_demand_history(_charts(spark, folder))


def forecast_searches(spark, folder):
    """Mean daily searches expected of every part in the week after its last known day, with a test on the week before."""
    return forecast.forecast_searches(part_demand_history(spark, folder))


def approx_distinct_parts_per_company(spark, folder):
    """Sketched distinct part counts per broker company."""
    return reports.approx_distinct_parts_per_company(_t(spark, folder, "offers"))


def parsed_quantity_totals(spark, folder):
    """Per run and part: offers, plain quantities and their total."""
    return reports.parsed_quantity_totals(inv.clean_offers(_offers(spark, folder)))


def top_parts_per_manufacturer(spark, folder, n: int = 3):
    """The n best-rated parts of each offer manufacturer."""
    rated = inventory_plan.rate_inventory_tables(_offers(spark, folder),
                                                 _charts(spark, folder))
    return reports.top_parts_per_manufacturer(rated, n)


def dormant_in_stock_parts(spark, folder):
    """Dormant charts whose parts brokers still stock."""
    cleaned = inv.clean_offers(_offers(spark, folder))
    return reports.dormant_in_stock_parts(cleaned, _charts(spark, folder))


def watched_parts_without_stock(spark, folder):
    """Watched parts never captured or captured without offers."""
    stock = _pages(spark, folder, "stock")
    usable = ex.extract_stock_offers(stock).where(F.col("quantity") != "")
    return reports.watched_parts_without_stock(_t(spark, folder, "watch_parts"), stock, usable)


def offers_for_watch_list(spark, folder):
    """Latest rated run of every watched part."""
    return reports.offers_for_watch_list(_t(spark, folder, "watch_parts"), _runs(spark, folder))
