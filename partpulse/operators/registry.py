"""Manufacturer registry and stored category links.

All matching is exact and case-sensitive, as the store compares strings: names
that differ only in case or trailing spaces are different manufacturers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partpulse.functions.text import fold_name


def first_stored_order() -> F.Column:
    """Order key of stored category rows: earliest ``found_at`` (unknown last),
    then smallest ``doc_id``."""
    return F.struct(F.col("found_at").isNull(), F.col("found_at"), F.col("doc_id"))


def category_urls(categories: DataFrame, manufacturer: str | None = None) -> DataFrame:
    """Stored category rows of one manufacturer (or all); duplicates kept."""
    df = categories if manufacturer is None else categories.where(F.col("manufacturer") == manufacturer)
    return df.select("doc_id", "manufacturer", "name", "url")


def new_categories(found: DataFrame, known: DataFrame) -> DataFrame:
    """Found links whose (manufacturer, name) is not stored yet; repeats within
    one batch all pass."""
    return found.join(known.select("manufacturer", "name"), ["manufacturer", "name"], "left_anti")


def add_manufacturers(registry: DataFrame, names: DataFrame) -> DataFrame:
    """The registry plus each name (column ``manufacturer``) not present exactly; its other columns are null."""
    new = (names.select("manufacturer").where(F.col("manufacturer").isNotNull()).distinct()
           .join(registry.select("manufacturer"), "manufacturer", "left_anti"))
    return registry.unionByName(new, allowMissingColumns=True)


def remove_manufacturers(registry: DataFrame, names) -> DataFrame:
    """Registry rows whose name equals none of ``names`` exactly."""
    return registry.where(~F.col("manufacturer").isin(list(names)) | F.col("manufacturer").isNull())


def dedupe_categories(categories: DataFrame) -> DataFrame:
    """One row per (manufacturer, name): the first stored (earliest ``found_at``,
    then smallest ``doc_id``; an unknown ``found_at`` comes last), with the
    number of stored copies."""
    first = F.min_by(F.struct("doc_id", "url", "num_of_products"), first_stored_order())
    return (categories.groupBy("manufacturer", "name")
            .agg(first.alias("_f"), F.count(F.lit(1)).alias("copies"))
            .select("manufacturer", "name", "_f.doc_id", "_f.url", "_f.num_of_products", "copies"))


def categories_without_crawl(categories: DataFrame, listing_pages: DataFrame) -> DataFrame:
    """Stored URLs no listing crawl started from, with store counts."""
    crawled = listing_pages.select(F.col("subject").alias("url"))
    return (categories.where(F.col("url").isNotNull())
            .join(crawled, "url", "left_anti")
            .groupBy("url").agg(F.count(F.lit(1)).alias("stored_rows"),
                                F.min("manufacturer").alias("manufacturer")))


def registry_name_clashes(registry: DataFrame) -> DataFrame:
    """Folded names held by two or more registry rows."""
    return (registry.where(F.col("manufacturer").isNotNull())
            .groupBy(fold_name("manufacturer").alias("folded"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.array_sort(F.collect_list("manufacturer")).alias("names"))
            .where(F.col("rows") >= 2))
