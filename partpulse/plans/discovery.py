"""Category discovery from manufacturer search pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partpulse.operators import extract as ex
from partpulse.operators.registry import first_stored_order, new_categories

FOUND_COLUMNS = ["snap_id", "link_pos", "manufacturer", "name", "url", "num_of_products"]


def registry_search_pages(snapshots: DataFrame, manufacturers: DataFrame,
                          manufacturer: str | None = None) -> DataFrame:
    """Search pages whose subject is a registry name (exact match)."""
    registry = manufacturers.select(F.col("manufacturer").alias("subject"))
    pages = snapshots.where(F.col("kind") == "search")
    if manufacturer is not None:
        pages = pages.where(F.col("subject") == manufacturer)
        registry = registry.where(F.col("subject") == manufacturer)
    return pages.join(registry, "subject", "left_semi")


def found_links(snapshots: DataFrame, manufacturers: DataFrame,
                manufacturer: str | None = None) -> DataFrame:
    """Found links on the search pages of registry manufacturers."""
    return ex.extract_categories(registry_search_pages(snapshots, manufacturers, manufacturer))


def discover_categories(snapshots: DataFrame, manufacturers: DataFrame, categories: DataFrame,
                        manufacturer: str | None = None) -> DataFrame:
    """Found links not yet stored for their manufacturer; repeats kept."""
    found = found_links(snapshots, manufacturers, manufacturer)
    return new_categories(found, categories).select(*FOUND_COLUMNS, "captured_at")


def as_category_documents(new_links: DataFrame, extra=()) -> DataFrame:
    """New links shaped as category store rows, with a stable 24-hex id.
    ``extra`` names further columns to keep."""
    doc_id = F.substring(F.sha2(F.concat_ws(":", F.col("snap_id").cast("string"),
                                            F.col("link_pos").cast("string")), 256), 1, 24)
    return new_links.select(doc_id.alias("doc_id"), "manufacturer", "name", "url",
                            "num_of_products", F.col("captured_at").alias("found_at"), *extra)


def category_count_changes(snapshots: DataFrame, manufacturers: DataFrame,
                           categories: DataFrame) -> DataFrame:
    """Stored count versus the latest found count of each known category."""
    found = found_links(snapshots, manufacturers)
    latest = (found.groupBy("manufacturer", "name")
              .agg(F.max_by("num_of_products", F.struct("captured_at", "snap_id", "link_pos"))
                   .alias("found_count")))
    stored = (categories.groupBy("manufacturer", "name")
              .agg(F.min_by("num_of_products", first_stored_order()).alias("stored_count")))
    return (stored.join(latest, ["manufacturer", "name"])
            .select("manufacturer", "name", "stored_count", "found_count",
                    (F.col("found_count") - F.col("stored_count")).alias("change")))
