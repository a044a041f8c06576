"""Fixed schemas of the stored tables.

Every reader applies one of these, so a missing column reads as null and a
table is never typed by inference.
"""

from pyspark.sql.types import (BooleanType, DateType, DoubleType,
                               IntegerType, LongType, MapType, StringType,
                               StructField, StructType, TimestampType)


def _struct(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


MANUFACTURERS = _struct(("doc_id", StringType()), ("manufacturer", StringType()),
                        ("added_at", TimestampType()))

CATEGORIES = _struct(("doc_id", StringType()), ("manufacturer", StringType()),
                     ("name", StringType()), ("url", StringType()),
                     ("num_of_products", LongType()), ("found_at", TimestampType()))

SNAPSHOTS = _struct(("snap_id", LongType()), ("crawl_id", StringType()),
                    ("kind", StringType()), ("subject", StringType()),
                    ("seq", IntegerType()), ("url", StringType()),
                    ("html", StringType()), ("captured_at", TimestampType()))

LISTING_ROWS = _struct(("crawl_id", StringType()), ("seq", IntegerType()),
                       ("row_pos", IntegerType()), ("has_next", BooleanType()),
                       ("attrs", MapType(StringType(), StringType())),
                       ("product_id", StringType()), ("product_model", StringType()),
                       ("product_name", StringType()), ("product_url", StringType()),
                       ("specs_url", StringType()), ("image_url", StringType()),
                       ("supplier_url", StringType()), ("captured_at", TimestampType()))

DEMAND = _struct(("part_id", StringType()), ("crawl_id", StringType()),
                 ("point_pos", IntegerType()), ("day", DateType()),
                 ("searches", LongType()), ("captured_at", TimestampType()))

OFFERS = _struct(("part_id", StringType()), ("crawl_id", StringType()),
                 ("row_pos", IntegerType()), ("quantity", StringType()),
                 ("manufacturer", StringType()), ("company", StringType()),
                 ("country", StringType()))

WATCH_PARTS = _struct(("req_id", LongType()), ("part_id", StringType()),
                      ("list_name", StringType()), ("added_at", TimestampType()))

STORED_PRODUCTS = _struct(("doc_id", StringType()), ("doc", StringType()),
                          ("exported_at", TimestampType()))

TABLES = {
    "manufacturers": MANUFACTURERS,
    "categories": CATEGORIES,
    "snapshots": SNAPSHOTS,
    "listing_rows": LISTING_ROWS,
    "demand": DEMAND,
    "offers": OFFERS,
    "watch_parts": WATCH_PARTS,
    "stored_products": STORED_PRODUCTS,
}

CATALOG = _struct(("crawl_id", StringType()), ("product_id", StringType()),
                  ("mfr_part", StringType()), ("product_model", StringType()),
                  ("product_name", StringType()), ("price", DoubleType()),
                  ("price_text", StringType()), ("part_status", StringType()),
                  ("supplier", StringType()))

INVENTORY = _struct(("crawl_id", StringType()), ("part_id", StringType()),
                    ("row_pos", IntegerType()), ("quantity", StringType()),
                    ("manufacturer", StringType()), ("company", StringType()),
                    ("country", StringType()), ("rating", DoubleType()))

# Column order of the headerless inventory CSV.
INVENTORY_CSV = _struct(("quantity", StringType()), ("manufacturer", StringType()),
                        ("company", StringType()), ("country", StringType()),
                        ("rating", DoubleType()), ("part_id", StringType()))
