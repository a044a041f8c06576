"""Catalog documents exported from the document store.

Each document is one JSON text. Validation must follow standard JSON: a
truncated line, a bare ``NaN`` or text after the object makes it invalid.
Spark's JSON readers accept trailing text, so the documents are checked and
read by Python's strict parser in an Arrow-batched pandas UDF: one small
per-document helper, while grouping and joins stay in Spark.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, StringType, StructField,
                               StructType)

# Document keys of the stored catalog, with our column names.
DOC_KEYS = {
    "mfr_part": "Mfr Part #",
    "product_model": "Product_Model",
    "product_name": "Product_Name",
    "part_status": "Part Status",
    "supplier": "Supplier",
}
PRICE_KEY = "Price"
LARGEST_PRICE = sys.float_info.max

DOC_FIELDS = StructType(
    [StructField("valid", BooleanType())]
    + [StructField(c, StringType()) for c in ("mfr_part", "product_model", "product_name")]
    + [StructField("price", DoubleType()), StructField("price_text", StringType())]
    + [StructField(c, StringType()) for c in ("part_status", "supplier")])


def _reject_constant(name):
    raise ValueError(f"not standard JSON: {name}")


def _whole_text(value):
    """A text with U+FFFD for each half of a character that stands alone; null if ``value`` is no text."""
    if not isinstance(value, str):
        return None
    return value.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def read_document(text):
    """Typed catalog fields of one document, or ``valid`` false.

    Documents nested too deeply to read are not valid. A price beyond the range
    of a double is null."""
    import json
    empty = {f: None for f in DOC_FIELDS.fieldNames()}
    try:
        doc = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, TypeError, RecursionError):
        return {**empty, "valid": False}
    if not isinstance(doc, dict):
        return {**empty, "valid": False}
    out = {"valid": True}
    for col, key in DOC_KEYS.items():
        v = doc.get(key)
        out[col] = _whole_text(v)
    price = doc.get(PRICE_KEY)
    is_number = isinstance(price, (int, float)) and not isinstance(price, bool)
    out["price"] = float(price) if is_number and abs(price) <= LARGEST_PRICE else None
    out["price_text"] = _whole_text(price)
    return out


@F.pandas_udf(DOC_FIELDS)
def _read_documents(docs: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([read_document(d) for d in docs], columns=DOC_FIELDS.fieldNames())


# Filters on the fields must not be pushed below the parse, which would repeat it.
_read_documents = _read_documents.asNondeterministic()


def read_stored_catalog(stored: DataFrame) -> DataFrame:
    """One row per stored document with its typed fields and validity."""
    return (stored.select("doc_id", "exported_at", _read_documents(F.col("doc")).alias("_d"))
            .select("doc_id", "_d.*", "exported_at"))


def latest_stored_per_model(docs: DataFrame) -> DataFrame:
    """Per model, the valid document exported last (ties: greatest doc_id)."""
    best = F.max_by(F.struct("doc_id", "part_status", "price"), F.struct("exported_at", "doc_id"))
    return (docs.where(F.col("valid") & F.col("product_model").isNotNull()
                       & (F.col("product_model") != ""))
            .groupBy("product_model").agg(best.alias("_s"))
            .select("product_model", F.col("_s.doc_id").alias("stored_doc_id"),
                    F.col("_s.part_status").alias("stored_status"),
                    F.col("_s.price").alias("stored_price")))


def catalog_vs_store_changes(built: DataFrame, docs: DataFrame) -> DataFrame:
    """Models whose new catalog row differs from the latest stored document in
    status or price (null equals only null; prices compared exactly)."""
    best = F.max_by(F.struct("crawl_id", "part_status", "price"),
                    F.struct("captured_at", "crawl_id", "product_id"))
    new = (built.where(F.col("product_model").isNotNull() & (F.col("product_model") != ""))
           .groupBy("product_model").agg(best.alias("_b"))
           .select("product_model", "_b.crawl_id", "_b.part_status", "_b.price"))
    both = latest_stored_per_model(docs).join(new, "product_model")
    differs = ~F.col("stored_status").eqNullSafe(F.col("part_status")) | \
        ~F.col("stored_price").eqNullSafe(F.col("price"))
    return both.where(differs).select("product_model", "stored_status", "part_status",
                                      "stored_price", "price", "stored_doc_id", "crawl_id")


def new_catalog_models(catalog: DataFrame, docs: DataFrame) -> DataFrame:
    """Catalog models the store does not hold yet, with their catalog row counts."""
    stored = docs.where(F.col("valid")).select("product_model").where(
        F.col("product_model").isNotNull()).distinct()
    return (catalog.where(F.col("product_model").isNotNull() & (F.col("product_model") != ""))
            .groupBy("product_model").agg(F.count(F.lit(1)).alias("catalog_rows"))
            .join(stored, "product_model", "left_anti"))
