"""Broker offers: cleaning, rating and ranking.

Offers are keyed by ``(crawl_id, part_id, row_pos)``: the rating run, the part
searched for and the row of the stock table. Quantity stays text, as shown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partpulse.functions.text import clean_text
from partpulse.operators import demand as dm

OFFER_KEY = ["crawl_id", "part_id", "row_pos"]
OFFER_COLUMNS = ["crawl_id", "part_id", "row_pos", "quantity", "manufacturer",
                 "company", "country"]
NOT_AVAILABLE = "N/A"


def normalize_offer_text(offers: DataFrame) -> DataFrame:
    """Clean the four text columns with the page whitespace rule."""
    return offers.select(
        "part_id", "crawl_id", "row_pos",
        *[clean_text(c).alias(c) for c in ("quantity", "manufacturer", "company", "country")])


def clean_offers(offers: DataFrame) -> DataFrame:
    """Usable offers: one copy of each row, a quantity present, blank
    manufacturer as ``N/A``, blank company or country as null. Rows stay whole
    and values are not trimmed. Copies are dropped map-side before any
    shuffle."""
    def blank_to_null(c):
        return F.when(F.col(c) != "", F.col(c))
    return (offers.select(*OFFER_COLUMNS)
            .dropDuplicates(OFFER_KEY)
            .where(F.col("quantity").isNotNull() & (F.col("quantity") != ""))
            .select("crawl_id", "part_id", "row_pos", "quantity",
                    F.when(F.col("manufacturer").isNull() | (F.col("manufacturer") == ""),
                           F.lit(NOT_AVAILABLE)).otherwise(F.col("manufacturer")).alias("manufacturer"),
                    blank_to_null("company").alias("company"),
                    blank_to_null("country").alias("country")))


def attach_rating(cleaned: DataFrame, scores: DataFrame) -> DataFrame:
    """Copy each chart's rating onto every offer of the same run and part.

    Offers take far less room in files than in memory, so Spark may take many of them for few and send
    them whole to every task. Merging keeps them dealt out."""
    return (cleaned.join(scores.select(*dm.CHART, "rating").hint("merge"), dm.CHART, "left")
            .select(*OFFER_COLUMNS, "rating"))


def in_stock_scores(cleaned: DataFrame, demand: DataFrame, span: int = dm.DEFAULT_SPAN) -> DataFrame:
    """Scores of the charts whose run and part have a usable offer.

    Offers are looked up for scored charts, not for their points: Spark would look them up before it deals
    the points to tasks, and so move all points twice, the first time in tasks of any size."""
    return dm.in_stock_demand(dm.chart_scores(demand, span), cleaned)


def rate_offers(cleaned: DataFrame, demand: DataFrame, span: int = dm.DEFAULT_SPAN) -> DataFrame:
    """Rated offers: only ratings of charts of parts with a usable offer are used."""
    return attach_rating(cleaned, in_stock_scores(cleaned, demand, span))


def latest_run_per_part(runs: DataFrame) -> DataFrame:
    """Per part, the run whose chart was captured last (ties: greatest crawl_id).

    A two-level aggregate, never a window over the part: one part may be in
    every run, so its rows are reduced map-side before the shuffle."""
    best = F.max_by(F.struct("crawl_id", "rating", "offers", "captured_max"),
                    F.struct(F.col("captured_max"), F.col("crawl_id")))
    return (runs.groupBy("part_id").agg(best.alias("_b"))
            .select("part_id", "_b.crawl_id", "_b.rating", "_b.offers", "_b.captured_max"))


def hot_parts(runs: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Rated runs whose rating is strictly above ``threshold``."""
    return runs.where(F.col("rating") > threshold).select(*dm.CHART, "rating", "offers")


def top_k(df: DataFrame, k: int, order_cols) -> DataFrame:
    """The first ``k`` rows by ``order_cols`` with ``rank`` 1..k.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by one
    merge of at most ``k`` rows per partition, so nothing unbounded moves."""
    top = df.orderBy(*order_cols).limit(k)
    w = Window.orderBy(*order_cols)
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def union_inventory(*batches: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates are kept."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b)
    return out
