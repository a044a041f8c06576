"""Parts as distributors list them and as brokers trade them, matched by part id."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partpulse.operators import demand as dm


def part_market_view(catalog: DataFrame, cleaned: DataFrame, demand: DataFrame) -> DataFrame:
    """Per part its newest catalog version, and rating and offers of its latest run.

    A run is as late as its latest chart; one without charts is the oldest.
    Only the chosen run of each part is scored."""
    times = demand.groupBy("crawl_id").agg(F.max("captured_at").alias("time"))
    pairs = demand.select(*dm.CHART).distinct().unionByName(cleaned.select(*dm.CHART).distinct())
    chosen = (pairs.where("part_id != ''").join(times, "crawl_id", "left").groupBy("part_id")
              .agg(F.max_by("crawl_id", F.struct("time", "crawl_id")).alias("crawl_id")))
    ratings = dm.demand_score(demand.join(chosen, dm.CHART, "left_semi")).select(*dm.CHART, "rating")
    offered = cleaned.join(chosen, dm.CHART, "left_semi").groupBy(*dm.CHART).agg(
        F.count("*").alias("offers"), F.count_distinct("company").alias("companies"), F.count_distinct("country").alias("countries"))
    traded = chosen.join(ratings, dm.CHART, "left").join(offered, dm.CHART, "left")
    listed = catalog.select(F.col("product_model").alias("part_id"), F.lit(True).alias("in_catalog"),
                            "part_status", "price", "price_text", "supplier")
    return listed.join(traded, "part_id", "full").select(
        "part_id", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"), "part_status", "price", "price_text", "supplier",
        "crawl_id", "rating", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("offers", "companies", "countries")])


def _bare(part: str) -> F.Column:
    """A part id without case and punctuation; null if nothing is left."""
    return F.nullif(F.upper(F.regexp_replace(part, "[^A-Za-z0-9]", "")), F.lit(""))


def resolve_part_ids(watch_parts: DataFrame, known: dict[str, DataFrame]) -> DataFrame:
    """Each watched id with the known ids that differ from it in case and punctuation only.

    ``known`` has a one-column table of ids for every source."""
    ids = reduce(DataFrame.unionByName, (table.toDF("known_id").where("known_id is not null").distinct().withColumn("source", F.lit(name))
                                         for name, table in known.items()))
    ids = ids.groupBy("known_id").agg(F.sort_array(F.collect_set("source")).alias("sources")).withColumn("bare", _bare("known_id"))
    watched = watch_parts.groupBy("part_id").agg(F.count("*").alias("requests")).withColumn("bare", _bare("part_id"))
    return watched.join(ids, "bare", "left").select(
        "part_id", "known_id", (F.col("part_id") == F.col("known_id")).alias("exact"), "sources", "requests")
