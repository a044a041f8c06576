"""Even shards from sampled splitters.

Documents are put in the order of their text's hash, so equal texts are
neighbours. A sample of keys, drawn in proportion to size, gives splitters at
its quantiles; they cut the order into ranges that are sorted independently.
Ranges that came out overfull are sampled again and subdivided. With the exact
size of every range known, each document's place in the whole order follows, and
shards are cut from that order. Large groups of equal texts are given to shards
first, each whole; the cuts leave every shard what room it has left.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partpulse.shipping import ship_package
from partpulse.sources.tables import written

#: Bytes that every document adds to its text's.
OVERHEAD = 8
#: Rows meant for one range, and samples drawn for it.
RANGE_ROWS = 100_000
SAMPLES = 16
#: A range with so many times its share is subdivided.
OVERFULL = 2.0
#: Groups of equal texts above this part of a shard are placed one by one; there are at most ``shards / LARGE_GROUP``.
LARGE_GROUP = 0.01
_FIRST = -(1 << 63)


def _in_ranges(rows: DataFrame, splitters: np.ndarray) -> DataFrame:
    """``rows`` with ``range``, the number of splitters (key, order) not above them."""
    sent = rows.sparkSession.sparkContext.broadcast(splitters)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, orders = sent.value
        for batch in batches:
            key, order = batch.column("key").to_numpy(), batch.column("order").to_numpy()
            first, found = np.searchsorted(keys, key, "left"), np.searchsorted(keys, key, "right")
            for start in np.unique(first[first < found]):
                same = np.flatnonzero((first == start) & (found > start))
                found[same] = start + np.searchsorted(orders[start:found[same[0]]], order[same], "right")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int32())], names=[*batch.schema.names, "range"])

    return rows.mapInArrow(place, f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in rows.schema)}, range int")


def _quantiles(sample: list, wanted: int) -> set[tuple[int, int]]:
    """Boundaries at equal steps of a sorted sample. A key sampled once starts its range, one sampled often is cut within."""
    if not sample:
        return set()
    keys = np.array([key for key, _ in sample])
    chosen = [sample[k * len(sample) // wanted] for k in range(1, wanted)]
    wanted_keys = np.array([key for key, _ in chosen], np.int64)
    often = np.searchsorted(keys, wanted_keys, "right") - np.searchsorted(keys, wanted_keys, "left") > 2
    return {(key, order if many else _FIRST) for (key, order), many in zip(chosen, often)}


def cut_ranges(rows: DataFrame, total: int, ranges: int) -> tuple[DataFrame, list]:
    """``rows`` with ``range``, and for each range the bytes and rows that are ``loose``."""
    def sample(rows: DataFrame, size: float, count: int, turn: int) -> list:
        chance = F.pmod(F.xxhash64("key", "order", F.lit(turn)), F.lit(1 << 40)) / float(1 << 40)
        return sorted((r.key, r.order) for r in rows.where(chance * size < F.col("size") * count).select("key", "order").collect())

    splitters = _quantiles(sample(rows, total, ranges * SAMPLES, 0), ranges)
    turn = 0
    while True:
        turn += 1
        placed = _in_ranges(rows, np.array(sorted(splitters), np.int64).reshape(-1, 2).T)
        sizes = placed.groupBy("range").agg(F.sum("size").alias("size"), F.max("size").alias("largest"),
                                             F.sum("loose").alias("loose"), F.count_if(F.col("loose") > 0).alias("rows")).orderBy("range").collect()
        share = total / ranges
        overfull = [r.range for r in sizes if r["size"] > OVERFULL * share + r.largest]
        more = _quantiles(sample(placed.where(F.col("range").isin(overfull)), share, SAMPLES * 4, turn), 4 * len(overfull)) - splitters if overfull else set()
        if not more:
            return placed, sizes
        splitters |= more


def place_groups(groups: list[tuple[int, int]], shards: int, share: float) -> tuple[list[tuple[int, int]], list[float]]:
    """Give groups (bytes, key) to shards, the largest first, each to the emptiest shard if it has room.

    Returns (key, shard) of those placed, and the bytes left free in each shard."""
    free = [(-share, shard) for shard in range(shards)]
    homes = []
    for size, key in sorted(groups, reverse=True):
        room, shard = free[0]
        if size <= -room:
            heapq.heapreplace(free, (room + size, shard))
            homes.append((key, shard))
    return homes, [-room for room, _ in sorted(free, key=lambda x: x[1])]


def assign_shards(docs: DataFrame, shards: int, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row ``id_column``, ``size``, ``text_crc32``, ``shard`` and ``slot``, its place within the shard.

    Size is the text's bytes (null: none) plus OVERHEAD. Shards differ in size
    by about one document or one small group of equal texts. Equal texts share a
    shard unless no shard has room for all of them; then they fill what is free.
    Rows without an id come first among equal texts. Shards may stay empty if
    there are fewer documents. Ids are integers.
    """
    spark = docs.sparkSession
    ship_package(spark)
    body = F.coalesce(F.col(text), F.lit(""))
    rows = written(docs.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(id_column).cast("long"), F.lit(_FIRST)).alias("order"), F.xxhash64(body).alias("key"),
        (F.octet_length(body) + F.lit(OVERHEAD)).cast("long").alias("size"), F.crc32(body).alias("text_crc32")), "sizes")
    total, count = rows.agg(F.sum("size"), F.count("*")).first()
    if not count:
        return rows.select(F.col("id").alias(id_column), "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    share = total / shards
    large = rows.groupBy("key").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > LARGE_GROUP * share)
    homes, free = place_groups([(r.bytes, r.key) for r in large.collect()], shards, share)
    housed = rows.join(F.broadcast(spark.createDataFrame(homes, "key long, home int")), "key", "left")
    placed, sizes = cut_ranges(housed.withColumn("loose", F.when(F.col("home").isNull(), F.col("size")).otherwise(0)), total, max(2 * shards, -(-count // RANGE_ROWS)))
    bytes_before = np.cumsum([0, *(r.loose for r in sizes)]).tolist()
    rows_before = np.cumsum([0, *(r.rows for r in sizes)]).tolist()
    starts = spark.createDataFrame([(r.range, b, n) for r, b, n in zip(sizes, bytes_before, rows_before)], "range int, bytes_before long, rows_before long")
    cuts = np.cumsum(free)[:-1]

    @F.pandas_udf("int")
    def shard_at(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, place, "right").astype(np.int32))

    in_range = Window.partitionBy("range").orderBy("key", "order").rowsBetween(Window.unboundedPreceding, 0)
    group = Window.partitionBy("range", "key")
    is_loose = F.col("home").isNull()
    ordered = placed.withColumns({
        "before": F.sum("loose").over(in_range) - F.col("loose"), "loose_rank": F.count_if(is_loose).over(in_range),
        "group_rank": F.row_number().over(group.orderBy("order")).cast("long")}).withColumns(
        {"group_size": F.sum("size").over(group), "group_start": F.min("before").over(group)})
    small = F.col("group_size") <= F.lit(LARGE_GROUP * share)
    middle = F.when(small, F.col("group_start") + F.col("group_size") / 2).otherwise(F.col("before") + F.col("size") / 2) + F.col("bytes_before")
    # Within a shard the loose rows come first, then the parts of each large group by range.
    ranked = written(ordered.join(F.broadcast(starts), "range").select(
        "id", "size", "text_crc32", F.coalesce("home", shard_at(middle)).alias("shard"),
        F.when(is_loose, -1).otherwise(F.col("range")).alias("range"), F.when(is_loose, 0).otherwise(F.col("key")).alias("key"),
        F.when(is_loose, F.col("loose_rank") + F.col("rows_before")).otherwise(F.col("group_rank")).alias("rank")), "ranked")
    parts = ranked.groupBy("shard", "range", "key").agg(F.count("*").alias("rows"), F.min("rank").alias("first"))
    earlier = F.sum("rows").over(Window.partitionBy("shard").orderBy("range", "key").rowsBetween(Window.unboundedPreceding, 0)) - F.col("rows")
    offsets = parts.select("shard", "range", "key", (earlier - F.col("first")).alias("offset"))
    return ranked.join(F.broadcast(offsets), ["shard", "range", "key"]).select(
        F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("rank") + F.col("offset")).alias("slot"))
