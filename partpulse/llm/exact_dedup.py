"""Exact deduplication of a new batch against an immutable snapshot.

A snapshot never changes, so a static binary-fuse filter of its digests is built
once, in shards. Digests of the new batch are grouped first (copies within the
batch never reach the filter twice) and screened by it. Only those that pass are
joined to the snapshot's exact buckets. Texts in a bucket of several documents
are then compared byte by byte: they are grouped by the text itself, so copies
collapse before anything moves. Texts that are alone in their bucket stay where they are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partpulse.llm import fuse_filter
from partpulse.operators.suspects import mark_suspects
from partpulse.shipping import ship_package
from partpulse.sources.tables import written

#: Digests in one shard of a filter.
SHARD_KEYS = 1_000_000


def snapshot_filters(digests: DataFrame, shards: int) -> DataFrame:
    """One filter per shard of the snapshot's distinct ``key`` values."""
    def build(table: pa.Table) -> pa.Table:
        return pa.table({"shard": table["shard"][:1], "filter": [fuse_filter.build(table["key"].to_numpy())]})

    return digests.select("shard", "key").groupBy("shard").applyInArrow(build, "shard long, filter binary")


def screen(groups: DataFrame, filters: DataFrame) -> DataFrame:
    """The groups whose digest the snapshot may hold."""
    def probe(new: pa.Table, known: pa.Table) -> pa.Table:
        if not len(known):
            return new.slice(0, 0)
        return new.filter(pa.array(fuse_filter.may_contain(known["filter"][0].as_py(), new["key"].to_numpy())))

    return groups.groupBy("shard").cogroup(filters.groupBy("shard")).applyInArrow(probe, groups.schema)


def dedupe(snapshot: DataFrame, batch: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row of both tables: ``id_column``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when their bytes are; null counts as empty. Of equal texts
    the row with the largest id stays. Rows without an id are kept only if no
    copy has one; rows repeated with their id are kept together.
    """
    spark = batch.sparkSession
    ship_package(spark)
    body = F.coalesce(F.col(text), F.lit(""))
    both = (snapshot.select(F.col(id_column).alias("id"), body.alias("body"), F.lit(False).alias("new"))
            .unionByName(batch.select(F.col(id_column).alias("id"), body.alias("body"), F.lit(True).alias("new"))))
    digest = F.unhex(F.sha2("body", 256)).alias("digest")
    rows = written(both.select("id", "new", digest), "digests")
    shards = -(-rows.count() // SHARD_KEYS) or 1
    key = F.xxhash64("digest")
    groups = written(rows.groupBy("new", "digest").agg(F.max("id").alias("newest"), F.count("*").alias("size"))
                     .withColumns({"key": key, "shard": F.pmod(F.shiftright(key, 20), F.lit(shards))}), "digest-groups")
    known, new = groups.where("not new"), groups.where("new")
    filters = written(snapshot_filters(known, shards), "snapshot-filters")
    shared = screen(new, filters).join(known.select("digest", F.col("newest").alias("known_newest"), F.col("size").alias("known_size")), "digest")
    merged = written(
        shared.select("digest", F.greatest("newest", "known_newest").alias("keep_id"), (F.col("size") + F.col("known_size")).alias("group_size"))
        .unionByName(groups.where("size > 1").join(shared.select("digest"), "digest", "left_anti")
                     .select("digest", F.col("newest").alias("keep_id"), F.col("size").alias("group_size"))), "copies")
    texts = mark_suspects(both.select("body", digest), key, merged.select(key.alias("key"))).where("suspect")
    different = texts.groupBy("digest", "body").agg(F.lit(1).alias("one")).groupBy("digest").count().where("count > 1")
    equal = merged.join(different, "digest", "left_anti")
    return (rows.join(equal, "digest", "left")
            .select(F.col("id").alias(id_column), F.coalesce("keep_id", "id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    F.coalesce(F.col("id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def split_newest(docs: DataFrame, id_column: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """A table's older half by id, as the snapshot, and the rest, as the new batch."""
    middle = docs.agg(F.percentile_approx(id_column, 0.5)).first()[0]
    older = F.coalesce(F.col(id_column) < F.lit(middle), F.lit(False))
    return docs.where(older), docs.where(~older)
