"""Restartable batch jobs that commit whole keys.

A job's keys are crawls, or runs and parts. Each call takes the keys that no
earlier call has committed, splits their rows once into chunks by a hash of the
key, and computes and commits one chunk after the other. A commit is one row of
the log that names the folder with the chunk's results. Readers see
only folders named in the log, so a stop leaves every key whole or absent.

Only keys with results are committed: a crawl that is still incomplete is looked
at again by the next call. How many chunks a call uses has no bearing on what
was committed before, and a rerun over unchanged input adds nothing.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from partpulse import schemas
from partpulse.operators.catalog import catalog_from_rows
from partpulse.plans.inventory import rate_inventory_tables
from partpulse.session import fresh_dir, use_table_time_zone
from partpulse.sources.tables import path_exists, read_table

#: Rows of all sources that are computed and committed at a time, if the caller sets no number of chunks. There are two chunks at least.
CHUNK_ROWS = 50_000_000

_COMMITS = StructType([StructField("path", StringType())])


def committed(spark: SparkSession, out_dir: str) -> list[str]:
    """The committed folders, one per chunk with results."""
    log = os.path.join(out_dir, "_commits")
    if not path_exists(spark, log):
        return []
    return sorted(r.path for r in spark.read.schema(_COMMITS).parquet(log).collect())


def _read(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    paths = committed(spark, out_dir)
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def run_chunks(spark: SparkSession, sources: list[DataFrame], keys: list[str], compute, out_dir: str,
               chunks: int | None = None, max_chunks: int | None = None) -> int:
    """Compute and commit what ``compute(*sources)`` gives for keys not committed yet; returns the chunks committed.

    The keys are those of the first source; all sources have the key columns.
    ``max_chunks`` stops early, as an interruption would."""
    key_schema = StructType([sources[0].schema[k] for k in keys])
    chunks = chunks or max(2, -(-sum(s.count() for s in sources) // CHUNK_ROWS))
    done = _read(spark, out_dir, key_schema).distinct()
    chunk = F.pmod(F.xxhash64(*keys), F.lit(chunks)).cast("int")
    split = fresh_dir(spark, "pending")
    paths = []
    for i, source in enumerate(sources):
        paths.append(os.path.join(split, str(i)))
        (source.join(done, keys, "left_anti").select(source.columns).withColumn("_chunk", chunk)
         .write.partitionBy("_chunk").parquet(paths[-1]))
    written = 0
    for number in range(chunks):
        if written == max_chunks:
            break
        if not path_exists(spark, os.path.join(paths[0], f"_chunk={number}")):
            continue
        parts = [spark.read.schema(StructType([*s.schema, StructField("_chunk", StringType())])).parquet(p)
                 .where(F.col("_chunk") == str(number)).drop("_chunk") for s, p in zip(sources, paths)]
        folder = os.path.join(out_dir, "data", uuid.uuid4().hex)
        rows = Observation()
        compute(*parts).observe(rows, F.count("*").alias("n")).write.parquet(folder)
        if not rows.get["n"]:
            continue
        spark.createDataFrame([(folder,)], _COMMITS).coalesce(1).write.mode("append").parquet(os.path.join(out_dir, "_commits"))
        written += 1
    return written


def resume_catalog_build(spark: SparkSession, rows: DataFrame, out_dir: str,
                         chunks: int | None = None, max_chunks: int | None = None) -> DataFrame:
    """Catalog from listing rows; complete crawls are committed whole."""
    run_chunks(spark, [rows], ["crawl_id"], catalog_from_rows, out_dir, chunks, max_chunks)
    return _read(spark, out_dir, schemas.CATALOG)


def resume_inventory_rating(spark: SparkSession, offers: DataFrame, demand: DataFrame, out_dir: str,
                            chunks: int | None = None, max_chunks: int | None = None) -> DataFrame:
    """Rated offers; those of one run and part are committed together.

    Offers and chart of a run and part fall in the same chunk."""
    run_chunks(spark, [offers, demand], ["crawl_id", "part_id"], rate_inventory_tables, out_dir, chunks, max_chunks)
    return _read(spark, out_dir, schemas.INVENTORY)


def resume_catalog_build_job(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Restartable catalog build over the stored listing rows. ``state_dir`` continues an earlier run's results."""
    use_table_time_zone(spark)
    return resume_catalog_build(spark, read_table(spark, folder, "listing_rows"), state_dir or fresh_dir(spark, "resume-catalog"))


def resume_inventory_rating_job(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Restartable rating of the stored offers with the stored charts. ``state_dir`` continues an earlier run's results."""
    use_table_time_zone(spark)
    return resume_inventory_rating(spark, read_table(spark, folder, "offers"), read_table(spark, folder, "demand"),
                                   state_dir or fresh_dir(spark, "resume-inventory"))
