"""Keyed recomputation for streams whose results depend on whole groups.

Catalog crawls and demand charts are evaluated as a whole (a late page can
change which pages are accepted), so their results cannot be appended once
and forgotten. Each micro-batch therefore:

1. stages its rows under ``staged/batch_id=N``, clustered and sorted by a hash
   bucket of the group key, so a later read of a few buckets skips the other
   row groups by their statistics; every ``MERGED`` batches are then merged into
   one folder under ``merged``, and as many of those into a larger one;
2. recomputes the groups it touched from all staged rows of those groups;
3. writes the new results under ``results/batch_id=N`` and the touched keys
   under ``versions/batch_id=N``.

Every write of batch ``N`` overwrites that batch's own folders, so a batch
replayed after a failure writes the same files again: nothing is lost or
repeated. The current result of a group is the one of the latest batch that
touched it, which also lets a group lose rows it emitted earlier.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partpulse.sources.tables import path_exists

#: Folders of staged rows that are merged into one. A batch reads less than this many folders of each size.
MERGED = 8

# Hash buckets of staged rows. A micro-batch rereads only the buckets of the
# groups it touched; staged files are sorted by bucket, so Parquet row-group
# statistics let the read skip the others.
BUCKETS = 128


def bucket_of(keys) -> F.Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(BUCKETS)).cast("int")


class KeyedRecompute:
    """``foreachBatch`` handler that keeps per-group results current."""

    def __init__(self, state_dir: str, keys, compute, prepare=None):
        self.state_dir = state_dir
        self.keys = list(keys)
        self.compute = compute
        self.prepare = prepare

    def _path(self, *parts):
        return os.path.join(self.state_dir, *parts)

    def _folders(self, spark: SparkSession, first: int, end: int, largest: int | None = None) -> list[str]:
        """The fewest folders that hold the staged rows of batches ``first`` to ``end`` (exclusive)."""
        found = []
        while first < end:
            size = 1
            while (first % (size * MERGED) == 0 and first + size * MERGED <= end and (largest is None or size * MERGED <= largest)
                   and path_exists(spark, self._path("merged", f"{size * MERGED}-{first}", "_SUCCESS"))):
                size *= MERGED
            found.append(self._path("merged", f"{size}-{first}") if size > 1 else self._path("staged", f"batch_id={first}"))
            first += size
        return found

    def _merge(self, spark: SparkSession, batch_id: int) -> None:
        """Merge the latest folders of one size once there are ``MERGED``. A replayed batch writes the same folder again."""
        size = MERGED
        while (batch_id + 1) % size == 0:
            first = batch_id + 1 - size
            rows = spark.read.parquet(*self._folders(spark, first, batch_id + 1, size // MERGED))
            (rows.repartition("_bucket").sortWithinPartitions("_bucket")
             .write.mode("overwrite").parquet(self._path("merged", f"{size}-{first}")))
            size *= MERGED

    def staged_before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """The rows of all earlier batches."""
        folders = self._folders(spark, 0, batch_id)
        return spark.read.parquet(*folders) if folders else None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = self.prepare(batch, self, batch_id) if self.prepare else batch
        staged_now = self._path("staged", f"batch_id={batch_id}")
        (rows.withColumn("_bucket", bucket_of(self.keys)).repartition("_bucket")
         .sortWithinPartitions("_bucket")
         .write.mode("overwrite").parquet(staged_now))
        touched = spark.read.parquet(staged_now).select(*self.keys, "_bucket").distinct()
        buckets = [r["_bucket"] for r in touched.select("_bucket").distinct().collect()]
        staged = (spark.read.parquet(*self._folders(spark, 0, batch_id + 1)).where(F.col("_bucket").isin(buckets))
                  .join(touched.drop("_bucket"), self.keys, "left_semi").drop("_bucket"))
        self.compute(staged).write.mode("overwrite").parquet(
            self._path("results", f"batch_id={batch_id}"))
        touched.drop("_bucket").write.mode("overwrite").parquet(
            self._path("versions", f"batch_id={batch_id}"))
        self._merge(spark, batch_id)

    def current(self, spark: SparkSession, schema) -> DataFrame:
        """The latest result of every group."""
        if not path_exists(spark, self._path("versions")):
            return spark.createDataFrame([], schema)
        latest = (spark.read.parquet(self._path("versions"))
                  .groupBy(*self.keys).agg(F.max("batch_id").alias("batch_id")))
        if not path_exists(spark, self._path("results")):
            return spark.createDataFrame([], schema)
        results = spark.read.parquet(self._path("results"))
        return results.join(latest, [*self.keys, "batch_id"]).select(*schema.fieldNames())
