"""Stores partitioned by a hash of one column, such as a manufacturer or a run.

A batch usually brings few keys. It is compared only with the stored rows whose
key has the same hash, so what it reads does not grow with the rest of the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from partpulse.sources.tables import path_exists

#: Partitions of a store. It is part of the layout: a store must keep the number that it began with.
BUCKETS = 64
#: The partition column.
BUCKET = "key_bucket"


def _bucket(key: str) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(BUCKETS)).cast("int")


def write_keyed(rows: DataFrame, path: str, key: str, mode: str = "append") -> None:
    """Write ``rows`` to a store, each in the partition of its ``key``. A frequent key is written by several tasks."""
    rows.withColumn(BUCKET, _bucket(key)).hint("rebalance", BUCKET).write.mode(mode).partitionBy(BUCKET).parquet(path)


def read_near(spark: SparkSession, path: str, schema: StructType, key: str, batch: DataFrame) -> DataFrame:
    """The stored rows of all partitions that a ``key`` of ``batch`` falls into, among them every row that shares one.

    None if the store was never written. ``batch`` is read for its key alone, and at most ``BUCKETS`` numbers are collected."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    touched = [r[0] for r in batch.select(_bucket(key)).distinct().collect()]
    stored = spark.read.schema(StructType([*schema, *StructType().add(BUCKET, IntegerType())])).parquet(path)
    return stored.where(F.col(BUCKET).isin(touched)).select(*schema.names)
