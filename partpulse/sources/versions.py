"""Tables that change as a whole: every change is a new version, and a log names the current one.

A version is written to a folder of its own before the log names it, so a run
that stops half-way changes nothing. Earlier versions stay readable. One run
changes a table at a time.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from partpulse.sources.tables import append_table, path_exists, write_new_table

_LOG = "version int, folder string"


def _latest(spark: SparkSession, store: str) -> tuple[int, str | None]:
    log = os.path.join(store, "log")
    last = spark.read.schema(_LOG).parquet(log).orderBy(F.desc("version")).first() if path_exists(spark, log) else None
    return (last.version, last.folder) if last else (-1, None)


def latest_version(spark: SparkSession, store: str) -> int:
    """The number of the current version, from 0; -1 if there is none."""
    return _latest(spark, store)[0]


def read_version(spark: SparkSession, store: str, schema: StructType) -> DataFrame:
    """The current version; no rows if there is none."""
    folder = _latest(spark, store)[1]
    return spark.read.schema(schema).parquet(os.path.join(store, folder)) if folder else spark.createDataFrame([], schema)


def commit_version(rows: DataFrame, store: str) -> None:
    """Make ``rows`` the next version; they may be computed from the current one."""
    spark = rows.sparkSession
    version, folder = latest_version(spark, store) + 1, f"version-{uuid.uuid4().hex[:12]}"
    write_new_table(rows, os.path.join(store, folder))
    append_table(spark.createDataFrame([(version, folder)], _LOG).coalesce(1), os.path.join(store, "log"))
