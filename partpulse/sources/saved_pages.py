"""Folders of saved HTML pages.

A folder holds the pages as ``.html`` files in UTF-8 and ``manifest.jsonl``,
with one JSON object per page: ``file`` (its name), ``snap_id``, ``crawl_id``,
``kind``, ``subject``, ``seq``, ``url`` and ``captured_at`` (ISO 8601, UTC).
"""

from __future__ import annotations

import os
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from partpulse import schemas

MANIFEST = StructType([StructField("file", StringType()), *[f for f in schemas.SNAPSHOTS if f.name != "html"]])


def read_saved_pages(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The pages of the manifest, shaped as ``snapshots`` with ``error`` (``missing`` if there is no
    file), and the ``file`` names that the manifest does not list.

    Texts come back as saved, line ends and outer white space included."""
    manifest = spark.read.schema(MANIFEST).json(os.path.join(folder, "manifest.jsonl"))
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.html").load(folder)
    # Spark's scans skip empty files; its file index, which the driver holds anyway, lists them.
    names = spark.createDataFrame([(unquote(path.rsplit("/", 1)[-1]),) for path in files.inputFiles()], "file string")
    files = files.select(F.substring_index("path", "/", -1).alias("file"), F.col("content").cast("string").alias("html"))
    files = files.unionByName(names.join(files.select("file"), "file", "left_anti").withColumn("html", F.lit("")))
    found = files.join(manifest, "file").withColumn("error", F.lit(None).cast("string"))
    # Missing files are found by name, so that page bodies need not move to meet a small manifest.
    missing = manifest.join(names, "file", "left_anti").withColumns({"html": F.lit(None).cast("string"), "error": F.lit("missing")})
    return (found.unionByName(missing).select(*schemas.SNAPSHOTS.names, "error"),
            names.join(manifest.select("file"), "file", "left_anti"))
