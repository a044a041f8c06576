"""Fixed-schema scans and appends of the Parquet tables.

A table lives at ``<folder>/<name>.parquet`` (a file or a folder of files).
Reads always apply the schema from :mod:`partpulse.schemas`, so filters and
column selections reach the Parquet scan and a column missing from the files
reads as null.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partpulse import schemas
from partpulse.session import fresh_dir

PAGE_KINDS = ("search", "listing", "stock", "chart")
#: Charts are worked on in tasks of about so many points.
POINTS_PER_TASK = 400_000
#: Copies of offers are dropped in tasks of about so many rows.
OFFERS_PER_TASK = 250_000
#: Up to so many tasks, a shuffle writes rows at once; for more, it first gathers them in memory.
MOST_TASKS = 200


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Full scan of a stored table with its fixed schema; a table never written is empty."""
    if not path_exists(spark, table_path(folder, name)):
        return spark.createDataFrame([], schemas.TABLES[name])
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def _tasks(table: DataFrame, rows: int) -> int:
    """Tasks of about ``rows`` rows each; the rows of a task grow only beyond ``MOST_TASKS`` tasks."""
    return min(-(-table.count() // rows), MOST_TASKS)


def read_charts(spark: SparkSession, folder: str) -> DataFrame:
    """The ``demand`` table with the points of a chart together, in tasks of about ``POINTS_PER_TASK``.

    Points of a chart are so alike that they shuffle in about ten bytes each but take a hundred in memory. Spark sizes
    tasks by the shuffled bytes, which makes them too large to sort. Parquet files know their number of rows,
    so that counting them reads none."""
    demand = read_table(spark, folder, "demand")
    tasks = _tasks(demand, POINTS_PER_TASK)
    if tasks <= 1:
        return demand
    return demand.repartition(max(tasks, spark.sparkContext.defaultParallelism), "crawl_id", "part_id")


def read_offers(spark: SparkSession, folder: str) -> DataFrame:
    """The ``offers`` table, dealt evenly to tasks of about ``OFFERS_PER_TASK`` rows.

    A task sorts its rows to drop copies before they are shuffled by key. One file of a few
    megabytes can hold millions of offers, too many to sort at once."""
    offers = read_table(spark, folder, "offers")
    tasks = _tasks(offers, OFFERS_PER_TASK)
    return offers if tasks <= 1 else offers.repartition(tasks, F.monotonically_increasing_id())


def read_snapshots(spark: SparkSession, folder: str, kinds=None,
                   with_html: bool = True) -> DataFrame:
    """Captured pages of the given kinds.

    The kind filter is pushed to the Parquet scan. Pages stored more than once
    (same ``snap_id``) are not collapsed here: extraction is per page, so the
    extracted rows are deduplicated instead, which shuffles small rows rather
    than whole pages.
    """
    df = read_table(spark, folder, "snapshots")
    if kinds is not None:
        if isinstance(kinds, str):
            kinds = [kinds]
        df = df.where(F.col("kind").isin(list(kinds)))
    if not with_html:
        df = df.drop("html")
    return df


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table with no uniqueness check."""
    df.write.mode("append").parquet(path)


def write_new_table(df: DataFrame, path: str) -> None:
    """Write a new table version. Never call it with the path being read."""
    df.write.mode("errorifexists").parquet(path)


def written(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once under the checkpoint folder and read back: later uses
    neither repeat the work nor need the executors that did it."""
    folder = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath)


def _is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table read as a stream of its files, with its fixed schema.

    A table folder is streamed directly. A table kept as one file is streamed
    from its parent folder restricted to that file name, since a file stream
    source needs a folder.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    path = table_path(folder, name)
    if _is_file(spark, path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def read_document_export(spark: SparkSession, path: str) -> DataFrame:
    """Documents exported from a document store as JSON lines, in the shape of
    the ``stored_products`` table.

    Each non-empty line is one document, kept as its raw text so strict
    validation happens later. ``doc_id`` is the document's ``_id.$oid`` when
    the line carries one, otherwise a stable hash of the line; ``exported_at``
    is the modification time of the export file.
    """
    lines = (spark.read.text(path)
             .select(F.col("value").alias("doc"),
                     F.col("_metadata.file_modification_time").alias("exported_at"))
             .where(F.length(F.trim(F.col("doc"))) > 0))
    oid = F.get_json_object(F.col("doc"), "$._id.$oid")
    doc_id = F.coalesce(oid, F.substring(F.sha2(F.col("doc"), 256), 1, 24))
    return lines.select(doc_id.alias("doc_id"), "doc", "exported_at")
