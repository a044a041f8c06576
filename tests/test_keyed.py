"""Stores partitioned by a key: what is read near a batch, and what discovery reads of them."""

import os
import re

from pyspark.sql import functions as F

from partpulse import jobs, schemas
from partpulse.sources.keyed import BUCKET, read_near, write_keyed
from partpulse.sources.tables import read_table, table_path
from partpulse.streaming import jobs as stream_jobs
from tests.conftest import data_dir


def partitions(df):
    """The store's partitions that rows come from, checked to be chosen before any file is opened."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "LocalTableScan" in plan or re.search(rf"PartitionFilters: \[[^\]]*{BUCKET}", plan), plan
    return {r[0].split(f"{BUCKET}=")[1].split("/")[0] for r in df.select(F.input_file_name()).distinct().collect()}


def test_a_batch_reads_only_its_partitions(spark, tmp_path):
    store = str(tmp_path / "store")
    rows = spark.createDataFrame([(f"m{i}" if i else None, i) for i in range(300)], "name string, n int")
    assert read_near(spark, store, rows.schema, "name", rows).count() == 0
    write_keyed(rows, store, "name")
    write_keyed(rows.where("n < 3"), store, "name")
    for wanted in (["m7"], ["m1", None], ["unknown"], []):
        near = read_near(spark, store, rows.schema, "name", spark.createDataFrame([(x,) for x in wanted], "name string"))
        assert near.schema == rows.schema
        assert len(partitions(near)) <= len(wanted)
        found = [r.n for r in near.collect() if r.name in wanted]
        assert sorted(found) == {("m7",): [7], ("m1", None): [0, 0, 1, 1]}.get(tuple(wanted), [])


def test_a_stopped_discovery_stream_goes_on(spark, tmp_path):
    """Pages that arrive later are compared with the links of all earlier runs; a repeated page adds nothing."""
    folder, state = str(tmp_path / "tables"), str(tmp_path / "state")
    for name in ("manufacturers", "categories"):
        read_table(spark, data_dir("sf0.01"), name).write.parquet(table_path(folder, name))
    pages = read_table(spark, data_dir("sf0.01"), "snapshots").where("kind = 'search'")
    half = F.pmod(F.xxhash64("snap_id"), F.lit(2))
    counts = []
    for part in (pages.where(half == 0), pages, pages):
        part.coalesce(1).write.mode("append").parquet(table_path(folder, "snapshots"))
        appended = stream_jobs.run_discovery_stream(spark, folder, state)
        counts.append(appended.count())
    assert appended.columns == [*schemas.CATEGORIES.names, "batch_id"]
    assert 0 < counts[0] < counts[1] == counts[2]
    link = ["manufacturer", "name"]
    wanted = jobs.discover_categories(spark, data_dir("sf0.01")).select(*link).distinct()
    assert sorted(map(tuple, appended.select(*link).distinct().collect())) == sorted(map(tuple, wanted.collect()))


def test_discovery_of_one_manufacturer_reads_its_links_only(spark, tmp_path):
    store = str(tmp_path / "links")
    found = jobs.discover_categories(spark, data_dir("sf0.01"), store)
    name = found.where("manufacturer is not null").groupBy("manufacturer").count().orderBy(F.desc("count")).first().manufacturer
    assert jobs.discover_manufacturer_categories(spark, data_dir("sf0.01"), name, store).count() == 0
    fresh = jobs.discover_manufacturer_categories(spark, data_dir("sf0.01"), name, os.path.join(str(tmp_path), "other"))
    assert fresh.count() == found.where(F.col("manufacturer") == name).count()
