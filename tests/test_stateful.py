"""Jobs that keep state: restartable commits, streams, stores and CSV files."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from partpulse import jobs
from partpulse.operators.catalog import catalog_from_rows
from partpulse.plans import inventory as inventory_plan
from partpulse.plans import resumable
from partpulse.sources.csv_sink import append_inventory_csv, read_inventory_csv
from partpulse.sources.tables import read_table, table_path
from partpulse.streaming import incremental
from partpulse.streaming import jobs as stream_jobs
from tests.conftest import data_dir


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_resumed_catalog_equals_one_shot(spark, tmp_path):
    rows = read_table(spark, data_dir("sf0.01"), "listing_rows")
    out = str(tmp_path / "catalog")
    first = resumable.resume_catalog_build(spark, rows, out, chunks=8, max_chunks=3)
    partial = first.count()
    second = resumable.resume_catalog_build(spark, rows, out, chunks=8, max_chunks=3)
    final = resumable.resume_catalog_build(spark, rows, out, chunks=8)
    expected = rows_of(catalog_from_rows(rows))
    assert 0 < partial < len(expected)
    assert second.count() >= partial
    assert rows_of(final) == expected
    commits_before = len(resumable.committed(spark, out))
    again = resumable.resume_catalog_build(spark, rows, out, chunks=8)
    assert len(resumable.committed(spark, out)) == commits_before == 8
    assert rows_of(again) == expected


def test_resumed_rating_equals_one_shot(spark, tmp_path):
    folder = data_dir("sf0.01")
    offers, demand = read_table(spark, folder, "offers"), read_table(spark, folder, "demand")
    out = str(tmp_path / "rating")
    resumable.resume_inventory_rating(spark, offers, demand, out, chunks=8, max_chunks=3)
    final = resumable.resume_inventory_rating(spark, offers, demand, out, chunks=8)
    expected = inventory_plan.rate_inventory_tables(offers, demand)
    assert rows_of(final.select(*expected.columns)) == rows_of(expected)


def split_table(spark, src_folder, name, dest_folder, parts):
    """Copy of one table as several files written one after another, rows
    spread by a hash, so a stream sees them over several batches and out of
    their capture order."""
    df = read_table(spark, src_folder, name)
    target = table_path(dest_folder, name)
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns if c not in ("attrs",)]), F.lit(parts))
    for i in range(parts):
        df.where(bucket == i).coalesce(1).write.mode("append").parquet(target)


def test_stream_catalog_equals_batch(spark, tmp_path):
    src = data_dir("sf0.01")
    folder = str(tmp_path / "tables")
    split_table(spark, src, "listing_rows", folder, parts=5)
    got = stream_jobs.run_catalog_stream(spark, folder, str(tmp_path / "state"),
                                         max_files_per_trigger=1)
    assert rows_of(got) == rows_of(jobs.catalog_from_rows(spark, src))


def test_stream_demand_and_offers_equal_batch(spark, tmp_path):
    src = data_dir("sf0.01")
    folder = str(tmp_path / "tables")
    split_table(spark, src, "snapshots", folder, parts=4)
    scores = stream_jobs.run_demand_stream(spark, folder, str(tmp_path / "demand"),
                                           max_files_per_trigger=1)
    assert rows_of(scores) == rows_of(jobs.page_demand_scores(spark, src))
    offers = stream_jobs.run_offer_stream(spark, folder, str(tmp_path / "offers"),
                                          max_files_per_trigger=1)
    assert rows_of(offers) == rows_of(jobs.extract_stock_offers(spark, src))


def test_stream_restart_neither_loses_nor_repeats(spark, tmp_path):
    src = data_dir("sf0.01")
    folder = str(tmp_path / "tables")
    split_table(spark, src, "snapshots", folder, parts=4)
    files = sorted(os.listdir(table_path(folder, "snapshots")))
    held = str(tmp_path / "held")
    os.makedirs(held)
    for f in files[2:]:
        shutil.move(os.path.join(table_path(folder, "snapshots"), f), os.path.join(held, f))
    out = str(tmp_path / "offers")
    stream_jobs.run_offer_stream(spark, folder, out, max_files_per_trigger=1)
    for f in files[2:]:
        shutil.move(os.path.join(held, f), os.path.join(table_path(folder, "snapshots"), f))
    offers = stream_jobs.run_offer_stream(spark, folder, out, max_files_per_trigger=1)
    assert rows_of(offers) == rows_of(jobs.extract_stock_offers(spark, src))


def test_discovery_rerun_finds_nothing_new(spark):
    from partpulse.plans import discovery
    folder = data_dir("sf0.01")
    snaps = read_table(spark, folder, "snapshots")
    registry = read_table(spark, folder, "manufacturers")
    store = read_table(spark, folder, "categories")
    found = discovery.discover_categories(snaps, registry, store)
    assert found.count() > 0
    grown = store.unionByName(discovery.as_category_documents(found))
    assert discovery.discover_categories(snaps, registry, grown).count() == 0


def test_inventory_csv_round_trip_and_append(spark, tmp_path):
    # Made-up offers with commas, quotes, line breaks and padded values.
    rows = [("1,500", 'Acme "Q"', "Parts, Ltd", None, 5.783388, "P-1#A"),
            (" 250 ", "N/A", "Line\nBreak", "Japan", None, "P-2"),
            ("5K+", "N/A", None, "", 1e-05, "P-3")]
    df = spark.createDataFrame(rows, "quantity string, manufacturer string, company string, "
                                     "country string, rating double, part_id string")
    path = str(tmp_path / "inventory_csv")
    append_inventory_csv(df, path)
    first_files = set(os.listdir(path))
    append_inventory_csv(df, path)
    assert first_files < set(os.listdir(path))
    back = read_inventory_csv(spark, path).collect()
    assert len(back) == 6
    want = {(q, m, c, n or None, r, p) for q, m, c, n, r, p in rows}
    assert {tuple(r) for r in back} == want
    raw = b"".join(open(os.path.join(path, f), "rb").read() for f in sorted(os.listdir(path))
                   if f.startswith("part-"))
    assert b'"Acme ""Q"""' in raw and b'"Parts, Ltd"' in raw and b'"Line\nBreak"' in raw
    assert raw.count(b"\r\n") == 6
    assert not raw.startswith(b"quantity")


@pytest.mark.parametrize("name", ["register_manufacturers", "unregister_manufacturers"])
def test_registry_versions_are_new_tables(spark, name):
    folder = data_dir("sf0.01")
    before = read_table(spark, folder, "manufacturers").count()
    after = getattr(jobs, name)(spark, folder)
    assert read_table(spark, folder, "manufacturers").count() == before
    changed = after.count()
    assert (changed > before) if name == "register_manufacturers" else (changed < before)
    regs = after.where(F.col("manufacturer").isNotNull())
    assert regs.count() == changed


def test_discovery_stream_appends_each_new_link_once(spark, tmp_path):
    from partpulse.plans import discovery
    src = data_dir("sf0.01")
    folder = str(tmp_path / "tables")
    split_table(spark, src, "snapshots", folder, parts=3)
    for name in ("manufacturers", "categories"):
        read_table(spark, src, name).write.parquet(table_path(folder, name))
    appended = stream_jobs.stream_category_discovery(spark, folder)
    batch = discovery.discover_categories(read_table(spark, src, "snapshots"),
                                          read_table(spark, src, "manufacturers"),
                                          read_table(spark, src, "categories"))
    pairs = {(r["manufacturer"], r["name"]) for r in appended.collect()}
    assert pairs == {(r["manufacturer"], r["name"]) for r in batch.collect()}
    grown = read_table(spark, src, "categories").unionByName(appended.drop("batch_id"))
    again = discovery.discover_categories(read_table(spark, src, "snapshots"),
                                          read_table(spark, src, "manufacturers"), grown)
    assert again.count() == 0


def test_document_export_round_trip(spark, tmp_path):
    from partpulse.plans import stored
    from partpulse.sources.tables import read_document_export
    docs = read_table(spark, data_dir("sf0.01"), "stored_products")
    path = str(tmp_path / "export")
    docs.select("doc").write.text(path)
    back = read_document_export(spark, path)
    assert rows_of(back.select("doc")) == rows_of(docs.select("doc"))
    a = stored.read_stored_catalog(back).drop("exported_at", "doc_id")
    b = stored.read_stored_catalog(docs).drop("exported_at", "doc_id")
    assert rows_of(a) == rows_of(b)
    valid_ids = {r["doc_id"] for r in stored.read_stored_catalog(docs).where("valid").collect()}
    ids_back = {r["doc_id"] for r in stored.read_stored_catalog(back).where("valid").collect()}
    assert valid_ids <= ids_back


def test_ingest_writes_accepted_pages_by_kind_and_quarantine(spark):
    import glob
    folder = data_dir("odd")
    result = jobs.ingest_snapshots(spark, folder)
    out = result.inputFiles()[0].split("/intake=")[0].replace("file:", "")
    accepted = spark.read.parquet(os.path.join(out, "intake=accepted"))
    quarantined = spark.read.parquet(os.path.join(out, "intake=quarantined"))
    assert "html" in accepted.columns and accepted.where(F.col("html").isNull()).count() == 0
    assert glob.glob(os.path.join(out, "intake=accepted", "kind=*"))
    assert quarantined.where(F.col("reason").isNull()).count() == 0
    snaps = read_table(spark, folder, "snapshots")
    assert accepted.count() + quarantined.count() == snaps.select("snap_id").distinct().count()
    assert accepted.select("snap_id").distinct().count() == accepted.count()


def test_staged_batches_are_merged(spark, tmp_path, monkeypatch):
    """Every group stays right while batches are merged, and a batch reads few folders."""
    monkeypatch.setattr(incremental, "MERGED", 2)
    totals = lambda rows: rows.groupBy("key").agg(F.sum("n").alias("n"), F.count("*").alias("rows"))
    handler = incremental.KeyedRecompute(str(tmp_path), ["key"], totals)
    expected = {}
    for batch_id in range(7):
        rows = [(k, 10 ** batch_id) for k in range(4) if (batch_id + k) % 3]
        for k, n in rows:
            total, count = expected.get(k, (0, 0))
            expected[k] = total + n, count + 1
        batch = spark.createDataFrame(rows, "key int, n long")
        handler(batch, batch_id)
        if batch_id in (3, 6):
            handler(batch, batch_id)  # replayed after a failure
        assert {r.key: (r.n, r.rows) for r in handler.current(spark, totals(batch).schema).collect()} == expected
    assert [os.path.basename(f) for f in handler._folders(spark, 0, 7)] == ["4-0", "2-4", "batch_id=6"]
    assert handler.staged_before(spark, 0) is None and handler.staged_before(spark, 3).count() < handler.staged_before(spark, 7).count()
