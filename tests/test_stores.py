"""Stores that continue from run to run, and folders of saved pages, on small made-up rows."""

import datetime as dt
import json

from pyspark.sql import functions as F

from partpulse import jobs, schemas
from partpulse.plans import market, nightly, stores
from partpulse.sources import tables, versions
from partpulse.sources.csv_sink import read_inventory_csv
from partpulse.sources.tables import table_path
from tests.conftest import data_dir


def at(day):
    return dt.datetime(2024, 9, day)


def listing(crawl, seq, product, has_next, day, model="M1"):
    """A made-up listing row in the shape of the table."""
    return (crawl, seq, 1, has_next, {"Price": "1.5"}, product, model, "name", None, None, None, None, at(day))


def save(spark, folder, name, rows):
    spark.createDataFrame(rows, schemas.TABLES[name]).write.mode("append").parquet(table_path(str(folder), name))


def test_catalog_store_takes_each_crawl_once(spark, tmp_path):
    save(spark, tmp_path, "stored_products", [("d1", '{"Product_Model": "M1"}', at(5)), ("d2", '{"Product_Model": "m1"}', None), ("d3", "{", at(9))])
    save(spark, tmp_path, "listing_rows", [listing("a", 1, "p", False, 5), listing("b", 1, "p", True, 7)])
    store = str(tmp_path / "store")
    versions = lambda: {r.product_model: (r.doc_id, r.crawl_id, r.versions) for r in jobs.update_catalog_store(spark, str(tmp_path), store).collect()}
    assert versions() == {"M1": (None, "a", 2), "m1": ("d2", None, 1)}
    assert versions() == {"M1": (None, "a", 2), "m1": ("d2", None, 1)}
    save(spark, tmp_path, "listing_rows", [listing("b", 2, "q", False, 8)])
    assert versions() == {"M1": (None, "b", 4), "m1": ("d2", None, 1)}


def test_runs_are_numbered_across_days(spark):
    rows = [("z", at(1)), ("y", at(1)), ("x", at(3)), ("x", at(2)), ("w", at(3)), ("v", None)]
    found = stores.discovery_runs(spark.createDataFrame(rows, "crawl_id string, captured_at timestamp"))
    assert [r.crawl_id for r in found.orderBy("run").collect()] == ["v", "y", "z", "x", "w"]
    assert sorted(r.run for r in found.collect()) == [1, 2, 3, 4, 5]


def test_ids_meet_without_case_and_punctuation(spark):
    ids = lambda *values: spark.createDataFrame([(v,) for v in values], "part_id string")
    found = market.resolve_part_ids(ids("lm-1", "lm-1", "--", "Q"), {"offers": ids("LM1", "lm-1", None, "//"), "demand": ids("LM1", "LM1")})
    assert {(r.part_id, r.known_id, r.exact, tuple(r.sources or ()), r.requests) for r in found.collect()} == {
        ("lm-1", "LM1", False, ("demand", "offers"), 2), ("lm-1", "lm-1", True, ("offers",), 2), ("--", None, None, (), 1), ("Q", None, None, (), 1)}


def test_saved_pages_come_back_whole(spark, tmp_path):
    texts = {"1.html": " <p>é\r\n\tµ</p>\n", "2.html": "", "other #1.html": "x"}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    lines = [{"file": f"{i}.html", "snap_id": i, "crawl_id": "c", "kind": "stock", "subject": "P", "seq": i, "url": "u",
              "captured_at": "2024-09-01T10:00:00.000123"} for i in (1, 2, 3)]
    (tmp_path / "manifest.jsonl").write_text("\n".join(map(json.dumps, lines)))
    found = {r.snap_id: r for r in jobs.load_saved_pages(spark, str(tmp_path)).collect()}
    assert [(found[i].html_chars, found[i].error) for i in (1, 2, 3)] == [(len(texts["1.html"]), None), (0, None), (None, "missing")]
    assert found[1].captured_at == dt.datetime(2024, 9, 1, 10, 0, 0, 123)
    pages, unlisted = jobs.read_saved_pages(spark, str(tmp_path))
    assert {r.html for r in pages.collect()} == {texts["1.html"], "", None}
    assert [r.file for r in unlisted.collect()] == ["other #1.html"]


def test_discovery_continues_a_store(spark, tmp_path):
    store = str(tmp_path / "links")
    first = jobs.discover_categories(spark, data_dir("sf0.001"), store).count()
    assert first and spark.read.parquet(store).count() == first
    assert jobs.discover_categories(spark, data_dir("sf0.001"), store).count() == 0


def test_versions_follow_one_another(spark, tmp_path):
    store, names = str(tmp_path / "registry"), lambda *x: spark.createDataFrame([(n,) for n in x], "manufacturer string")
    held = lambda: sorted((r.manufacturer, r.doc_id, r.added_in) for r in versions.read_version(spark, store, stores.REGISTRY).collect())
    assert held() == []
    stores.start_registry(spark, store, spark.createDataFrame([("A", "1"), ("a ", "2")], "manufacturer string, doc_id string"))
    stores.register_names(spark, store, names("A", "B", "B", None))
    stores.unregister_names(spark, store, ["A", "x"])
    stores.register_names(spark, store, names("A", "a ", "B"))
    assert held() == [("A", None, 3), ("B", None, 1), ("a ", "2", 0)]
    tables.write_new_table(names("unfinished"), f"{store}/version-stopped")  # a run that stopped before the log named its version
    stores.start_registry(spark, store, spark.createDataFrame([("Z", "9")], "manufacturer string, doc_id string"))
    assert held() == [("A", None, 3), ("B", None, 1), ("a ", "2", 0)]


def test_inventory_continues(spark, tmp_path):
    store, folder = str(tmp_path / "inventory"), data_dir("sf0.001")
    first = jobs.update_inventory_store(spark, folder, store).count()
    files, rows = {p.name for p in (tmp_path / "inventory").rglob("part-*")}, stores.read_inventory(spark, store).count()
    assert first and read_inventory_csv(spark, f"{store}/inventory_csv").count() == rows
    assert jobs.update_inventory_store(spark, folder, store).count() == first
    assert stores.read_inventory(spark, store).count() == rows == read_inventory_csv(spark, f"{store}/inventory_csv").count()
    assert {p.name for p in (tmp_path / "inventory").rglob("part-*.snappy.parquet")} <= files

    # Made-up offers of a new run: only the part that is new in it is added, and a stopped run's lines are caught up.
    held = stores.read_inventory(spark, store).first()
    offer = lambda crawl, part: (crawl, part, 4, "1,5", "M", None, "x", 2.0)
    rated = spark.createDataFrame([offer("new", "P"), offer(held.crawl_id, held.part_id)], ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in stores.INVENTORY.fields[:8]))
    captures = spark.createDataFrame([("new", at(5)), ("new", at(7))], "crawl_id string, captured_at timestamp")
    stores.append_inventory(spark, store, rated, captures)
    added = stores.read_inventory(spark, store).where("part_id = 'P'").collect()
    assert [(r.crawl_id, r.run_at) for r in added] == [("new", at(7))] and read_inventory_csv(spark, f"{store}/inventory_csv").count() == rows + 1


def test_manufacturer_catalogs_continue(spark, tmp_path):
    """One manufacturer's run, then all of them: what is stored first stays."""
    store, folder = str(tmp_path / "catalogs"), data_dir("sf0.001")
    names = sorted({r.manufacturer for r in jobs.update_manufacturer_catalogs(spark, folder).collect()})
    last = jobs.build_manufacturer_catalog(spark, folder, names[-1], store).count()
    assert last and jobs.build_manufacturer_catalog(spark, folder, names[-1], store).count() == last
    whole = jobs.update_manufacturer_catalogs(spark, folder, store)
    assert whole.where(F.col("manufacturer") == names[-1]).count() == last
    assert whole.count() == whole.select("crawl_id", "product_id").distinct().count() == jobs.update_manufacturer_catalogs(spark, folder, store).count()


def test_nights_continue(spark, tmp_path):
    """All nights at once give what earlier and later nights give in turn, and a repeated pass adds nothing."""
    tables_of = lambda name: tables.read_table(spark, data_dir("sf0.001"), name)
    pages, others = tables_of("snapshots"), [tables_of(n) for n in ("manufacturers", "categories", "watch_parts")]
    run = lambda store, pages: sorted(map(tuple, nightly.nightly_update(spark, str(tmp_path / store), pages, *others).collect()))
    whole = run("whole", pages)
    assert sum(r[1] for r in whole) and sum(r[2] for r in whole) and sum(r[3] for r in whole) and run("whole", pages) == whole
    nights = nightly.crawl_nights(pages)
    early = pages.join(nights.where(F.col("night") <= whole[len(whole) // 2][0]), "crawl_id", "left_semi")
    assert run("parts", early) == whole[:len(whole) // 2 + 1] and run("parts", pages) == whole
