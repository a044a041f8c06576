"""Pages are read in little memory, however many a task gets at once."""

import datetime as dt
import gc

import pyarrow as pa
import pytest

from partpulse import jobs
from partpulse.functions.html import Node, parse
from partpulse.operators import extract as ex
from tests.conftest import data_dir


@pytest.mark.parametrize("reader, schema", [
    (ex.read_stock_page, ex.STOCK_SCHEMA),
    (ex.read_listing_page, ex.LISTING_SCHEMA),
])
def test_pages_are_sent_on_in_portions(monkeypatch, reader, schema):
    monkeypatch.setattr(ex, "PORTION_CHARS", 100, raising=False)
    # Made-up pages without any table.
    pages = [{"snap_id": i, "crawl_id": "c", "subject": "s", "seq": 1, "url": "https://a.example/", "html": "<p>" + "x" * 60,
              "captured_at": dt.datetime(2024, 1, 1)} for i in range(5)]
    found = list(ex._page_reader(reader, schema)(iter([pa.RecordBatch.from_pylist(pages)])))
    assert [b.num_rows for b in found] == [2, 2, 1]
    assert [i for b in found for i in b.column("snap_id").to_pylist()] == [0, 1, 2, 3, 4]


def test_a_tree_is_freed_without_the_garbage_collector():
    gc.collect()
    gc.disable()
    try:
        parse("<div><p>one</p><p>two</p></div>")
        assert not [o for o in gc.get_objects() if isinstance(o, Node)]
    finally:
        gc.enable()


def test_pages_reach_python_in_small_batches(spark):
    jobs.extract_listing_rows(spark, data_dir("sf0.001"))

    def sizes(batches):
        for b in batches:
            yield pa.RecordBatch.from_pydict({"size": [b.nbytes]})

    # Made-up pages of 100,000 characters.
    pages = spark.range(0, 300, 1, 1).selectExpr("repeat(char(65 + id % 26), 100000) html")
    found = [r["size"] for r in pages.mapInArrow(sizes, "size long").collect()]
    assert sum(found) >= 30_000_000 and max(found) < 6_000_000
