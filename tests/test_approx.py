"""Approximate reports stay within their stated bounds of the exact answers."""

import math

import pandas as pd

from partpulse import jobs
from partpulse.sources.tables import read_table
from tests.conftest import data_dir


def test_distinct_parts_within_five_percent(spark):
    for sf in ("sf0.01", "odd"):
        folder = data_dir(sf)
        got = jobs.approx_distinct_parts_per_company(spark, folder).toPandas()
        offers = read_table(spark, folder, "offers").toPandas()
        offers["company"] = offers["company"].astype(object)
        exact = offers.groupby("company", dropna=False).agg(
            parts=("part_id", "nunique"), offers=("part_id", "size")).reset_index()
        merged = got.merge(exact, on="company", how="outer", suffixes=("", "_exact"))
        assert len(merged) == len(exact) == len(got)
        for r in merged.itertuples():
            assert r.offers == r.offers_exact
            assert abs(r.parts_estimate - r.parts) <= 0.05 * r.parts + 1e-9


def test_search_quantiles_within_rank_tolerance(spark):
    folder = data_dir("sf0.01")
    got = jobs.approx_search_quantiles(spark, folder).toPandas().set_index("part_id")
    demand = read_table(spark, folder, "demand").toPandas()
    charts = (demand.groupby(["part_id", "crawl_id"]).captured_at.max().reset_index()
              .sort_values(["captured_at", "crawl_id"]).groupby("part_id").tail(1))
    pts = demand.merge(charts[["part_id", "crawl_id"]], on=["part_id", "crawl_id"])
    pts = pts[pts.searches.notna()]
    assert set(got.index) == set(pts.part_id)
    for part, g in pts.groupby("part_id"):
        values = sorted(g.searches.astype(int))
        n = len(values)
        assert got.loc[part, "n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = int(got.loc[part, col])
            lo = math.floor(q * n - 0.01 * n)
            hi = math.ceil(q * n + 0.01 * n)
            first = values.index(v) + 1
            last = n - values[::-1].index(v)
            assert first <= hi and last >= lo, (part, q, v, first, last, lo, hi)
    assert isinstance(got, pd.DataFrame)
