import pytest
from pyspark.sql import functions as F

from partpulse.operators import suspects


@pytest.mark.parametrize("bits", [7, 25])
def test_suspects_hold_every_listed_row(spark, monkeypatch, bits):
    monkeypatch.setattr(suspects, "TABLE_BITS", bits)
    key = F.xxhash64("id")
    found = suspects.mark_suspects(spark.range(3000), key, spark.range(0, 3000, 60).select(key.alias("key")))
    marked = {r.id for r in found.where("suspect").collect()}
    assert found.count() == 3000 and marked >= set(range(0, 3000, 60)) and len(marked) < (1500 if bits == 7 else 60)


def test_wide_rows_stay_unless_listed(spark):
    """Without automatic broadcasts, the table of bits filters rows before they are dealt out for the exact join."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pages = spark.range(2000).select(F.when(F.col("id") > 0, F.col("id")).alias("snap_id"), F.repeat(F.lit("x"), 1000).alias("html"))
        found = suspects.keep_listed(pages, "snap_id", spark.createDataFrame([(5,), (5,), (77,), (None,), (9999,)], "snap_id long"))
        assert sorted(r.snap_id for r in found.collect()) == [5, 77]
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert plan.index("LeftSemi") < plan.index("getbit") < plan.index("LeftOuter")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
