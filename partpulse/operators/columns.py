"""Column-cleaning jobs: the column rules applied to any table.

Each function takes a DataFrame and column names and returns the DataFrame
with those columns rewritten (or a result column added), so they chain with
``DataFrame.transform``::

    offers.transform(normalize_text, ["company", "country"])
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partpulse.functions import chart as chart_fn
from partpulse.functions import json as json_fn
from partpulse.functions import text as text_fn
from partpulse.functions.dates import chart_day


def normalize_text(df: DataFrame, cols) -> DataFrame:
    """Whitespace rule on each column: LF, tab and CR deleted, space runs
    collapsed, ends trimmed."""
    return df.withColumns({c: text_fn.clean_text(c) for c in cols})


def parse_counts(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Count labels such as ``(1,234 Items)`` read as integers into ``out``."""
    return df.withColumn(out or col, text_fn.parse_count(col))


def coerce_prices(df: DataFrame, col: str, out: str = "price") -> DataFrame:
    """Plain-number price texts read as doubles into ``out``; the text stays."""
    return df.withColumn(out, text_fn.coerce_price(col))


def parse_chart_fields(df: DataFrame, col: str) -> DataFrame:
    """A chart record column split into ``chart_part``, ``day`` and ``searches``."""
    return (df.withColumn("_fields", chart_fn.chart_record_fields(col))
            .select("*", "_fields.chart_part", "_fields.day", "_fields.searches")
            .drop("_fields"))


def decode_chart_dates(df: DataFrame, col: str, out: str = "day") -> DataFrame:
    """``year,month,day`` texts with a zero-based month read as dates; later
    components are ignored and impossible dates give null."""
    parts = F.split(F.col(col), ",")

    def part(i):
        return F.trim(F.try_element_at(parts, F.lit(i))).try_cast("int")
    return df.withColumn(out, chart_day(part(1), part(2), part(3)))


def parse_json(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """JSON texts parsed to variants (null when malformed)."""
    return df.withColumn(out or col, json_fn.parse_json(col))
