"""Headerless CSV appends of rated inventory.

The dialect is that of a plain Python CSV writer: comma separator, quoting only
where a field holds a comma, quote, CR or LF, quotes doubled inside quoted
fields, CRLF line ends, null as an empty field and values written untrimmed.
Spark writes a folder; each append adds files and never rewrites old ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partpulse import schemas

_CSV_READ_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "lineSep": "\r\n",
}


def csv_field(c) -> F.Column:
    """One field in the plain dialect: quoted only when it holds a comma,
    quote, CR or LF, with quotes doubled; null is an empty field."""
    text = F.col(c) if isinstance(c, str) else c
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return (F.when(text.isNull(), F.lit(""))
            .when(text.rlike('[,"\r\n]'), quoted)
            .otherwise(text))


def append_inventory_csv(inventory: DataFrame, path: str) -> None:
    """Append rated offers: quantity, manufacturer, company, country, rating, part id.

    Lines are formatted by Spark expressions and written as text with CRLF
    ends: Spark's CSV writer would turn a line feed inside a quoted value into
    the line separator, which this dialect keeps as it is."""
    fields = [csv_field(c) for c in ("quantity", "manufacturer", "company", "country")]
    fields.append(csv_field(F.col("rating").cast("string")))
    fields.append(csv_field("part_id"))
    (inventory.select(F.concat_ws(",", *fields).alias("value"))
     .write.mode("append").option("lineSep", "\r\n").text(path))


def read_inventory_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the inventory CSV folder back with the same dialect."""
    return spark.read.schema(schemas.INVENTORY_CSV).options(**_CSV_READ_OPTIONS).csv(path)
