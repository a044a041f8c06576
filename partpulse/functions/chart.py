"""Fields of one chart record, as Spark expressions.

A record is the text of one ``{...}`` group of a chart payload, such as
``{"Part":"AB-100/N","Date":new Date(2024, 0, 31, 0, 0, 0, 0),"Searches":3}``
(quotes may be escaped). Key names are ignored: the part field ends at the
first comma, the count field follows the last comma and the date lies
between.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from partpulse.functions.dates import chart_day

DATE_PATTERN = r"new Date\(\s*(-?[0-9]+)\s*,\s*(-?[0-9]+)\s*,\s*(-?[0-9]+)"


def chart_record_fields(record) -> Column:
    """Struct of ``chart_part`` (the part value with everything outside
    A-Z, a-z, 0-9 removed), ``day`` (zero-based month, null when impossible)
    and ``searches`` (digits only, else null)."""
    rec = F.col(record) if isinstance(record, str) else record
    body = F.regexp_replace(rec, r"^\{|\}$", "")
    part_field = F.substring_index(body, ",", 1)
    count_field = F.substring_index(body, ",", -1)
    middle = F.regexp_extract(body, r"^[^,]*,(.*),[^,]*$", 1)
    part_value = F.try_element_at(F.split(part_field, ":"), F.lit(2))
    y = F.regexp_extract(middle, DATE_PATTERN, 1).try_cast("int")
    m = F.regexp_extract(middle, DATE_PATTERN, 2).try_cast("int")
    d = F.regexp_extract(middle, DATE_PATTERN, 3).try_cast("int")
    count_text = F.trim(F.substring_index(count_field, ":", -1))
    return F.struct(
        F.regexp_replace(part_value, "[^A-Za-z0-9]", "").alias("chart_part"),
        F.when(middle.rlike(DATE_PATTERN), chart_day(y, m, d)).alias("day"),
        F.when(count_text.rlike(r"^[0-9]+\z"), count_text.try_cast("bigint")).alias("searches"))
