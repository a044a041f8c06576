"""JSON text columns read with Spark's JSON grammar."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_json(c) -> Column:
    """A variant of the JSON text, or null when the text is malformed.

    Spark's grammar applies: ``NaN`` and repeated keys give null, and text
    after the first value is ignored. Stored catalog documents need strict
    validation and use :func:`partpulse.plans.stored.read_document` instead."""
    return F.try_parse_json(F.col(c) if isinstance(c, str) else c)


def json_string(v, key: str) -> Column:
    """The string value under a top-level key of a parsed variant, else null."""
    path = '$["' + key.replace('"', '\\"') + '"]'
    return F.try_variant_get(v, path, "string")
