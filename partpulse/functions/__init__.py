"""Column expressions shared by the jobs.

All are Spark expressions."""

from partpulse.functions.chart import chart_record_fields
from partpulse.functions.dates import chart_day, months_before
from partpulse.functions.json import json_string, parse_json
from partpulse.functions.text import (clean_text, coerce_price, fold_name,
                                      parse_count, parse_plain_quantity,
                                      percent_encode)

__all__ = ["chart_record_fields", "chart_day", "months_before", "json_string", "parse_json",
           "clean_text", "coerce_price", "fold_name", "parse_count", "parse_plain_quantity",
           "percent_encode"]
