"""Plain-SQL statements of the jobs' results, for checking them with a second engine.

Each ``<job>.sql`` file beside the operator or plan module that implements the
job states the job's result in plain SQL over the stored tables (registered as
views under their table names). A file may include a shared piece with
``{{piece}}``, which is replaced by that piece's SQL; pieces alone are not
jobs.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(os.path.abspath(__file__))
_FOLDERS = [os.path.join(_HERE, "operators"), os.path.join(_HERE, "plans"),
            os.path.join(_HERE, "streaming")]
# Shared pieces that only serve as includes.
PIECES = frozenset({"chart_scores", "accepted_pages", "kept_rows", "valid_documents",
                    "chart_points", "listing_page_rows", "catalog_versions"})
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _path(name: str) -> str:
    for folder in _FOLDERS:
        p = os.path.join(folder, f"{name}.sql")
        if os.path.exists(p):
            return p
    raise KeyError(name)


def load(name: str) -> str:
    """The SQL of one job with its includes resolved."""
    with open(_path(name), encoding="utf-8") as f:
        text = f.read()
    return _INCLUDE.sub(lambda m: load(m.group(1)), text)


def names() -> list[str]:
    out = []
    for folder in _FOLDERS:
        for f in os.listdir(folder):
            if f.endswith(".sql") and f[:-4] not in PIECES:
                out.append(f[:-4])
    return sorted(out)


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in names()}
