"""Make the package importable by the Python workers of a session."""

from __future__ import annotations

import os
import tempfile
import zipfile

_SHIPPED: set = set()


def ship_package(spark) -> None:
    """Add a zip of this package to the session's Python files, once.

    Executors import the page readers that run inside Arrow tasks. When the
    package is installed on the cluster this is harmless; otherwise it is the
    same mechanism as ``--py-files``.
    """
    sc = spark.sparkContext
    key = (sc.applicationId, id(sc))
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="partpulse-pyfiles-")
    archive = os.path.join(out_dir, "partpulse.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                    zf.write(full, rel)
    sc.addPyFile(archive)
    _SHIPPED.add(key)
