"""DuckDB statements that state what some jobs return, over views named after the tables.

Each statement lives in ``sql/<job>.sql`` beside this module; tests run it
in DuckDB over the same parquet tables and compare with the Spark job.
"""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    folder = resources.files("radtrack.plans").joinpath("sql")
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text()
    return out
