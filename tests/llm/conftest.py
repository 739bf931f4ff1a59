"""Small tables that the tests of the corpus operators build."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from texts, or from (doc_id, text) pairs, with an extra column of a clashing name."""
    def build(rows, parts: int = 3):
        rows = [r if isinstance(r, tuple) else (i, r) for i, r in enumerate(rows)]
        table = [(i, t, "en", "made up", len(t or ""), "extra") for i, t in rows]
        return spark.createDataFrame(
            table, "doc_id long, text string, lang string, source string, n_chars long, component string").repartition(parts)
    return build
