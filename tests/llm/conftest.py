"""Helpers for the corpus operators' tests: small made-up tables with odd rows."""

from __future__ import annotations

import pytest


@pytest.fixture()
def documents(spark):
    """Build a documents table from (doc_id, text) pairs, with extra columns whose names operators use themselves."""

    def build(rows):
        schema = "doc_id long, text string, lang string, source string, n_chars long, key string, fp string, n int"
        data = [(i, t, "en", "made-up", None if t is None else len(t), "k", "f", 1) for i, t in rows]
        return spark.createDataFrame(data, schema)

    return build
