"""Helpers for the text operators: tables of made-up rows."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def table(spark):
    """Builds documents of (doc_id, text) with a column whose name operators might use themselves."""

    def build(rows: list[tuple], columns: str = "doc_id bigint, text string"):
        return spark.createDataFrame([(*r, "kept") for r in rows], f"{columns}, `size` string")

    return build
