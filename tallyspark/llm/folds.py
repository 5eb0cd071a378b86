"""Splitting labelled rows into rows to learn from and rows held out."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FOLDS = 3
HELD_OUT = 1


def held_out(doc_id: Column) -> Column:
    """Whether a row is kept from learning: a third of all ids, chosen by their CRC-32. A null id is."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == HELD_OUT, F.lit(True))
