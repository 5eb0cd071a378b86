"""Keeping a table for reuse across several queries."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def keep(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Keep ``df`` in executor memory (spilling to local disk) for later queries.

    The table is materialised by the first action; later queries read the
    kept blocks instead of the files. A lost block is recomputed from the
    files by Spark.
    """
    return df.persist(level)


def release(df: DataFrame) -> DataFrame:
    """Drop the kept blocks; later queries read the files again."""
    return df.unpersist()


def is_kept(df: DataFrame) -> bool:
    """True while ``df`` is marked for keeping."""
    return df.is_cached
