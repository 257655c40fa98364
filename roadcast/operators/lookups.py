"""Joining fitted lookup tables onto incident rows.

A lookup (counts per corridor, rates per hour, ...) is an aggregate of the big
table. It is persisted once, which gives Spark its size in bytes: a lookup within
the broadcast threshold is broadcast, a larger one is joined with a shuffle, where
adaptive execution splits hot keys of the big side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame


@dataclass
class Lookup:
    """A persisted lookup table with its measured row count."""

    df: DataFrame
    rows: int


def materialize(df: DataFrame) -> Lookup:
    """Persist a lookup and count its rows (one pass over its input)."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    return Lookup(df, df.count())


def as_lookup(df: DataFrame | Lookup) -> Lookup:
    return df if isinstance(df, Lookup) else materialize(df)


def join_lookup(df: DataFrame, lookup: DataFrame | Lookup, on, how: str = "left") -> DataFrame:
    """Join a lookup onto ``df``."""
    return df.join(as_lookup(lookup).df, on, how)
