"""Joins against a side whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A broadcast side is copied to every executor; beyond this size a shuffle join is cheaper.
MAX_BROADCAST_BYTES = 512 * 1024 * 1024


def _row_bytes(df: DataFrame) -> F.Column:
    """An estimate of a row's in-memory size: text by its UTF-8 length, other fields 8 bytes."""
    sizes = [F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)) if isinstance(f.dataType, T.StringType)
             else F.lit(8) for f in df.schema.fields]
    return sum(sizes, F.lit(16))


def broadcast_if_small(small: DataFrame, max_rows: int, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Marks ``small`` for broadcast only after measuring it: at most ``max_rows`` rows and about
    ``max_bytes`` bytes.

    Beyond either bound the side is returned unmarked, so Spark keeps a shuffle join (and adaptive
    execution may still broadcast it if its measured size turns out small).
    """
    rows, size = small.agg(F.count(F.lit(1)), F.sum(_row_bytes(small))).first()
    return F.broadcast(small) if rows <= max_rows and (size or 0) <= max_bytes else small


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = 2_000_000) -> DataFrame:
    """Joins ``big`` to a dimension-like table, broadcasting it when its size allows."""
    return big.join(broadcast_if_small(small, max_rows), on, how)
