"""Broadcast a join side only when its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes above which a join side is shuffled instead of sent to every executor.
BROADCAST_BYTES = 256 << 20


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Return ``broadcast(df)`` when its rows take at most ``max_bytes``, else ``df``.

    The rows are measured once: eight bytes for each value and for the row
    itself, plus the lengths of its texts.  Beyond the limit the join falls
    back to a shuffle join, where adaptive execution splits skewed keys.
    """
    texts = [F.coalesce(F.octet_length(name), F.lit(0)) for name, kind in df.dtypes if kind == "string"]
    size = df.agg(F.sum(sum(texts, F.lit(8 * (len(df.columns) + 1)).cast("bigint")))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df
