"""Random samples of a bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def random_rows(df: DataFrame, key: str, n: int) -> DataFrame:
    """At most ``n`` rows, chosen by a hash of ``key``, the same on every run.

    A threshold on the hash first leaves a few times ``n`` rows, so that tasks
    do not each send ``n`` rows to be sorted together.
    """
    share = min(1.0, (4 * n + 100) / max(df.count(), 1))
    place = F.pmod(F.xxhash64(key), F.lit(1_000_000_000))
    return df.where(place < int(share * 1_000_000_000)).orderBy(place, key).limit(n)
