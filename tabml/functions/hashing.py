"""Seeded row hashes used for reproducible shuffles, splits and samples.

``rand()`` depends on how rows are partitioned, so order-by-random is replaced
by the first eight hex digits of ``md5('<seed>:<id>')`` read as an integer.
The same value is computable in any SQL engine with ``md5``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(key: Column | str, seed: int | str = 42) -> Column:
    """First eight hex digits of md5('<seed>:<key>') as a BIGINT in [0, 2**32)."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
