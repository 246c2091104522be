"""Reproducible pseudo-random draws from row keys.

``rand(seed)`` depends on how rows are partitioned, so a rerun on another
cluster size would draw a different sample. Hashing the row's key instead
gives every row the same draw on any layout and in any engine: the first
8 hex digits of ``md5('<seed>|<key>')`` read as an unsigned number over 2^32.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_draw(*keys: Column | str, seed: int = 42) -> Column:
    """Uniform draw in [0, 1) from ``md5('<seed>|k1|k2|...')``."""
    parts = [F.col(k) if isinstance(k, str) else k for k in keys]
    text = F.concat_ws("|", F.lit(str(seed)), *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
