"""Portable seeded hashing.

``h(seed, key)`` is the first 8 hex digits of the MD5 of the text
``"<seed>:<key>"`` read as an unsigned 32-bit integer, and ``u = h / 2^32`` is
a uniform draw in [0, 1). Both depend only on the key, never on row order or
partitioning, and DuckDB computes the same numbers with
``CAST('0x' || substr(md5(s), 1, 8) AS BIGINT)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(key) -> Column:
    return F.col(key) if isinstance(key, str) else key


def seeded_hash(seed: int, key) -> Column:
    """h(seed, key) as a BIGINT in [0, 2^32)."""
    text = F.concat(F.lit(f"{seed}:"), _as_col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def seeded_uniform(seed: int, key) -> Column:
    """u(seed, key) = h(seed, key) / 2^32, a double in [0, 1)."""
    return seeded_hash(seed, key) / F.lit(4294967296.0)
