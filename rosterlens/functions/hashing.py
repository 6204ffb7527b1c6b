"""Row hashes that can be shuffled instead of wide rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(columns: Sequence[str]) -> dict[str, Column]:
    """Return a 128-bit hash of the columns as two longs. Spark's hash skips nulls, so null flags are hashed too."""
    hash_inputs = [*columns, *map(F.isnull, columns)]
    return {
        name: F.xxhash64(F.lit(name), *hash_inputs)
        for name in ("hash_high", "hash_low")
    }
