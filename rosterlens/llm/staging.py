"""Materialize intermediate tables for multi-step jobs.

Each step's result is written to shared storage, so it survives executor loss. The step's shuffle files are then no
longer needed and are cleaned up, so a job needs disk space for its largest step rather than for all steps combined.
"""

from __future__ import annotations

import threading
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.session import settings
from rosterlens.storage import scratch_folder, create_session_folder

MaterializeFn = Callable[[DataFrame], DataFrame]

BROADCAST_BYTES = 32 << 20

# Maximum number of 64-bit words in a Bloom filter, chosen so that its broadcast table fits in BROADCAST_BYTES.
_FILTER_WORDS = 1 << 19

# Some rows hold multi-megabyte arrays. Small row groups, with size checks from the first row, bound reader memory.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}

# Shuffle file cleanup is a session-wide setting, so the last concurrent write to finish restores it.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_switching = threading.Lock()
_running_writes = Counter()
_switched = defaultdict(ExitStack)


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[MaterializeFn]:
    """Yield a function that materializes a DataFrame and returns the stored table. The tables are deleted on exit."""
    with scratch_folder(spark, purpose) as folder:
        table_ids = count()
        yield lambda df: _materialize(df, f"{folder}/{next(table_ids)}")


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a result until the application ends, so that it outlives the scratch tables it is computed from."""
    return _materialize(df, f"{create_session_folder(df.sparkSession, purpose)}/rows")


class AppendOnlyTable:
    """An append-only table in a new folder. ``rows`` reads everything appended so far in a single scan."""

    def __init__(self, folder: str):
        self._folder = folder
        self._paths = []
        self.rows = None

    def add(self, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table and return only the newly written rows."""
        self._paths.append(f"{self._folder}/{len(self._paths)}")
        appended = _materialize(df, self._paths[-1])
        self.rows = df.sparkSession.read.schema(appended.schema).parquet(*self._paths)
        return appended


def broadcast_if_small(
    materialized_df: DataFrame, row_bytes: Column | int
) -> DataFrame:
    """Broadcast a materialized table if its size is at most ``BROADCAST_BYTES``. Larger tables use a shuffle join."""
    total_bytes = materialized_df.agg(F.sum(F.lit(row_bytes))).first()[0] or 0
    return (
        F.broadcast(materialized_df)
        if total_bytes <= BROADCAST_BYTES
        else materialized_df
    )


def prefilter_by_key(
    df: DataFrame, wanted: DataFrame, key: str, how: str = "semi"
) -> DataFrame:
    """Return the rows whose key may be in ``wanted``, or the remaining rows for ``anti``, without shuffling ``df``.

    Apply this before a join to keep unmatched rows out of its shuffle. It uses a fixed-size Bloom filter: the false
    positive rate is about 1 in 30 at four million keys and rises beyond that, but there are no false negatives.
    """
    key_hash = F.xxhash64(key)
    word_index = F.pmod(key_hash, F.lit(_FILTER_WORDS))
    one = F.lit(1).cast("long")
    bit_positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52)
    ]
    bit_mask = reduce(
        Column.bitwiseOR,
        [F.call_function("shiftleft", one, position) for position in bit_positions],
    )
    bloom_filter = wanted.groupBy(word_index.alias("filter_word")).agg(
        F.bit_or(bit_mask).alias("filter_bits")
    )
    might_contain = (word_index == bloom_filter["filter_word"]) & (
        bloom_filter["filter_bits"].bitwiseAND(bit_mask) == bit_mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, how)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def cluster_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` and sort within partitions so that rows with equal keys are adjacent.

    The explicit partition count stops AQE from coalescing small partitions ahead of expensive processing.
    """
    return df.repartition(
        get_shuffle_partitions(df.sparkSession), *keys
    ).sortWithinPartitions(*keys)


def _materialize(df: DataFrame, path: str) -> DataFrame:
    with _shuffle_cleanup_enabled(df.sparkSession):
        df.write.options(**PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    with _switching:
        if not _running_writes[spark]:
            _switched[spark].enter_context(settings(spark, _SHUFFLE_CLEANUP_CONF))
        _running_writes[spark] += 1
    try:
        yield
    finally:
        with _switching:
            _running_writes[spark] -= 1
            if not _running_writes[spark]:
                del _running_writes[spark]
                _switched.pop(spark).close()
