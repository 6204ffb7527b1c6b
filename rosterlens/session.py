"""SparkSession setup for command-line runs, and helpers for submitting jobs."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

# Performance and stability tuning for large and long-running jobs. These settings never affect results.
RECOMMENDED_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The streams never drop late data, so state grows with key cardinality. Keep it off-heap in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One report generates more classes than the default cache size of 100, so each rerun would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "rosterlens") -> SparkSession:
    """Get or create a session with the recommended settings. Master and resources come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value, so the module need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(*jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently, so that one job's stragglers don't leave the cluster idle.

    Returns the results in argument order. The jobs inherit the caller's job group and can be cancelled with it.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(SparkSession.active())(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
