"""Spark session setup for the test suite."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Make small inputs execute like large ones: multiple partitions after each shuffle and no automatic broadcast joins.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def start_session() -> SparkSession:
    """Start a local session in a time zone where DST skips midnight, to expose any time zone dependence.

    The session also rejects implicit cross joins.
    """
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Santiago")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.crossJoin.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
