"""Cache the parsed dashboard records as a typed table until their source files change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterlens.schema import TABLE_SCHEMAS
from rosterlens.sinks.partitions import current_table_path
from rosterlens.sinks.working_table import write_working_table
from rosterlens.sources.json_records import read_dashboard_sites
from rosterlens.sources.tables import WORKING_TABLE
from rosterlens.storage import cached, create_file_if_absent, exists, fingerprint

_SCHEMA = f"{TABLE_SCHEMAS['sites']}, planned_end_day date"


def read_typed_records(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Return the result of :func:`read_dashboard_sites` from a typed cache in ``<folder>/typed_records``.

    The records are parsed only if the cache is missing or stale. The cache is a working table, so period filters
    skip most of its files, and its directory can be used as the data directory for the named queries.
    """
    cache_dir = f"{folder}/typed_records"
    cache_path = current_table_path(f"{cache_dir}/{WORKING_TABLE}")
    # The marker file is stored and replaced with the table's files. It is named before parsing and written last, so
    # an incomplete cache, or one whose source changed during the write, is never treated as up to date.
    marker_path = f"{cache_path}/_source_{fingerprint(spark, source, _SCHEMA)}"
    if not exists(spark, marker_path):
        # Cache the DataFrame, since clustering samples the rows before writing them.
        with cached(read_dashboard_sites(spark, source)) as sites:
            write_working_table(sites, cache_dir)
        create_file_if_absent(spark, marker_path, source)
    return spark.read.schema(_SCHEMA).parquet(cache_path)
