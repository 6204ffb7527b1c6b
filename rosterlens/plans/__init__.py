"""Named queries. Each reads the tables in a data directory, runs one job and returns its result.

All can be called as ``query(spark, data_dir)``. Keyword arguments override the period, run date and
output folder. The output folder defaults to a new directory under ``spark.checkpoint.dir``.
"""
