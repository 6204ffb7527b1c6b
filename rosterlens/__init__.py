"""Reports, history and data quality for training programme rosters, on Apache Spark."""

__version__ = "0.1.0"
