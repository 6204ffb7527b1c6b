"""Readers for Parquet tables, workbooks, JSON records and snapshots."""
