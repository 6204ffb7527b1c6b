"""Helpers for testing streaming jobs under restarts and batch replay."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq

from tests.support.tables import SCHEMAS, append_file


def run_stream_with_restarts(
    spark, query, table_name: str, source_dir: str, work_dir: Path
):
    """Feed the table one file per query restart, deleting the second batch's commit to force a replay."""
    for other_table in SCHEMAS.keys() - {table_name}:
        (work_dir / f"{other_table}.parquet").symlink_to(
            Path(source_dir) / f"{other_table}.parquet"
        )
    for batch_id, file in enumerate(
        sorted(Path(source_dir).glob(f"{table_name}.parquet/*"))
    ):
        append_file(work_dir, table_name, pq.read_table(file))
        result = query(spark, str(work_dir), folder=str(work_dir / "job"))
        if batch_id == 1:
            [commits_dir] = work_dir.glob("job/**/checkpoint/commits")
            (commits_dir / "1").unlink()
            (commits_dir / ".1.crc").unlink()
    return result
