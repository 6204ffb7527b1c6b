"""Change detection between consecutive downloads of a workbook."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.analytics.changes import row_change_aggregates
from rosterlens.operators.numbering import add_row_numbers
from rosterlens.schema import SHEET_COLUMNS
from rosterlens.sources.workbooks import (
    decode_workbooks,
    get_valid_workbooks,
    sheet_rows,
)
from rosterlens.storage import checkpoint


def count_download_changes(downloads_df: DataFrame) -> DataFrame:
    """Count kept, added and removed rows between consecutive valid downloads of each file.

    ``version_no`` numbers a file's valid downloads chronologically; all rows in the first count as added.
    A download that removes most of a roster should be reviewed before it replaces the working data.
    """
    decoded_df = checkpoint(decode_workbooks(downloads_df))
    version_keys = ["file_name", "version_no"]
    versions_df = add_row_numbers(
        get_valid_workbooks(decoded_df),
        ["downloaded_at", "workbook_id"],
        "version_no",
        ["file_name"],
    )

    # Count each row twice: as "now" in its own version and as "before" in the next version.
    version_offset = F.col("versions_ahead")
    changes_df = (
        sheet_rows(decoded_df)
        .join(versions_df.select("workbook_id", "version_no"), "workbook_id")
        .withColumn("versions_ahead", F.explode(F.lit([0, 1])))
        .groupBy(
            "file_name",
            (F.col("version_no") + version_offset).alias("version_no"),
            *SHEET_COLUMNS,
        )
        .agg(
            F.count_if(version_offset == 0).alias("now"),
            F.count_if(version_offset == 1).alias("before"),
        )
        .groupBy(*version_keys)
        .agg(*row_change_aggregates())
    )
    counts_df = versions_df.join(changes_df, version_keys, "left").fillna(0)
    return counts_df.select("workbook_id", *changes_df.columns)
