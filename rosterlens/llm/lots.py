"""Add columns to wide rows without shuffling them, using a bucketed join.

Each task assigns ids to its own rows and writes them to a table bucketed by ``_lot``, which identifies a range of
consecutive ids. Values computed from a narrow projection are then shuffled to their row's bucket and joined there.
Nothing is broadcast, so this scales to any table size.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.llm.staging import PARQUET_OPTIONS, get_shuffle_partitions
from rosterlens.storage import create_session_folder

ROW_ID = "_row"

# Each bucket key covers 2^16 rows. New values are shuffled in runs of 2^8 rows, so the join compares each row with
# at most 2^8 runs.
_BUCKET_BITS = 16
_RUN_BITS = 8


def materialize_with_row_ids(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as a bucketed table with a unique ``ROW_ID`` column, kept until the application ends."""
    spark = df.sparkSession
    table_name = f"lots_{uuid.uuid4().hex}"
    indexed_df = df.withColumn(ROW_ID, F.monotonically_increasing_id()).withColumn(
        "_lot", F.shiftright(ROW_ID, _BUCKET_BITS)
    )
    writer = indexed_df.write.options(**PARQUET_OPTIONS).bucketBy(
        get_shuffle_partitions(spark), "_lot"
    )
    writer.saveAsTable(
        table_name, "parquet", path=f"{create_session_folder(spark, purpose)}/rows"
    )
    # Spark only reads bucketing metadata from the catalog. The resolved DataFrame retains it, so the catalog entry
    # can be dropped immediately.
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def join_by_row_id(bucketed_df: DataFrame, values_df: DataFrame) -> DataFrame:
    """Add the columns of ``values_df`` to the output of ``materialize_with_row_ids``, joining on ``ROW_ID``.

    ``values_df`` must contain every ``ROW_ID`` exactly once.
    """
    value_cols = values_df.drop(ROW_ID).columns
    runs = (
        values_df.withColumn("_lot", F.shiftright(ROW_ID, _BUCKET_BITS))
        .repartition(get_shuffle_partitions(bucketed_df.sparkSession), "_lot")
        .groupBy("_lot", F.shiftright(ROW_ID, _RUN_BITS))
        .agg(
            F.min(ROW_ID).alias("_first"),
            F.sort_array(F.collect_list(F.struct(ROW_ID, *value_cols))).alias("_run"),
        )
        .select("_lot", "_first", "_run")
    )
    # Match runs with a range condition. With the run as a second join key, Spark would shuffle both sides by both keys.
    offset = bucketed_df[ROW_ID] - runs["_first"]
    join_condition = (bucketed_df["_lot"] == runs["_lot"]) & offset.between(
        0, (1 << _RUN_BITS) - 1
    )
    values = F.get("_run", offset.cast("int"))
    joined = bucketed_df.join(runs.hint("shuffle_hash"), join_condition).withColumns(
        {name: values[name] for name in value_cols}
    )
    return joined.drop(ROW_ID, *runs.columns)
