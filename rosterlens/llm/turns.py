"""Conversations stored as one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.llm.arrays import tuples_to_batches, batches_to_tuples
from rosterlens.llm.corpus import text_or_empty
from rosterlens.llm.staging import keep


def clean_turns(turns_df: DataFrame) -> DataFrame:
    """Select the four turn columns, fill null roles and texts with "", and drop rows with a null ``conv_id``.

    Duplicate rows are kept. Conversation order is defined by ``turn`` (nulls first), then role, then text.
    """
    id_cols = [F.col(name).cast("long") for name in ("conv_id", "turn")]
    return turns_df.select(
        *id_cols, text_or_empty("role"), text_or_empty("text")
    ).dropna(subset="conv_id")


def add_global_turn_index(turns_df: DataFrame) -> DataFrame:
    """Apply ``clean_turns`` and add ``place``, a consecutive row index across all conversations in order.

    Range partitioning spreads a long conversation over as many tasks as it needs.
    """
    cleaned_df = clean_turns(turns_df)
    sort_keys = ["conv_id", "turn", "role"]
    # Range bounds are sent to every task, so partition on only a prefix of the text.
    sorted_df = cleaned_df.repartitionByRange(
        *sort_keys, F.substring("text", 1, 64)
    ).sortWithinPartitions(*sort_keys, "text")
    staged_df = keep(
        sorted_df.withColumns(
            {"range": F.spark_partition_id(), "id": F.monotonically_increasing_id()}
        ),
        "turns",
    )

    partition_stats_df = staged_df.groupBy("range").agg(
        F.count("*").alias("rows"), F.max("id").alias("last_id")
    )
    offsets_df = partition_stats_df.select(
        "range",
        (F.sum("rows").over(Window.orderBy("range")) - F.col("last_id")).alias("shift"),
    )
    global_index = (F.col("id") + F.col("shift") - 1).alias("place")
    return staged_df.join(F.broadcast(offsets_df), "range").select(
        *cleaned_df.columns, global_index
    )


def hash_transcripts(turns_df: DataFrame) -> DataFrame:
    """Return each ``conv_id`` with the ``sha256`` of its ``role:text`` lines, ordered by ``turn``.

    ``turn`` must be unique within a conversation. Lines are hashed incrementally, so a whole conversation is never
    held in memory.
    """

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str]]:
        for conv_id, lines in groupby(batches_to_tuples(batches), itemgetter(0)):
            digest = sha256(next(lines)[1])
            for _, line in lines:
                digest.update(b"\n" + line)
            yield conv_id, digest.hexdigest()

    line_col = (
        F.concat_ws(":", text_or_empty("role"), text_or_empty("text"))
        .cast("binary")
        .alias("line")
    )
    lines_df = (
        turns_df.select("conv_id", "turn", line_col)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn")
    )
    return lines_df.drop("turn").mapInArrow(
        lambda batches: tuples_to_batches(compute_digests(batches)),
        "conv_id long, sha256 string",
    )
