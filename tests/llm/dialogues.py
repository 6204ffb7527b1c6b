"""Helpers for building small test conversations. All turns are synthetic."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.sources.tables import create_literal_df

# Column names that the conversation operators use internally.
COLLIDING_COLUMNS = "id range place key row branch depth part head body turns audit cost edit fault next".split()


def add_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(COLLIDING_COLUMNS, F.lit("clash"))).repartition(
        3
    )


def make_turns_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return add_colliding_columns(
        create_literal_df(
            spark, rows, "conv_id long, turn long, role string, text string"
        )
    )


def group_turns_by_conversation(rows: Iterable[tuple]) -> dict[int, list[tuple]]:
    """Return sorted ``(turn, role, text)`` tuples per conversation, replacing null roles and texts with empty strings."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            conversations[conv_id].append((turn, role or "", text or ""))
    return {
        key: sorted(turns, key=lambda row: (row[0] is not None, row))
        for key, turns in conversations.items()
    }
